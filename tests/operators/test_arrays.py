from __future__ import annotations

from random import Random

from quayside.operators.arrays import (
    collect_arrays,
    with_collected_arrays,
    merge_arrays,
    explode_arrays,
)
from tests.helpers import bag, make_df, get_query_plan

LINE_SCHEMA = "id int, product int, units int"
ARRAY_COLUMNS = {"products": "product", "quantities": "units"}


def random_lines(count: int) -> list[tuple]:
    choice = Random(count).choice
    value_pools = ([None, 1, 1, 2, 3], [None, 5, 6], [None, 1, 2])
    return [tuple(map(choice, value_pools)) for _ in range(count)]


def test_collect_arrays_preserves_alignment_with_nulls(any_size):
    lines_df = make_df(
        LINE_SCHEMA, [(1, 7, None), *[(1, 7, 1)] * 20, (1, None, 2), (None, 5, 5)]
    )
    arrays_df = collect_arrays(lines_df, ["id"], ARRAY_COLUMNS)
    assert bag(arrays_df) == bag(
        [(1, [None, *[7] * 21], [2, None, *[1] * 20]), (None, [5], [5])]
    )
    assert ("array_repeat" in get_query_plan(arrays_df)) == (any_size == "hot")


def test_collect_and_explode_round_trip(any_size):
    lines = random_lines(200)
    assert bag(
        explode_arrays(
            collect_arrays(make_df(LINE_SCHEMA, lines), ["id"], ARRAY_COLUMNS),
            ARRAY_COLUMNS,
        )
    ) == bag(lines)


def test_merging_partial_arrays_matches_single_aggregation(any_size):
    lines = random_lines(100)
    first_df, second_df = (
        collect_arrays(make_df(LINE_SCHEMA, batch), ["id"], ARRAY_COLUMNS)
        for batch in (lines[60:], lines[:60])
    )
    expected_df = collect_arrays(make_df(LINE_SCHEMA, lines), ["id"], ARRAY_COLUMNS)
    assert bag(merge_arrays(first_df.union(second_df), ["id"], ARRAY_COLUMNS)) == bag(
        expected_df
    )


def test_explode_pads_shorter_or_null_arrays():
    arrays_df = make_df(
        "id int, products array<int>, quantities array<int>",
        [(1, [5, 6], [1]), (2, None, [3]), (3, [], []), (4, None, None)],
    )
    expected = [(1, 1, 5, 1), (1, 2, 6, None), (2, 1, None, 3)]
    assert bag(explode_arrays(arrays_df, ARRAY_COLUMNS, position="place")) == bag(
        expected
    )


def test_with_collected_arrays_keeps_all_headers_and_drops_orphan_lines(any_size):
    headers_df = make_df("id int", [(1,), (2,)])
    lines_df = make_df(
        LINE_SCHEMA,
        [(1, 5, 1)] * 20 + [(9, 5, 1)] * 20 + [(None, 5, 1)] * 20 + [(8, 5, 1)],
    )
    expected = [(1, [5] * 20, [1] * 20), (2, [], [])]
    assert bag(with_collected_arrays(headers_df, lines_df, "id", ARRAY_COLUMNS)) == bag(
        expected
    )
