from __future__ import annotations

from random import Random

from quayside.operators import keys
from tests.helpers import bag, make_single_column_df, make_df

CHANGE_SCHEMA = "n bigint, old bigint, new bigint"


def filled(ids: list[int]) -> list[tuple]:
    df = make_df("id bigint, name string", [(id_, "kept") for id_ in ids])
    return keys.fill_key_gaps(df, "id", keys.KeySpan.of(df, "id")).collect()


def test_key_gaps_are_filled_starting_at_one():
    assert bag(filled([2, 4])) == bag([(1, None), (2, "kept"), (3, None), (4, "kept")])
    assert filled([]) == []


def test_gap_filling_is_skipped_above_1000_ids_per_row():
    assert len(filled([1, 2000])) == 2000
    assert len(filled([1, 2001])) == 2


def test_flags_duplicates_after_first_occurrence(any_size):
    df = make_df(
        "id int, n int", [(1, n) for n in range(50, 0, -1)] + [(2, 60), (None, 61)]
    )
    first_occurrences_df = keys.get_first_occurrences(df.dropna(), "id", "n")
    flagged_rows = keys.flag_duplicates(df, first_occurrences_df, "id", "n").collect()
    assert len(flagged_rows) == 52
    assert sorted(row.n for row in flagged_rows if not row.is_repeat) == [1, 60, 61]


def test_null_foreign_key_is_not_flagged_as_orphan(any_size):
    child_df = make_single_column_df("int", [1] * 30 + [2, 2, None])
    parent_df = make_single_column_df("int", [1, 1, None])
    flagged_df = keys.flag_orphans(child_df, "value", parent_df, "orphan")
    assert bag(flagged_df) == {(1, False): 30, (2, True): 2, (None, False): 1}
    assert keys.missing_parents(child_df, "value", parent_df).collect() == [(2, 2)]


def test_find_gap_ranges_returns_one_row_per_gap(any_size):
    max_bigint = 2**63 - 1
    parent_df = make_df(
        "t string, id bigint",
        [("a", id_) for id_ in (-4, 3, 3, 4, 6, max_bigint, None)],
    )
    child_df = make_df(
        "t string, id bigint", [("a", id_) for id_ in (0, 1, 2, 2, 4, 9)] + [("b", 1)]
    )
    expected = [
        ("a", 1, 2, 2, 3),
        ("a", 5, 5, 1, 0),
        ("a", 7, max_bigint - 1, max_bigint - 7, 1),
    ]
    assert bag(keys.find_gap_ranges(parent_df, child_df, "t", "id")) == bag(expected)


def test_resolved_id_changes_match_sequential_application(any_size):
    choice = Random(0).choice
    ids = [0] * 10 + list(range(20))
    changes = [(n, choice(ids), choice(ids)) for n in range(-20, 130)]
    expected = {id_: (id_, 0) for id_ in ids}
    for _, old_id, new_id in changes:
        expected |= {
            id_: (new_id, hops + 1)
            for id_, (current_id, hops) in expected.items()
            if current_id == old_id != new_id
        }
    resolved_df = keys.resolve_id_changes(
        make_df(CHANGE_SCHEMA, changes), "n", "old", "new"
    )
    assert bag(resolved_df) == bag(
        (id_, *resolution) for id_, resolution in expected.items() if resolution[1]
    )

    remapped_df = keys.remap_ids(
        make_single_column_df("bigint", [*ids, None, 99]), "value", resolved_df
    )
    assert bag(remapped_df) == bag(
        [*(expected[id_][:1] for id_ in ids), (None,), (99,)]
    )


def test_long_change_chain_resolves_to_final_id():
    chain_df = make_df(CHANGE_SCHEMA, [(n, n, n + 1) for n in range(3000)])
    resolved_df = keys.resolve_id_changes(chain_df, "n", "old", "new")
    assert bag(resolved_df) == bag((n, 3000, 3000 - n) for n in range(3000))
