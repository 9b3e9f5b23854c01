from __future__ import annotations

import pytest
from pyspark.sql.functions import count

from quayside.operators.latest import (
    label_outcomes,
    get_latest_records,
    upsert_rows,
    find_new_rows,
)
from tests.helpers import bag, make_df, get_query_plan

SCHEMA = "id int, version int, value string"


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_record_is_independent_of_partitioning(partitions):
    rows = [
        (1, 1, "z"),
        (1, 2, "a"),
        (1, 2, "b"),
        (1, None, "z"),
        (None, 1, "x"),
        (None, 2, None),
    ]
    latest_df = get_latest_records(
        make_df(SCHEMA, rows).repartition(partitions), ["id"], ["version"], n=count("*")
    )
    assert bag(latest_df) == bag([(1, 2, "b", 4), (None, 2, None, 2)])


def test_latest_records_use_partial_aggregation_before_shuffle():
    assert "partial_max" in get_query_plan(
        get_latest_records(make_df(SCHEMA, [(1, 1, "a")] * 2), ["id"], ["version"])
    )


def test_upsert_replaces_stored_rows_unless_they_are_newer():
    stored_df = make_df(SCHEMA, [(1, 5, "old"), (2, 5, "old"), (3, 5, "old")])
    batch_df = make_df(SCHEMA, [(1, 4, "new"), (2, 5, "new"), (4, 1, "new")])
    expected = [(1, 5, "old"), (2, 5, "new"), (3, 5, "old"), (4, 1, "new")]
    assert bag(upsert_rows(stored_df, batch_df, ["id"], ["version"])) == bag(expected)
    assert (1, 4, "new") in bag(upsert_rows(stored_df, batch_df, ["id"]))


def test_find_new_rows_deduplicates_with_null_safe_equality():
    stored_df = make_df(SCHEMA, [(None, 1, None), (5, 5, "x")])
    batch_df = make_df(SCHEMA, [(None, 1, None), (None, 2, None), (None, 2, None)])
    assert find_new_rows(batch_df, stored_df).collect() == [(None, 2, None)]


def test_first_changed_column_group_determines_outcome():
    before_df = make_df(SCHEMA, [(None, 1, None), (2, 1, "a"), (3, 1, "a")])
    after_df = make_df(
        SCHEMA, [(None, 1, None), (2, 2, None), (3, 2, "a"), (4, None, None)]
    )
    outcomes = {"updated": ["value"], "touched": ["version"]}
    labelled_df = label_outcomes(before_df, after_df, ["id"], outcomes, "kept").select(
        "id", "outcome"
    )
    assert dict(labelled_df.collect()) == {
        None: "kept",
        2: "updated",
        3: "touched",
        4: "inserted",
    }
