from __future__ import annotations

import pytest

from quayside.plans import append_only, run_log
from quayside.plans.append_only import compact, distinct_batch_marks, read_deduplicated
from quayside.plans.maintenance import compact_small_files
from quayside.sources.tables import Table, append, by_day
from tests.helpers import (
    at,
    bag,
    collect_tables,
    day,
    make_df,
    get_query_plan,
    stopping_before_commit,
)
from tests.small_shop import make_live_df

FIRST, SECOND = day("09-01"), day("09-02")
TABLE = Table(
    "target/notes",
    {"id": "int", "day": "date", "run_no": "int"},
    by_day("day", "day"),
    key=("id", "day"),
    order=("run_no",),
)


def add(warehouse, *rows: tuple) -> None:
    warehouse.publish(append(TABLE, make_df("id int, day date, run_no int", rows)))


def add_distinct(warehouse, *rows: tuple) -> None:
    batch_df = make_df("id int, day date, run_no int", rows)
    warehouse.publish(
        append(TABLE, batch_df), marks=distinct_batch_marks(warehouse, TABLE)
    )


@pytest.fixture
def stored(warehouse):
    add(warehouse, (1, FIRST, 2), (None, FIRST, 2), (1, SECOND, 1))
    add(warehouse, (1, FIRST, 1), (None, FIRST, 2))
    return warehouse


def test_compaction_rewrites_only_multi_batch_partitions_and_preserves_results(stored):
    rows_before = bag(read_deduplicated(stored, TABLE))
    partitions_before = stored.partitions(TABLE)
    assert rows_before == bag([(1, FIRST, 2), (None, FIRST, 2), (1, SECOND, 1)])
    assert compact(stored, TABLE) == {FIRST}
    assert stored.partitions(TABLE)[SECOND] == partitions_before[SECOND]
    assert (
        bag(stored.read(TABLE)) == bag(read_deduplicated(stored, TABLE)) == rows_before
    )
    assert compact(stored, TABLE) == set()


def test_compacted_table_is_read_without_shuffle_until_next_append(stored):
    compact(stored, TABLE)
    assert "Exchange" not in get_query_plan(read_deduplicated(stored, TABLE))
    add(stored, (1, SECOND, 3))
    expected = [(1, FIRST, 2, 1), (None, FIRST, 2, 1), (1, SECOND, 3, 2)]
    assert bag(read_deduplicated(stored, TABLE, count_as="copies")) == bag(expected)
    assert compact(stored, TABLE) == {SECOND}


def test_distinct_batch_does_not_skip_deduplication_of_earlier_batch(warehouse):
    add(warehouse, (1, FIRST, 1), (1, FIRST, 2))
    add_distinct(warehouse, (1, SECOND, 3))
    assert bag(read_deduplicated(warehouse, TABLE)) == bag(
        [(1, FIRST, 2), (1, SECOND, 3)]
    )


def test_distinct_batches_are_deduplicated_after_small_file_compaction(warehouse):
    add_distinct(warehouse, (1, FIRST, 1))
    add_distinct(warehouse, (1, FIRST, 2))
    assert compact_small_files(warehouse, TABLE) == {FIRST}
    add_distinct(warehouse, (1, SECOND, 3))
    assert bag(read_deduplicated(warehouse, TABLE)) == bag(
        [(1, FIRST, 2), (1, SECOND, 3)]
    )
    compact(warehouse, TABLE)
    add_distinct(warehouse, (1, day("09-03"), 4))
    assert "Aggregate" not in get_query_plan(read_deduplicated(warehouse, TABLE))


def test_interrupted_compaction_leaves_table_unchanged(stored):
    tables_before = collect_tables(stored)
    with stopping_before_commit(TABLE):
        compact(stored, TABLE)
    assert collect_tables(stored) == tables_before
    assert read_deduplicated(stored, TABLE).count() == 3


def test_attempt_is_visible_only_after_commit(warehouse):
    table = append_only.ATTEMPTED_ACTIONS
    actions_df = make_live_df("user_actions").withColumnRenamed("action", "user_action")
    counts = []
    for run_no, started_at in enumerate([at("09-03"), at("09-09"), at("09-01")]):
        attempt_df = make_df(
            "load_runs", [(run_no, at("09-02"), started_at, "success")]
        )
        extracted_df = run_log.get_rows_per_attempt(
            actions_df, "action_time", attempt_df
        )
        append_only.store_attempts(warehouse, table, extracted_df, attempt_df)
        counts.append(append_only.read_committed(warehouse, table).count())
        append_only.commit_attempts(warehouse, attempt_df)
        counts.append(append_only.read_committed(warehouse, table).count())
    assert counts == [0, 1, 1, 2, 2, 0]
