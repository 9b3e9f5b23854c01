from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path
from threading import Barrier
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, raise_error

from quayside.runtime import run_concurrently
from quayside.sources.commits import CommitLog, ConcurrentChange
from quayside.sources.tables import Table, append, by_day, drop, overwrite
from quayside.sources.warehouse import Warehouse
from tests.helpers import (
    bag,
    make_single_column_df,
    collect_tables,
    day,
    make_df,
    reopen_warehouse,
    stopping_before_commit,
)

FIRST, SECOND = day("09-01"), day("09-02")
DAILY_TABLE = Table(
    "stage/daily", {"value": "int", "day": "date"}, by_day("day", "day")
)
UNPARTITIONED_TABLE = Table("target/plain", {"value": "int"})


def make_dated_df(*rows: tuple):
    return make_df("value int, day date", rows)


def make_int_df(*values: int):
    return make_single_column_df("int", values)


def test_create_makes_empty_tables_and_preserves_existing_rows(warehouse):
    warehouse.create(DAILY_TABLE, UNPARTITIONED_TABLE)
    assert warehouse.read(DAILY_TABLE).dtypes == list(DAILY_TABLE.columns.items())
    warehouse.publish(append(UNPARTITIONED_TABLE, make_int_df(1)))
    warehouse.create(DAILY_TABLE, UNPARTITIONED_TABLE)
    assert collect_tables(warehouse) == {
        DAILY_TABLE.name: {},
        UNPARTITIONED_TABLE.name: {(1,): 1},
    }


def test_columns_are_written_by_name(warehouse):
    warehouse.publish(
        append(
            DAILY_TABLE, make_df("day date, other int, value bigint", [(None, 0, 5)])
        )
    )
    assert warehouse.read(DAILY_TABLE).collect() == [(5, None)]


def test_overwrite_with_empty_df_clears_partition(warehouse):
    warehouse.publish(append(DAILY_TABLE, make_dated_df((1, FIRST), (2, SECOND))))
    warehouse.publish(overwrite(DAILY_TABLE, make_dated_df(), {FIRST}))
    assert warehouse.read(DAILY_TABLE).collect() == [(2, SECOND)]


def test_overwrite_rejects_rows_outside_target_partitions(warehouse):
    with pytest.raises(ValueError, match="outside"):
        warehouse.publish(overwrite(DAILY_TABLE, make_dated_df((2, SECOND)), {FIRST}))
    assert collect_tables(warehouse) == {}


def test_read_prunes_partitions(warehouse):
    warehouse.publish(append(DAILY_TABLE, make_dated_df((1, FIRST), (2, SECOND))))
    (input_file,) = warehouse.read(DAILY_TABLE, {SECOND}).inputFiles()
    assert f"day={SECOND}" in input_file


def test_self_overwrite_keeps_previous_snapshot_readable(warehouse):
    warehouse.publish(append(UNPARTITIONED_TABLE, make_int_df(1)))
    snapshot_df = warehouse.read(UNPARTITIONED_TABLE)
    warehouse.publish(
        overwrite(
            UNPARTITIONED_TABLE, snapshot_df.withColumn("value", col("value") + 1)
        )
    )
    assert (snapshot_df.collect(), warehouse.read(UNPARTITIONED_TABLE).collect()) == (
        [(1,)],
        [(2,)],
    )


def test_failed_write_aborts_entire_commit(warehouse):
    failing_df = warehouse.spark.range(1).select(
        raise_error(lit("disk full")).alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish(
            append(DAILY_TABLE, make_dated_df((1, FIRST))),
            append(UNPARTITIONED_TABLE, failing_df),
            marks={"m": 1},
        )
    assert collect_tables(warehouse) == {}
    assert reopen_warehouse(warehouse).mark("m") is None


def test_crash_before_commit_leaves_only_unreferenced_files(warehouse):
    warehouse.publish(append(UNPARTITIONED_TABLE, make_int_df(1)))
    with stopping_before_commit(UNPARTITIONED_TABLE):
        warehouse.publish(overwrite(UNPARTITIONED_TABLE, make_int_df(2)))
    assert collect_tables(warehouse) == {UNPARTITIONED_TABLE.name: {(1,): 1}}
    assert len(reopen_warehouse(warehouse).retired_folders(UNPARTITIONED_TABLE)) == 1


def test_jobs_on_different_tables_both_commit(warehouse):
    other_writer = reopen_warehouse(warehouse)
    other_writer.publish(append(UNPARTITIONED_TABLE, make_int_df(1)))
    warehouse.publish(append(DAILY_TABLE, make_dated_df((2, FIRST))))
    assert collect_tables(warehouse) == {
        UNPARTITIONED_TABLE.name: {(1,): 1},
        DAILY_TABLE.name: {(2, FIRST): 1},
    }


@pytest.mark.parametrize("commits_in_between", [False, True])
def test_overwrite_from_stale_snapshot_raises_conflict(warehouse, commits_in_between):
    reopen_warehouse(warehouse).publish(append(UNPARTITIONED_TABLE, make_int_df(1)))
    if commits_in_between:
        warehouse.create(DAILY_TABLE)
    with pytest.raises(ConcurrentChange):
        warehouse.publish(overwrite(UNPARTITIONED_TABLE, make_int_df(2)))
    warehouse.refresh()
    warehouse.publish(append(UNPARTITIONED_TABLE, make_int_df(2)))
    assert bag(warehouse.read(UNPARTITIONED_TABLE)) == bag([(1,), (2,)])


def test_concurrent_appends_in_same_job_raise_conflict(warehouse):
    commit_barrier = Barrier(2, timeout=120)
    original_commit = CommitLog.commit

    def commit_after_barrier(*args) -> None:
        commit_barrier.wait()
        original_commit(*args)

    append_tasks = [
        partial(warehouse.publish, append(UNPARTITIONED_TABLE, make_int_df(n)))
        for n in (1, 2)
    ]
    with patch.object(CommitLog, "commit", commit_after_barrier), pytest.raises(
        ConcurrentChange
    ):
        run_concurrently(warehouse.spark, append_tasks)
    assert warehouse.read(UNPARTITIONED_TABLE).count() == 1


def test_read_rejects_schema_mismatch(warehouse):
    warehouse.create(UNPARTITIONED_TABLE)
    with pytest.raises(ValueError, match="stored as"):
        warehouse.read(replace(UNPARTITIONED_TABLE, columns={"value": "string"}))


def test_release_deletes_only_files_from_current_run(spark, tmp_path: Path):
    Warehouse(spark, str(tmp_path)).publish(
        append(DAILY_TABLE, make_dated_df((1, FIRST)))
    )
    (previous_run_file,) = tmp_path.rglob("*.parquet")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(append(DAILY_TABLE, make_dated_df((2, FIRST), (3, SECOND))))
    warehouse.publish(drop(DAILY_TABLE, {FIRST}))
    warehouse.release(DAILY_TABLE)
    assert list(tmp_path.rglob(f"day={FIRST}/*.parquet")) == [previous_run_file]
    assert warehouse.retired_folders(DAILY_TABLE) == [
        f"file:{previous_run_file.parent.parent}"
    ]
    assert warehouse.read(DAILY_TABLE).collect() == [(3, SECOND)]


def test_tables_can_be_queried_in_sql(warehouse):
    warehouse.publish(
        append(UNPARTITIONED_TABLE, make_int_df(1, 2)),
        append(DAILY_TABLE, make_dated_df((2, FIRST))),
    )
    joined_df = warehouse.sql(
        "SELECT day FROM Target_Plain JOIN stage_daily USING (value)"
    )
    assert joined_df.collect() == [(FIRST,)]


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(warehouse):
    for attempt in range(10):
        create_tasks = (
            partial(warehouse.storage.create_text, f"n{attempt}", str(n))
            for n in range(8)
        )
        success_flags = run_concurrently(warehouse.spark, create_tasks)
        assert sum(success_flags) == 1
        assert warehouse.storage.read_text(f"n{attempt}") == str(
            success_flags.index(True)
        )
