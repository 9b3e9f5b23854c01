"""Recovery jobs for a single table's loads. Each returns a report by load date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, struct, to_date

from quayside.operators.frames import summarise, total, union_all
from quayside.plans import run_log
from quayside.plans.runs import STAMP, Runs
from quayside.plans.staging import TableLoad, read_staged_batch, stage
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse


def restage(
    warehouse: Warehouse, source_df: DataFrame, table_load: TableLoad, runs: Runs
) -> DataFrame:
    """Restage ``runs`` from a corrected source.

    Returns ``rows_before`` and ``rows_after`` for every previously staged day.
    """
    before_df = _count_per_day(warehouse.read(table_load.table), "rows_before")
    stage(warehouse, source_df, table_load, runs)
    after_df = _count_per_day(warehouse.read(table_load.table), "rows_after")
    return before_df.join(after_df, "load_date", "left").fillna(0)


def backfill_late_rows(
    warehouse: Warehouse, source_df: DataFrame, table_load: TableLoad, now: datetime
) -> DataFrame:
    """Reload the days with late-arriving rows that their successful run missed.

    Returns ``rows_before`` and ``rows_after`` for those days.
    """
    before_df = _count_per_day(warehouse.read(table_load.table), "rows_before")
    runs = run_log.backfill_missed(
        warehouse, {table_load.name: source_df}, now, {table_load.name: table_load}
    )
    after_df = _count_per_day(
        read_staged_batch(warehouse, table_load.table, runs), "rows_after"
    )
    return before_df.join(after_df, "load_date", "right").fillna(0)


def restart(
    warehouse: Warehouse,
    source_df: DataFrame,
    table_load: TableLoad,
    target: Table,
    due_runs: Runs,
    now: datetime,
) -> DataFrame:
    """Load the days in ``due_runs`` that never succeeded.

    Returns one row per due day with the number of previous ``attempts``, whether it was
    ``resumed``, its ``rows_staged``, and ``target_rows``, the number of its keys in ``target``.
    """
    attempts_df = run_log.read_attempts(warehouse, table_load.name)
    resumed_runs = run_log.resume(
        warehouse,
        {table_load.name: source_df},
        due_runs,
        now,
        {table_load.name: table_load},
    )

    staged_df = warehouse.read(table_load.table, due_runs.load_dates)
    join_key = struct(*target.key).alias("key")
    staged_keys_df = staged_df.select("load_date", join_key).distinct()
    loaded_keys_df = staged_keys_df.join(
        warehouse.read(target).select(join_key), "key", "left_semi"
    )
    count_dfs = [
        _count_per_day(
            attempts_df.withColumn("load_date", to_date("job_ts")), "attempts"
        ),
        _count_per_day(staged_df, "rows_staged"),
        _count_per_day(loaded_keys_df, "target_rows"),
    ]
    days_df = due_runs.to_frame(warehouse.spark).withColumn("load_date", to_date(STAMP))
    return summarise(
        days_df.join(union_all(count_dfs), "load_date", "left"),
        ["load_date"],
        attempts=total("attempts"),
        resumed=bool_or(resumed_runs.include(col(STAMP))),
        rows_staged=total("rows_staged"),
        target_rows=total("target_rows"),
    )


def _count_per_day(df: DataFrame, count_col: str) -> DataFrame:
    return summarise(df, ["load_date"], **{count_col: count("*")})
