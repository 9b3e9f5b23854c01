"""Daily batch load from the source tables, through staging, into the target tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json

from quayside.functions.times import DAY, ISO_MICROS
from quayside.operators.conform import RAW_ROW
from quayside.operators.frames import labelled_union, summarise, union_all
from quayside.operators.history import END
from quayside.operators.rules import REASON
from quayside.plans.merge import merge_history
from quayside.plans.progress import (
    all_runs_loaded,
    get_high_watermark,
    next_progress_mark,
)
from quayside.plans.runs import STAMP, Runs, is_in_calendar_range
from quayside.plans.staging import (
    LOADS,
    TableLoad,
    read_staged_batch,
    stage,
    stage_in_full,
)
from quayside.plans.targets import TARGETS, Target
from quayside.runtime import run_concurrently, materialise
from quayside.sources.database import Database
from quayside.sources.tables import TIMESTAMP_TYPE, Table, overwrite
from quayside.sources.warehouse import Warehouse

ROWS_PER_COMMIT = 50_000_000_000

# Rows that a backfill cannot assign to any run, and so have no load date in their own quarantine.
OUT_OF_RANGE_ROWS = Table(
    "quarantine/beyond_calendar",
    {"table_name": "string", REASON: "string", RAW_ROW: "string"},
)

Sources = Mapping[str, DataFrame]
Loads = Mapping[str, TableLoad]


def load(
    warehouse: Warehouse,
    sources: Sources,
    runs: Runs,
    loads: Loads = LOADS,
    now: datetime | None = None,
) -> None:
    """Stage ``sources`` for one or more runs and merge them into their targets.

    Each target depends only on its own staging tables. It accepts a rerun or a run earlier than
    its first, but rejects one that would skip a run. To recover from a failure, retry the same runs.

    Runs after the logical time ``now`` are loaded but not marked as complete.
    """

    def merge_target(target: Target) -> None:
        progress = next_progress_mark(
            warehouse, target.table, runs.through(now) if now else runs
        )
        table_load = loads[target.source]
        staged_df = read_staged_batch(warehouse, table_load.table, runs)
        warehouse.publish(
            target.merge(warehouse, table_load, staged_df, runs), marks=progress
        )

    _stage_and_load(warehouse, sources, loads, partial(stage, runs=runs), merge_target)


def backfill_all(
    warehouse: Warehouse,
    sources: Sources,
    now: datetime,
    step: timedelta = DAY,
    loads: Loads = LOADS,
) -> None:
    """Backfill every run from the earliest source row to the latest, using :func:`load`."""
    find_runs = partial(runs_covering, sources, step, loads)
    quarantine_rows = partial(_quarantine_out_of_range, warehouse, sources, loads)
    runs, _ = run_concurrently(warehouse.spark, [find_runs, quarantine_rows])
    load(warehouse, sources, runs, loads, now)


def load_missing(
    warehouse: Warehouse,
    sources: Sources,
    now: datetime,
    rows_per_commit: int = ROWS_PER_COMMIT,
    loads: Loads = LOADS,
) -> None:
    """Backfill all daily runs missing from a target, committing in chunks of whole days.

    A failure loses at most one chunk, and the next call resumes from there.
    """
    _quarantine_out_of_range(warehouse, sources, loads)
    targets = [target for target in TARGETS if target.source in sources]
    for runs in Runs.in_portions(_business_times(sources, loads), rows_per_commit):
        pending_targets = (
            target
            for target in targets
            if not all_runs_loaded(warehouse, target.table, runs)
        )
        required_sources = {
            name: sources[name] for target in pending_targets for name in target.needs
        }
        load(warehouse, required_sources, runs, loads, now)


def catch_up(
    warehouse: Warehouse,
    sources: Sources,
    through: datetime,
    step: timedelta = DAY,
    loads: Loads = LOADS,
) -> None:
    """Call :func:`load` for the run at ``through`` and earlier runs past a target's watermark."""
    watermarks = (
        get_high_watermark(warehouse, t.table) for t in TARGETS if t.source in sources
    )
    first_run_ts = min(
        [through, *(watermark + step for watermark in watermarks if watermark)]
    )
    load(warehouse, sources, Runs.between(first_run_ts, through, step), loads)


def full_reload(
    warehouse: Warehouse, sources: Sources, at: datetime, loads: Loads = LOADS
) -> None:
    """Stage full tables with the run timestamp ``at`` and overwrite each target atomically.

    History tables are merged instead, since the source does not retain old versions.
    """

    def reload_target(target: Target) -> None:
        table = target.table_for(warehouse, loads[target.source])
        staged_df = read_staged_batch(
            warehouse, loads[target.source].table, Runs.at(at)
        )
        target_df = table.filled(target.rows_of(staged_df))
        if target.is_history:
            warehouse.publish(merge_history(warehouse, table, target_df.drop(END)))
        else:
            warehouse.publish(overwrite(table, target_df))

    _stage_and_load(
        warehouse, sources, loads, partial(stage_in_full, at=at), reload_target
    )


def extract_from_database(
    database: Database,
    table_names: Iterable[str],
    runs: Runs | None = None,
    loads: Loads = LOADS,
) -> Sources:
    """Extract the rows for ``runs`` from each table, or the full tables if ``runs`` is None.

    Each table is read once and materialised in shared storage. This limits database load and
    ensures that valid and rejected rows come from the same extract despite concurrent writes.
    """

    def extract_table(name: str) -> DataFrame:
        if runs is None:
            return database.read(name, loads[name].time)
        return database.read_windows(name, loads[name].time, runs.windows)

    return {name: materialise(extract_table(name)) for name in table_names}


def runs_covering(
    sources: Sources,
    step: timedelta = DAY,
    loads: Loads = LOADS,
    through: datetime | None = None,
) -> Runs:
    """Return the runs that span the earliest source row to the latest.

    If ``through`` is given, the range ends at that run instead. The result includes row counts
    per source, so staging does not need to recount them.
    """
    return Runs.covering(_business_times(sources, loads), step, through, list(sources))


def report_row_counts(warehouse: Warehouse, loads: Loads = LOADS) -> DataFrame:
    """Count the rows currently in staging, quarantine and the target, per source table and run."""
    count_specs = [
        (name, "rows_staged", table_load.table) for name, table_load in loads.items()
    ]
    count_specs += [(name, "rows_rejected", loads[name].quarantine) for name in loads]
    count_specs += [(target.source, "target_rows", target.table) for target in TARGETS]

    def read_run_timestamps(name: str, metric: str, table: Table) -> DataFrame:
        labels = lit(name).alias("table_name"), lit(metric).alias("figure")
        return warehouse.read(table).select(STAMP, *labels)

    df = union_all(
        run_concurrently(
            warehouse.spark,
            (partial(read_run_timestamps, *spec) for spec in count_specs),
        )
    )
    metrics = {
        metric: count_if(col("figure") == metric) for _, metric, _ in count_specs
    }
    return summarise(df, ["table_name", STAMP], **metrics)


def report_rejections(warehouse: Warehouse, loads: Loads = LOADS) -> DataFrame:
    """Count quarantined rows per source table, load date and rejection reason."""
    rejected_dfs = {
        name: warehouse.read(table_load.quarantine).select("load_date", REASON)
        for name, table_load in loads.items()
    }
    reasons_df = labelled_union("table_name", rejected_dfs)
    return summarise(reasons_df, reasons_df.columns, rows_rejected=count("*"))


def _business_times(sources: Sources, loads: Loads) -> list[DataFrame]:
    return [
        df.select(col(loads[name].time).cast(TIMESTAMP_TYPE))
        for name, df in sources.items()
    ]


def _quarantine_out_of_range(
    warehouse: Warehouse, sources: Sources, loads: Loads
) -> None:
    row_json = to_json(struct("*"), {"timestampNTZFormat": ISO_MICROS}).alias(RAW_ROW)
    out_of_range_dfs = {
        name: df.filter(
            ~is_in_calendar_range(col(loads[name].time).cast(TIMESTAMP_TYPE))
        ).select(row_json)
        for name, df in sources.items()
    }
    rejected_df = labelled_union("table_name", out_of_range_dfs).withColumn(
        REASON, lit("time_out_of_range")
    )
    if warehouse.revision(OUT_OF_RANGE_ROWS) or rejected_df.count():
        other_tables_df = warehouse.read(OUT_OF_RANGE_ROWS).filter(
            ~col("table_name").isin(*sources)
        )
        warehouse.publish(
            overwrite(OUT_OF_RANGE_ROWS, other_tables_df.unionByName(rejected_df))
        )


def _stage_and_load(
    warehouse: Warehouse,
    sources: Sources,
    loads: Loads,
    stage_table: Callable[[Warehouse, DataFrame, TableLoad], None],
    load_target: Callable[[Target], None],
) -> None:
    """Stage all sources concurrently and load each target once its dependencies are staged."""
    spark = warehouse.spark
    targets = [target for target in TARGETS if target.source in sources]
    if missing := [
        name for target in targets for name in target.needs if name not in sources
    ]:
        raise ValueError(f"The load also needs the source tables {missing}")
    warehouse.create(
        *(loads[name].table for name in sources), *(t.table for t in targets)
    )
    staging_tasks = {
        n: partial(stage_table, warehouse, df, loads[n]) for n, df in sources.items()
    }

    def stage_and_load(
        target: Target, upstream_tasks: list[Callable[[], None]]
    ) -> None:
        run_concurrently(spark, upstream_tasks)
        load_target(target)

    target_tasks = [
        partial(stage_and_load, t, [staging_tasks.pop(name) for name in t.needs])
        for t in targets
    ]
    run_concurrently(spark, [*target_tasks, *staging_tasks.values()])
