"""The scheduler's log of load attempts, used to audit loads and find missed rows and pending runs.

An attempt has a ``run_no``, a logical time ``job_ts``, an actual start time ``started_at`` and a
``state``. Rows from the day before ``job_ts`` are visible to it if written before it started.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    to_date,
)

from quayside.functions.times import DAY, interval, load_date, timestamp
from quayside.operators.frames import labelled_union, summarise, union_all
from quayside.operators.joins import lookup
from quayside.operators.latest import get_latest_records
from quayside.operators.timeline import TimelinePartitioner, lead_value
from quayside.plans import daily
from quayside.plans.merge import upsert
from quayside.plans.runs import STAMP, Runs
from quayside.plans.staging import LOADS, WRITTEN_AT
from quayside.sources.inputs import INPUT_COLUMNS
from quayside.sources.tables import (
    TIMESTAMP_TYPE,
    TableChange,
    Table,
    append,
    overwrite,
)
from quayside.sources.warehouse import Warehouse

SUCCESS = "success"
FAILED = "failed"

# ``tables`` lists the source tables that an attempt covered. Null means all tables.
RUN_LOG = Table(
    "audit/load_runs",
    {**INPUT_COLUMNS["load_runs"], "tables": "array<string>"},
    key=("run_no",),
)
AUDIT = Table(
    "audit/attempts",
    {
        "run_no": "bigint",
        "table_name": "string",
        "job_ts": TIMESTAMP_TYPE,
        "state": "string",
        "attempt_no": "int",
        "rows_read": "bigint",
        "rows_committed": "bigint",
        "first_time": TIMESTAMP_TYPE,
        "last_time": TIMESTAMP_TYPE,
    },
    key=("run_no", "table_name"),
)


def filter_successful(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.filter(col("state") == SUCCESS)


def get_latest_attempts(attempts_df: DataFrame) -> DataFrame:
    """Return the latest attempt for each ``load_date``."""
    return get_latest_records(
        attempts_df.withColumn("load_date", to_date("job_ts")),
        ["load_date"],
        ["run_no"],
    )


def get_successful_days(attempts_df: DataFrame) -> set[date]:
    """Return the load dates whose latest attempt succeeded."""
    return {
        day
        for (day,) in filter_successful(get_latest_attempts(attempts_df))
        .select("load_date")
        .collect()
    }


def get_rows_per_attempt(
    df: DataFrame, time_col: str, attempts_df: DataFrame
) -> DataFrame:
    """Join each row to every attempt it was visible to, and add ``insertion_ts``."""
    return _join_visible_attempts(df, time_col, attempts_df, "inner").withColumn(
        STAMP, col("job_ts")
    )


def get_states_per_attempt(
    states_df: DataFrame, key_col: str, time_col: str, attempts_df: DataFrame
) -> DataFrame:
    """Like :func:`get_rows_per_attempt`, but each state of a key supersedes the previous one."""
    partitioner = TimelinePartitioner.measure(states_df, key_col, WRITTEN_AT)
    versions_df = partitioner.annotate(
        states_df.distinct(), WRITTEN_AT, _gone=lead_value(col(WRITTEN_AT))
    )
    was_current = col("_gone").isNull() | (col("_gone") >= col("started_at"))
    return (
        get_rows_per_attempt(versions_df, time_col, attempts_df)
        .filter(was_current)
        .drop("_gone")
    )


def build_audit_entries(
    attempts_df: DataFrame, tables: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Summarise the rows read and committed per attempt and table.

    ``tables`` maps each table name to its DataFrame and business-time column.
    """
    timestamp_dfs = {
        name: df.select(col(time_col).alias("time"), WRITTEN_AT)
        for name, (df, time_col) in tables.items()
    }
    metrics_df = summarise(
        get_rows_per_attempt(
            labelled_union("table_name", timestamp_dfs), "time", attempts_df
        ),
        AUDIT.key,
        rows_read=count("*"),
        rows_committed=count_if(col("state") == SUCCESS),
        first_time=F.min("time"),
        last_time=F.max("time"),
    )
    attempt_no = row_number().over(Window.partitionBy("job_ts").orderBy("run_no"))
    return (
        attempts_df.withColumn("attempt_no", attempt_no)
        .withColumn("table_name", explode(lit(list(tables))))
        .join(metrics_df, list(AUDIT.key), "left")
        .fillna(0, ["rows_read", "rows_committed"])
        .select(*AUDIT.columns)
    )


def record_audit(warehouse: Warehouse, entries_df: DataFrame) -> None:
    """Upsert the output of :func:`build_audit_entries`, replacing an attempt's earlier entries."""
    warehouse.publish(upsert(warehouse, AUDIT, entries_df))


def count_missed_rows(
    df: DataFrame, time_col: str, attempts_df: DataFrame
) -> DataFrame:
    """Count the rows no successful attempt read, with the cause, per ``load_date`` to backfill."""
    successful_df = filter_successful(attempts_df)
    expected_df = df.filter(col(time_col).isNotNull()).withColumn(
        "load_date", load_date(col(time_col))
    )
    missed_df = summarise(
        _join_visible_attempts(expected_df, time_col, successful_df, "left_anti"),
        ["load_date"],
        rows_missed=count("*"),
        last_written_at=F.max(WRITTEN_AT),
    )
    loaded_days_df = successful_df.select(
        to_date("job_ts").alias("load_date"), lit("late").alias("cause")
    )
    return (
        summarise(expected_df, ["load_date"], rows_due=count("*"))
        .join(missed_df, "load_date")
        .join(loaded_days_df.distinct(), "load_date", "left")
        .fillna({"cause": "not_loaded"})
    )


def import_log(attempts_df: DataFrame) -> TableChange:
    """Initialise the run log from a scheduler's log, whose attempts cover all tables."""
    return overwrite(RUN_LOG, attempts_df.withColumn("tables", lit(None)))


def read_attempts(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the logged attempts for one source table, such as ``users``."""
    covers_table = col("tables").isNull() | array_contains("tables", table_name)
    return warehouse.read(RUN_LOG).filter(covers_table).drop("tables")


@contextmanager
def logged(
    warehouse: Warehouse, tables: Iterable[str], runs: Runs, now: datetime
) -> Iterator:
    """Record ``runs`` in the run log on exit, marking them as failed if the block raises."""
    state = FAILED
    try:
        yield
        state = SUCCESS
    finally:
        # Jobs for other tables may have logged their own attempts in the meantime.
        warehouse.refresh()
        warehouse.publish(append_attempts(warehouse, tables, runs, now, state))


def append_attempts(
    warehouse: Warehouse, tables: Iterable[str], runs: Runs, now: datetime, state: str
) -> TableChange:
    """Return a change that appends one attempt per run to the run log, started at ``now``."""
    (last_run_no,) = warehouse.read(RUN_LOG).agg(F.max("run_no")).first()
    # The runs DataFrame is a single partition in time order, so these ids are consecutive from 0.
    attempts_df = runs.to_frame(warehouse.spark).select(
        (monotonically_increasing_id() + (last_run_no or 0) + 1).alias("run_no"),
        col(STAMP).alias("job_ts"),
        timestamp(now).alias("started_at"),
        lit(state).alias("state"),
        lit(list(tables)).alias("tables"),
    )
    return append(RUN_LOG, attempts_df)


def load_and_log(
    warehouse: Warehouse,
    sources: daily.Sources,
    runs: Runs,
    now: datetime,
    loads: daily.Loads = LOADS,
    load_fn: Callable[[Warehouse, daily.Sources, Runs, daily.Loads], None] = daily.load,
) -> None:
    """Call ``load_fn`` for ``runs``, if there are any, and log the outcome."""
    if runs:
        with logged(warehouse, sources, runs, now):
            load_fn(warehouse, sources, runs, loads)


def get_pending_runs(
    warehouse: Warehouse, tables: Iterable[str], due_runs: Runs
) -> Runs:
    """Return the daily ``due_runs`` whose date has no success for at least one of ``tables``."""
    is_same_date = to_date(STAMP) == to_date("job_ts")
    days_df = due_runs.to_frame(warehouse.spark)
    pending_df = union_all(
        days_df.join(
            filter_successful(read_attempts(warehouse, table_name)),
            is_same_date,
            "left_anti",
        )
        for table_name in tables
    )
    return Runs.at(*(run_ts for (run_ts,) in pending_df.collect()))


def resume(
    warehouse: Warehouse,
    sources: daily.Sources,
    due_runs: Runs,
    now: datetime,
    loads: daily.Loads = LOADS,
) -> Runs:
    """Load and return the ``due_runs`` that have no successful attempt in the run log.

    Each run is restaged, which discards any partial output from an unfinished attempt.
    """
    runs = get_pending_runs(warehouse, sources, due_runs)
    load_and_log(warehouse, sources, runs, now, loads)
    return runs


def backfill_missed(
    warehouse: Warehouse,
    sources: daily.Sources,
    now: datetime,
    loads: daily.Loads = LOADS,
) -> Runs:
    """Reload the successful days that have late-arriving rows, and return their runs.

    Detecting late rows requires a ``written_at`` column, but all sources are reloaded for those days.
    """
    timestamped_sources = {
        name: df for name, df in sources.items() if WRITTEN_AT in df.columns
    }
    if not timestamped_sources:
        raise ValueError(f"None of {list(sources)} has the column {WRITTEN_AT}")
    missed_df = union_all(
        count_missed_rows(df, loads[name].time, read_attempts(warehouse, name))
        for name, df in timestamped_sources.items()
    )
    late_days_df = missed_df.filter(col("cause") == "late").select(
        col("load_date").cast(TIMESTAMP_TYPE)
    )
    runs = Runs.at(*(run_ts for (run_ts,) in late_days_df.collect()))
    load_and_log(warehouse, sources, runs, now, loads)
    return runs


def _join_visible_attempts(
    df: DataFrame, time_col: str, attempts_df: DataFrame, how: str
) -> DataFrame:
    """Join rows to the attempts they were visible to.

    Each attempt is exploded into one row per calendar day it covers to provide an equi-join key.
    """
    business_time = col(time_col)
    end = col("job_ts")
    start = end - interval(DAY)
    inclusive_end = end - expr("INTERVAL 1 MICROSECOND")
    days = explode(sequence(to_date(start), to_date(inclusive_end)))
    attempt_days_df = attempts_df.select("*", start.alias("_from"), days.alias("_day"))
    in_window = (business_time >= col("_from")) & (business_time < end)
    is_visible = in_window & (col(WRITTEN_AT) < col("started_at"))
    dated_df = df.withColumn("_day", to_date(business_time))
    return lookup(dated_df, attempt_days_df, "_day", how, is_visible).drop(
        "_day", "_from"
    )
