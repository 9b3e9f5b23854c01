"""Helpers for building small DataFrames and comparing results as multisets of rows."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.commits import CommitLog
from quayside.sources.inputs import INPUT_COLUMNS
from quayside.sources.tables import Table, to_ddl
from quayside.sources.warehouse import Warehouse


def at(text: str) -> datetime:
    """Parse a string such as ``09-01`` or ``09-01 10:30`` as a datetime in 2022."""
    return datetime.fromisoformat(f"2022-{text}")


def day(text: str) -> date:
    return at(text).date()


def make_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or a raw table name such as ``src_users``."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, rows), _resolve_schema(schema)
    )


def make_single_column_df(data_type: str, values: Iterable) -> DataFrame:
    return make_df(f"value {data_type}", [(value,) for value in values])


def write_tables(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Append one Parquet file to each of the raw ``tables`` in ``folder``."""
    for name, rows in tables.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row, rounding doubles to ten significant digits."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(folder: str, text: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_COLUMNS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = connection.execute(text)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(rows: DataFrame, folder: str, text: str) -> None:
    columns, expected_rows = run_sql(folder, text)
    assert rows.columns == columns
    actual, expected = bag(rows), bag(expected_rows)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert actual == expected, f"unexpected {unexpected}, missing {missing}"


def get_query_plan(rows: DataFrame) -> str:
    """Return the ``explain("formatted")`` plan. Capturing stdout would mix up concurrent tests."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


@contextmanager
def counting_records() -> Iterator[Counter]:
    """Yield a counter of records ``read`` and ``shuffled`` by the block's tasks, populated on exit.

    ``largest_task`` is the maximum shuffle read record count of any single task.
    """
    sc = SparkSession.active().sparkContext
    job_group = uuid.uuid4().hex
    counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            counts.update(
                read=stage_data.inputRecords(),
                shuffled=stage_data.shuffleWriteRecords(),
            )
            tasks = (
                sc._jsc.sc()
                .statusStore()
                .taskList(stage_id, stage_data.attemptId(), 10_000)
            )
            for i in range(tasks.size()):
                if (metrics := tasks.apply(i).taskMetrics()).isDefined():
                    shuffle_read_records = (
                        metrics.get().shuffleReadMetrics().recordsRead()
                    )
                    counts["largest_task"] = max(
                        counts["largest_task"], shuffle_read_records
                    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new warehouse instance on the same storage root, as a separate job would."""
    return Warehouse(warehouse.spark, warehouse.storage.root)


def collect_tables(warehouse: Warehouse) -> dict[str, Counter]:
    """Collect the committed rows of every table."""
    reopened = reopen_warehouse(warehouse)
    return {
        name: bag(reopened.read(table)) for name, table in reopened.tables().items()
    }


@contextmanager
def session_settings(settings: Mapping[str, str]) -> Iterator[None]:
    conf = SparkSession.active().conf
    original_settings = {name: conf.get(name, None) for name in settings}
    for name, value in settings.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


@contextmanager
def stopping_before_commit(table: Table) -> Iterator[None]:
    """Inject a failure between writing and committing ``table``, and expect the block to raise."""
    original_commit = CommitLog.commit

    def failing_commit(log: CommitLog, tables: Mapping, marks: Mapping) -> None:
        if tables.get(table.name, {}).get("folders"):
            raise ConnectionError("stopped by the test")
        original_commit(log, tables, marks)

    with patch.object(CommitLog, "commit", failing_commit):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _resolve_schema(schema: str) -> StructType:
    return StructType.fromDDL(
        to_ddl(INPUT_COLUMNS[schema]) if schema in INPUT_COLUMNS else schema
    )


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(_resolve_schema(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value
