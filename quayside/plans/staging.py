"""Stage source tables: extract each run's window, validate it and overwrite its date partition."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, replace
from datetime import datetime
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from quayside.functions.times import DAY, timestamp
from quayside.operators.conform import (
    RAW_ROW,
    TargetColumn,
    conform,
    get_quarantine_rows,
    fill_nulls_with_zero_values,
    find_unmapped_columns,
)
from quayside.operators.latest import get_latest_records
from quayside.operators.rules import REASON, filter_valid
from quayside.operators.skew import repartition_by_range, estimate_task_count
from quayside.plans.runs import STAMP, Runs
from quayside.runtime import cached, kept_on_disk
from quayside.sources.tables import (
    BY_LOAD_DATE,
    TIMESTAMP_TYPE,
    TableChange,
    Table,
    overwrite,
)
from quayside.sources.warehouse import Warehouse

WRITTEN_AT = "written_at"

# Longer backfills are too large to cache in memory.
MAX_DAYS_TO_CACHE = 7

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLoad:
    """Staging configuration for one source table.

    ``time`` is the event-time column that assigns each row to a run. If the source holds multiple
    versions of a row, ``one_state_per`` is the deduplication key and each run keeps the latest one.
    ``null_as_default`` replaces nulls with defaults, like a warehouse without nullable columns.
    If the source is partitioned by the date of ``time``, ``day_column`` names the partition column
    used for pruning.
    """

    name: str
    time: str
    columns: tuple[TargetColumn, ...]
    one_state_per: str | None = None
    null_as_default: bool = False
    day_column: str = "business_date"

    @property
    def table(self) -> Table:
        return self._table(
            "stage", {"defaults_used": "int"} if self.null_as_default else {}
        )

    @property
    def quarantine(self) -> Table:
        return self._table("quarantine", {REASON: "string", RAW_ROW: "string"})

    def verbatim(self) -> TableLoad:
        """Return a copy that neither validates nor truncates values."""
        return replace(
            self, columns=tuple(column.verbatim() for column in self.columns)
        )

    def unchecked(self) -> TableLoad:
        """Return a copy that skips validation but still truncates timestamps."""
        columns = (
            replace(c.verbatim(), whole_seconds=c.whole_seconds) for c in self.columns
        )
        return replace(self, columns=tuple(columns))

    def _table(self, layer: str, extra_columns: dict[str, str]) -> Table:
        columns = {column.name: column.type for column in self.columns}
        schema = {
            **columns,
            STAMP: TIMESTAMP_TYPE,
            "load_date": "date",
            **extra_columns,
        }
        return Table(f"{layer}/{self.name}", schema, BY_LOAD_DATE)


def read_loads(file: Traversable) -> dict[str, TableLoad]:
    """Read load configurations from a JSON file. See ``config/loads.json`` for the format."""
    loads = {}
    for name, settings in json.loads(file.read_text(encoding="utf-8")).items():
        columns = tuple(TargetColumn(**column) for column in settings.pop("columns"))
        loads[name] = TableLoad(name, columns=columns, **settings)
    return loads


CONFIG_FOLDER = resources.files("quayside") / "config"
LOADS = read_loads(CONFIG_FOLDER / "loads.json")


def extract(rows: DataFrame, load: TableLoad, runs: Runs) -> DataFrame:
    """Return the rows for ``runs`` with a load timestamp and, if rejected, a ``reason``."""
    return _validate_rows(
        _filter_to_runs(rows, load, runs),
        load,
        runs.stamp(col(load.time).cast(TIMESTAMP_TYPE)),
    )


def stage(warehouse: Warehouse, rows: DataFrame, load: TableLoad, runs: Runs) -> None:
    """Overwrite the staged and quarantined rows for ``runs``, even if the new batch is empty."""
    _publish(warehouse, rows, extract(rows, load, runs), load, runs)


def stage_in_full(
    warehouse: Warehouse, rows: DataFrame, load: TableLoad, at: datetime
) -> None:
    """Stage a full load of the table as the single run ``at``, regardless of event times."""
    _publish(
        warehouse, rows, _validate_rows(rows, load, timestamp(at)), load, Runs.at(at)
    )


def read_staged_batch(warehouse: Warehouse, table: Table, runs: Runs) -> DataFrame:
    """Read exactly the rows staged by ``runs``, scanning only their date partitions."""
    return warehouse.read(table, runs.load_dates).filter(runs.include(col(STAMP)))


def replace_runs(
    warehouse: Warehouse, table: Table, rows: DataFrame, runs: Runs
) -> TableChange:
    """Build a single overwrite for ``runs``, preserving other intraday runs on the same dates."""
    if (evolved := warehouse.evolved(table)).columns != table.columns:
        table, rows = evolved, evolved.filled(rows)
    if runs.step < DAY:
        preserved = warehouse.read(table, runs.load_dates).filter(
            ~runs.include(col(STAMP))
        )
        rows = table.as_stored(rows).unionByName(table.as_stored(preserved))
    return overwrite(table, rows, runs.load_dates)


def _filter_to_runs(rows: DataFrame, load: TableLoad, runs: Runs) -> DataFrame:
    if load.day_column in rows.columns:
        partition_date = col(load.day_column)
        rows = rows.filter(runs.take_from(partition_date) | partition_date.isNull())
    return rows.filter(runs.take(col(load.time).cast(TIMESTAMP_TYPE)))


def _row_count(rows: DataFrame, load: TableLoad, runs: Runs) -> int:
    known_count = runs.row_counts.get(load.name)
    return (
        _filter_to_runs(rows, load, runs).count()
        if known_count is None
        else known_count
    )


def _limit_rows_per_task(change: TableChange, row_count: int) -> TableChange:
    """Repartition a large backfill based on its row count, since each task sorts its output."""
    if not (task_count := estimate_task_count(change.rows.sparkSession, row_count)):
        return change
    # The first column splits large days; the source partition ID splits that column's hot keys.
    range_columns = [STAMP, change.rows.columns[0], spark_partition_id()]
    return replace(
        change,
        rows=repartition_by_range(change.rows, range_columns, task_count),
        laid_out=True,
    )


def _validate_rows(rows: DataFrame, load: TableLoad, load_ts: Column) -> DataFrame:
    batch = rows.withColumn(STAMP, load_ts)
    if load.one_state_per:
        order_by = [WRITTEN_AT if WRITTEN_AT in rows.columns else load.time]
        batch = get_latest_records(batch, [load.one_state_per, STAMP], order_by)
    validated = conform(batch, [*load.columns, TargetColumn(STAMP, TIMESTAMP_TYPE)])
    present_columns = [
        column for column in load.columns if column.source_name in rows.columns
    ]
    return (
        fill_nulls_with_zero_values(validated, present_columns)
        if load.null_as_default
        else validated
    )


def _publish(
    warehouse: Warehouse,
    source: DataFrame,
    validated: DataFrame,
    load: TableLoad,
    runs: Runs,
) -> None:
    if unmapped := find_unmapped_columns(source.drop(load.day_column), load.columns):
        log.warning(
            "%s has columns that are not loaded: %s", load.name, ", ".join(unmapped)
        )
    metadata = {f"{load.table.name}: unlisted columns": unmapped}
    fits_in_memory = len(runs.load_dates) <= MAX_DAYS_TO_CACHE

    def build_changes(rows: DataFrame) -> tuple[TableChange, TableChange]:
        staging_change = replace_runs(warehouse, load.table, filter_valid(rows), runs)
        if not fits_in_memory:
            staging_change = _limit_rows_per_task(
                staging_change, _row_count(source, load, runs)
            )
        return staging_change, replace_runs(
            warehouse, load.quarantine, get_quarantine_rows(rows), runs
        )

    has_rules = any(column.faults() for column in load.columns)
    if fits_in_memory or (load.one_state_per and has_rules):
        pruned = validated.withColumn(
            RAW_ROW, when(col(REASON).isNotNull(), col(RAW_ROW))
        )
        with cached(pruned) if fits_in_memory else kept_on_disk(pruned):
            warehouse.publish_in_turn(*build_changes(pruned), marks=metadata)
    else:
        # With no shuffle or no rules, rescanning for rejected rows is cheaper than persisting.
        warehouse.publish(*build_changes(validated), marks=metadata)
