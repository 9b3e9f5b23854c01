"""Merge a batch into a stored table, reading and rewriting only the affected partitions.

The merge functions return an unpublished change, so a job can commit several changes atomically.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from quayside.operators.history import (
    END,
    OPEN_END,
    START,
    with_record_end,
    merge_versions,
    open_versions,
    versions_as_of,
)
from quayside.operators.joins import split_by_keys
from quayside.operators.latest import upsert_rows
from quayside.operators.timeline import TimelinePartitioner
from quayside.plans.runs import STAMP, DateRanges, Runs
from quayside.sources.tables import TableChange, Partitioning, Table, append, overwrite
from quayside.sources.warehouse import Warehouse

# Open versions share one partition, and a month's closed versions are stable once the month ends.
BY_END_MONTH = Partitioning("end_month", "date", f"trunc(to_date({END}), 'month')")


def get_affected_partitions(table: Table, df: DataFrame) -> set:
    """Collect the partition values of ``df``. Cardinality is low: days, months or id ranges."""
    if table.partitioning is None:
        return {None}
    return {
        value for (value,) in df.select(table.partition_value()).distinct().collect()
    }


def merge_into(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> TableChange:
    """Replace the existing rows with ``merge_fn(existing_df, batch_df)``.

    ``batch_df`` must have one row per key, and the table's key must determine its partition. If
    the batch keys are small enough to broadcast, only the matching existing rows are shuffled.
    """
    if not (existing_partitions := warehouse.partitions(table)):
        return append(table, batch_df)
    batch_df = batch_df.select(*table.columns).persist()
    affected_partitions = get_affected_partitions(table, batch_df)
    if affected_partitions.isdisjoint(existing_partitions):
        return TableChange(table, batch_df, affected_partitions, persisted=batch_df)
    affected_df, unchanged_df = split_by_keys(
        warehouse.read(table, affected_partitions), batch_df, table.key
    )
    return TableChange(
        table,
        merge_fn(affected_df, batch_df),
        affected_partitions,
        carried_over=unchanged_df,
        persisted=batch_df,
    )


def upsert(warehouse: Warehouse, table: Table, batch_df: DataFrame) -> TableChange:
    """Upsert ``batch_df`` by key, keeping existing rows that are later by ``table.order``."""
    return merge_into(
        warehouse,
        table,
        batch_df,
        lambda old, new: upsert_rows(old, new, table.key, table.order),
    )


def delete_and_upsert(
    warehouse: Warehouse, table: Table, batch_df: DataFrame, keys_df: DataFrame
) -> TableChange:
    """Delete the existing rows that match ``keys_df``, then :func:`upsert` the batch."""
    affected_partitions = get_affected_partitions(
        table, keys_df.unionByName(batch_df.select(*table.key))
    )
    remaining_df = filter_by_keys(
        warehouse.read(table, affected_partitions), keys_df, "left_anti"
    )
    return overwrite(
        table,
        upsert_rows(remaining_df, batch_df, table.key, table.order),
        affected_partitions,
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``keys_df``."""
    join_key = struct(*keys_df.columns)
    return df.join(keys_df.select(join_key.alias("_key")), join_key == col("_key"), how)


def merge_history(
    warehouse: Warehouse,
    table: Table,
    versions_df: DataFrame,
    replaced_runs: Runs | None = None,
) -> TableChange:
    """Merge versions, one per key and start, into an SCD type 2 table partitioned ``BY_END_MONTH``.

    Versions previously opened by ``replaced_runs`` are retracted, so a rerun gives the same result
    as a fresh load. Months that ended before the earliest affected time are pruned. If the changed
    keys are small enough to broadcast, versions of the other keys are not shuffled.
    """
    key_col = table.key[0]
    if not warehouse.partitions(table):
        return append(
            table,
            with_record_end(
                versions_df, TimelinePartitioner.measure(versions_df, key_col, START)
            ),
        )
    versions_df = versions_df.persist()
    is_retracted = None
    if replaced_runs:
        earliest_start = replaced_runs.windows[0][0]
        is_retracted = replaced_runs.include(col(STAMP)) & replaced_runs.take(
            col(START)
        )
    elif (earliest_start := versions_df.agg(F.min(START)).first()[0]) is None:
        versions_df.unpersist()
        return TableChange(table)
    months = _months_from(earliest_start)
    existing_df = warehouse.read(table, months)
    merged_df, unchanged_df = merge_versions(
        existing_df, versions_df, key_col, table.order, is_retracted
    )
    return TableChange(
        table, merged_df, months, carried_over=unchanged_df, persisted=versions_df
    )


def read_current_versions(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the open versions of a history table, scanning only the partition that holds them."""
    return open_versions(warehouse.read(table, {OPEN_END.date()}))


def read_history_as_of(
    warehouse: Warehouse, table: Table, as_of: datetime, through: datetime | None = None
) -> DataFrame:
    """Apply :func:`versions_as_of` to a history table, pruning months that ended by ``as_of``."""
    return versions_as_of(warehouse.read(table, _months_from(as_of)), as_of, through)


def _months_from(start: datetime) -> DateRanges:
    return DateRanges(((min(start, OPEN_END).date().replace(day=1), date.max),))
