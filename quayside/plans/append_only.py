"""Append-only tables, for when rewriting partitions on every load is too expensive.

Rows are deduplicated on read, and compaction removes superseded rows later. Both operate per
partition, so all rows for a key must be in the same partition.
"""

from __future__ import annotations

from collections.abc import Container
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, to_date

from quayside.operators.frames import union_all
from quayside.operators.latest import get_latest_records
from quayside.plans import targets
from quayside.plans.merge import get_affected_partitions, upsert
from quayside.plans.run_log import get_latest_attempts
from quayside.plans.runs import STAMP
from quayside.plans.staging import WRITTEN_AT
from quayside.sources.tables import (
    ALL,
    TIMESTAMP_TYPE,
    TableChange,
    Partitioning,
    Table,
    overwrite,
)
from quayside.sources.warehouse import Warehouse

# Up to this size, deduplicating in a single task is faster than setting up a shuffle.
MAX_BYTES_WITHOUT_SHUFFLE = 2**20

USERS = replace(
    targets.USERS,
    name="target/appended_users",
    columns={**targets.USERS.columns, "run_no": "bigint"},
    order=("run_no",),
)
USER_ACTIONS = replace(
    targets.USER_ACTIONS,
    name="target/appended_user_actions",
    columns={
        **targets.ACTION_COLUMNS,
        WRITTEN_AT: TIMESTAMP_TYPE,
        "run_no": "bigint",
        "action_date": "date",
    },
    order=("run_no", *targets.ACTION_PRECEDENCE),
)
ATTEMPTED_ACTIONS = Table(
    "stage/attempted_user_actions",
    {
        **targets.ACTION_COLUMNS,
        STAMP: TIMESTAMP_TYPE,
        "load_date": "date",
        "run_no": "bigint",
    },
    Partitioning("run_no", "bigint", "run_no"),
)
COMMITTED_ATTEMPTS = Table(
    "stage/committed_attempts",
    {"load_date": "date", "run_no": "bigint"},
    key=("load_date",),
    order=("run_no",),
)


def read_deduplicated(
    warehouse: Warehouse,
    table: Table,
    count_as: str | None = None,
    partitions: Container = ALL,
) -> DataFrame:
    """Read the latest row per key; ``count_as`` names an optional column of stored rows per key.

    A partition is known to have unique keys if nothing was appended since the last compaction,
    or if it is a single batch committed with :func:`distinct_batch_marks`. These clean partitions
    are read directly, and only the others are shuffled.
    """
    selected_partitions = {
        partition
        for partition in warehouse.partitions(table)
        if partition in partitions
    }
    dirty_partitions = (
        _get_partitions_to_deduplicate(warehouse, table) & selected_partitions
    )
    clean_partitions = selected_partitions - dirty_partitions
    dfs = []
    if clean_partitions or not dirty_partitions:
        df = warehouse.read(table, clean_partitions)
        dfs.append(df.withColumn(count_as, lit(1).cast("bigint")) if count_as else df)
    if dirty_partitions:
        df = warehouse.read(table, dirty_partitions)
        if _fits_single_task(warehouse, table, dirty_partitions):
            df = df.coalesce(1)
        aggregations = {count_as: count("*")} if count_as else {}
        dfs.insert(0, get_latest_records(df, table.key, table.order, **aggregations))
    return union_all(dfs)


def get_deduplicated_partitions(warehouse: Warehouse, table: Table) -> set:
    """Return the partitions known to have unique keys, which need no deduplication on read."""
    return warehouse.partitions(table).keys() - _get_partitions_to_deduplicate(
        warehouse, table
    )


def distinct_batch_marks(warehouse: Warehouse, table: Table) -> dict[str, int]:
    """Return the marks to commit when appending a batch with unique keys."""
    marked_revisions = (
        warehouse.mark(name_fn(table), 0)
        for name_fn in (_compaction_mark, _distinct_mark)
    )
    revision = warehouse.revision(table)
    return (
        {_distinct_mark(table): revision + 1}
        if max(marked_revisions) == revision
        else {}
    )


def sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run ``Warehouse.sql`` with ``<table>_final`` views backed by :func:`read_deduplicated`."""
    for name, table in warehouse.tables().items():
        if table.key and (view := f"{name.replace('/', '_')}_final") in query.lower():
            read_deduplicated(warehouse, table).createOrReplaceTempView(view)
    return warehouse.sql(query)


def compact(warehouse: Warehouse, table: Table) -> set:
    """Remove superseded rows by rewriting their partitions, and return those partitions.

    Partitions known to have unique keys are not scanned.
    """
    table = warehouse.evolved(table)
    if not table.key:
        raise ValueError(f"{table.name} has no key, so none of its rows is superseded")
    if not (dirty_partitions := _get_partitions_to_deduplicate(warehouse, table)):
        return set()
    df = warehouse.read(table, dirty_partitions).withColumn(
        "_partition", table.partition_value()
    )
    duplicates_df = (
        df.groupBy("_partition", *table.key).count().filter(col("count") > 1)
    )
    affected_partitions = {
        partition
        for (partition,) in duplicates_df.select("_partition").distinct().collect()
    }
    latest_df = get_latest_records(
        warehouse.read(table, affected_partitions), table.key, table.order
    )
    warehouse.publish(
        (
            overwrite(table, latest_df, affected_partitions)
            if affected_partitions
            else TableChange(table)
        ),
        marks={_compaction_mark(table): warehouse.revision(table) + 1},
    )
    return affected_partitions


def store_attempts(
    warehouse: Warehouse, table: Table, df: DataFrame, attempts_df: DataFrame
) -> None:
    """Write each attempt's rows to its own partition, hidden from readers until committed."""
    dated_df = df.withColumn("load_date", to_date(STAMP))
    warehouse.publish(
        overwrite(table, dated_df, get_affected_partitions(table, attempts_df))
    )


def commit_attempts(warehouse: Warehouse, attempts_df: DataFrame) -> None:
    """Commit attempts. Each supersedes earlier ones for its load date, even if it has no rows."""
    warehouse.publish(
        upsert(warehouse, COMMITTED_ATTEMPTS, get_latest_attempts(attempts_df))
    )


def read_committed(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the latest committed attempt for each load date. Other attempts are not scanned."""
    return warehouse.read(
        table, get_affected_partitions(table, warehouse.read(COMMITTED_ATTEMPTS))
    )


def _get_partitions_to_deduplicate(warehouse: Warehouse, table: Table) -> set:
    uncompacted = warehouse.partitions(
        table, warehouse.mark(_compaction_mark(table), 0)
    )
    may_have_duplicates = warehouse.partitions(
        table, warehouse.mark(_distinct_mark(table), 0)
    )
    batches = warehouse.partitions(table)
    return {
        value
        for value in uncompacted
        if value in may_have_duplicates or len(batches[value]) > 1
    }


def _fits_single_task(warehouse: Warehouse, table: Table, partitions: set) -> bool:
    folders = warehouse.partitions(table)
    paths = (
        f"{table.name}/{folder}"
        for partition in partitions
        for folder in folders[partition]
    )
    cumulative_sizes = accumulate(map(warehouse.storage.size, paths))
    return all(size <= MAX_BYTES_WITHOUT_SHUFFLE for size in cumulative_sizes)


def _distinct_mark(table: Table) -> str:
    return f"{table.name}: each batch holds its keys once through revision"


def _compaction_mark(table: Table) -> str:
    return f"{table.name}: compacted in revision"
