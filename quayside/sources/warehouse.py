"""Parquet tables under one root folder, with atomic multi-table commits.

Plain Parquet cannot atomically replace a partition, let alone several tables, so jobs never
overwrite files in place. Spark writes each change to a new batch folder, and a small JSON commit
then lists the folders that make up each table::

    <root>/stage/users/batch=<id>/load_date=2022-09-02/part-....parquet
    <root>/_commits/0000000007.json

A job that fails before committing has no effect on readers, and a job can read a table while
writing its next revision.
"""

from __future__ import annotations

import uuid
from collections.abc import Container, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayside.runtime import run_concurrently, new_scratch_path
from quayside.sources.commits import CommitLog
from quayside.sources.storage import OwnedFolder, Storage
from quayside.sources.tables import ALL, TableChange, Table, to_ddl

_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


class Warehouse:
    """A consistent snapshot of the tables under ``root``.

    The snapshot starts at the latest commit, and advances when this instance commits or
    :meth:`refresh` is called. Jobs that write to different tables can run concurrently.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.storage = Storage(spark, root)
        self._log = CommitLog(self.storage)
        self._own_batches: list[tuple[Table, OwnedFolder]] = []

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def refresh(self) -> None:
        """Update the snapshot to include commits from other jobs."""
        self._log.refresh()

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not exist. Publishing to a table also creates it."""
        if changes := [
            TableChange(table) for table in tables if not self.revision(table)
        ]:
            self.publish(*changes)

    def tables(self) -> dict[str, Table]:
        """Return all committed table definitions, keyed by name."""
        entries = sorted(self._log.tables.items())
        return {
            name: Table.declared_as(name, entry["declaration"])
            for name, entry in entries
        }

    def evolved(self, table: Table) -> Table:
        """Return ``table`` with its schema merged with the stored schema.

        Schema evolution is additive: new columns are null in older rows, and none are dropped.
        """
        return table.with_columns(self._entry(table)["declaration"]["columns"])

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that a job committed atomically with its data."""
        return self._log.marks.get(name, default)

    def revision(self, table: Table) -> int:
        """Return the number of commits that changed the table, or 0 if it does not exist."""
        return self._entry(table)["revision"]

    def partitions(self, table: Table, after_revision: int = 0) -> dict[Any, list[str]]:
        """Map each written partition to its folders. Unpartitioned tables use the key ``None``."""
        folders_by_partition: dict[Any, list[str]] = {}
        for folder, revision in self._entry(table)["folders"].items():
            if revision > after_revision:
                folders_by_partition.setdefault(table.partition_of(folder), []).append(
                    folder
                )
        return folders_by_partition

    def read(self, table: Table, partitions: Container = ALL) -> DataFrame:
        """Read the committed rows, listing and scanning only the given ``partitions``."""
        paths = [
            self.storage.url(f"{table.name}/{folder}")
            for folder in self._entry(table)["folders"]
            if table.partition_of(folder) in partitions
        ]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {type_}) `{name}`"
                for name, type_ in table.columns.items()
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(
            to_ddl({**table.stored_columns, "batch": "string"})
        )
        df = reader.option("basePath", self.storage.url(table.name)).parquet(*paths)
        return df.select(*table.columns)

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL in which a table such as ``target/orders`` is called ``target_orders``."""
        for name, table in self.tables().items():
            if (view := name.replace("/", "_")) in query.lower():
                self.read(table).createOrReplaceTempView(view)
        return self.spark.sql(query)

    def publish(
        self, *changes: TableChange, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Write the changes concurrently, then commit them and ``marks`` atomically."""
        if len({change.table.name for change in changes}) < len(changes):
            raise ValueError("A commit takes one change per table")
        entries = run_concurrently(
            self.spark, (partial(self._apply, change) for change in changes)
        )
        tables = {change.table.name: entry for change, entry in zip(changes, entries)}
        self._log.commit(tables, marks or {})

    def publish_in_turn(
        self, first: TableChange, second: TableChange, marks: Mapping[str, Any]
    ) -> None:
        """Like :meth:`publish`, but sequentially write two changes that share a cached DataFrame.

        Concurrent writes would both miss the cache and compute the DataFrame twice.
        """
        if first.table.name == second.table.name:
            raise ValueError("A commit takes one change per table")
        tables = {change.table.name: self._apply(change) for change in (first, second)}
        self._log.commit(tables, marks)

    def retired_folders(self, table: Table) -> list[str]:
        """List the table's unreferenced folders: replaced, dropped or never committed.

        This includes batches that other jobs are still writing, so only expire old folders.
        """
        return [
            self.storage.url(f"{table.name}/{batch}/{child}".rstrip("/"))
            for batch in self.storage.names(table.name)
            for child in self._unused(table, batch)
        ]

    def release(self, table: Table) -> None:
        """Delete the table's unreferenced folders that were written by this instance.

        Do not write to the table concurrently. DataFrames that still read those folders will fail.
        Data from earlier runs is never deleted here; see :meth:`retired_folders`.
        """
        for batch_table, batch in self._own_batches:
            if batch_table.name == table.name:
                for child in self._unused(table, batch.name):
                    batch.delete(child)

    def _apply(self, change: TableChange) -> dict:
        """Write the rows of a change, and return the table's entry for the next commit."""
        table = change.table
        entry = self._entry(change.table)
        revision = entry["revision"] + 1
        replaced_partitions = change.replaces or ()
        folders = {
            folder: folder_revision
            for folder, folder_revision in entry["folders"].items()
            if table.partition_of(folder) not in replaced_partitions
        }
        stored_table = Table.declared_as(table.name, entry["declaration"])
        if change.rows is not None:
            if change.replaces and (
                missing_columns := sorted(
                    stored_table.columns.keys() - table.columns.keys()
                )
            ):
                raise ValueError(
                    f"Rewriting {table.name} would lose its columns {missing_columns}"
                )
            try:
                folders |= dict.fromkeys(self._write(change, revision), revision)
            finally:
                if change.persisted is not None:
                    change.persisted.unpersist()
        declaration = stored_table.with_columns(table.columns).declaration
        return {"declaration": declaration, "revision": revision, "folders": folders}

    def _write(self, change: TableChange, revision: int) -> list[str]:
        table = change.table
        batch = self.storage.new_folder(
            table.name, f"batch={revision:010d}-{uuid.uuid4().hex}"
        )
        self._own_batches.append((table, batch))
        df = table.as_stored(change.rows)
        url = self.storage.url(batch.path)
        if table.partitioning and not (change.laid_out or change.fills_one_partition):
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", table.partitioning.column)
        if change.carried_over is not None:
            df = df.union(table.as_stored(change.carried_over))
        writer = df.write.option(
            "compression", self.spark.conf.get(_CODEC_CONFIG_KEY, "zstd")
        )
        if table.partitioning is None:
            writer.parquet(url)
            return [batch.name]
        writer.partitionBy(table.partitioning.column).parquet(url)
        folders = self.storage.names(batch.path)
        allowed = ALL if change.replaces is None else change.replaces
        if unexpected_folders := [
            folder for folder in folders if table.partition_of(folder) not in allowed
        ]:
            raise ValueError(
                f"{table.name}: rows outside the replaced partitions: {unexpected_folders}"
            )
        return [f"{batch.name}/{folder}" for folder in folders]

    def _entry(self, table: Table) -> dict:
        default_entry = {"declaration": table.declaration, "revision": 0, "folders": {}}
        entry = self._log.tables.get(table.name, default_entry)
        stored = entry["declaration"]
        expected = table.declaration
        has_type_mismatch = any(
            stored["columns"].get(name, t) != t for name, t in table.columns.items()
        )
        if has_type_mismatch or stored | {"columns": None} != expected | {
            "columns": None
        }:
            raise ValueError(f"{table.name} is stored as {stored}")
        return entry

    def _unused(self, table: Table, batch: str) -> list[str]:
        """Return a batch's unreferenced partition folders, or ``[""]`` if it is entirely unused."""
        folders = self._entry(table)["folders"]
        if batch in folders:
            return []
        children = self.storage.names(f"{table.name}/{batch}")
        unused = [child for child in children if f"{batch}/{child}" not in folders]
        return [""] if unused == children else unused
