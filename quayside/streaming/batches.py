"""Stream landed files into the warehouse, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quayside.plans.maintenance import compact_small_files
from quayside.runtime import cached
from quayside.sources.inputs import INPUT_COLUMNS
from quayside.sources.tables import TableChange, to_ddl
from quayside.sources.warehouse import Warehouse

BYTES_PER_BATCH = 64 * 2**30
# Every commit lists all folders, so partitions that exceed this limit are compacted.
MAX_FOLDERS_PER_PARTITION = 32


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a raw table as a stream of the files that land in ``<folder>/<table>.parquet``."""
    reader = spark.readStream.schema(to_ddl(INPUT_COLUMNS[table]))
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    pattern = f"{folder}/{{{table}.parquet}}"
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    build_changes: Callable[[DataFrame], Iterable[TableChange]],
    persist: bool = False,
) -> DataStreamWriter:
    """Build a writer that publishes the result of ``build_changes`` for each micro-batch.

    The batch ID is committed with the data. If the job fails after that commit but before Spark
    updates its checkpoint, the replayed batch is detected and not written again.

    ``build_changes`` may read a batch several times. Set ``persist`` if the batch is expensive to
    compute or comes from a stateful operator; plain files are faster to reread than to cache.
    """
    marker_key = f"stream {name}: last batch"
    checkpoint_path = f"_streams/{name}"
    if warehouse.mark(marker_key) is not None and not warehouse.storage.exists(
        checkpoint_path
    ):
        raise RuntimeError(
            f"{warehouse.storage.url(checkpoint_path)} is lost; the stream cannot resume"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.mark(marker_key, -1):
            # A replayed batch must still be evaluated for Spark to update its state store.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with cached(batch_df) if persist else nullcontext():
            changes = list(build_changes(batch_df))
            warehouse.publish(*changes, marks={marker_key: batch_id})
        for change in changes:
            compact_small_files(warehouse, change.table, MAX_FOLDERS_PER_PARTITION)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", warehouse.storage.url(checkpoint_path))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all files that have landed since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
