"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from quayside.operators.frames import union_all
from quayside.runtime import new_scratch_path
from quayside.sources.storage import Storage

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 16 * 2**20


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new ``folder`` (default: under ``spark.checkpoint.dir``) and read it back.

    Upstream shuffle files are never read again and can be as large as the corpus, so Spark is
    configured to delete them immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "corpus")
    options = {"compression": "zstd", "parquet.block.size": _ROW_GROUP_BYTES}
    previous_setting = spark.conf.get(_FREE_SHUFFLE_FILES)
    spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        df.write.options(**options).parquet(folder)
    finally:
        spark.conf.set(_FREE_SHUFFLE_FILES, previous_setting)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_in_batches(
    num_parts: int, batch_size: int, build: Callable[[range], DataFrame]
) -> DataFrame:
    """Run ``build`` on ``range(num_parts)`` in batches, then union the materialized results.

    Only one batch's shuffle is on disk at a time, and completed batches survive executor loss.
    """
    if batch_size < 1:
        raise ValueError("A wave must hold at least one part")
    batches = (
        range(num_parts)[i : i + batch_size] for i in range(0, num_parts, batch_size)
    )
    return union_all([store(build(batch)) for batch in batches])


def load_or_materialize(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load a previous run's completed output from ``folder``, or materialize ``build()`` there.

    Each attempt writes to its own subdirectory, so partial output from failed attempts is ignored.
    """
    storage = Storage(spark, folder)
    for attempt in storage.names(""):
        if storage.exists(f"{attempt}/_SUCCESS"):
            return spark.read.parquet(storage.url(attempt))
    return store(build(), storage.url(f"attempt-{uuid.uuid4().hex}"))


def fingerprint_table(df: DataFrame) -> str:
    """Fingerprint a file-backed table by its file paths, sizes and modification times."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes = df.select(xxhash64(*metadata_cols).alias("file")).distinct()
    return f"{(file_hashes.agg(bit_xor('file')).first()[0] or 0) % 2**64:016x}"
