"""Assign consecutive row numbers from 1 without shuffling all rows into a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from quayside.operators.frames import summarise
from quayside.operators.joins import lookup
from quayside.runtime import materialise


def add_row_numbers(df: DataFrame, chunk_id: Column, output_col: str) -> DataFrame:
    """Add row numbers ordered by ``chunk_id``, then by read order within each chunk.

    Each chunk, such as a file split, must be read contiguously by one task. Rows are materialised
    once so that their numbers are stable. The only global window processes one row per chunk.
    """
    position_exprs = {"_stretch": chunk_id, "_place": monotonically_increasing_id()}
    indexed_df = materialise(df.withColumns(position_exprs))
    chunk_stats = summarise(
        indexed_df, ["_stretch"], rows=count("*"), last=F.max("_place")
    )
    offset = F.sum("rows").over(Window.orderBy("_stretch")) - col("last")
    joined_df = lookup(
        indexed_df, chunk_stats.select("_stretch", offset.alias("_shift")), "_stretch"
    )
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def add_dense_ids(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return each distinct non-null ``key`` with its dense rank in ``output_col``."""
    distinct_keys = df.select(key).dropna().distinct()
    sorted_keys = distinct_keys.repartitionByRange(key).sortWithinPartitions(key)
    return add_row_numbers(sorted_keys, spark_partition_id(), output_col)
