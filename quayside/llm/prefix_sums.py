"""Distributed prefix sums over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from quayside.runtime import get_shuffle_partitions

# Slices are hash-partitioned, so they must be much smaller than a partition to avoid skew.
_SLICES_PER_PARTITION = 8


def hash_slice(spark: SparkSession, hash_col: Column | str) -> Column:
    """Bucket rows into evenly sized slices by the top bits of a 64-bit hash, keeping hash order."""
    return shiftright(hash_col, 64 - _slice_bits(spark))


def hash_band(spark: SparkSession, hash_col: Column | str) -> Column:
    """Bucket rows into bands of adjacent slices, with about as many bands as slices per band."""
    return shiftright(hash_col, 64 - _slice_bits(spark) // 2)


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    group: Sequence[str],
    slices: Sequence[str],
    order: Sequence[str],
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``sum_before``, the exclusive prefix sum of ``value_col`` within each group.

    Rows are ordered by ``slices`` and then by ``order``. Each column in ``slices`` subdivides the
    group further, so a window partition holds at most one finest-level slice, or one total per
    slice of the next level. The ``group`` and ``slices`` columns must not be null. ``value_col``
    should be an integer or decimal so that the result does not depend on slice boundaries.

    Pass ``totals_from`` if a DataFrame that is cheaper to read has the same per-slice totals.
    """
    value_type = df.schema[value_col].dataType
    keys = [*group, *slices]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_prefix_sum = F.sum(value_col).over(running_window).cast(value_type) - col(
        value_col
    )
    if not slices:
        return df.withColumn("sum_before", local_prefix_sum.cast(value_type))
    totals = (df if totals_from is None else totals_from).groupBy(*keys)
    totals = totals.agg(F.sum(value_col).cast(value_type).alias(value_col))
    slice_offsets = with_prefix_sum(totals, value_col, group, slices[:-1], slices[-1:])
    joined = df.join(slice_offsets.select(*keys, "sum_before"), keys)
    return joined.withColumn(
        "sum_before", (col("sum_before") + local_prefix_sum).cast(value_type)
    )


def _slice_bits(spark: SparkSession) -> int:
    return (_SLICES_PER_PARTITION * get_shuffle_partitions(spark)).bit_length()
