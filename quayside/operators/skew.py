"""Data skew handling: detect hot keys and estimate how many tasks a shuffle needs.

Sampling only affects how rows are partitioned. Every row is processed, and the result is the
same regardless of which hot keys are detected.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from math import ceil, log2
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    grouping,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from quayside.functions.times import timestamp
from quayside.operators.frames import summarise
from quayside.runtime import get_shuffle_partitions

HOT_KEY_ROWS = "spark.quayside.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5000
ROWS_PER_TASK = "spark.quayside.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# A key outside the 1024 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1024
MAX_SPLITS = 8192

_SAMPLED_ROWS_PER_HOT_KEY = 15
# Splits hash to arbitrary partitions, so each must be much smaller than a partition.
_SPLITS_PER_PARTITION = 16


@dataclass(frozen=True)
class HotKeys:
    """Hot key values with their sampled row counts, and the target sampled rows per split.

    ``tasks`` is :func:`estimate_task_count` for the full input, including keys that are not hot.
    """

    sampled_rows: Mapping[Any, int] = field(default_factory=dict)
    rows_per_piece: float = 1
    tasks: int | None = None

    def __bool__(self) -> bool:
        return bool(self.sampled_rows)

    @property
    def pieces(self) -> int:
        """The number of splits needed for the rows of all hot keys combined."""
        return self._pieces_for(sum(self.sampled_rows.values()))

    def pieces_of(self, key: str) -> Column:
        """Return the number of splits for each row's key, or 1 if the key is not hot."""
        keys_by_splits: dict[int, list] = {}
        for value, row_count in self.sampled_rows.items():
            keys_by_splits.setdefault(self._pieces_for(row_count), []).append(value)
        cases = (
            when(_null_safe_isin(key, values), num_splits)
            for num_splits, values in keys_by_splits.items()
        )
        return coalesce(*cases, lit(1))

    def contain(self, key: str) -> Column:
        """Return whether each row's key is hot. Null can also be a hot key."""
        return _null_safe_isin(key, self.sampled_rows)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with hot keys and all other rows."""
        is_hot = coalesce(self.contain(key), lit(False))
        return df.filter(is_hot), df.filter(~is_hot)

    def deal(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition into ``tasks`` partitions, if set, for a join, window or aggregate by ``keys``."""
        return df.repartition(self.tasks, *keys) if self.tasks else df

    def _pieces_for(self, row_count: int) -> int:
        # Round up to a power of two so there are only a few distinct split counts to branch on.
        return min(MAX_SPLITS, 2 ** ceil(log2(max(1, row_count / self.rows_per_piece))))


def estimate_task_count(spark: SparkSession, row_count: float) -> int | None:
    """How many tasks give each ``spark.quayside.rowsPerTask``; none if Spark uses as many anyway.

    Adaptive execution sizes tasks by compressed bytes. Narrow rows compress so well that a task
    of the usual size takes a gigabyte to sort or group them.
    """
    num_tasks = ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    )
    default_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return num_tasks if num_tasks > default_tasks else None


def repartition_by_range(
    df: DataFrame, range_cols: Sequence[str | Column], num_tasks: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``range_cols``, or return it unchanged if none are given."""
    if not range_cols:
        return df
    return (
        df.repartitionByRange(num_tasks, *range_cols)
        if num_tasks
        else df.repartitionByRange(*range_cols)
    )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate which keys would each fill at least half of an average shuffle partition.

    Keys with fewer rows than ``spark.quayside.hotKeyRows`` are never worth splitting.
    """
    return find_hot_keys_in_sample(sample_for_skew(df.select(key)), key)


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample just enough of ``df`` to detect hot keys (0.3% by default)."""
    return df.sample(_sample_fraction(df.sparkSession), seed=0)


def find_hot_keys_in_sample(sample_df: DataFrame, key: str) -> HotKeys:
    """Estimate the hot keys of the full input from its :func:`sample_for_skew` sample."""
    spark = sample_df.sparkSession
    count = col("count")
    counts_df = sample_df.rollup(key).agg(
        F.count("*").alias("count"), grouping(key).alias("is_total")
    )
    candidates_df = counts_df.filter(
        count >= min(_SAMPLED_ROWS_PER_HOT_KEY, _hot_key_threshold(spark))
    )
    top_rows = (
        candidates_df.orderBy(desc("is_total"), count.desc())
        .limit(1 + MAX_HOT_KEYS)
        .collect()
    )
    if not top_rows:
        return HotKeys()
    total_row, *key_rows = top_rows
    num_tasks = estimate_task_count(spark, total_row["count"] / _sample_fraction(spark))
    rows_per_partition = total_row["count"] / max(
        get_shuffle_partitions(spark), num_tasks or 0
    )
    hot_key_counts = {
        row[key]: row["count"]
        for row in key_rows
        if row["count"] >= rows_per_partition / 2
    }
    return HotKeys(
        hot_key_counts, rows_per_partition / _SPLITS_PER_PARTITION, num_tasks
    )


def summarise_skewed(
    df: DataFrame, group_cols: Sequence[str], hot_keys: HotKeys, /, **aggs: Column
) -> DataFrame:
    """Apply :func:`summarise` to skewed, high-cardinality groups, such as orders.

    ``hot_keys`` describes the first of ``group_cols``. Hot key rows are aggregated before the
    shuffle and all others are repartitioned first, which bounds the number of groups per task.
    The result is partitioned as by ``hot_keys.deal``, ready for a join on that column.
    """
    key = group_cols[0]
    if not (hot_keys and hot_keys.tasks):
        return summarise(hot_keys.deal(df, key), group_cols, **aggs)
    hot_df, other_df = hot_keys.split(df, key)
    other_agg_df = summarise(hot_keys.deal(other_df, key), group_cols, **aggs)
    return other_agg_df.union(hot_keys.deal(summarise(hot_df, group_cols, **aggs), key))


def salt_column(df: DataFrame, num_splits: Column | int) -> Column:
    """Return a salt in ``[0, num_splits)`` for each row that is stable across task retries.

    Distinct rows are distributed by their content, and exact duplicates by their input partition.
    """
    return pmod(F.hash(spark_partition_id(), *df.columns), num_splits)


def _null_safe_isin(key: str, values: Collection) -> Column:
    non_null_values = (value for value in values if value is not None)
    is_in = col(key).isin(
        [timestamp(v) if isinstance(v, datetime) else v for v in non_null_values]
    )
    return is_in | col(key).isNull() if None in values else is_in


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _hot_key_threshold(spark))


def _hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
