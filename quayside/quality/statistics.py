"""Column statistics: exact profiles, and approximate sketches for when those are too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_date,
    unix_date,
    when,
)

from quayside.functions.times import EPOCH, load_date, micros_between, timestamp
from quayside.operators.frames import summarise, total, union_all
from quayside.sources.tables import TIMESTAMP_TYPE, Table

# Each HyperLogLog sketch has 2^14 registers: about 8 KB, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14

DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}

# Maximum rank error of an approximate quantile, as a fraction of the row count.
_RANK_ERROR = 0.001
# A frequent-items sketch that tracks n values has a count error below 3 / n of the row count.
_MAX_TRACKED_VALUES = 2048
_SKETCHES_PER_MERGE = 256

PROFILES = Table(
    "audit/column_profiles",
    {
        "table_name": "string",
        "column_name": "string",
        "row_count": "bigint",
        "null_count": "bigint",
        "distinct_count": "bigint",
        "min_value": "bigint",
        "max_value": "bigint",
    },
    key=("table_name", "column_name"),
)
DAILY_SKETCHES = Table(
    "audit/daily_sketches",
    {
        "load_date": "date",
        "column_name": "string",
        "value_count": "bigint",
        "sketch": "binary",
    },
    key=("load_date", "column_name"),
)


def measure(value: Column, dtype: str) -> Column:
    """Convert to bigint: length for strings, epoch days for dates, epoch micros for timestamps."""
    if dtype == "string":
        value = length(value)
    elif dtype == "date":
        value = unix_date(value)
    elif dtype == TIMESTAMP_TYPE:
        value = micros_between(timestamp(EPOCH), value)
    return value.cast("bigint")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts and the min and max :func:`measure` for every column of ``tables``.

    Each column is scanned and grouped separately, so only its distinct values are shuffled.
    """
    return union_all(
        _profile_column(df, table_name, column, dtype)
        for table_name, df in tables.items()
        for column, dtype in df.dtypes
    )


def sketch_by_load_date(
    df: DataFrame, time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the non-null count and a HyperLogLog sketch per load date and column."""
    dated_df = df.filter(col(time_column).isNotNull()).withColumn(
        "load_date", load_date(col(time_column))
    )
    summaries = (
        struct(
            lit(column).alias("column_name"),
            count(column).alias("value_count"),
            hll_sketch_agg(column, SKETCH_PRECISION).alias("sketch"),
        )
        for column in columns
    )
    daily_df = summarise(dated_df, ["load_date"], summaries=array(*summaries))
    return daily_df.select("load_date", inline("summaries"))


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts from the sketches, per load date and overall (null load date)."""
    grouping_sets = [DAILY_SKETCHES.key, ["column_name"]]
    return sketches_df.groupingSets(grouping_sets, *DAILY_SKETCHES.key).agg(
        F.sum("value_count").alias("value_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def measure_arrival_delays(
    df: DataFrame, event_time_column: str, write_time_column: str, day: str
) -> DataFrame:
    """Summarise the delay from event time to write time, in microseconds, per event ``day``."""
    delays_df = df.filter(col(event_time_column).isNotNull()).select(
        to_date(event_time_column).alias(day),
        micros_between(col(event_time_column), col(write_time_column)).alias("delay"),
    )
    quantiles = percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), round(1 / _RANK_ERROR)
    )
    return summarise(
        delays_df,
        [day],
        row_count=count("*"),
        max_delay=F.max("delay"),
        **{name: quantiles[index] for index, name in enumerate(DELAY_QUANTILES)},
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the values whose estimated share of a column's non-null rows is at least ``min_share``.

    Only sketches are shuffled, not keys. The count error is below 0.15 percent of ``total_rows``.
    """
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE).alias("lane")
    values_df = df.filter(col(column).isNotNull()).select(
        col(column).alias("value"), merge_group
    )
    partial_sketches_df = summarise(
        values_df,
        ["lane"],
        rows=count("*"),
        sketch=expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})"),
    )
    merged_df = summarise(
        partial_sketches_df,
        [lit(column)],
        total_rows=total("rows"),
        sketch=expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {ceil(2 / min_share)})")
    estimates_df = merged_df.select(
        inline(top_k).alias("key_value", "row_estimate"), "total_rows"
    )
    return estimates_df.filter(col("row_estimate") >= min_share * col("total_rows"))


def _profile_column(
    df: DataFrame, table_name: str, column: str, dtype: str
) -> DataFrame:
    value = col("value")
    return summarise(
        df.groupBy(col(column).alias("value")).count(),
        [],
        table_name=lit(table_name),
        column_name=lit(column),
        row_count=total("count"),
        null_count=total(when(value.isNull(), col("count"))),
        distinct_count=count(value),
        min_value=F.min(measure(value, dtype)),
        max_value=F.max(measure(value, dtype)),
    )
