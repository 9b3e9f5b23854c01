"""Last-write-wins deduplication, upserts and classification of merge outcomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when

from quayside.operators.skew import find_hot_keys, repartition_by_range


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus ``aggs`` computed over all the key's rows.

    Null keys are grouped together, and nulls sort first. The remaining columns break ties, so the
    result never depends on partitioning. Using an aggregate allows partial aggregation before the
    shuffle, so a hot key contributes only one row per input partition.
    """
    other_cols = [column for column in rows.columns if column not in (*key, *order)]
    latest_record = F.max(struct(*order, *other_cols)).alias("_winner")
    grouped_df = rows.groupBy(*key).agg(
        latest_record, *(agg.alias(name) for name, agg in aggs.items())
    )
    output_cols = [column for column in rows.columns if column not in aggs]
    return grouped_df.select(
        *(column if column in key else f"_winner.{column}" for column in output_cols),
        *aggs,
    )


def get_latest_range_partitioned(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], range_cols: Sequence[str]
) -> DataFrame:
    """Apply :func:`get_latest_records`, range-partitioned by any key columns in ``range_cols``.

    The same shuffle then also serves a write partitioned by the first of ``range_cols``. Only rows
    with a hot value in the first key column are deduplicated before that shuffle.
    """
    if not range_cols:
        return get_latest_records(rows, key, order)
    if hot_keys := find_hot_keys(rows, key[0]):
        hot_df, other_df = hot_keys.split(rows, key[0])
        rows = other_df.unionByName(get_latest_records(hot_df, key, order))
    return get_latest_records(
        repartition_by_range(rows, range_cols, hot_keys.tasks), key, order
    )


def upsert_rows(
    existing_df: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` into ``existing_df``. The latest row by ``order`` wins; ``batch`` wins ties."""
    combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
        batch.select(*existing_df.columns, lit(True).alias("_is_new"))
    )
    return get_latest_records(combined_df, key, [*order, "_is_new"]).drop("_is_new")


def find_new_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` that are not in ``existing_df``, using null-safe comparison.

    Unlike ``subtract``, which joins first, this combines duplicates before the shuffle.
    """
    combined_df = rows.withColumn("_is_new", lit(True)).unionByName(
        existing_df.withColumn("_is_new", lit(False))
    )
    flagged_df = combined_df.groupBy(*rows.columns).agg(
        bool_and("_is_new").alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def label_outcomes(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    outcomes: Mapping[str, Sequence[str]],
    default_outcome: str,
) -> DataFrame:
    """Add an ``outcome`` to ``after`` that classifies how each row changed from ``before``.

    The outcome is ``inserted`` for a new key, otherwise the first of ``outcomes`` whose columns
    differ, or ``default_outcome`` if none do.
    """
    outcome = when(col("_old").isNull(), "inserted")
    for label, columns in outcomes.items():
        outcome = outcome.when(~_same_as_old(columns), label)
    return after.join(_as_old_struct(before), _same_as_old(key), "left").select(
        *after.columns, outcome.otherwise(default_outcome).alias("outcome")
    )


def _as_old_struct(rows: DataFrame) -> DataFrame:
    return rows.select(struct(*rows.columns).alias("_old"))


def _same_as_old(columns: Sequence[str]) -> Column:
    return reduce(and_, (col(name).eqNullSafe(col(f"_old.{name}")) for name in columns))
