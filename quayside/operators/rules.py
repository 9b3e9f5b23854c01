"""Row-level validation rules, and filters for valid and rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

REASON = "reason"


def first_failure_reason(**failure_conditions: Column) -> Column:
    """Return the name of the first true condition, or null. Null conditions count as false."""
    reasons = [
        when(condition, reason) for reason, condition in failure_conditions.items()
    ]
    return coalesce(*reasons) if reasons else lit(None).cast("string")


def apply_rules(rows: DataFrame, /, **failure_conditions: Column) -> DataFrame:
    """Add :func:`first_failure_reason` as the ``reason`` column, keeping any existing reason."""
    reason = first_failure_reason(**failure_conditions)
    return rows.withColumn(
        REASON, coalesce(REASON, reason) if REASON in rows.columns else reason
    )


def filter_valid(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(col(REASON).isNull()).drop(REASON)


def filter_rejected(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(col(REASON).isNotNull())
