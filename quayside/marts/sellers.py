"""Seller risk over time, from the target ``ratings`` table (one row per seller and run).

Each seller has at most one row per run, so window partitions by seller stay small.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lag, lead, posexplode, when

from quayside.operators.frames import summarise, total
from quayside.operators.history import START, collapse_unchanged
from quayside.operators.joins import lookup
from quayside.operators.latest import get_latest_records
from quayside.operators.rules import first_failure_reason
from quayside.operators.timeline import TimelinePartitioner
from quayside.plans.runs import STAMP

HIGH_RISK_THRESHOLD = Decimal("0.8")
RISK_JUMP_THRESHOLD = Decimal("0.2")


def current_risk(ratings: DataFrame) -> DataFrame:
    """Return each seller's latest rating, flagged ``stale`` if it predates the latest run."""
    sellers = get_latest_records(
        ratings,
        ["seller_id"],
        [STAMP],
        first_seen=F.min(STAMP),
        last_seen=F.max(STAMP),
        reading_count=count("*"),
        max_risk=F.max("risk_score"),
    )
    latest_run = ratings.agg(F.max(STAMP)).scalar()
    return sellers.drop(STAMP).withColumn("stale", col("last_seen") < latest_run)


def status_history(ratings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of seller status. Absence from a run does not close a period."""
    return collapse_unchanged(
        ratings.withColumnRenamed(STAMP, START),
        TimelinePartitioner("seller_id"),
        ["seller_status"],
        reading_count=count("*"),
        max_risk=F.max("risk_score"),
    )


def snapshot_changes(ratings: DataFrame) -> DataFrame:
    """Diff consecutive runs to find added or removed sellers, status changes and risk jumps."""
    # An unpartitioned window is safe here because there is only one row per run.
    run_window = Window.orderBy(STAMP)
    runs = (
        ratings.select(STAMP)
        .distinct()
        .withColumns(
            {
                "next_run": lead(STAMP).over(run_window),
                "is_first": lag(STAMP).over(run_window).isNull(),
            }
        )
    )
    # Each rating is the new value in its own run's diff and the old value in the next run's.
    comparison_runs = array(when(~col("is_first"), col(STAMP)), col("next_run"))
    exploded_ratings = lookup(ratings, runs, STAMP, "inner").select(
        "*", posexplode(comparison_runs).alias("age", "job_ts")
    )
    is_old = col("age") == 1
    status = col("seller_status")
    risk = col("risk_score")
    paired = summarise(
        exploded_ratings.dropna(subset="job_ts"),
        ["job_ts", "seller_id"],
        old_status=F.max(when(is_old, status)),
        new_status=F.max(when(~is_old, status)),
        old_risk=F.max(when(is_old, risk)),
        new_risk=F.max(when(~is_old, risk)),
    )
    change_type = first_failure_reason(
        appeared=col("old_status").isNull(),
        vanished=col("new_status").isNull(),
        status_changed=col("old_status") != col("new_status"),
        risk_jump=F.abs(col("new_risk") - col("old_risk")) >= RISK_JUMP_THRESHOLD,
    )
    changes = paired.select(
        "job_ts", "seller_id", change_type.alias("change_type"), *paired.columns[2:]
    )
    return changes.dropna(subset="change_type")


def risk_per_run(ratings: DataFrame) -> DataFrame:
    """Compute risk score statistics per run and seller status.

    The median is exact. It is computed from a histogram of at most 10001 distinct scores.
    """
    group_cols = ["job_ts", "seller_status"]
    score = col("risk_score")
    seller_count = col("sellers")
    histogram = summarise(
        ratings.withColumnRenamed(STAMP, "job_ts"),
        [*group_cols, "risk_score"],
        sellers=count("*"),
    )
    group_window = Window.partitionBy(*group_cols)
    reaches_median = 2 * F.sum(seller_count).over(group_window.orderBy(score)) >= F.sum(
        seller_count
    ).over(group_window)
    return summarise(
        histogram.withColumn("reaches_half", reaches_median),
        group_cols,
        seller_count=F.sum(seller_count),
        mean_risk=F.sum(score * seller_count).cast("double") / F.sum(seller_count),
        median_risk=F.min(when(col("reaches_half"), score)),
        max_risk=F.max(score),
        high_risk_sellers=total(when(score >= HIGH_RISK_THRESHOLD, seller_count)),
    )
