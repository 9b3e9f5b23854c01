"""Customer marts: spend per user and segment, cohort retention, and active users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    when,
)

from quayside.functions.times import week_start
from quayside.marts.orders import any_cancel, first_create
from quayside.operators.frames import summarise, total, union_all
from quayside.operators.latest import get_latest_records
from quayside.operators.skew import find_hot_keys, summarise_skewed
from quayside.plans.staging import WRITTEN_AT
from quayside.quality.statistics import SKETCH_PRECISION
from quayside.shop import CANCEL, CREATE, GENDERS


def current_users(states: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the most recently written record for each user."""
    projected = states.select("user_id", WRITTEN_AT, *columns)
    return get_latest_records(projected, ["user_id"], [WRITTEN_AT]).drop(WRITTEN_AT)


def order_summaries(actions: DataFrame, order_values: DataFrame) -> DataFrame:
    """Aggregate orders, cancellations and spend per user (each order's first known creator)."""
    relevant_actions = actions.filter(
        col("user_id").isNotNull() | (col("action") == CANCEL)
    )
    relevant_actions = relevant_actions.dropna(subset="order_id")
    orders = summarise_skewed(
        relevant_actions,
        ["order_id"],
        find_hot_keys(relevant_actions, "order_id"),
        user_id=first_create()["user_id"],
        created_at=first_create()["action_time"],
        cancelled=any_cancel(),
    )
    return summarise(
        orders.dropna(subset="user_id").join(order_values, "order_id", "left"),
        ["user_id"],
        order_count=count("*"),
        cancelled_orders=count_if("cancelled"),
        first_order_at=F.min("created_at"),
        last_order_at=F.max("created_at"),
        spend=total(when(~col("cancelled"), col("amount"))),
    )


def revenue_by_segment(
    order_values: DataFrame, actions: DataFrame, users: DataFrame, as_of_date: date
) -> DataFrame:
    """Aggregate revenue by buyer gender and age band, labelling subtotals and the total ``all``."""
    creates = actions.filter(col("action") == CREATE)
    hot_keys = find_hot_keys(creates, "order_id")
    buyers = summarise_skewed(creates, ["order_id"], hot_keys, user_id=F.min("user_id"))
    # Pre-aggregate per buyer so the guest account does not skew the join.
    per_buyer = summarise(
        order_values.join(buyers, "order_id", "left"),
        ["user_id"],
        order_count=count("*"),
        revenue=F.sum("amount"),
    )
    gender = when(col("gender").isin(*GENDERS), col("gender"))
    segments = current_users(users, "gender", "birth_date").select(
        "user_id",
        gender.alias("gender"),
        _age_band(col("birth_date"), as_of_date).alias("age_band"),
    )
    buyers_by_segment = per_buyer.join(segments, "user_id", "left").fillna("unknown")
    aggregations = {"order_count": total("order_count"), "revenue": total("revenue")}
    segment_totals = summarise(
        buyers_by_segment, ["gender", "age_band"], **aggregations
    )
    # Unlike a rollup, this returns a grand total row even for empty input.
    subtotals = summarise(segment_totals, ["gender"], **aggregations), summarise(
        segment_totals, [], **aggregations
    )
    return union_all([segment_totals, *subtotals]).fillna("all")


def cohort_retention(users: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the share of each weekly registration cohort that orders each week, from week 0."""
    cohorts = current_users(users, "reg_date").select(
        "user_id", week_start(col("reg_date")).alias("cohort_week")
    )
    week = week_start(col("action_time")).alias("week")
    active_weeks = _filter_create_actions(actions).select("user_id", week)
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    active_counts = summarise(
        active_weeks.distinct().join(cohorts, "user_id").filter(week_no >= 0),
        ["cohort_week", week_no.alias("week_no")],
        active_users=count("*"),
    )
    cohort_sizes = summarise(cohorts, ["cohort_week"], cohort_size=count("*"))
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_no",
        "cohort_size",
        "active_users",
        (col("active_users") / col("cohort_size")).alias("retention"),
    )


def active_users(
    actions: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct buyers over the trailing ``window_days`` days, for each day with orders.

    Actions are scanned once into daily HyperLogLog sketches, which are merged for longer windows.
    """
    daily_sketches = summarise(
        _filter_create_actions(actions),
        [to_date("action_time").alias("activity_date")],
        action_rows=count("*"),
        users=hll_sketch_agg("user_id", SKETCH_PRECISION),
    )
    exploded_sketches = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    age = col("age")
    estimates = {
        f"users_{days}d": hll_sketch_estimate(
            hll_union_agg(when(age < days, col("users")))
        )
        for days in window_days
    }
    return summarise(
        exploded_sketches,
        [date_add("activity_date", age).alias("activity_date")],
        action_rows=F.sum(when(age == 0, col("action_rows"))),
        **estimates,
    ).dropna(subset="action_rows")


def _filter_create_actions(actions: DataFrame) -> DataFrame:
    return actions.filter(col("action") == CREATE).dropna(
        subset=["user_id", "action_time"]
    )


def _age_band(birth_date: Column, as_of_date: date) -> Column:
    def is_at_least(years: int) -> Column:
        return birth_date <= add_months(lit(as_of_date), -12 * years)

    older_bands = when(is_at_least(50), "50_plus").when(is_at_least(30), "30_to_49")
    return older_bands.when(birth_date.isNotNull(), "under_30")
