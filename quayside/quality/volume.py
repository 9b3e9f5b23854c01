"""Hourly row volume monitoring to detect outages and surges."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    hour,
    lit,
    sort_array,
    to_date,
    when,
)

from quayside.functions.times import DAY, HOUR, interval
from quayside.operators.frames import summarise
from quayside.plans.runs import STAMP, Runs

BASELINE_DAYS = 14


def detect_hourly_anomalies(
    df: DataFrame, time_column: str, start_date: date, end_date: date
) -> DataFrame:
    """Compare hourly row counts from ``start_date`` through ``end_date`` with a rolling baseline.

    ``expected`` is the median for the same hour over the previous two weeks, so it is robust to a
    single outage or surge. The constant margins prevent false alerts in low-volume night hours.
    """
    start_time = datetime.combine(start_date, time())
    hourly_runs = Runs.between(
        start_time - BASELINE_DAYS * DAY + HOUR,
        datetime.combine(end_date, time()) + DAY,
        HOUR,
    )
    event_time = col(time_column)
    counts_df = summarise(
        df.filter(hourly_runs.take(event_time)),
        [hourly_runs.stamp(event_time).alias(STAMP)],
        row_count=F.count("*"),
    )
    gap_filled_df = (
        hourly_runs.to_frame(df.sparkSession).join(counts_df, STAMP, "left").fillna(0)
    )
    hourly_df = gap_filled_df.select(
        (col(STAMP) - interval(HOUR)).alias("hour_start"), "row_count"
    )

    same_hour_window = Window.partitionBy(hour("hour_start")).orderBy("hour_start")
    baseline_window = same_hour_window.rowsBetween(-BASELINE_DAYS, -1)
    sorted_counts = sort_array(collect_list("row_count").over(baseline_window))
    median = (
        get(sorted_counts, (BASELINE_DAYS - 1) // 2)
        + get(sorted_counts, BASELINE_DAYS // 2)
    ) / 2
    count = col("row_count")
    expected = col("expected")
    anomaly_type = when(count > 2 * expected + 5, "surge").when(
        count < expected / 4 - 1, "drop"
    )
    return (
        hourly_df.withColumn("expected", median)
        .filter(to_date("hour_start") >= lit(start_date))
        .withColumn("verdict", anomaly_type.otherwise("normal"))
    )
