"""Forecast daily unit demand per product.

Most products' sales are too sparse to estimate their own seasonality. The forecast therefore
multiplies three estimates that each have enough data: the shop's total order lines for the day,
the product's recent share of all lines, and its average units per line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from math import exp, log
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    map_from_arrays,
    to_date,
    try_divide,
    when,
)

from quayside.operators.frames import summarise, total

WEEK = timedelta(days=7)

# Half-life of the exponential decay weights used for share, level and growth estimates.
HALF_LIFE_DAYS = 28
# Smoothing strength: at this many lines, product and shop-wide units per line have equal weight.
PRIOR_LINES = 200
# Trend damping factor, applied for each additional week that growth is extrapolated.
DAMPING = 0.95

_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)


def daily_demand(lines: DataFrame) -> DataFrame:
    """Aggregate lines and units per product and ``day``, for quantities in the loadable range."""
    valid_lines = lines.dropna(subset=["product_id", "creation_time"])
    return summarise(
        valid_lines.filter(col("product_quant").between(1, 255)),
        ["product_id", to_date("creation_time").alias("day")],
        lines=count("*"),
        units=F.sum("product_quant"),
    )


def forecast(demand: DataFrame, start_date: date, horizon_days: int = 7) -> DataFrame:
    """Predict daily ``forecast_units`` per product from ``start_date``, using earlier demand."""
    history = demand.filter(col("day") < lit(start_date))
    # Safe to collect: one row per day, regardless of the number of products and lines.
    daily_totals = summarise(
        history, ["day"], lines=F.sum("lines"), units=F.sum("units")
    ).collect()
    lines_by_day = dict(sorted((row.day, row.lines) for row in daily_totals))
    # The median is robust to outlier days on which a wholesale order inflates the units.
    median_units_per_line = median(
        [row.units / row.lines for row in daily_totals] or [0.0]
    )

    latest_day = max(lines_by_day, default=start_date)
    total_weighted_lines = sum(
        n * _DECAY ** (latest_day - day).days for day, n in lines_by_day.items()
    )
    weighted_lines = col("lines") * F.pow(_DECAY, datediff(lit(latest_day), "day"))
    products = summarise(
        history,
        ["product_id"],
        share=try_divide(F.sum(weighted_lines), lit(total_weighted_lines)),
        line_units=(F.sum("units") + PRIOR_LINES * median_units_per_line)
        / (F.sum("lines") + PRIOR_LINES),
    )
    dates = [start_date + timedelta(days=offset) for offset in range(horizon_days)]
    line_forecasts = explode(
        map_from_arrays(lit(dates), lit(forecast_total_lines(lines_by_day, dates)))
    )
    return products.select("*", line_forecasts.alias("forecast_date", "lines")).select(
        "product_id",
        "forecast_date",
        F.round(col("lines") * col("share") * col("line_units"), 4).alias(
            "forecast_units"
        ),
    )


def forecast_total_lines(
    history: Mapping[date, int], dates: Sequence[date]
) -> list[float]:
    """Forecast total order lines on ``dates`` as the same-weekday median with a damped trend.

    All history is used, weighted by recency. Days without lines are excluded as outages.
    """
    days = sorted(history)
    days_with_prior_week = [day for day in days[1:] if day - WEEK in history]
    growth = _recency_weighted_median(
        {day: log(history[day] / history[day - WEEK]) for day in days_with_prior_week}
    )

    def forecast_day(target_date: date) -> float:
        reference_days = [
            day for day in days if day.weekday() == target_date.weekday()
        ] or days
        damped_weeks = {
            day: (1 - DAMPING ** ((target_date - day) / WEEK)) / (1 - DAMPING)
            for day in reference_days
        }
        return _recency_weighted_median(
            {
                day: history[day] * exp(growth * damped_weeks[day])
                for day in reference_days
            }
        )

    return [forecast_day(target_date) for target_date in dates]


def with_actuals_and_baseline(forecasts: DataFrame, demand: DataFrame) -> DataFrame:
    """Join forecasts to actual units and a seasonal naive baseline (units sold a week earlier)."""
    lag = col("lag")
    shifted = demand.withColumn("lag", explode(lit([0, WEEK.days])))
    join_key = ["product_id", "forecast_date"]
    actuals = summarise(
        shifted.withColumn("forecast_date", date_add("day", lag)),
        join_key,
        actual_units=total(when(lag == 0, col("units"))),
        week_before_units=total(when(lag > 0, col("units"))),
    )
    joined = forecasts.join(actuals, join_key, "left").fillna(0)
    return joined.select(*actuals.columns, "forecast_units")


def _recency_weighted_median(values: Mapping[date, float]) -> float:
    """Return the weighted median, with weights that decay exponentially with age."""
    latest_day = max(values, default=None)
    weights = {day: _DECAY ** (latest_day - day).days for day in values}
    remaining_weight = sum(weights.values()) / 2
    for day in sorted(values, key=values.get):
        if (remaining_weight := remaining_weight - weights[day]) <= 0:
            return values[day]
    return 0.0
