"""Measure how the load interval affects the accuracy of the price history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from quayside.functions.times import DAY, HOUR
from quayside.marts.prices import with_product_version
from quayside.marts.sales import line_amount, sold_lines
from quayside.operators.frames import summarise, total, union_all
from quayside.operators.history import START
from quayside.operators.rules import filter_valid
from quayside.operators.timeline import TimelinePartitioner, aggregate_preceding
from quayside.plans import daily
from quayside.plans.change_logs import build_product_partitioner, get_product_versions
from quayside.plans.runs import Runs
from quayside.plans.staging import LOADS, extract
from quayside.plans.targets import opened_versions
from quayside.runtime import materialise


def measure_grain_errors(
    lines: DataFrame, changes: DataFrame, step_hours: Sequence[int]
) -> DataFrame:
    """Return the mispriced line count and total absolute revenue error for each load interval.

    The baseline is the full history of ``changes``. The histories are aligned first, so the lines
    are read and priced only once, regardless of how many intervals are compared.
    """
    windows = daily.runs_covering({"products": changes}, DAY).windows
    histories = {"true_price": get_product_versions(changes)}
    for hours in step_hours:
        runs = Runs(
            tuple((start + hours * HOUR, end) for start, end in windows), hours * HOUR
        )
        staged = filter_valid(extract(changes, LOADS["products"], runs))
        histories[f"price_{hours}h"] = opened_versions(staged)
    prices = materialise(
        _align_histories(histories, build_product_partitioner(changes))
    )
    priced_lines = with_product_version(sold_lines(lines), prices, *histories)

    def build_report(hours: int) -> Column:
        baseline_amount = line_amount(col("true_price"))
        error = F.abs(line_amount(col(f"price_{hours}h")) - baseline_amount)
        return struct(
            lit(hours).alias("step_hours"),
            count("*").alias("line_count"),
            count_if(error > 0).alias("mispriced_lines"),
            total(baseline_amount).alias("revenue"),
            total(error).alias("absolute_error"),
        )

    reports = summarise(
        priced_lines, [], reports=array(*(build_report(hours) for hours in step_hours))
    )
    return reports.select(inline("reports"))


def _align_histories(
    histories: Mapping[str, DataFrame], partitioner: TimelinePartitioner
) -> DataFrame:
    """Align ``histories`` on all their version start times, forward-filling each one's price."""
    version_starts = union_all(
        versions.select("product_id", START, struct(START, "price").alias(name))
        for name, versions in histories.items()
    )
    merged = summarise(
        version_starts,
        ["product_id", START],
        **{name: F.max(name) for name in histories},
    )
    lookbacks = {
        f"last_{name}": aggregate_preceding(F.max, col(name)) for name in histories
    }
    prices = (coalesce(name, f"last_{name}")["price"].alias(name) for name in histories)
    return partitioner.annotate(merged, START, **lookbacks).select(
        "product_id", START, *prices
    )
