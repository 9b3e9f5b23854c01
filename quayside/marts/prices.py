"""Views of the product history: the current catalogue, point-in-time prices, and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from quayside.functions.times import seconds_between
from quayside.operators.history import START
from quayside.operators.timeline import (
    as_of_join,
    lead_value,
    aggregate_preceding,
    lag_value,
)
from quayside.plans.change_logs import build_product_partitioner, get_product_versions
from quayside.plans.staging import WRITTEN_AT


def with_product_version(
    lines: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Add the product's ``columns`` and ``record_start`` as of each order line's creation time.

    ``products`` is either a stored history table or the source change log.
    """
    changes = products.withColumnRenamed("update_ts", START)
    tiebreakers = [WRITTEN_AT] if WRITTEN_AT in changes.columns else []
    versions = changes.select("product_id", *columns, START, *tiebreakers)
    return as_of_join(
        lines, versions, "product_id", "creation_time", START, tiebreakers
    )


def current_catalogue(changes: DataFrame) -> DataFrame:
    """Return the current version of each product, with its previous price and version count."""
    versions = build_product_partitioner(changes).annotate(
        get_product_versions(changes).drop(WRITTEN_AT),
        START,
        previous_price=lag_value(col("price")),
        version_count=aggregate_preceding(F.sum, lit(1)),
        next_start=lead_value(col(START)),
    )
    current_versions = versions.filter(col("next_start").isNull()).drop("next_start")
    return current_versions.withColumn(
        "version_count", coalesce("version_count", lit(0)) + 1
    )


def price_changes(changes: DataFrame) -> DataFrame:
    """Return each change from the last non-null price, with how long that price was in effect."""
    partitioner = build_product_partitioner(changes)
    priced_versions = (
        get_product_versions(changes)
        .dropna(subset="price")
        .select("product_id", START, "price")
    )
    old_price = col("old_price")
    new_price = col("price")
    with_old_price = partitioner.annotate(
        priced_versions, START, old_price=lag_value(new_price)
    )
    change_points = with_old_price.filter(~old_price.eqNullSafe(new_price))
    with_previous_start = partitioner.annotate(
        change_points, START, since=lag_value(col(START))
    )
    return with_previous_start.filter(old_price.isNotNull()).select(
        "product_id",
        col(START).alias("changed_at"),
        old_price,
        new_price.alias("new_price"),
        try_divide(new_price.cast("bigint") - old_price, old_price).alias(
            "change_ratio"
        ),
        seconds_between(col("since"), col(START)).alias("held_seconds"),
    )
