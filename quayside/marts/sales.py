"""Sales at historical prices: each order line is priced as of its creation time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
)

from quayside.functions.times import hour_start, week_start
from quayside.marts.orders import cancelled_orders
from quayside.marts.prices import with_product_version
from quayside.operators.frames import summarise, total
from quayside.operators.joins import salted_join
from quayside.operators.skew import HotKeys, find_hot_keys, summarise_skewed
from quayside.sources.tables import Table

DAILY_REVENUE = Table(
    "mart/daily_revenue",
    {
        "sale_date": "date",
        "order_count": "bigint",
        "units": "bigint",
        "revenue": "bigint",
        "cancelled_orders": "bigint",
        "cancelled_revenue": "bigint",
        "running_revenue": "bigint",
    },
    key=("sale_date",),
)
TOP_PRODUCTS = Table(
    "mart/top_products",
    {
        "week_start": "date",
        "place": "int",
        "product_id": "bigint",
        "units": "bigint",
        "revenue": "bigint",
        "revenue_share": "double",
    },
    key=("week_start", "place"),
)


def sold_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a product ID, a creation time and a positive quantity."""
    return lines.dropna(subset=["product_id", "creation_time"]).filter(
        col("product_quant") > 0
    )


def line_amount(price: Column) -> Column:
    """Return ``price`` times quantity, or 0 if the price is null or negative."""
    return when(price >= 0, price.cast("bigint") * col("product_quant")).otherwise(0)


def priced_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the sold lines with their ``amount`` and an ``unpriced`` flag."""
    price = col("price")
    return with_product_version(sold_lines(lines), products, "price").select(
        *lines.columns,
        line_amount(price).alias("amount"),
        coalesce(price < 0, lit(True)).alias("unpriced"),
    )


def sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the priced lines with a non-null order ID."""
    return priced_lines(lines.dropna(subset="order_id"), products)


def order_values(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``amount`` for each order with at least one sold line."""
    return summarise_skewed(
        sales(lines, products),
        ["order_id"],
        _find_hot_order_keys(lines),
        amount=F.sum("amount"),
    )


def order_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute size and value metrics for each order with at least one sold line."""
    return summarise_skewed(
        sales(lines, products),
        ["order_id"],
        _find_hot_order_keys(lines),
        first_time=F.min("creation_time"),
        line_count=count("*"),
        product_count=count_distinct("product_id"),
        units=F.sum("product_quant"),
        total=F.sum("amount"),
        unpriced_lines=count_if("unpriced"),
    )


def hourly_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate lines, units and revenue by hour. All metrics are additive across batches."""
    return summarise(
        priced_lines(lines, products),
        [hour_start(col("creation_time")).alias("hour_start")],
        line_count=count("*"),
        units=F.sum("product_quant"),
        revenue=F.sum("amount"),
        unpriced_lines=count_if("unpriced"),
    )


def daily_revenue(
    lines: DataFrame, products: DataFrame, actions: DataFrame
) -> DataFrame:
    """Aggregate daily sales with a running total, reporting cancelled orders separately."""
    hot_keys = _find_hot_order_keys(lines)
    daily_order_totals = summarise_skewed(
        sales(lines, products).withColumn("sale_date", to_date("creation_time")),
        ["order_id", "sale_date"],
        hot_keys,
        units=F.sum("product_quant"),
        amount=F.sum("amount"),
    )
    cancels = cancelled_orders(actions).withColumn("cancelled", lit(True))
    is_active = col("cancelled").isNull()
    daily_totals = summarise(
        daily_order_totals.join(hot_keys.deal(cancels, "order_id"), "order_id", "left"),
        ["sale_date"],
        order_count=count_if(is_active),
        units=total(when(is_active, col("units"))),
        revenue=total(when(is_active, col("amount"))),
        cancelled_orders=count_if(~is_active),
        cancelled_revenue=total(when(~is_active, col("amount"))),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_totals.withColumn(
        "running_revenue", F.sum("revenue").over(Window.orderBy("sale_date"))
    )


def weekly_top_products(
    lines: DataFrame, products: DataFrame, actions: DataFrame, places: int = 10
) -> DataFrame:
    """Return each week's top ``places`` products by revenue, excluding cancelled orders."""
    active_sales = salted_join(
        sales(lines, products),
        cancelled_orders(actions),
        "order_id",
        "left_anti",
        keys_from=lines,
    )
    # The weekly total (null product_id) sorts first as place 0, so shares need only one pass.
    grouping_sets = [["week_start", "product_id"], ["week_start"]]
    weekly_totals = (
        active_sales.withColumn("week_start", week_start(col("creation_time")))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sum("product_quant").alias("units"), F.sum("amount").alias("revenue"))
    )
    week_window = Window.partitionBy("week_start")
    rank = row_number().over(
        week_window.orderBy(desc("revenue"), asc_nulls_first("product_id"))
    )
    top_ranked = weekly_totals.withColumn("rank", rank).filter(
        col("rank") <= places + 1
    )
    return top_ranked.select(
        "week_start",
        (col("rank") - 1).alias("place"),
        "product_id",
        "units",
        "revenue",
        try_divide("revenue", F.max("revenue").over(week_window)).alias(
            "revenue_share"
        ),
    ).filter(col("place") > 0)


def _find_hot_order_keys(lines: DataFrame) -> HotKeys:
    return find_hot_keys(lines.dropna(subset="order_id"), "order_id")
