"""Data mart queries for sales, customers, market baskets and forecasts.

A sale is an order line with a non-null order, product and timestamp, and a positive quantity. It is
valued at the product's price as of that timestamp, or 0 if that price is unknown or negative.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.functions.times import timestamp
from quayside.marts import baskets, customers, orders, sales
from quayside.marts.refresh import refresh_sales_marts
from quayside.models import cancel_risk, demand
from quayside.operators.latest import label_outcomes
from quayside.queries.common import (
    CATCH_UP_FROM,
    LAST_RUN,
    split_at_time,
    build_loaded_warehouse,
)
from quayside.runtime import materialise, new_scratch_path
from quayside.sources.inputs import read_input, read_inputs
from quayside.sources.tables import overwrite
from quayside.sources.warehouse import Warehouse

# Train/test cutoff: models are trained on earlier data and evaluated on the rest.
LEARN_UNTIL = datetime(2022, 10, 6)

_SALES_TABLES = ("src_order_items", "src_products")


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's total using the prices in effect when its lines were created.

    Later price changes never alter a total. ``unpriced_lines`` counts the sales that default to 0.
    """
    return sales.order_totals(*read_inputs(spark, folder, *_SALES_TABLES))


def order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's owner and final status.

    ``status`` is cancelled if any action is a cancel, unknown if no action is valid, else created.
    """
    return orders.statuses(
        *read_inputs(spark, folder, "src_orders", "src_user_actions")
    )


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return daily revenue, with cancellations broken out and a running total."""
    warehouse = Warehouse.scratch(spark)
    revenue_df = sales.daily_revenue(
        *read_inputs(spark, folder, *_SALES_TABLES, "src_user_actions")
    )
    warehouse.publish(overwrite(sales.DAILY_REVENUE, revenue_df))
    return warehouse.read(sales.DAILY_REVENUE)


def target_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end: load the targets, then aggregate them into daily revenue.

    Unlike ``daily_revenue``, this reads only loaded data, so it excludes rejected lines and uses
    one price per product and day.
    """
    warehouse = build_loaded_warehouse(
        spark, folder, "orders", "order_items", "products", "user_actions"
    )
    refresh_sales_marts(warehouse, [sales.DAILY_REVENUE])
    return warehouse.read(sales.DAILY_REVENUE)


def top_products_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue for each week.

    Cancelled orders are excluded. ``revenue_share`` is relative to all products sold that week.
    """
    return sales.weekly_top_products(
        *read_inputs(spark, folder, *_SALES_TABLES, "src_user_actions")
    )


def user_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each user's orders, cancellations, recency and spend.

    An order is attributed to the first known user who created it. ``spend`` excludes cancellations.
    """
    order_values_df = sales.order_values(*read_inputs(spark, folder, *_SALES_TABLES))
    return customers.order_summaries(
        read_input(spark, folder, "src_user_actions"), order_values_df
    )


def revenue_by_segment(
    spark: SparkSession, folder: str, ages_on: date = LAST_RUN.date()
) -> DataFrame:
    """Aggregate revenue by the buyer's gender and age band, with subtotals and a grand total.

    Buyers are segmented by their latest attributes. Cancelled orders are included.
    """
    order_values_df = sales.order_values(*read_inputs(spark, folder, *_SALES_TABLES))
    actions_df, users_df = read_inputs(spark, folder, "src_user_actions", "src_users")
    return customers.revenue_by_segment(order_values_df, actions_df, users_df, ages_on)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each weekly registration cohort that orders in each following week."""
    return customers.cohort_retention(
        *read_inputs(spark, folder, "src_users", "src_user_actions")
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active (ordering) users for each day.

    Uses trailing 1, 7 and 28 day windows ending on that day. The typical error is about 1 percent.
    """
    return customers.active_users(read_input(spark, folder, "src_user_actions"))


def daily_orders_refresh(
    spark: SparkSession, folder: str, since: datetime = CATCH_UP_FROM
) -> DataFrame:
    """Refresh daily orders with the actions written at or after ``since`` and label each day.

    A late-arriving action may cancel an old order or move it to an earlier day. Only affected days
    are rewritten. ``outcome`` is inserted, updated or unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    table = orders.DAILY_ORDERS
    snapshots = []
    for batch_df in split_at_time(read_input(spark, folder, "src_user_actions"), since):
        orders.refresh_daily_orders(warehouse, batch_df)
        snapshots.append(warehouse.read(table))
    outcome_columns = {"updated": ["order_count", "cancelled_orders"]}
    return label_outcomes(*snapshots, table.key, outcome_columns, "unchanged")


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders, with their association strength.

    ``lift`` is the ratio of observed co-occurrence to that expected by chance.
    """
    return baskets.frequent_pairs(read_input(spark, folder, "src_order_items"))


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the frequent product itemsets with a minimum support of 0.5 percent of orders."""
    return baskets.frequent_itemsets(read_input(spark, folder, "src_order_items"))


def cancel_risk_model(
    spark: SparkSession, folder: str, cutoff: datetime = LEARN_UNTIL
) -> DataFrame:
    """Train a model as of ``cutoff`` and return each later order's cancel risk and outcome."""
    tables = read_inputs(spark, folder, "src_user_actions", "src_order_items")
    features_df = materialise(cancel_risk.build_order_dataset(*tables))
    model_path = new_scratch_path(spark, "model")
    cancel_risk.train(features_df, cutoff, model_path)
    scored_df = cancel_risk.score(
        features_df.filter(col("created_at") >= timestamp(cutoff)), model_path
    )
    is_cancelled = col("cancelled_at").isNotNull().alias("cancelled")
    return scored_df.select("order_id", "created_at", is_cancelled, "risk")


def demand_forecast(
    spark: SparkSession, folder: str, first: date = LEARN_UNTIL.date()
) -> DataFrame:
    """Forecast each product's units for the week starting on ``first``, alongside the actuals."""
    daily_demand_df = materialise(
        demand.daily_demand(read_input(spark, folder, "src_order_items"))
    )
    recent_demand_df = daily_demand_df.filter(col("day") >= lit(first - demand.WEEK))
    return demand.with_actuals_and_baseline(
        demand.forecast(daily_demand_df, first), recent_demand_df
    )
