"""Queries that build and read the SCD Type 2 product history.

Every change with an ``update_ts`` becomes a version here, not just the last of each day. Timestamp
ties are resolved by the latest write. Names and prices are used as is.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from quayside.marts import prices
from quayside.operators.history import (
    END,
    START,
    collapse_unchanged,
    daily_snapshots,
    numbered,
)
from quayside.operators.latest import label_outcomes
from quayside.plans import change_logs
from quayside.plans.change_logs import (
    PRODUCT_HISTORY,
    build_product_partitioner,
    get_product_versions,
)
from quayside.plans.merge import read_history_as_of
from quayside.plans.staging import WRITTEN_AT
from quayside.quality.grain import measure_grain_errors
from quayside.queries.common import CATCH_UP_FROM, FIRST_DAY, LAST_DAY, split_at_time
from quayside.sources.inputs import read_input, read_inputs
from quayside.sources.warehouse import Warehouse


def scd2_rebuild_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the history from all product changes and number each product's versions.

    Late-arriving changes are ordered by event time, so a product's versions have no overlaps or
    gaps. The new history replaces the old one atomically.
    """
    warehouse = Warehouse.scratch(spark)
    changes_df = read_input(spark, folder, "src_products")
    partitioner = build_product_partitioner(changes_df)
    warehouse.publish(change_logs.rebuild_product_history(changes_df, partitioner))
    return numbered(warehouse.read(PRODUCT_HISTORY).drop(WRITTEN_AT), partitioner)


def scd2_apply_late_batch(
    spark: SparkSession, folder: str, since: datetime = CATCH_UP_FROM
) -> DataFrame:
    """Merge the changes written at or after ``since`` into the history and label each version.

    ``outcome`` is inserted, replaced (name or price differs), closed (end time differs) or
    unchanged. The result matches a full rebuild, but only the batch's products are recomputed.
    """
    warehouse = Warehouse.scratch(spark)
    snapshots = []
    for batch_df in split_at_time(read_input(spark, folder, "src_products"), since):
        warehouse.publish(change_logs.merge_product_changes(warehouse, batch_df))
        snapshots.append(warehouse.read(PRODUCT_HISTORY).drop(WRITTEN_AT))
    outcome_columns = {"replaced": ["name", "price"], "closed": [END]}
    return label_outcomes(*snapshots, PRODUCT_HISTORY.key, outcome_columns, "unchanged")


def scd2_changes_only(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history that opens a new version only when the name or price changes.

    ``versions_merged`` counts the versions collapsed into each row. The price at any point in time
    is the same as in the full history.
    """
    changes_df = read_input(spark, folder, "src_products")
    versions_df = get_product_versions(changes_df)
    partitioner = build_product_partitioner(changes_df)
    return collapse_unchanged(
        versions_df, partitioner, ["name", "price"], versions_merged=count("*")
    )


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current version of each product with its previous price."""
    return prices.current_catalogue(read_input(spark, folder, "src_products"))


def scd2_catalogue_at(
    spark: SparkSession, folder: str, moment: datetime = CATCH_UP_FROM
) -> DataFrame:
    """Read the catalogue as of ``moment`` from the stored history."""
    warehouse = Warehouse.scratch(spark)
    changes_df = read_input(spark, folder, "src_products")
    warehouse.publish(change_logs.merge_product_changes(warehouse, changes_df))
    return read_history_as_of(warehouse, PRODUCT_HISTORY, moment).drop(WRITTEN_AT)


def scd2_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order line to the product name and price as of its creation time.

    No lines are dropped or duplicated. Lines that predate their product's first version get nulls.
    """
    order_items_df, changes_df = read_inputs(
        spark, folder, "src_order_items", "src_products"
    )
    return prices.with_product_version(order_items_df, changes_df, "name", "price")


def scd2_daily_price_list(
    spark: SparkSession, folder: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return each product's start-of-day price and number of intraday changes for each day."""
    versions_df = get_product_versions(
        read_input(spark, folder, "src_products").drop("name")
    )
    return daily_snapshots(
        versions_df.drop(WRITTEN_AT), "product_id", first, last
    ).select(
        "product_id", col("day").alias("price_date"), "price", START, "changes_in_day"
    )


def price_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each price change with its size and how long the previous price was in effect.

    Versions with a null price are skipped, and a product's first price does not count as a change.
    """
    return prices.price_changes(read_input(spark, folder, "src_products"))


def scd2_grain_error(
    spark: SparkSession, folder: str, step_hours: Sequence[int] = (24, 12, 6, 1)
) -> DataFrame:
    """Count the sales that the history would misprice at each load interval in ``step_hours``.

    A run keeps one state per product, so intermediate prices are lost. The result shows the
    benefit of loading more frequently.
    """
    order_items_df, changes_df = read_inputs(
        spark, folder, "src_order_items", "src_products"
    )
    return measure_grain_errors(order_items_df, changes_df, step_hours)
