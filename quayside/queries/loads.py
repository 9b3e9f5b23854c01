"""Queries that load the live source through staging into the target tables.

The run at midnight T extracts the rows with an event time in [T - 1 day, T) and sets their
``insertion_ts`` to T. Timestamps are truncated to seconds, and rows without one are never loaded.
``config/loads.json`` lists each table's columns and the values that send a row to quarantine.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, size, to_date

from quayside.operators.arrays import with_collected_arrays
from quayside.operators.frames import summarise, total
from quayside.operators.history import END
from quayside.operators.latest import label_outcomes
from quayside.operators.rules import filter_valid
from quayside.plans import daily, targets
from quayside.plans.change_logs import USER_STATES, merge_user_changes
from quayside.plans.runs import STAMP, Runs
from quayside.plans.staging import LOADS, WRITTEN_AT, read_staged_batch, extract, stage
from quayside.queries.common import (
    CATCH_UP_FROM,
    FIRST_RUN,
    LAST_RUN,
    split_at_time,
    build_loaded_warehouse,
)
from quayside.runtime import run_concurrently
from quayside.shop import ORDER_ARRAYS
from quayside.sources.database import Database, create_embedded_db_url
from quayside.sources.inputs import read_input, read_inputs, read_live_tables
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all five tables and report the row counts of every run.

    Returns one row per table and run: rows staged, rows rejected, and rows in the final target
    that came from that run. Order headers show no target rows because orders are built from lines.
    """
    return daily.report_row_counts(build_loaded_warehouse(spark, folder))


def daily_load_users(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the users target, keeping the latest run's row per user and registration date.

    A run extracts each user's last written state of the day. If its gender is unknown, that state
    is rejected, and the target keeps the previously loaded row.
    """
    return build_loaded_warehouse(spark, folder, "users").read(targets.USERS)


def daily_load_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the actions target, keeping the last written row per order and second.

    This deduplicates retries. It also lets a cancel overwrite a create in the same second, which
    ``action_key_collisions`` reports.
    """
    return build_loaded_warehouse(spark, folder, "user_actions").read(
        targets.USER_ACTIONS
    )


def daily_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the orders target, collecting each order's lines into two aligned, sorted arrays.

    The grain is one row per order and creation time, so a line added later gets a separate row.
    Lines with a quantity outside 0 to 255 are rejected.
    """
    return build_loaded_warehouse(spark, folder, "orders", "order_items").read(
        targets.ORDERS
    )


def daily_load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the product history, keeping at most one version per product and day.

    Each staged state opens a version and closes the previous one. The current version ends in 2100.
    """
    return build_loaded_warehouse(spark, folder, "products").read(targets.PRODUCTS)


def users_apply_run(
    spark: SparkSession, folder: str, at: datetime = LAST_RUN
) -> DataFrame:
    """Upsert one nightly run into a loaded users target and label each row's outcome.

    ``outcome`` is inserted, updated (birth date or gender differs), touched (reloaded with
    the same values) or kept.
    """
    before_df, after_df = _snapshot_before_and_after_run(
        spark, folder, "users", targets.USERS, at
    )
    outcome_columns = {"updated": ["birth_date", "gender"], "touched": [STAMP]}
    return label_outcomes(
        before_df, after_df, targets.USERS.key, outcome_columns, "kept"
    )


def scd2_apply_batch(
    spark: SparkSession, folder: str, at: datetime = LAST_RUN
) -> DataFrame:
    """Merge one nightly run into the product history and label inserted and closed versions."""
    before_df, after_df = _snapshot_before_and_after_run(
        spark, folder, "products", targets.PRODUCTS, at
    )
    return label_outcomes(
        before_df, after_df, targets.PRODUCTS.key, {"closed": [END]}, "unchanged"
    )


def scd2_six_hourly_load(
    spark: SparkSession, folder: str, step: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Load the product history every ``step`` to capture more price changes.

    Runs on the same day share a staging partition, and each overwrites only its own rows.
    """
    return build_loaded_warehouse(spark, folder, "products", step=step).read(
        targets.PRODUCTS
    )


def full_reload_users(
    spark: SparkSession, folder: str, at: datetime = LAST_RUN
) -> DataFrame:
    """Overwrite the users target with the current source state, including null-timestamp rows.

    This picks up changes that daily runs miss, such as those with a backdated ``update_ts``.
    The overwrite is atomic, so readers see either the old target or the new one.
    """
    warehouse = Warehouse.scratch(spark)
    daily.full_reload(warehouse, read_live_tables(spark, folder, "users"), at)
    return warehouse.read(targets.USERS)


def stage_incremental_run(
    spark: SparkSession, folder: str, at: datetime = datetime(2022, 9, 24)
) -> DataFrame:
    """Stage and return the actions from the day before ``at``, including duplicates."""
    warehouse = Warehouse.scratch(spark)
    load_config = LOADS["user_actions"]
    run = Runs.at(at)
    stage(warehouse, read_input(spark, folder, "src_user_actions"), load_config, run)
    return read_staged_batch(warehouse, load_config.table, run).drop(WRITTEN_AT)


def stage_backfill(
    spark: SparkSession,
    folder: str,
    first: datetime = FIRST_RUN,
    last: datetime = LAST_RUN,
) -> DataFrame:
    """Stage the order lines for a range of runs in one batch and summarise each load date.

    This avoids one source scan per day. Dates in the range with no rows are cleared and reported.
    """
    warehouse = Warehouse.scratch(spark)
    load_config = LOADS["order_items"]
    runs = Runs.between(first, last)
    stage(warehouse, read_input(spark, folder, "src_order_items"), load_config, runs)
    daily_stats_df = summarise(
        warehouse.read(load_config.table),
        ["load_date"],
        rows_staged=count("*"),
        order_count=count_distinct("order_id"),
        units=F.sum("product_quant"),
        first_time=F.min("creation_time"),
        last_time=F.max("creation_time"),
    )
    date_spine_df = runs.to_frame(spark).select(to_date(STAMP).alias("load_date"))
    return date_spine_df.join(daily_stats_df, "load_date", "left").fillna(0)


def stage_null_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Extract users with defaults for nulls, to compare with a warehouse without nullable columns.

    A null date becomes 1970-01-01 and a null gender the first label. ``defaults_used`` counts the
    defaulted values in each row.
    """
    sources = read_live_tables(spark, folder, "users")
    load_config = replace(LOADS["users"], null_as_default=True)
    staged_df = filter_valid(
        extract(sources["users"], load_config, daily.runs_covering(sources))
    )
    return staged_df.select(*targets.USERS.columns, "defaults_used")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all five tables and count the rejected rows per table, load date and reason.

    A spike in one reason usually points to a new release of the shop's application.
    """
    warehouse = Warehouse.scratch(spark)
    sources = read_live_tables(spark, folder)
    runs = daily.runs_covering(sources)
    run_concurrently(
        spark,
        (
            partial(stage, warehouse, sources[name], LOADS[name], runs)
            for name in sources
        ),
    )
    return daily.report_rejections(warehouse)


def users_merge_batch(
    spark: SparkSession, folder: str, since: datetime = CATCH_UP_FROM
) -> DataFrame:
    """Upsert the user changes written at or after ``since`` and label each key's outcome.

    ``outcome`` is inserted, updated (birth date or gender differs), touched (rewritten with
    the same values) or kept. The merged table is published atomically.
    """
    warehouse = Warehouse.scratch(spark)
    snapshots = []
    changes_df = read_input(spark, folder, "src_users").dropna(subset="update_ts")
    for batch_df in split_at_time(changes_df, since):
        warehouse.publish(merge_user_changes(warehouse, batch_df))
        snapshots.append(warehouse.read(USER_STATES))
    outcome_columns = {"updated": ["birth_date", "gender"], "touched": [WRITTEN_AT]}
    return label_outcomes(*snapshots, USER_STATES.key, outcome_columns, "kept").drop(
        WRITTEN_AT
    )


def orders_pack_with_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order header with its lines as aligned arrays, empty if it has none.

    Unlike the target, this is a left join from the headers, so orphan lines are dropped.
    """
    headers_df, order_items_df = read_inputs(
        spark, folder, "src_orders", "src_order_items"
    )
    cast_items_df = order_items_df.withColumn(
        "product_quant", col("product_quant").cast("int")
    )
    nested_orders_df = with_collected_arrays(
        headers_df, cast_items_df, "order_id", ORDER_ARRAYS
    )
    return nested_orders_df.withColumn("line_count", size("product_ids"))


def database_batch_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all order lines to a new database table and summarise the written rows per day.

    The table is created with its columns reversed, which is safe because they are matched by name.
    Unless ``spark.quayside.database.url`` is set, this uses a database embedded in the Spark
    process, which works only in local mode.
    """
    database = Database.from_settings(spark, create_embedded_db_url(spark))
    order_items_df = read_input(spark, folder, "src_order_items")
    table_name = database.new_name("order_items")
    database.create(
        table_name, order_items_df.select(*reversed(order_items_df.columns))
    )
    database.append(order_items_df, table_name)
    return summarise(
        database.read(table_name, "creation_time"),
        [to_date("creation_time").alias("creation_date")],
        row_count=count("*"),
        null_products=count_if(col("product_id").isNull()),
        order_count=count_distinct("order_id"),
        units=total("product_quant"),
    )


def _snapshot_before_and_after_run(
    spark: SparkSession, folder: str, source: str, target: Table, at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Load all earlier runs, then return snapshots of ``target`` before and after run ``at``."""
    warehouse = Warehouse.scratch(spark)
    sources = read_live_tables(spark, folder, source)
    daily.load(warehouse, sources, daily.runs_covering(sources).before(at))
    before_df = warehouse.read(target)
    daily.catch_up(warehouse, sources, at)
    return before_df, warehouse.read(target)
