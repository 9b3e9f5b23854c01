"""Queries that run a streaming job until it has consumed all landed files.

Each returns its stream's sink table. The result is independent of micro-batch boundaries, file
order and stream restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.change_logs import (
    PRODUCT_HISTORY,
    USER_STATES,
    merge_product_changes,
)
from quayside.plans.runs import STAMP
from quayside.plans.seller_feed import RECORD_PRECEDENCE
from quayside.plans.staging import WRITTEN_AT
from quayside.sources.inputs import read_input
from quayside.sources.warehouse import Warehouse
from quayside.streaming import events, loads
from quayside.streaming.batches import run_available_now
from quayside.streaming.jobs import build_stream_writer


def stream_stage_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream actions into staging by load date, writing each source row exactly once.

    A late-arriving action gets the load date that a daily batch run would have assigned.
    """
    staged = _consume_stream(spark, folder, "stage_actions").read(loads.STAGED_ACTIONS)
    return staged.drop(WRITTEN_AT, STAMP)


def stream_users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert users from a change stream, keeping the latest write per key.

    Each row stores its write timestamp, so an out-of-order change cannot overwrite a newer one.
    """
    return _consume_stream(spark, folder, "upsert_users").read(USER_STATES)


def stream_products_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the SCD Type 2 product history from a change stream, including late changes."""
    return (
        _consume_stream(spark, folder, "track_products")
        .read(PRODUCT_HISTORY)
        .drop(WRITTEN_AT)
    )


def stream_orders_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain packed orders from a stream of order lines that arrive at different times."""
    return _consume_stream(spark, folder, "pack_orders").read(loads.PACKED_ORDERS)


def stream_seller_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Update each seller's latest rating and valid record count as responses land."""
    ratings = _consume_stream(spark, folder, "follow_sellers").read(
        loads.LATEST_RATINGS
    )
    return ratings.drop(*RECORD_PRECEDENCE)


def stream_action_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate actions, even when retries redeliver them weeks apart."""
    return _consume_stream(spark, folder, "pass_on_once").read(events.DISTINCT_ACTIONS)


def stream_hourly_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Count creates and cancels per event-time hour, counting late rows separately.

    A row is late if the source wrote it more than a day after its event time. No rows are dropped.
    """
    return _consume_stream(spark, folder, "count_hourly").read(events.HOURLY_ACTIONS)


def stream_quick_cancels(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders cancelled within 30 minutes of creation, regardless of event arrival order."""
    return _consume_stream(spark, folder, "find_quick_cancels").read(
        events.QUICK_CANCELS
    )


def stream_priced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly revenue from streamed order lines, priced from the stored product history."""
    warehouse = Warehouse.scratch(spark)
    warehouse.publish(
        merge_product_changes(warehouse, read_input(spark, folder, "src_products"))
    )
    run_available_now(build_stream_writer(warehouse, "price_sales", folder))
    return warehouse.read(events.HOURLY_SALES)


def _consume_stream(spark: SparkSession, folder: str, stream: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_available_now(build_stream_writer(warehouse, stream, folder))
    return warehouse
