"""Registry of streaming jobs and their source tables."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

from quayside.sources.inputs import repartition_if_small
from quayside.sources.warehouse import Warehouse
from quayside.streaming import events, loads
from quayside.streaming.batches import BYTES_PER_BATCH, read_landing_stream

STREAMS = {
    "stage_actions": (loads.stage_actions, "src_user_actions"),
    "upsert_users": (loads.upsert_users, "src_users"),
    "track_products": (loads.track_products, "src_products"),
    "pack_orders": (loads.pack_orders, "src_order_items"),
    "follow_sellers": (loads.follow_sellers, "api_sellers"),
    "pass_on_once": (events.pass_on_once, "src_user_actions"),
    "count_hourly": (events.count_hourly, "src_user_actions"),
    "find_quick_cancels": (events.find_quick_cancels, "src_user_actions"),
    "price_sales": (events.price_sales, "src_order_items"),
}

_PARSE_HEAVY_TABLES = {"api_sellers"}


def build_stream_writer(
    warehouse: Warehouse, name: str, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamWriter:
    """Build an unstarted writer for the stream ``name``, reading its raw table from ``folder``."""
    job, table = STREAMS[name]
    stream_df = read_landing_stream(warehouse.spark, folder, table, bytes_per_batch)
    return job(
        warehouse,
        (
            repartition_if_small(stream_df, folder, table)
            if table in _PARSE_HEAVY_TABLES
            else stream_df
        ),
    )
