"""Streaming loads into staging and target tables. Each returns an unstarted stream writer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.times import load_date
from quayside.operators.arrays import collect_arrays, merge_arrays
from quayside.operators.conform import RAW_ROW, conform, get_quarantine_rows
from quayside.operators.latest import get_latest_records
from quayside.operators.rules import REASON, filter_valid
from quayside.plans import seller_feed, targets
from quayside.plans.change_logs import merge_product_changes, merge_user_changes
from quayside.plans.merge import merge_into
from quayside.plans.runs import STAMP
from quayside.plans.staging import LOADS
from quayside.shop import ORDER_ARRAYS
from quayside.sources.tables import TableChange, Table, append, by_id_range
from quayside.sources.warehouse import Warehouse
from quayside.streaming.batches import build_warehouse_writer

STAGED_ACTIONS = LOADS["user_actions"].table
PACKED_ORDERS = replace(
    targets.ORDERS,
    name="target/streamed_orders",
    columns=targets.ORDER_COLUMNS,
    order=(),
)
LATEST_RATINGS = Table(
    "target/latest_ratings",
    {
        **seller_feed.SELLERS.columns,
        "response_id": "bigint",
        "position": "int",
        "record_count": "bigint",
    },
    by_id_range("seller_id"),
    key=("seller_id",),
    order=(STAMP, *seller_feed.RECORD_PRECEDENCE),
)
REJECTED_RATINGS = replace(
    seller_feed.REJECTS, name="quarantine/streamed_sellers", partitioning=None
)


def get_quarantine_table(source: str) -> Table:
    """Return the quarantine table for rows rejected from a streaming source such as ``users``."""
    return Table(f"quarantine/streamed_{source}", {REASON: "string", RAW_ROW: "string"})


def stage_actions(warehouse: Warehouse, actions: DataFrame) -> DataStreamWriter:
    """Append each action, however late, to the staging partition that the daily load would use."""

    def append_to_staging(df: DataFrame) -> TableChange:
        return append(
            STAGED_ACTIONS, df.withColumn(STAMP, load_date(col("action_time")))
        )

    return _build_validated_writer(
        warehouse,
        actions,
        "user_actions",
        ["action_time"],
        append_to_staging,
        whole_seconds=True,
    )


def upsert_users(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Upsert the last-written record per user and registration date, regardless of arrival order."""
    return _build_validated_writer(
        warehouse,
        changes,
        "users",
        ["update_ts"],
        lambda df: merge_user_changes(warehouse, df),
    )


def track_products(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Maintain the SCD Type 2 product history. A late change splits the version it falls into."""

    def merge_batch(df: DataFrame) -> TableChange:
        return merge_product_changes(warehouse, df)

    return _build_validated_writer(
        warehouse, changes, "products", ["update_ts"], merge_batch
    )


def pack_orders(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Collect order lines into per-order arrays and merge them with the existing arrays."""
    key = PACKED_ORDERS.key

    def merge_order_arrays(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return merge_arrays(existing_df.unionByName(batch_df), key, ORDER_ARRAYS)

    def merge_batch(df: DataFrame) -> TableChange:
        return merge_into(
            warehouse,
            PACKED_ORDERS,
            collect_arrays(df, key, ORDER_ARRAYS),
            merge_order_arrays,
        )

    return _build_validated_writer(
        warehouse, lines, "order_items", list(key), merge_batch
    )


def follow_sellers(warehouse: Warehouse, responses: DataFrame) -> DataStreamWriter:
    """Maintain the latest rating and a running count of valid records for each seller."""
    table = LATEST_RATINGS

    def get_latest_ratings(df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, table.key, table.order, record_count=F.sum("record_count")
        )

    def build_changes(parsed_df: DataFrame) -> list[TableChange]:
        records_df = seller_feed.explode_records(
            seller_feed.nest_records(parsed_df)
        ).withColumn("record_count", lit(1))
        ratings_change = merge_into(
            warehouse,
            table,
            get_latest_ratings(records_df),
            lambda old, new: get_latest_ratings(old.unionByName(new)),
        )
        return [
            ratings_change,
            append(REJECTED_RATINGS, seller_feed.extract_rejects(parsed_df)),
        ]

    return build_warehouse_writer(
        seller_feed.parse(responses), warehouse, "sellers", build_changes, persist=True
    )


def _build_validated_writer(
    warehouse: Warehouse,
    stream_df: DataFrame,
    source: str,
    required_columns: list[str],
    load: Callable[[DataFrame], TableChange],
    whole_seconds: bool = False,
) -> DataStreamWriter:
    """Apply the daily load's checks plus ``required_columns``; load valid rows, quarantine the rest."""
    columns = [
        replace(
            c,
            nullable=c.name not in required_columns,
            whole_seconds=c.whole_seconds and whole_seconds,
        )
        for c in LOADS[source].columns
    ]

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        validated_df = conform(batch_df, columns)
        quarantine_change = append(
            get_quarantine_table(source), get_quarantine_rows(validated_df)
        )
        return [load(filter_valid(validated_df).drop(RAW_ROW)), quarantine_change]

    return build_warehouse_writer(stream_df, warehouse, source, build_changes)
