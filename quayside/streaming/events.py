"""Streaming jobs for user action and sales events. Each returns an unstarted stream writer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.times import (
    DAY,
    hour_start,
    interval,
    period_start,
    seconds_between,
)
from quayside.marts.orders import order_events
from quayside.marts.sales import hourly_sales
from quayside.operators.frames import summarise
from quayside.operators.joins import split_by_keys
from quayside.operators.latest import find_new_rows
from quayside.plans.change_logs import PRODUCT_HISTORY
from quayside.plans.merge import (
    read_history_as_of,
    merge_into,
    get_affected_partitions,
    upsert,
)
from quayside.shop import ACTIONS, CANCEL, CREATE
from quayside.sources.tables import TIMESTAMP_TYPE, TableChange, Table, append, by_day
from quayside.sources.warehouse import Warehouse
from quayside.streaming.batches import build_warehouse_writer

LATENESS_THRESHOLD = timedelta(hours=24)
QUICK_CANCEL_WINDOW = timedelta(minutes=30)

_BY_ACTION_DATE = by_day("action_date", "action_time")
_SALES_METRICS = ("line_count", "units", "revenue", "unpriced_lines")

DISTINCT_ACTIONS = Table(
    "target/distinct_actions",
    {
        "user_id": "bigint",
        "order_id": "bigint",
        "action": "string",
        "action_time": TIMESTAMP_TYPE,
    },
    _BY_ACTION_DATE,
)
ORDER_EVENTS = Table(
    "target/order_events",
    {"order_id": "bigint", "action": "string", "action_time": TIMESTAMP_TYPE},
    _BY_ACTION_DATE,
)
QUICK_CANCELS = Table(
    "mart/quick_cancels",
    {
        "order_id": "bigint",
        "created_at": TIMESTAMP_TYPE,
        "cancelled_at": TIMESTAMP_TYPE,
        "wait_seconds": "bigint",
    },
)
HOURLY_ACTIONS = Table(
    "mart/hourly_actions",
    {
        "hour_start": TIMESTAMP_TYPE,
        "user_action": "string",
        "on_time_rows": "bigint",
        "late_rows": "bigint",
    },
    key=("hour_start", "user_action"),
)
HOURLY_SALES = Table(
    "mart/hourly_sales",
    {"hour_start": TIMESTAMP_TYPE, **dict.fromkeys(_SALES_METRICS, "bigint")},
    key=("hour_start",),
)


def pass_on_once(warehouse: Warehouse, actions: DataFrame) -> DataStreamWriter:
    """Deduplicate and append actions that have an event time, however late duplicates arrive."""
    table = DISTINCT_ACTIONS

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        existing_df = _read_candidate_rows(warehouse, table, batch_df, batch_df.columns)
        return [append(table, find_new_rows(batch_df, existing_df))]

    valid_df = actions.dropna(subset="action_time").select(*table.columns)
    return build_warehouse_writer(
        valid_df, warehouse, "distinct_actions", build_changes
    )


def count_hourly(warehouse: Warehouse, actions: DataFrame) -> DataStreamWriter:
    """Count creates and cancels per event-time hour, split into on-time and over 24 hours late.

    The running counts are kept in Spark's state store, which grows by two small rows per hour.
    """
    event_time = col("action_time")
    is_late = col("written_at") > event_time + interval(LATENESS_THRESHOLD)
    counts_df = summarise(
        actions.filter(event_time.isNotNull() & col("action").isin(*ACTIONS)),
        [
            hour_start(event_time).alias("hour_start"),
            col("action").alias("user_action"),
        ],
        on_time_rows=count_if(~is_late),
        late_rows=count_if(is_late),
    )

    def build_changes(updates_df: DataFrame) -> list[TableChange]:
        return [upsert(warehouse, HOURLY_ACTIONS, updates_df)]

    writer = build_warehouse_writer(
        counts_df, warehouse, "hourly_actions", build_changes, persist=True
    )
    return writer.outputMode("update")


def find_quick_cancels(
    warehouse: Warehouse, actions: DataFrame, within: timedelta = QUICK_CANCEL_WINDOW
) -> DataStreamWriter:
    """Emit each create/cancel pair of an order once, if the cancel is at most ``within`` later.

    Events may arrive out of order. Each batch is compared only with nearby date partitions.
    """

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        existing_df = _read_candidate_rows(
            warehouse, ORDER_EVENTS, batch_df, ["order_id"], days=within // DAY + 1
        )
        new_df = find_new_rows(batch_df, existing_df).withColumn("is_new", lit(True))
        combined_df = existing_df.withColumn("is_new", lit(False)).union(new_df)
        return [
            append(ORDER_EVENTS, new_df),
            append(QUICK_CANCELS, _find_new_matches(combined_df, within)),
        ]

    events_df = order_events(actions).select(*ORDER_EVENTS.columns)
    return build_warehouse_writer(events_df, warehouse, "quick_cancels", build_changes)


def price_sales(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Price order lines from the product history and add them to the hourly sales metrics.

    Each batch reads only the product versions valid during its time range. Lines are never
    repriced, so the history must be up to date before they are processed.
    """
    if not warehouse.revision(PRODUCT_HISTORY):
        raise RuntimeError(f"There is no {PRODUCT_HISTORY.name} to take prices from")

    def sum_metrics(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        aggregations = {metric: F.sum(metric) for metric in _SALES_METRICS}
        return summarise(
            existing_df.unionByName(batch_df), HOURLY_SALES.key, **aggregations
        )

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        min_ts, max_ts = batch_df.agg(
            F.min("creation_time"), F.max("creation_time")
        ).first()
        if min_ts is None:
            return []
        warehouse.refresh()
        versions_df = read_history_as_of(
            warehouse, PRODUCT_HISTORY, min_ts, through=max_ts
        )
        return [
            merge_into(
                warehouse,
                HOURLY_SALES,
                hourly_sales(batch_df, versions_df),
                sum_metrics,
            )
        ]

    return build_warehouse_writer(
        lines.drop("order_id"), warehouse, "hourly_sales", build_changes
    )


def _read_candidate_rows(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    join_keys: list[str],
    days: int = 0,
) -> DataFrame:
    """Read existing rows within ``days`` of the batch's dates that may match on ``join_keys``."""
    if not warehouse.partitions(table):
        return warehouse.read(table)
    batch_dates = get_affected_partitions(table, batch_df)
    candidate_dates = {
        day + offset * DAY for day in batch_dates for offset in range(-days, days + 1)
    }
    candidates_df, _ = split_by_keys(
        warehouse.read(table, candidate_dates), batch_df, join_keys
    )
    return candidates_df


def _find_new_matches(events_df: DataFrame, within: timedelta) -> DataFrame:
    """Return matching create/cancel pairs in which at least one event is new.

    Events are binned into time slots of length ``within``, and each cancel is joined to creates in
    the same or previous slot. This avoids a full self-join for orders with very many events.
    """
    event_time = col("action_time")
    binned_df = events_df.withColumn("slot", period_start(event_time, within))
    creates_df = binned_df.filter(col("action") == CREATE).select(
        "order_id",
        "slot",
        event_time.alias("created_at"),
        col("is_new").alias("new_create"),
    )
    candidate_slots = explode(array("slot", col("slot") - interval(within)))
    cancels_df = binned_df.filter(col("action") == CANCEL).select(
        "order_id",
        candidate_slots.alias("slot"),
        event_time.alias("cancelled_at"),
        "is_new",
    )
    created_at = col("created_at")
    cancelled_at = col("cancelled_at")
    return (
        creates_df.join(cancels_df, ["order_id", "slot"])
        .filter(col("new_create") | col("is_new"))
        .filter(cancelled_at.between(created_at, created_at + interval(within)))
        .withColumn("wait_seconds", seconds_between(created_at, cancelled_at))
    )
