"""Order status derived from actions, and an incremental daily mart that handles late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, to_date, when

from quayside.operators.frames import summarise
from quayside.plans.merge import get_affected_partitions
from quayside.runtime import cached
from quayside.shop import ACTIONS, CANCEL, CREATE
from quayside.sources.tables import Table, by_day, overwrite
from quayside.sources.warehouse import Warehouse

_BY_ORDER_DATE = by_day("order_date", "order_date")

DAILY_ORDERS = Table(
    "mart/daily_orders",
    {"order_date": "date", "order_count": "bigint", "cancelled_orders": "bigint"},
    _BY_ORDER_DATE,
    key=("order_date",),
)
# Per-order state for incremental refreshes. The date is null if only cancels have arrived so far.
ORDER_STATES = Table(
    "mart/order_states",
    {"order_id": "bigint", "order_date": "date", "cancelled": "boolean"},
    _BY_ORDER_DATE,
)


def order_events(actions: DataFrame) -> DataFrame:
    """Return the create and cancel actions with a non-null order ID and timestamp."""
    return actions.dropna(subset=["order_id", "action_time"]).filter(
        col("action").isin(*ACTIONS)
    )


def action_time_if(action_type: str) -> Column:
    """Return ``action_time`` if the action matches ``action_type``, otherwise null."""
    return when(col("action") == action_type, col("action_time"))


def any_cancel() -> Column:
    """Return an aggregate that is true if the group contains a cancel action."""
    return count_if(col("action") == CANCEL) > 0


def first_create() -> Column:
    """Return an aggregate for the ``action_time`` and ``user_id`` of the earliest create.

    Ties are broken by the lowest ``user_id``, nulls last.
    """
    sort_key = struct(
        "action_time", col("user_id").isNull().alias("anonymous"), "user_id"
    )
    return F.min(when(action_time_if(CREATE).isNotNull(), sort_key))


def cancelled_orders(actions: DataFrame) -> DataFrame:
    """Return the distinct IDs of cancelled orders, including cancels with a null timestamp."""
    return (
        actions.filter(col("action") == CANCEL).select("order_id").dropna().distinct()
    )


def statuses(headers: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the buyer and final status to each header. A cancel counts even before its create."""
    lifecycles = summarise(
        order_events(actions),
        ["order_id"],
        user_id=first_create()["user_id"],
        created_at=first_create()["action_time"],
        cancelled_at=F.min(action_time_if(CANCEL)),
        status=when(any_cancel(), "cancelled").otherwise("created"),
    )
    return headers.join(lifecycles, "order_id", "left").fillna({"status": "unknown"})


def refresh_daily_orders(warehouse: Warehouse, new_actions: DataFrame) -> None:
    """Merge new actions into the mart, overwriting only the affected date partitions.

    A late-arriving action may cancel an old order or move it to an earlier date. The merge is
    idempotent: replaying actions has no effect.
    """
    with cached(
        _aggregate_states(_events_to_states(order_events(new_actions)))
    ) as updates:
        existing_states = warehouse.read(ORDER_STATES).join(
            updates, "order_id", "left_semi"
        )
        partitions = get_affected_partitions(
            ORDER_STATES, existing_states.unionByName(updates)
        )
        with cached(
            _aggregate_states(
                warehouse.read(ORDER_STATES, partitions).unionByName(updates)
            )
        ) as states:
            daily_counts = summarise(
                states.dropna(subset="order_date"),
                ["order_date"],
                order_count=count("*"),
                cancelled_orders=count_if("cancelled"),
            )
            warehouse.publish(
                overwrite(ORDER_STATES, states, partitions),
                overwrite(DAILY_ORDERS, daily_counts, partitions),
            )


def _events_to_states(events: DataFrame) -> DataFrame:
    return events.select(
        "order_id",
        to_date(action_time_if(CREATE)).alias("order_date"),
        (col("action") == CANCEL).alias("cancelled"),
    )


def _aggregate_states(partial_states: DataFrame) -> DataFrame:
    return summarise(
        partial_states,
        ["order_id"],
        order_date=F.min("order_date"),
        cancelled=bool_or("cancelled"),
    )
