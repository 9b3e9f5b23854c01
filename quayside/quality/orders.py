"""Consistency checks across order headers, lines, actions and the target orders table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    size,
    to_date,
    when,
)

from quayside.functions.times import whole_seconds
from quayside.marts.orders import any_cancel, order_events, action_time_if
from quayside.operators.conform import conform
from quayside.operators.frames import summarise, total, union_all
from quayside.operators.rules import REASON, first_failure_reason
from quayside.plans.staging import LOADS
from quayside.plans.targets import ORDERS, USER_ACTIONS
from quayside.shop import CANCEL, CREATE


def reconcile(headers: DataFrame, lines: DataFrame, target: DataFrame) -> DataFrame:
    """Reconcile daily counts of source headers and lines against the ``target`` orders."""

    def aggregate_by_day(df: DataFrame, **metrics: Column) -> DataFrame:
        return summarise(
            df, [to_date("creation_time").alias("creation_date")], **metrics
        )

    truncated_headers = headers.withColumn(
        "creation_time", whole_seconds(col("creation_time"))
    )
    unmatched_headers = truncated_headers.join(target, list(ORDERS.key), "left_anti")
    validated_lines = conform(lines, LOADS["order_items"].columns)
    counts = union_all(
        [
            aggregate_by_day(headers, headers=count("*")),
            aggregate_by_day(
                validated_lines, source_lines=count("*"), rejected_lines=count(REASON)
            ),
            aggregate_by_day(
                target,
                target_orders=count("*"),
                target_lines=F.sum(size("product_ids")),
            ),
            aggregate_by_day(unmatched_headers, headers_missing=count("*")),
        ]
    )
    return summarise(
        counts, ["creation_date"], **{name: total(name) for name in counts.columns[1:]}
    )


def find_header_mismatches(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders with no lines, no header, or line timestamps that differ from the header's."""
    is_header = col("is_header")
    combined = union_all(
        df.select("order_id", "creation_time", lit(df is headers).alias("is_header"))
        for df in (headers, lines)
    )
    per_timestamp = summarise(
        combined.filter(col("order_id").isNotNull()),
        ["order_id", "creation_time"],
        is_header=bool_or(is_header),
        lines=count_if(~is_header),
    )
    has_header = bool_or(is_header)
    mismatch_count = when(has_header, total(when(~is_header, col("lines")))).otherwise(
        0
    )
    return summarise(
        per_timestamp,
        ["order_id"],
        problem=first_failure_reason(
            no_header=~has_header,
            no_lines=F.sum("lines") == 0,
            time_differs=mismatch_count > 0,
        ),
        header_time=F.max(when(is_header, col("creation_time"))),
        line_count=F.sum("lines"),
        differing_lines=mismatch_count,
    ).filter(col("problem").isNotNull())


def find_invalid_sequences(actions: DataFrame) -> DataFrame:
    """Return orders whose actions violate the order lifecycle, with a flag per violation."""
    created_at = F.min(action_time_if(CREATE))
    cancelled_at = F.min(action_time_if(CANCEL))
    violations = {
        "missing_create": created_at.isNull(),
        "cancel_first": cancelled_at < created_at,
        "several_creates": F.max(action_time_if(CREATE)) > created_at,
        "several_users": F.max("user_id") > F.min("user_id"),
    }
    flagged = summarise(order_events(actions), ["order_id"], **violations).fillna(False)
    return flagged.filter(greatest(*violations))


def find_key_collisions(actions: DataFrame) -> DataFrame:
    """Return target keys shared by distinct actions, where deduplication on load loses data."""
    timestamped = actions.filter(col("action_time").isNotNull())
    truncated = timestamped.withColumn("action_time", whole_seconds(col("action_time")))
    variants = summarise(
        truncated, [*USER_ACTIONS.key, "user_id", "action"], rows=count("*")
    )
    any_create = count_if(col("action") == CREATE) > 0
    return summarise(
        variants,
        USER_ACTIONS.key,
        row_count=F.sum("rows"),
        variants=count("*"),
        create_and_cancel=any_create & any_cancel(),
    ).filter(col("variants") > 1)
