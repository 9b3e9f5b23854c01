"""Tables maintained from the source's change log (CDC), without daily load windows.

Each row stores its write timestamp, so out-of-order, late and duplicate batches are safe to apply.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from quayside.operators.history import with_record_end, build_versions
from quayside.operators.latest import get_latest_records
from quayside.operators.timeline import TimelinePartitioner
from quayside.plans import targets
from quayside.plans.merge import merge_history, upsert
from quayside.plans.staging import WRITTEN_AT
from quayside.sources.tables import TIMESTAMP_TYPE, TableChange, overwrite
from quayside.sources.warehouse import Warehouse

USER_STATES = replace(
    targets.USERS,
    name="target/user_states",
    columns={**targets.USER_COLUMNS, WRITTEN_AT: TIMESTAMP_TYPE},
    order=(WRITTEN_AT,),
)
PRODUCT_HISTORY = replace(
    targets.PRODUCTS,
    name="target/product_history",
    columns={**targets.VERSION_COLUMNS, WRITTEN_AT: TIMESTAMP_TYPE},
    order=(WRITTEN_AT,),
)


def get_product_versions(changes_df: DataFrame) -> DataFrame:
    """Return the most recently written version for each product and ``update_ts``."""
    return build_versions(changes_df, "product_id", "update_ts", [WRITTEN_AT])


def build_product_partitioner(changes_df: DataFrame) -> TimelinePartitioner:
    """Build a partitioner that mitigates skew from frequently updated products."""
    return TimelinePartitioner.measure(changes_df, "product_id", "update_ts")


def rebuild_product_history(
    changes_df: DataFrame, partitioner: TimelinePartitioner
) -> TableChange:
    """Build an overwrite of the product history from the full change log."""
    return overwrite(
        PRODUCT_HISTORY, with_record_end(get_product_versions(changes_df), partitioner)
    )


def merge_product_changes(warehouse: Warehouse, changes_df: DataFrame) -> TableChange:
    """Merge changes into the history. A late-arriving change splits the version it falls within."""
    return merge_history(warehouse, PRODUCT_HISTORY, get_product_versions(changes_df))


def merge_user_changes(warehouse: Warehouse, changes_df: DataFrame) -> TableChange:
    """Upsert the most recently written state for each user and registration date."""
    return upsert(
        warehouse,
        USER_STATES,
        get_latest_records(changes_df, USER_STATES.key, USER_STATES.order),
    )
