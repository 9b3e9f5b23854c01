"""Replay quarantined actions with malformed labels, without rereading the source."""

from __future__ import annotations

from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import col, translate, trim

from quayside.operators.conform import TargetColumn
from quayside.operators.latest import upsert_rows
from quayside.operators.rules import REASON
from quayside.plans import targets
from quayside.plans.merge import merge_into, get_affected_partitions
from quayside.plans.staging import LOADS, WRITTEN_AT
from quayside.shop import ACTIONS
from quayside.sources.tables import TIMESTAMP_TYPE, append, overwrite
from quayside.sources.warehouse import Warehouse

# Conflicts between repaired and existing actions are resolved by source write time. This load
# propagates that timestamp to the target; rows loaded without it have the lowest precedence.
_SOURCE_WRITTEN_AT = TargetColumn(
    "source_written_at", TIMESTAMP_TYPE, source=WRITTEN_AT
)
LOAD = replace(
    LOADS["user_actions"], columns=(*LOADS["user_actions"].columns, _SOURCE_WRITTEN_AT)
)
TARGET = targets.USER_ACTIONS.with_columns({_SOURCE_WRITTEN_AT.name: TIMESTAMP_TYPE})
PRECEDENCE = (_SOURCE_WRITTEN_AT.name, "user_action", "user_id")


def replay_actions(warehouse: Warehouse) -> None:
    """Repair and merge quarantined actions whose labels are valid once trimmed and lowercased.

    The rows move from quarantine to staging and the target in one commit, so the replay is
    idempotent. All other rows stay quarantined with their rejection reason.
    """
    quarantine = warehouse.evolved(LOAD.quarantine)
    target = warehouse.evolved(TARGET)
    normalised_label = translate(trim("user_action"), ascii_uppercase, ascii_lowercase)
    is_repairable = (col(REASON) == "unknown_user_action") & normalised_label.isin(
        *ACTIONS
    )
    days = get_affected_partitions(
        quarantine, warehouse.read(quarantine).filter(is_repairable)
    )
    if not days:
        return
    quarantined_df = warehouse.read(quarantine, days)
    repaired_df = quarantined_df.filter(is_repairable).withColumns(
        {"user_action": normalised_label, _SOURCE_WRITTEN_AT.name: col(WRITTEN_AT)}
    )
    target_change = merge_into(
        warehouse,
        target,
        target.filled(targets.latest_actions(repaired_df)),
        lambda existing_df, batch_df: upsert_rows(
            existing_df, batch_df, target.key, PRECEDENCE
        ),
    )
    staging = warehouse.evolved(LOAD.table)
    quarantine_change = overwrite(
        quarantine, quarantined_df.filter(~is_repairable), days
    )
    warehouse.publish(
        quarantine_change, append(staging, staging.filled(repaired_df)), target_change
    )
