"""Assign dense ids starting at 1 to users and orders, and update their foreign keys to match."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quayside.operators.joins import lookup
from quayside.operators.numbering import add_dense_ids
from quayside.operators.rules import REASON, filter_valid, apply_rules, filter_rejected
from quayside.plans.daily import Sources
from quayside.runtime import run_concurrently
from quayside.sources.inputs import INPUT_COLUMNS
from quayside.sources.tables import TableChange, Table, overwrite
from quayside.sources.warehouse import Warehouse

# The parent table of each id column, and the id columns in each table.
PARENT_TABLE_BY_KEY = {"user_id": "users", "order_id": "orders"}
ID_COLUMNS_BY_TABLE = {
    "users": ("user_id",),
    "orders": ("order_id",),
    "order_items": ("order_id",),
    "user_actions": ("user_id", "order_id"),
}

_RENUMBERED_MARK = "user and order ids: renumbered"


def get_mapping_table(key: str) -> Table:
    """Return the table that maps each original ``user_id`` or ``order_id`` to its new value."""
    return Table(f"source/new_{key}s", {f"original_{key}": "bigint", key: "bigint"})


def get_renumbered_table(name: str) -> Table:
    """Return the renumbered table for a source, which keeps each old id as ``original_<id>``."""
    original_id_cols = {
        f"original_{key}": "bigint" for key in ID_COLUMNS_BY_TABLE[name]
    }
    return Table(
        f"source/gapless_{name}", {**INPUT_COLUMNS[f"src_{name}"], **original_id_cols}
    )


def get_orphan_table(name: str) -> Table:
    """Return the quarantine table for source rows that reference a missing parent."""
    return Table(
        f"quarantine/gapless_{name}",
        {**get_renumbered_table(name).columns, REASON: "string"},
    )


def renumber_users_and_orders(warehouse: Warehouse, sources: Sources) -> None:
    """Replace each user and order id with its rank, and rewrite the four tables in one commit.

    All ids are remapped at once, and null foreign keys stay null. Subsequent calls are no-ops.
    """
    if warehouse.mark(_RENUMBERED_MARK):
        return

    def build_mapping(key: str) -> TableChange:
        ids_df = sources[PARENT_TABLE_BY_KEY[key]].select(
            col(key).alias(f"original_{key}")
        )
        return overwrite(
            get_mapping_table(key), add_dense_ids(ids_df, f"original_{key}", key)
        )

    def build_changes(name: str) -> list[TableChange]:
        remapped_df = _with_new_ids(warehouse, sources[name], ID_COLUMNS_BY_TABLE[name])
        changes = [overwrite(get_renumbered_table(name), filter_valid(remapped_df))]
        is_parent = name in PARENT_TABLE_BY_KEY.values()
        return (
            changes
            if is_parent
            else [
                *changes,
                overwrite(get_orphan_table(name), filter_rejected(remapped_df)),
            ]
        )

    warehouse.publish(
        *run_concurrently(
            warehouse.spark,
            (partial(build_mapping, key) for key in PARENT_TABLE_BY_KEY),
        )
    )
    changes_per_table = run_concurrently(
        warehouse.spark, (partial(build_changes, name) for name in ID_COLUMNS_BY_TABLE)
    )
    warehouse.publish(
        *(change for changes in changes_per_table for change in changes),
        marks={_RENUMBERED_MARK: True},
    )


def _with_new_ids(
    warehouse: Warehouse, df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    for key in keys:
        original_col = f"original_{key}"
        mapping_df = warehouse.read(get_mapping_table(key))
        df = lookup(df.withColumnRenamed(key, original_col), mapping_df, original_col)
        df = apply_rules(
            df, **{f"unknown_{key}": col(original_col).isNotNull() & col(key).isNull()}
        )
    return df
