"""Target tables of the daily load and the transformations that build them from staging."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from quayside.operators.arrays import collect_arrays, explode_arrays
from quayside.operators.history import END, START
from quayside.operators.latest import get_latest_records, get_latest_range_partitioned
from quayside.plans.merge import (
    BY_END_MONTH,
    merge_history,
    upsert,
    delete_and_upsert,
    filter_by_keys,
)
from quayside.plans.progress import any_run_loaded
from quayside.plans.runs import STAMP, Runs
from quayside.plans.staging import LOADS, WRITTEN_AT, TableLoad
from quayside.runtime import materialise
from quayside.shop import ORDER_ARRAYS
from quayside.sources.tables import (
    TIMESTAMP_TYPE,
    TableChange,
    Table,
    by_day,
    by_id_range,
)
from quayside.sources.warehouse import Warehouse

USER_COLUMNS = {
    "user_id": "bigint",
    "birth_date": "date",
    "gender": "string",
    "reg_date": "date",
    "update_ts": TIMESTAMP_TYPE,
}
ACTION_COLUMNS = {
    "user_id": "bigint",
    "order_id": "bigint",
    "user_action": "string",
    "action_time": TIMESTAMP_TYPE,
}
ORDER_COLUMNS = {
    "order_id": "bigint",
    "creation_time": TIMESTAMP_TYPE,
    "product_ids": "array<bigint>",
    "product_quant": "array<int>",
}
VERSION_COLUMNS = {
    "product_id": "bigint",
    "name": "string",
    "price": "int",
    START: TIMESTAMP_TYPE,
    END: TIMESTAMP_TYPE,
}

USERS = Table(
    "target/users",
    {**USER_COLUMNS, STAMP: TIMESTAMP_TYPE},
    by_id_range("user_id"),
    key=("user_id", "reg_date"),
    order=(STAMP,),
)
USER_ACTIONS = Table(
    "target/user_actions",
    {**ACTION_COLUMNS, STAMP: TIMESTAMP_TYPE},
    by_day("action_date", "action_time"),
    key=("order_id", "action_time"),
    order=(STAMP,),
)
ORDERS = Table(
    "target/orders",
    {**ORDER_COLUMNS, STAMP: TIMESTAMP_TYPE},
    by_day("creation_date", "creation_time"),
    key=("order_id", "creation_time"),
    order=(STAMP,),
)
PRODUCTS = Table(
    "target/products",
    {**VERSION_COLUMNS, STAMP: TIMESTAMP_TYPE},
    BY_END_MONTH,
    key=("product_id", START),
    order=(STAMP,),
)

# Tie-breakers for actions with the same target key within a run; the highest value is kept.
ACTION_PRECEDENCE = (WRITTEN_AT, "user_action", "user_id")


def latest_users(staged: DataFrame) -> DataFrame:
    """Return the latest row per user and registration date. A corrected date yields two rows."""
    return get_latest_records(staged, USERS.key, [STAMP])


def latest_actions(staged: DataFrame, ranges: Sequence[str] = ()) -> DataFrame:
    """Deduplicate actions by order and time.

    The key excludes the user and action type, so distinct actions can be dropped.
    """
    return get_latest_range_partitioned(
        staged, USER_ACTIONS.key, [STAMP, *ACTION_PRECEDENCE], ranges
    )


def packed_orders(staged_lines: DataFrame, ranges: Sequence[str] = ()) -> DataFrame:
    """Collect order lines into arrays, grouped by order and time.

    Headers are not used, so orders without lines are omitted.
    """
    return collect_arrays(staged_lines, [*ORDERS.key, STAMP], ORDER_ARRAYS, ranges)


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode order arrays into lines, each with a 1-based ``line_pos`` and the ``line_count``."""
    with_line_count = orders.withColumn("line_count", size("product_ids"))
    lines = explode_arrays(with_line_count, ORDER_ARRAYS, position="line_pos")
    return lines.select(*ORDERS.key, "line_pos", *ORDER_ARRAYS.values(), "line_count")


def opened_versions(staged: DataFrame) -> DataFrame:
    """Open an SCD Type 2 version per staged product, even if its name and price are unchanged."""
    return staged.withColumnRenamed("update_ts", START).dropna(subset=START)


@dataclass(frozen=True)
class Target:
    """A target table, built from ``source`` by ``from_staged`` once ``also_needs`` is staged.

    For date-partitioned tables, ``ranges`` lists the key columns with the timestamp first.
    ``from_staged`` can range-partition on them so that the initial load, which is the largest,
    needs only one shuffle.
    """

    table: Table
    source: str
    from_staged: Callable[..., DataFrame]
    also_needs: tuple[str, ...] = ()
    ranges: tuple[str, ...] = ()

    @property
    def needs(self) -> tuple[str, ...]:
        return (self.source, *self.also_needs)

    @property
    def is_history(self) -> bool:
        return END in self.table.columns

    def table_for(self, warehouse: Warehouse, load: TableLoad) -> Table:
        """Return the table with its schema extended by columns from ``load`` or earlier loads.

        Columns added to order lines stay in staging, since an order has many lines.
        """
        built_in = LOADS[self.source].table.columns
        added = {
            column.name: column.type
            for column in load.columns
            if column.name not in built_in
        }
        return warehouse.evolved(
            self.table.with_columns({} if self.table is ORDERS else added)
        )

    def rows_of(self, staged: DataFrame, range_partitioned: bool = False) -> DataFrame:
        """Transform staged rows into target rows, filling missing built-in columns with null."""
        staged = LOADS[self.source].table.filled(staged)
        return (
            self.from_staged(staged, self.ranges)
            if range_partitioned
            else self.from_staged(staged)
        )

    def merge(
        self,
        warehouse: Warehouse,
        load: TableLoad,
        staged: DataFrame,
        runs: Runs,
        filter_released: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> TableChange:
        """Merge the ``staged`` batch and delete stale rows from earlier loads of the same ``runs``.

        A deleted row is replaced by the latest row for its key that is still in staging and
        passes ``filter_released``, if any.
        """
        table = self.table_for(warehouse, load)
        range_partitioned = bool(self.ranges) and not warehouse.partitions(table)
        batch = table.filled(self.rows_of(staged, range_partitioned))
        if self.is_history:
            return merge_history(warehouse, table, batch.drop(END), runs)
        if load.one_state_per and any_run_loaded(warehouse, table, runs):
            existing = warehouse.read(table).filter(runs.include(col(STAMP)))
            stale_keys = materialise(
                existing.select(*table.key).subtract(batch.select(*table.key))
            )
            if not stale_keys.isEmpty():
                fallback = filter_released(
                    filter_by_keys(
                        warehouse.read(warehouse.evolved(load.table)), stale_keys
                    )
                )
                updates = batch.unionByName(
                    self.rows_of(fallback), allowMissingColumns=True
                )
                return delete_and_upsert(warehouse, table, updates, stale_keys)
        return replace(upsert(warehouse, table, batch), laid_out=range_partitioned)


TARGETS = (
    Target(USERS, "users", latest_users),
    Target(
        USER_ACTIONS, "user_actions", latest_actions, ranges=("action_time", "order_id")
    ),
    Target(
        ORDERS,
        "order_items",
        packed_orders,
        also_needs=("orders",),
        ranges=("creation_time", "order_id"),
    ),
    Target(PRODUCTS, "products", opened_versions),
)
