"""Data quality checks and statistics for the archive and the live source."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.functions.archive_text import MISSING_MARKERS
from quayside.operators.frames import labelled_union, union_all
from quayside.operators.keys import find_gap_ranges, missing_parents
from quayside.plans import daily, targets
from quayside.plans.archive_files import FILES, ORDERS_FILE, USERS_FILE, ArchiveFile
from quayside.plans.merge import upsert
from quayside.plans.runs import STAMP
from quayside.plans.staging import LOADS, stage
from quayside.quality import constraints, gate, orders, statistics, volume
from quayside.queries.common import LAST_DAY, build_loaded_warehouse
from quayside.runtime import run_concurrently
from quayside.shop import ACTIONS, GENDERS
from quayside.sources.csv_files import LINE_NO
from quayside.sources.inputs import read_input, read_inputs, read_live_tables
from quayside.sources.warehouse import Warehouse

# Foreign keys in the live source, as (child table, key column, parent table).
FOREIGN_KEYS = {
    "item_order": ("src_order_items", "order_id", "src_orders"),
    "item_product": ("src_order_items", "product_id", "src_products"),
    "action_user": ("src_user_actions", "user_id", "src_users"),
    "action_order": ("src_user_actions", "order_id", "src_orders"),
}

# Each table's enum column and its allowed values.
DOMAINS = {
    "csv_users": ("gender", GENDERS + MISSING_MARKERS),
    "src_users": ("gender", GENDERS),
    "csv_user_actions": ("action", ACTIONS + MISSING_MARKERS),
    "src_user_actions": ("action", ACTIONS),
}

# Column type limits in the shop's legacy schema: unsigned integer ranges and string lengths.
_UINT8 = (0, 2**8 - 1)
_UINT16 = (0, 2**16 - 1)
_UINT32 = (0, 2**32 - 1)
LIMITS = {
    "src_users": {"user_id": _UINT32, "gender": (0, 6)},
    "src_products": {"product_id": _UINT16, "price": _UINT32, "name": (0, 50)},
    "src_order_items": {
        "order_id": _UINT32,
        "product_id": _UINT16,
        "product_quant": _UINT8,
    },
    "src_user_actions": {"user_id": _UINT32, "order_id": _UINT32, "action": (0, 20)},
}


def pk_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate primary keys in the archive.

    ``variants`` distinguishes exact duplicates from conflicting rows.
    """
    reports = {
        file.input_name: constraints.find_key_violations(
            read_input(spark, folder, file.input_name), file.key, LINE_NO
        )
        for file in FILES
        if file.key
    }
    return labelled_union("table_name", reports)


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values in the live source that have no parent row.

    Returns one row per foreign key and missing id, with the number of referencing rows. Null
    keys are ignored.
    """
    read_table = partial(read_input, spark, folder)
    checks = (
        partial(missing_parents, read_table(child), key, read_table(parent))
        for child, key, parent in FOREIGN_KEYS.values()
    )
    return labelled_union(
        "reference_name", dict(zip(FOREIGN_KEYS, run_concurrently(spark, checks)))
    )


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find genders and actions that are not among the warehouse's allowed values.

    Matching is sensitive to case, whitespace and homoglyphs. Empty strings and ``NaN`` are
    treated as null in the archive only.
    """
    reports = {
        table: constraints.find_unknown_labels(
            read_input(spark, folder, table), column, allowed
        )
        for table, (column, allowed) in DOMAINS.items()
    }
    return labelled_union("table_name", reports)


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Check numeric values and string lengths against their declared column type limits.

    Returns one row per column, even if it has no violations. This shows which data a narrower
    schema would overflow or truncate.
    """
    reports = {
        table: constraints.count_limit_violations(
            read_input(spark, folder, table), limits
        )
        for table, limits in LIMITS.items()
    }
    return labelled_union("table_name", reports)


def key_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in archived user and order ids, and count the actions referencing each gap.

    This shows the cost and benefit of filling the gaps without generating a row per id.
    """

    def read_ids(table: str, parent: ArchiveFile) -> DataFrame:
        label = lit(parent.input_name).alias("table_name")
        return read_input(spark, folder, table).select(
            label, col(parent.key).alias("id")
        )

    files = (USERS_FILE, ORDERS_FILE)
    existing_ids = union_all(read_ids(file.input_name, file) for file in files)
    referenced_ids = union_all(read_ids("csv_user_actions", file) for file in files)
    gaps = find_gap_ranges(existing_ids, referenced_ids, "table_name", "id")
    return gaps.withColumnRenamed("child_rows", "action_rows")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return exact statistics for every column of the five live tables.

    Min and max are numeric: length for strings, days since the epoch for dates, and microseconds
    since the epoch for timestamps.
    """
    warehouse = Warehouse.scratch(spark)
    tables = {f"src_{name}": df for name, df in read_live_tables(spark, folder).items()}
    warehouse.publish(
        upsert(warehouse, statistics.PROFILES, statistics.profile_tables(tables))
    )
    return warehouse.read(statistics.PROFILES)


def stage_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all actions without validation, then run the pre-load quality gate on each day.

    A row is invalid unless its user, order and action type are all known. Days with more than
    2 percent invalid rows are held in staging; the others release their valid rows.
    """
    warehouse = Warehouse.scratch(spark)
    load = LOADS["user_actions"].verbatim()
    actions, *parents = read_inputs(
        spark, folder, "src_user_actions", "src_users", "src_orders"
    )
    runs = daily.runs_covering({load.name: actions})
    stage(warehouse, actions, load, runs)
    gate.gate_actions(warehouse, *parents, runs)
    return warehouse.read(gate.VERDICTS).drop(STAMP)


def orders_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Load all orders and report, per day, the headers and lines missing from the target.

    For each day, source lines equal rejected lines plus the lines packed in the target.
    """
    target = build_loaded_warehouse(spark, folder, "orders", "order_items").read(
        targets.ORDERS
    )
    return orders.reconcile(
        *read_inputs(spark, folder, "src_orders", "src_order_items"), target
    )


def order_header_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose header and lines are inconsistent.

    ``problem`` is no_lines, no_header or time_differs.
    """
    return orders.find_header_mismatches(
        *read_inputs(spark, folder, "src_orders", "src_order_items")
    )


def action_sequence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose actions do not form a valid order lifecycle.

    Flags a cancel without a create, a cancel before the create, creates with different
    timestamps, and multiple users.
    """
    return orders.find_invalid_sequences(read_input(spark, folder, "src_user_actions"))


def action_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct actions that collide on the target key, causing data loss on load."""
    return orders.find_key_collisions(read_input(spark, folder, "src_user_actions"))


def load_volume_anomalies(
    spark: SparkSession,
    folder: str,
    first: date = date(2022, 9, 15),
    last: date = LAST_DAY,
) -> DataFrame:
    """Count orders per hour, flagging outages and spikes against the previous two weeks."""
    headers = read_input(spark, folder, "src_orders")
    hourly_counts = volume.detect_hourly_anomalies(
        headers, "creation_time", first, last
    )
    return hourly_counts.withColumnRenamed("row_count", "order_count")


def approx_daily_distincts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders and products per load date and overall from stored daily sketches.

    The overall rows have a null date and are computed from the sketches, without a rescan.
    """
    warehouse = Warehouse.scratch(spark)
    lines = read_input(spark, folder, "src_order_items")
    sketches = statistics.sketch_by_load_date(
        lines, "creation_time", ["order_id", "product_id"]
    )
    warehouse.publish(upsert(warehouse, statistics.DAILY_SKETCHES, sketches))
    return statistics.estimate_distinct_counts(
        warehouse.read(statistics.DAILY_SKETCHES)
    )


def approx_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how late each day's actions reached the source, to tune how long a load waits.

    Delays are in microseconds. The count and maximum are exact; the quantiles are approximate.
    """
    actions = read_input(spark, folder, "src_user_actions")
    return statistics.measure_arrival_delays(
        actions, "action_time", "written_at", day="action_date"
    )


def approx_hot_keys(
    spark: SparkSession, folder: str, min_share: float = 0.0075
) -> DataFrame:
    """Find hot product and user keys in the large tables.

    By default, this finds every key with at least 1 percent of the rows and none below 0.5 percent.
    """
    key_columns = {"src_order_items": "product_id", "src_user_actions": "user_id"}
    reports = {
        table: statistics.find_frequent_values(
            read_input(spark, folder, table), column, min_share
        )
        for table, column in key_columns.items()
    }
    return labelled_union("table_name", reports)
