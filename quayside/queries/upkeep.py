"""Retry handling and maintenance: the run log, append-only tables, retention and id remapping."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if

from quayside.operators.frames import summarise
from quayside.plans import append_only, daily, maintenance, run_log
from quayside.plans.staging import LOADS, WRITTEN_AT, stage
from quayside.queries.common import CATCH_UP_FROM, split_at_time
from quayside.runtime import materialise
from quayside.shop import CANCEL
from quayside.sources.inputs import read_input, read_inputs
from quayside.sources.tables import append
from quayside.sources.warehouse import Warehouse


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit what each logged attempt read and committed, per source table with write timestamps.

    An attempt reads the rows for its day that were written before it started. Only successful
    attempts commit them. The results are stored in an audit table.
    """
    tables = {
        f"src_{name}": (read_input(spark, folder, f"src_{name}"), LOADS[name].time)
        for name in ("users", "products", "user_actions")
    }
    warehouse = Warehouse.scratch(spark)
    run_log.record_audit(
        warehouse,
        run_log.build_audit_entries(read_input(spark, folder, "load_runs"), tables),
    )
    return warehouse.read(run_log.AUDIT)


def late_rows_missed(spark: SparkSession, folder: str) -> DataFrame:
    """Find days that need a backfill because they have actions that no successful attempt read.

    ``cause`` is late if the day was loaded before the rows were written, otherwise not_loaded.
    """
    actions, attempts = read_inputs(spark, folder, "src_user_actions", "load_runs")
    return run_log.count_missed_rows(actions, "action_time", attempts)


def stage_committed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the committed staging rows after replaying the logged failures, retries and reloads.

    Every attempt's rows are stored, but only each day's latest successful attempt is visible.
    """
    warehouse = Warehouse.scratch(spark)
    table = append_only.ATTEMPTED_ACTIONS
    attempts = read_input(spark, folder, "load_runs")
    append_only.store_attempts(
        warehouse, table, _get_actions_per_attempt(spark, folder, attempts), attempts
    )
    append_only.commit_attempts(warehouse, run_log.filter_successful(attempts))
    return append_only.read_committed(warehouse, table)


def users_final_view(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate an append-only users target on read, keeping the last appended row per key.

    ``stored_rows`` counts the rows appended for each key, including those from reruns.
    """
    warehouse = Warehouse.scratch(spark)
    table = append_only.USERS
    states, attempts = read_inputs(spark, folder, "src_users", "load_runs")
    extracted = run_log.get_states_per_attempt(
        states, "user_id", "update_ts", run_log.filter_successful(attempts)
    )
    warehouse.publish(append(table, extracted))
    return append_only.read_deduplicated(warehouse, table, count_as="stored_rows")


def actions_final_view(
    spark: SparkSession, folder: str, compacted_at: datetime = CATCH_UP_FROM
) -> DataFrame:
    """Deduplicate an append-only actions target on read, after a compaction and further appends.

    Only days appended to since the compaction are deduplicated again at read time.
    """
    warehouse = Warehouse.scratch(spark)
    table = append_only.USER_ACTIONS
    successful_attempts = run_log.filter_successful(
        read_input(spark, folder, "load_runs")
    )
    earlier_attempts, later_attempts = split_at_time(
        successful_attempts, compacted_at, "started_at"
    )
    warehouse.publish(
        append(table, _get_actions_per_attempt(spark, folder, earlier_attempts))
    )
    append_only.compact(warehouse, table)
    warehouse.publish(
        append(table, _get_actions_per_attempt(spark, folder, later_attempts))
    )
    return append_only.read_deduplicated(warehouse, table).drop(
        WRITTEN_AT, "action_date"
    )


def compact_target_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Compact an append-only actions target, and count each day's rows before and after.

    Only partitions containing superseded rows are rewritten. Results for readers are unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    table = append_only.USER_ACTIONS
    successful_attempts = run_log.filter_successful(
        read_input(spark, folder, "load_runs")
    )
    warehouse.publish(
        append(table, _get_actions_per_attempt(spark, folder, successful_attempts))
    )
    counts_before = summarise(
        warehouse.read(table), ["action_date"], rows_before=count("*")
    )
    append_only.compact(warehouse, table)
    counts_after = summarise(
        warehouse.read(table),
        ["action_date"],
        rows_after=count("*"),
        cancels_after=count_if(col("user_action") == CANCEL),
    )
    return counts_before.join(counts_after, "action_date")


def stage_retention(
    spark: SparkSession, folder: str, keep_from: date = date(2022, 10, 7)
) -> DataFrame:
    """Stage all order lines, drop loaded partitions before ``keep_from``, and report row counts.

    A partition is retained regardless of age unless its latest logged attempt succeeded.
    """
    warehouse = Warehouse.scratch(spark)
    load = LOADS["order_items"].verbatim()
    lines, attempts = read_inputs(spark, folder, "src_order_items", "load_runs")
    stage(warehouse, lines, load, daily.runs_covering({load.name: lines}))
    staged = warehouse.read(load.table)
    # Materialise the counts now, because dropping the partitions deletes their files.
    counts_before = materialise(
        summarise(staged, ["load_date"], rows_before=count("*"))
    )
    maintenance.drop_loaded_days(warehouse, load.table, attempts, keep_from)
    counts_after = summarise(
        warehouse.read(load.table), ["load_date"], rows_after=count("*")
    )
    is_dropped = col("rows_after").isNull().alias("dropped")
    daily_counts = counts_before.join(counts_after, "load_date", "left")
    return daily_counts.select(*counts_before.columns, is_dropped, "rows_after").fillna(
        0
    )


def resolve_id_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each product's final id and count the id changes that led to it.

    Changes apply sequentially, so a product may revert to an earlier id or reuse a freed one.
    """
    products, changes = read_inputs(spark, folder, "src_products", "product_id_changes")
    id_mapping = maintenance.resolve_product_ids(changes).withColumnRenamed(
        "id", "product_id"
    )
    product_ids = (
        products.select("product_id").distinct().join(id_mapping, "product_id", "left")
    )
    final_id = coalesce("final_id", "product_id").alias("final_product_id")
    return product_ids.select("product_id", final_id, "hops").fillna(0)


def cascade_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade product id changes to the catalogue and order lines together; return all lines."""
    warehouse = Warehouse.scratch(spark)
    tables = read_inputs(
        spark, folder, "src_products", "src_order_items", "product_id_changes"
    )
    maintenance.renumber_products(warehouse, *tables)
    return warehouse.read(maintenance.RENUMBERED_LINES).select(
        "order_id",
        "product_id",
        maintenance.ORIGINAL_ID,
        "product_quant",
        "creation_time",
    )


def _get_actions_per_attempt(
    spark: SparkSession, folder: str, attempts: DataFrame
) -> DataFrame:
    extracted = run_log.get_rows_per_attempt(
        read_input(spark, folder, "src_user_actions"), "action_time", attempts
    )
    return extracted.withColumnRenamed("action", "user_action")
