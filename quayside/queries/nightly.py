"""Variants of the nightly load, and repair jobs for a loaded warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.functions.times import load_date
from quayside.operators.frames import labelled_union
from quayside.operators.history import END
from quayside.operators.latest import label_outcomes
from quayside.plans import append_load, daily, gated_load, renumbering, replay, targets
from quayside.plans.runs import STAMP, Runs
from quayside.plans.staging import CONFIG_FOLDER, WRITTEN_AT, read_loads
from quayside.quality.drift import detect_drift
from quayside.queries.common import LAST_RUN, build_loaded_warehouse
from quayside.sources.inputs import read_input, read_inputs, read_live_tables
from quayside.sources.tables import TIMESTAMP_TYPE
from quayside.sources.warehouse import Warehouse


def quality_gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all five tables through the quality gate and report the result of each batch.

    A batch with more than 2 percent invalid rows is ``held`` in staging and has no target rows.
    """
    warehouse = Warehouse.scratch(spark)
    sources = read_live_tables(spark, folder)
    gated_load.load(warehouse, sources, daily.runs_covering(sources))
    return gated_load.account(warehouse)


def append_only_load(
    spark: SparkSession, folder: str, through: datetime = LAST_RUN
) -> DataFrame:
    """Load all runs into the append-only targets, rerun the last one and report row counts.

    The rerun increases ``rows_stored``, but not ``rows_visible`` or ``open_versions``.
    """
    warehouse = Warehouse.scratch(spark)
    sources = read_live_tables(spark, folder)
    for runs in (daily.runs_covering(sources, through=through), Runs.at(through)):
        append_load.load(warehouse, sources, runs)
    return append_load.report_row_counts(warehouse)


def schema_change_load(
    spark: SparkSession, folder: str, changed_at: datetime = datetime(2022, 9, 23)
) -> DataFrame:
    """Load the users target across a schema change that takes effect at ``changed_at``.

    The new schema adds ``source_written_at`` and drops ``birth_date``. Existing rows are not
    reloaded, so each row is null in whichever column its run did not load.
    """
    warehouse = Warehouse.scratch(spark)
    sources = read_live_tables(spark, folder, "users")
    runs = daily.runs_covering(sources)
    for config_file, config_runs in (
        ("users_with_birth_date.json", runs.before(changed_at)),
        ("users_with_write_time.json", runs.since(changed_at)),
    ):
        daily.load(
            warehouse, sources, config_runs, read_loads(CONFIG_FOLDER / config_file)
        )
    users_df = warehouse.read(warehouse.evolved(targets.USERS))
    return users_df.select(*targets.USER_COLUMNS, "source_written_at", STAMP)


def scd2_reload_days(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess the runs that missed late-arriving product changes and label each version.

    ``outcome`` is removed, inserted, replaced (name or price differs), rechained (end time differs)
    or unchanged. Excluding the removed versions, the history matches a fresh load.
    """
    warehouse = Warehouse.scratch(spark)
    table = targets.PRODUCTS
    changes_df = read_input(spark, folder, "src_products")
    scheduled_run = load_date(col("update_ts")).cast(TIMESTAMP_TYPE)
    runs = daily.runs_covering({"products": changes_df})
    is_late = col(WRITTEN_AT) >= scheduled_run
    daily.load(warehouse, {"products": changes_df.filter(~is_late)}, runs)
    before_df = warehouse.read(table)

    affected_runs = (
        changes_df.filter(is_late & runs.include(scheduled_run))
        .select(scheduled_run)
        .distinct()
        .collect()
    )
    daily.load(
        warehouse, {"products": changes_df}, Runs.at(*(run for (run,) in affected_runs))
    )
    after_df = warehouse.read(table)
    outcome_columns = {"replaced": ["name", "price"], "rechained": [END]}
    removed_df = before_df.join(after_df, list(table.key), "left_anti")
    labelled_df = label_outcomes(
        before_df, after_df, table.key, outcome_columns, "unchanged"
    )
    return labelled_df.unionByName(removed_df.withColumn("outcome", lit("removed")))


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load all actions, replay the quarantined ones and label each target row's outcome.

    ``outcome`` is inserted, replaced (a repaired action superseded the stored one) or kept.
    """
    warehouse = Warehouse.scratch(spark)
    sources = read_live_tables(spark, folder, "user_actions")
    daily.backfill_all(
        warehouse, sources, LAST_RUN, loads={"user_actions": replay.LOAD}
    )
    before_df = warehouse.read(replay.TARGET)
    replay.replay_actions(warehouse)
    after_df = warehouse.read(replay.TARGET)
    outcome_columns = {"replaced": replay.PRECEDENCE}
    labelled_df = label_outcomes(
        before_df, after_df, replay.TARGET.key, outcome_columns, "kept"
    )
    return labelled_df.select(*targets.USER_ACTIONS.columns, "outcome")


def dimension_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find users and products that are missing, stale or duplicated in the targets after all runs.

    Backdated, null-timestamp and rejected changes cause drift. Heavy drift calls for a full reload.
    """
    warehouse = build_loaded_warehouse(spark, folder, "users", "products")
    source_users_df, source_products_df = read_inputs(
        spark, folder, "src_users", "src_products"
    )
    target_users_df = warehouse.read(targets.USERS)
    target_products_df = warehouse.read(targets.PRODUCTS)
    user_columns = ["birth_date", "gender", "reg_date"]
    drift_by_table = {
        "users": detect_drift(
            source_users_df, target_users_df, "user_id", user_columns, one_row_each=True
        ),
        "products": detect_drift(
            source_products_df,
            target_products_df,
            "product_id",
            ["name", "price"],
            one_row_each=False,
        ),
    }
    return labelled_union("table_name", drift_by_table)


def cascade_user_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Renumber users and orders from 1 and return order lines and actions with old and new ids.

    Orphan rows, which reference a nonexistent user or order, are quarantined instead.
    """
    warehouse = Warehouse.scratch(spark)
    sources = read_live_tables(spark, folder, *renumbering.ID_COLUMNS_BY_TABLE)
    renumbering.renumber_users_and_orders(warehouse, sources)

    def read_child_table(name: str, time_column: str) -> DataFrame:
        return warehouse.read(renumbering.get_renumbered_table(name)).withColumnRenamed(
            time_column, "row_time"
        )

    child_tables = {
        "src_order_items": read_child_table("order_items", "creation_time"),
        "src_user_actions": read_child_table("user_actions", "action_time"),
    }
    id_columns = ["user_id", "order_id", "original_user_id", "original_order_id"]
    return labelled_union("table_name", child_tables).select(
        "table_name", *id_columns, "row_time"
    )
