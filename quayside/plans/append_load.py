"""Daily load into append-only targets. Cost scales with batch size, and no data is rewritten.

Read these targets with :func:`read_target`, and compact them with ``append_only.compact``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, explode, lead, lit, when

from quayside.functions.times import timestamp
from quayside.operators.frames import labelled_union, summarise, total, union_all
from quayside.operators.history import END, OPEN_END, START
from quayside.plans import targets
from quayside.plans.append_only import (
    distinct_batch_marks,
    read_deduplicated,
    get_deduplicated_partitions,
)
from quayside.plans.daily import Loads, Sources
from quayside.plans.progress import get_high_watermark, next_progress_mark
from quayside.plans.runs import STAMP, Runs
from quayside.plans.staging import LOADS, WRITTEN_AT, read_staged_batch, stage
from quayside.runtime import run_concurrently
from quayside.sources.tables import (
    TIMESTAMP_TYPE,
    Partitioning,
    Table,
    append,
    by_id_range,
)
from quayside.sources.warehouse import Warehouse

# Per-table commit sequence number, so that rows from a rerun sort after those of earlier attempts.
APPEND_NO = "append_no"


def _build_log_table(
    target: Table, partitioning: Partitioning, order: tuple, **extra_cols: str
) -> Table:
    columns = {**target.columns, **extra_cols, APPEND_NO: "bigint"}
    return Table(f"{target.name}_log", columns, partitioning, target.key, order)


USERS = _build_log_table(targets.USERS, targets.USERS.partitioning, (STAMP, APPEND_NO))
ORDERS = _build_log_table(targets.ORDERS, targets.ORDERS.partitioning, (APPEND_NO,))
USER_ACTIONS = _build_log_table(
    targets.USER_ACTIONS,
    targets.USER_ACTIONS.partitioning,
    (APPEND_NO, *targets.ACTION_PRECEDENCE),
    **{WRITTEN_AT: TIMESTAMP_TYPE},
)
# ``appended_by`` is the run that appended the row; for a closed copy, the run that closed it.
PRODUCTS = _build_log_table(
    targets.PRODUCTS,
    by_id_range("product_id"),
    (APPEND_NO, "appended_by", "is_open"),
    appended_by=TIMESTAMP_TYPE,
    is_open="boolean",
)
TABLES = {
    "users": USERS,
    "products": PRODUCTS,
    "user_actions": USER_ACTIONS,
    "orders": ORDERS,
}
_TARGET_BY_SOURCE = {target.source: target for target in targets.TARGETS}


def load(
    warehouse: Warehouse, sources: Sources, runs: Runs, loads: Loads = LOADS
) -> None:
    """Stage ``sources`` for one or more runs, and append the staged rows to the four targets.

    A rerun appends its rows again without changing what readers see. The history table can only
    be extended forward, so it skips runs before its high watermark. Columns added by ``loads``
    propagate to the targets as in the merge-based load, and are null in older rows.
    """

    def load_table(name: str) -> None:
        stage(warehouse, sources[name], loads[name], runs)
        if not (target := _TARGET_BY_SOURCE.get(name)):
            return
        configured_cols = target.table_for(warehouse, loads[name]).columns
        table = warehouse.evolved(
            TABLES[target.table.short_name].with_columns(configured_cols)
        )
        watermark = get_high_watermark(warehouse, table)
        runs_to_load = (
            runs.since(watermark) if target.is_history and watermark else runs
        )
        batch_df = LOADS[name].table.filled(
            read_staged_batch(warehouse, loads[name].table, runs_to_load)
        )
        marks = next_progress_mark(warehouse, table, runs_to_load)
        if target.table is targets.ORDERS:
            batch_df = targets.packed_orders(batch_df)
            marks = {**marks, **distinct_batch_marks(warehouse, table)}
        elif target.is_history:
            batch_df = _build_scd2_log_rows(
                warehouse, table, targets.opened_versions(batch_df)
            )
        sequenced_df = batch_df.withColumn(
            APPEND_NO, lit(warehouse.revision(table) + 1)
        )
        warehouse.publish(append(table, table.filled(sequenced_df)), marks=marks)

    run_concurrently(warehouse.spark, (partial(load_table, name) for name in sources))


def read_target(warehouse: Warehouse, target: Table) -> DataFrame:
    """Read a target table, falling back to its deduplicated log if it has no merged data."""
    if warehouse.partitions(target):
        return warehouse.read(target)
    log_table = TABLES[target.short_name].with_columns(target.columns)
    return read_deduplicated(warehouse, log_table).select(*target.columns)


def report_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count stored rows, visible rows and open versions per target and run timestamp."""

    def build_row_flags(table: Table) -> DataFrame:
        is_open = (col("is_open") if table is PRODUCTS else lit(False)).alias("is_open")
        stored_flag = lit(1).alias("stored")
        clean_partitions = get_deduplicated_partitions(warehouse, table)
        dirty_partitions = warehouse.partitions(table).keys() - clean_partitions
        return union_all(
            [
                warehouse.read(table, clean_partitions).select(
                    STAMP, stored_flag, is_open
                ),
                warehouse.read(table, dirty_partitions).select(STAMP, stored_flag),
                read_deduplicated(warehouse, table, partitions=dirty_partitions).select(
                    STAMP, is_open
                ),
            ]
        )

    return summarise(
        labelled_union(
            "table_name",
            {name: build_row_flags(table) for name, table in TABLES.items()},
        ),
        ["table_name", STAMP],
        rows_stored=total("stored"),
        rows_visible=count("is_open"),
        open_versions=count_if("is_open"),
    )


def _build_scd2_log_rows(
    warehouse: Warehouse, table: Table, versions_df: DataFrame
) -> DataFrame:
    """Build an open row for each new version and a closed copy of the version it supersedes."""
    derived_cols = (END, "appended_by", "is_open", APPEND_NO)
    columns = [name for name in table.columns if name not in derived_cols]
    new_df = table.filled(versions_df).select(*columns, col(STAMP).alias("appended_by"))
    current_df = read_deduplicated(warehouse, table).filter("is_open").select(*columns)
    superseded_df = current_df.join(new_df, "product_id", "left_semi")
    # A product has at most one version per run, so the number of runs bounds the window size.
    window = Window.partitionBy("product_id").orderBy("appended_by")
    end_cols = {
        END: lead(START).over(window),
        "_closed_by": lead("appended_by").over(window),
    }
    history_df = superseded_df.unionByName(
        new_df, allowMissingColumns=True
    ).withColumns(end_cols)

    is_open = col("is_open")
    appended_by = col("appended_by")
    end = col(END)
    return (
        history_df.withColumn("is_open", explode(lit([True, False])))
        .filter(when(is_open, appended_by.isNotNull()).otherwise(end.isNotNull()))
        .withColumn(END, when(is_open, timestamp(OPEN_END)).otherwise(end))
        .withColumn(
            "appended_by", when(is_open, appended_by).otherwise(col("_closed_by"))
        )
        .drop("_closed_by")
    )
