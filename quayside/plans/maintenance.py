"""Table maintenance: staging retention, small-file compaction and product id remapping."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quayside.operators.keys import remap_ids, resolve_id_changes
from quayside.plans.run_log import get_successful_days
from quayside.sources.inputs import INPUT_COLUMNS
from quayside.sources.tables import Table, drop, overwrite
from quayside.sources.warehouse import Warehouse

ORIGINAL_ID = "original_product_id"

RENUMBERED_PRODUCTS = Table(
    "source/renumbered_products",
    {**INPUT_COLUMNS["src_products"], ORIGINAL_ID: "bigint"},
)
RENUMBERED_LINES = Table(
    "source/renumbered_order_items",
    {**INPUT_COLUMNS["src_order_items"], ORIGINAL_ID: "bigint"},
)

_RENUMBERING_MARK = "product ids: changes applied"


def drop_loaded_days(
    warehouse: Warehouse, table: Table, attempts_df: DataFrame, cutoff_date: date
) -> set[date]:
    """Drop partitions before ``cutoff_date`` whose latest attempt succeeded; return their dates.

    Files are deleted only if this warehouse instance wrote them. Files from earlier runs are left
    to the storage lifecycle policy; ``Warehouse.retired_folders`` lists them.
    """
    if (
        table.layer not in ("stage", "quarantine")
        or "load_date" not in table.stored_columns
    ):
        raise ValueError(f"{table.name} is not kept by load day for a limited time")
    expired_days = get_successful_days(attempts_df) & {
        day for day in warehouse.partitions(table) if day < cutoff_date
    }
    if expired_days:
        warehouse.publish(drop(table, expired_days))
        warehouse.release(table)
    return expired_days


def compact_small_files(
    warehouse: Warehouse, table: Table, max_batches: int = 1
) -> set:
    """Compact and return the partitions with more than ``max_batches`` appended batches.

    Streaming writes one folder per micro-batch, and reads slow down as these accumulate.
    """
    partitions = warehouse.partitions(table).items()
    fragmented = {
        partition for partition, folders in partitions if len(folders) > max_batches
    }
    if fragmented:
        table = warehouse.evolved(table)
        df = warehouse.read(table, fragmented)
        # The warehouse only rebalances multi-partition writes, so a single partition needs the hint.
        output_df = df.hint("rebalance") if len(fragmented) == 1 else df
        warehouse.publish(overwrite(table, output_df, fragmented))
    return fragmented


def resolve_product_ids(changes_df: DataFrame) -> DataFrame:
    """Map each renumbered product id to its final id, as ``id``, ``final_id`` and ``hops``."""
    return resolve_id_changes(
        changes_df, "change_no", "old_product_id", "new_product_id"
    )


def renumber_products(
    warehouse: Warehouse,
    products_df: DataFrame,
    order_lines_df: DataFrame,
    changes_df: DataFrame,
) -> None:
    """Apply the id changes in ``changes_df`` to products and their order lines in one commit.

    The first call starts from ``products_df`` and ``order_lines_df``. Later calls read the stored
    tables and apply only new changes, so no change is applied twice.
    """
    source_dfs = {RENUMBERED_PRODUCTS: products_df, RENUMBERED_LINES: order_lines_df}
    watermark = warehouse.mark(_RENUMBERING_MARK)
    if watermark is None:
        original_id_cols = {ORIGINAL_ID: col("product_id")}
        current_dfs = {
            table: df.withColumns(original_id_cols) for table, df in source_dfs.items()
        }
    else:
        current_dfs = {table: warehouse.read(table) for table in source_dfs}
        changes_df = changes_df.filter(col("change_no") > watermark)
    (max_change_no,) = changes_df.agg(F.max("change_no")).first()
    if max_change_no is None and watermark is not None:
        return
    mapping_df = resolve_product_ids(changes_df)
    warehouse.publish(
        *(
            overwrite(table, remap_ids(df, "product_id", mapping_df))
            for table, df in current_dfs.items()
        ),
        marks={_RENUMBERING_MARK: max_change_no},
    )
