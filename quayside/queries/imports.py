"""Queries that import the CSV archive and bootstrap a warehouse.

Each query writes the archive's lines to a landing folder as CSV files, then imports them. Empty
strings and ``NaN`` are read as null, and whitespace is not trimmed. See
``quayside.plans.archive_files`` for the reasons a line can be quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import archive, bootstrap, daily, targets
from quayside.plans.archive_files import FILES, ArchiveFile
from quayside.queries.common import LAST_RUN, land_seller_feed
from quayside.runtime import new_scratch_path
from quayside.sources.inputs import read_input_repartitioned, read_live_tables
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse

_ORDER_TABLES = (archive.ORDERS, archive.ORDER_ITEMS)


def history_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the full archive and report the written, gap-filled and rejected row counts.

    The five source tables are committed atomically. Returns one row per table.
    """
    return archive.report_row_counts(
        _build_imported_warehouse(spark, folder, *archive.TABLES)
    )


def import_users(spark: SparkSession, folder: str) -> DataFrame:
    """Import archived users, parsing birth dates, defaulting timestamps and filling id gaps.

    Each missing id gets a placeholder row of nulls, so the actions that reference it remain valid.
    """
    return _build_imported_warehouse(spark, folder, archive.USERS).read(archive.USERS)


def import_products(spark: SparkSession, folder: str) -> DataFrame:
    """Import archived products, parsing prices and keeping names verbatim.

    Commas, quotes, line breaks and leading or trailing spaces in names survive the CSV round trip.
    """
    return _build_imported_warehouse(spark, folder, archive.PRODUCTS).read(
        archive.PRODUCTS
    )


def import_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Import archived orders, parsing their lists into arrays and filling id gaps.

    Orders are not yet split into headers and lines, and the two arrays may differ in length.
    """
    return _build_imported_warehouse(spark, folder, archive.ORDERS_WITH_LISTS).read(
        archive.ORDERS_WITH_LISTS
    )


def import_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Import archived order lines by zipping each order's two arrays.

    The shorter array is padded with nulls. Lines whose product is not in the catalogue are
    quarantined; the rest of the order is still imported.
    """
    return _build_imported_warehouse(spark, folder, *_ORDER_TABLES).read(
        archive.ORDER_ITEMS
    )


def import_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Import the archived actions whose user and order exist after id gaps are filled.

    Duplicates and unknown labels are kept; the daily load handles them.
    """
    return _build_imported_warehouse(spark, folder, archive.USER_ACTIONS).read(
        archive.USER_ACTIONS
    )


def import_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """List the rejected archive lines with their reasons, so that the files can be repaired.

    This is a dry run: it quarantines these lines with their raw fields but writes no source tables.
    """
    warehouse = Warehouse.scratch(spark)
    archive.validate_archive(warehouse, _create_landing_folder(spark, folder, FILES))
    return archive.read_rejected_lines(warehouse)


def archive_to_target_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Import archived orders, backfill all daily runs and return the orders target.

    The runs read the committed source tables, just as they would read the live database.
    """
    warehouse = _build_imported_warehouse(spark, folder, *_ORDER_TABLES)
    daily.backfill_all(
        warehouse, archive.read_imported_tables(warehouse, _ORDER_TABLES), LAST_RUN
    )
    return warehouse.read(targets.ORDERS)


def warehouse_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the warehouse from empty storage and list its tables with their sizes.

    Imports the archive, backfills archived and live days together, and loads the seller feed.
    """
    warehouse = Warehouse.scratch(spark)
    live_tables = read_live_tables(spark, folder)
    archive_folder = _create_landing_folder(spark, folder, FILES)
    bootstrap.bootstrap(
        warehouse,
        archive_folder,
        live_tables,
        land_seller_feed(spark, folder),
        LAST_RUN,
    )
    return bootstrap.list_tables(warehouse)


def _create_landing_folder(
    spark: SparkSession, folder: str, files: Sequence[ArchiveFile]
) -> str:
    landing_path = new_scratch_path(spark, "archive")
    lines_by_file = {
        file: read_input_repartitioned(spark, folder, file.input_name) for file in files
    }
    archive.land_archive(lines_by_file, landing_path)
    return landing_path


def _build_imported_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    landing_path = _create_landing_folder(
        spark, folder, archive.get_required_files(tables)
    )
    archive.import_archive(warehouse, landing_path, tables)
    return warehouse
