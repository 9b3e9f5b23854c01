"""One-off, atomic import of the CSV archive into normalised source tables.

Every line is loaded into a source table or quarantined with its raw fields. Orders are split into
headers and line items, so that the daily load can treat the archive like the live database.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, to_date

from quayside.functions.times import timestamp
from quayside.operators.arrays import explode_arrays
from quayside.operators.frames import labelled_union, summarise, total
from quayside.operators.keys import fill_key_gaps
from quayside.operators.rules import REASON, filter_valid, filter_rejected
from quayside.plans.archive_files import (
    ACTIONS_FILE,
    FILES,
    ORDERS_FILE,
    PRODUCTS_FILE,
    USERS_FILE,
    ArchiveFile,
    ValidatedFile,
    validate_file,
)
from quayside.plans.targets import ORDER_COLUMNS, USER_COLUMNS
from quayside.runtime import cached, run_concurrently
from quayside.shop import ORDER_ARRAYS
from quayside.sources.csv_files import (
    AS_LANDED,
    LINE_NO,
    CsvLayout,
    read_csv,
    write_csv,
)
from quayside.sources.database import Database
from quayside.sources.tables import TIMESTAMP_TYPE, TableChange, Table, overwrite
from quayside.sources.warehouse import Warehouse

# The archive has no creation times for users or products, so they default to its start date.
ARCHIVE_START = datetime(2022, 8, 24)

USERS = Table("source/users", USER_COLUMNS)
PRODUCTS = Table(
    "source/products",
    {
        "product_id": "bigint",
        "name": "string",
        "price": "int",
        "update_ts": TIMESTAMP_TYPE,
    },
)
ORDERS = Table("source/orders", {"order_id": "bigint", "creation_time": TIMESTAMP_TYPE})
ORDER_ITEMS = Table(
    "source/order_items",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "product_quant": "int",
        "creation_time": TIMESTAMP_TYPE,
    },
)
USER_ACTIONS = Table(
    "source/user_actions",
    {
        "user_id": "bigint",
        "order_id": "bigint",
        "action": "string",
        "action_time": TIMESTAMP_TYPE,
    },
)
# Dependency order: parent tables come before child tables.
TABLES = (USERS, PRODUCTS, ORDERS, ORDER_ITEMS, USER_ACTIONS)

# Orders in the archive's format, before the split into headers and line items. Written on request.
ORDERS_WITH_LISTS = Table("source/orders_with_lists", ORDER_COLUMNS)
REJECTED_ITEMS = Table(
    "quarantine/csv_order_items", {**ORDER_ITEMS.columns, REASON: "string"}
)

# Each table's source file, followed by the files of its parent tables.
_FILES_OF = {
    USERS: (USERS_FILE,),
    PRODUCTS: (PRODUCTS_FILE,),
    ORDERS: (ORDERS_FILE,),
    ORDERS_WITH_LISTS: (ORDERS_FILE,),
    ORDER_ITEMS: (ORDERS_FILE, PRODUCTS_FILE),
    USER_ACTIONS: (ACTIONS_FILE, USERS_FILE, ORDERS_FILE),
}

_COPIED_MARK = "source tables: copied to the database"

_ValidatedFiles = Mapping[ArchiveFile, ValidatedFile]


def import_archive(
    warehouse: Warehouse,
    folder: str,
    tables: Sequence[Table] = TABLES,
    layout: CsvLayout = AS_LANDED,
) -> None:
    """Overwrite the source ``tables`` and their quarantine tables from the archive in one commit.

    A failed or interrupted import leaves the warehouse unchanged, and reruns are idempotent.
    """
    with _validate_files(
        warehouse.spark, folder, get_required_files(tables), layout
    ) as validated_files:
        changes = [
            change
            for table in tables
            for change in _build_changes(table, validated_files)
        ]
        marks = {
            _import_mark(table): _gap_report(table, validated_files) for table in tables
        }
        changes_by_table = {change.table.name: change for change in changes}
        warehouse.publish(*changes_by_table.values(), marks=marks)


def validate_archive(
    warehouse: Warehouse, folder: str, layout: CsvLayout = AS_LANDED
) -> None:
    """Dry-run the import, writing only the rejected lines to quarantine."""
    with _validate_files(warehouse.spark, folder, FILES, layout) as validated_files:
        warehouse.publish(
            *(_overwrite_quarantine(file) for file in validated_files.values())
        )


def copy_to_database(warehouse: Warehouse, database: Database) -> None:
    """Append the five imported tables to the shop's database, in one transaction and only once.

    If the job stops after the transaction commits but before the mark is recorded, a rerun sends
    the rows again. The database's primary key constraints then reject them all.
    """
    if not warehouse.mark(_COPIED_MARK):
        database.append_together(read_imported_tables(warehouse))
        warehouse.publish(marks={_COPIED_MARK: True})


def land_archive(lines_by_file: Mapping[ArchiveFile, DataFrame], folder: str) -> None:
    """Write numbered raw lines as CSV files in a new archive folder."""
    spark = next(iter(lines_by_file.values())).sparkSession
    tasks = (
        partial(write_csv, df, file.path(folder)) for file, df in lines_by_file.items()
    )
    run_concurrently(spark, tasks)


def get_required_files(tables: Sequence[Table]) -> list[ArchiveFile]:
    """Return the archive files needed to import ``tables``."""
    return [file for file in FILES if any(file in _FILES_OF[table] for table in tables)]


def is_imported(warehouse: Warehouse, tables: Iterable[Table] = TABLES) -> bool:
    return all(warehouse.mark(_import_mark(table)) for table in tables)


def read_imported_tables(
    warehouse: Warehouse, tables: Sequence[Table] = TABLES
) -> dict[str, DataFrame]:
    """Return source tables by name for the daily load. Raise if their import is not committed."""
    if not is_imported(warehouse, tables):
        raise RuntimeError("The archive has not been imported")
    return {table.short_name: warehouse.read(table) for table in tables}


def report_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count written rows, the placeholder rows among them, and rejected rows per source table."""
    counts = {}
    for table in TABLES:
        quarantine = (
            REJECTED_ITEMS if table is ORDER_ITEMS else _FILES_OF[table][0].quarantine
        )
        placeholder_count = lit(warehouse.mark(_import_mark(table))["fillers"])
        written_df = summarise(
            warehouse.read(table),
            [],
            rows_written=count("*"),
            rows_filled=placeholder_count,
        )
        rejected_df = summarise(
            warehouse.read(quarantine), [], rows_rejected=count("*")
        )
        counts[table.short_name] = written_df.unionByName(
            rejected_df, allowMissingColumns=True
        )
    aggregations = {
        name: total(name) for name in ("rows_written", "rows_filled", "rows_rejected")
    }
    return summarise(
        labelled_union("table_name", counts), ["table_name"], **aggregations
    )


def read_rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Return the file, line number and rejection reason of every quarantined line."""
    lines_by_file = {
        f.input_name: warehouse.read(f.quarantine).select(LINE_NO, REASON)
        for f in FILES
    }
    return labelled_union("table_name", lines_by_file)


@contextmanager
def _validate_files(
    spark: SparkSession, folder: str, files: Sequence[ArchiveFile], layout: CsvLayout
) -> Iterator[_ValidatedFiles]:
    """Read, parse and validate ``files`` concurrently, processing each file once."""
    with ExitStack() as cache_stack:

        def read_and_validate(file: ArchiveFile) -> ValidatedFile:
            raw_df = read_csv(
                spark, file.path(folder), file.columns, file.layout(layout)
            )
            return validate_file(
                raw_df, file, lambda df: cache_stack.enter_context(cached(df))
            )

        results = run_concurrently(
            spark, (partial(read_and_validate, file) for file in files)
        )
        validated_files = dict(zip(files, results))
        if actions := validated_files.get(ACTIONS_FILE):
            actions_df = validated_files[USERS_FILE].reject_orphans(actions.lines)
            actions_df = validated_files[ORDERS_FILE].reject_orphans(actions_df)
            validated_files[ACTIONS_FILE] = replace(actions, lines=actions_df)
        yield validated_files


def _build_changes(table: Table, validated_files: _ValidatedFiles) -> list[TableChange]:
    """Build the overwrites for ``table`` and its quarantine table."""
    source = validated_files[_FILES_OF[table][0]]
    if table is ORDER_ITEMS:
        exploded_df = explode_arrays(
            filter_valid(source.lines).select(*ORDER_COLUMNS), ORDER_ARRAYS
        )
        items_df = validated_files[PRODUCTS_FILE].reject_orphans(exploded_df)
        return [
            overwrite(table, filter_valid(items_df)),
            overwrite(REJECTED_ITEMS, filter_rejected(items_df)),
        ]
    start_ts = timestamp(ARCHIVE_START)
    default_cols = {"reg_date": to_date(start_ts), "update_ts": start_ts}
    valid_df = (
        filter_valid(source.lines).withColumns(default_cols).select(*table.columns)
    )
    if source.span:
        valid_df = fill_key_gaps(valid_df, source.file.key, source.span)
    return [overwrite(table, valid_df), _overwrite_quarantine(source)]


def _overwrite_quarantine(source: ValidatedFile) -> TableChange:
    return overwrite(
        source.file.quarantine, filter_rejected(source.lines).select("raw.*", REASON)
    )


def _gap_report(table: Table, validated_files: _ValidatedFiles) -> dict:
    span = None if table is ORDER_ITEMS else validated_files[_FILES_OF[table][0]].span
    return {
        "fillers": span.fillers if span else 0,
        "too_sparse": bool(span and span.too_sparse),
    }


def _import_mark(table: Table) -> str:
    return f"{table.name}: imported"
