"""Bootstrap the entire warehouse from empty storage."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from quayside.operators.frames import summarise, union_all
from quayside.plans import archive, daily, run_log, seller_feed
from quayside.plans.archive_files import FILES
from quayside.plans.staging import LOADS
from quayside.plans.targets import TARGETS
from quayside.runtime import run_concurrently
from quayside.sources.csv_files import AS_LANDED, CsvLayout
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse

TABLES = (
    *archive.TABLES,
    *(file.quarantine for file in FILES),
    archive.REJECTED_ITEMS,
    *(load.table for load in LOADS.values()),
    *(load.quarantine for load in LOADS.values()),
    *(target.table for target in TARGETS),
    seller_feed.STAGED_RESPONSES,
    seller_feed.REJECTS,
    seller_feed.SELLERS,
    run_log.RUN_LOG,
)

_FEED_LOADED_MARK = "bootstrap: seller feed loaded"
_RUNS_LOGGED_MARK = "bootstrap: runs logged through"


def bootstrap(
    warehouse: Warehouse,
    archive_folder: str,
    live_sources: daily.Sources,
    feed_folder: str,
    now: datetime,
    layout: CsvLayout = AS_LANDED,
) -> None:
    """Create all tables, import the archive, backfill all days and load the seller feed.

    Each completed step is checkpointed in the warehouse, so a rerun resumes where the job stopped.
    Only runs that are due at the logical time ``now`` are logged as successful.
    """

    def load_shop() -> None:
        if not archive.is_imported(warehouse):
            archive.import_archive(warehouse, archive_folder, layout=layout)
        archive_sources = archive.read_imported_tables(warehouse)
        sources = {
            name: union_all([live_sources[name], df])
            for name, df in archive_sources.items()
        }
        daily.load_missing(warehouse, sources, now)
        if warehouse.mark(_RUNS_LOGGED_MARK) != now.isoformat():
            due_runs = daily.runs_covering(sources).through(now)
            log_entries = run_log.append_attempts(
                warehouse, sources, due_runs, now, run_log.SUCCESS
            )
            warehouse.publish(log_entries, marks={_RUNS_LOGGED_MARK: now.isoformat()})

    def load_sellers() -> None:
        if not warehouse.mark(_FEED_LOADED_MARK):
            seller_feed.load_feed(warehouse, feed_folder)
            warehouse.publish(marks={_FEED_LOADED_MARK: True})

    warehouse.create(*TABLES)
    run_concurrently(warehouse.spark, [load_shop, load_sellers])


def list_tables(warehouse: Warehouse) -> DataFrame:
    """List every warehouse table with its layer and row count."""

    def describe_table(table: Table) -> DataFrame:
        label_cols = {"layer": lit(table.layer), "table_name": lit(table.short_name)}
        return summarise(warehouse.read(table), [], **label_cols, row_count=count("*"))

    tasks = (partial(describe_table, table) for table in warehouse.tables().values())
    return union_all(run_concurrently(warehouse.spark, tasks))
