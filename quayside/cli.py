"""Build and maintain the shop's warehouse.

Each command is one job for a scheduler to call. It takes its logical time as an argument, may be
repeated safely, and exits with an error if it fails.
"""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.times import DAY
from quayside.marts.refresh import refresh_sales_marts
from quayside.plans import (
    append_load,
    append_only,
    archive,
    bootstrap,
    daily,
    gated_load,
    maintenance,
    renumbering,
    replay,
    run_log,
    seller_feed,
)
from quayside.plans.runs import Runs
from quayside.plans.staging import LOADS, read_loads
from quayside.queries.catalog import QUERIES, get_summary
from quayside.runtime import build_session
from quayside.sources.csv_files import CsvLayout
from quayside.sources.database import Database
from quayside.sources.json_files import land_responses, read_response_files
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse
from quayside.streaming.batches import run_available_now
from quayside.streaming.jobs import STREAMS, build_stream_writer

# The ways in which a nightly run can reach the targets.
MODES = {"merge": daily.load, "gated": gated_load.load, "append": append_load.load}


def import_archive(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Import the four CSV files into the source tables, all or nothing."""
    if args.dry_run:
        archive.validate_archive(warehouse, args.archive, _csv_layout_from_args(args))
        return archive.read_rejected_lines(warehouse)
    archive.import_archive(warehouse, args.archive, layout=_csv_layout_from_args(args))
    return archive.report_row_counts(warehouse)


def fill_database(warehouse: Warehouse, args: Namespace) -> None:
    """Append the imported source tables to the shop's database, in one transaction."""
    archive.copy_to_database(warehouse, Database.from_settings(warehouse.spark))


def load(warehouse: Warehouse, args: Namespace) -> None:
    """Load one run, or a range of runs, through staging into the targets."""
    _load_and_log(warehouse, args, _runs_from_args(args))


def resume(warehouse: Warehouse, args: Namespace) -> None:
    """Load those daily runs of a range that have never succeeded."""
    runs = run_log.get_pending_runs(
        warehouse, args.tables or args.loads, _runs_from_args(args)
    )
    _load_and_log(warehouse, args, runs)


def backfill_late(warehouse: Warehouse, args: Namespace) -> None:
    """Load those days again whose rows were partly written after their run; needs written_at."""
    started_at = _utc_now()
    run_log.backfill_missed(
        warehouse, _read_sources(warehouse.spark, args), started_at, args.loads
    )


def reload(warehouse: Warehouse, args: Namespace) -> None:
    """Reload whole tables without a time filter, and replace their targets."""
    daily.full_reload(
        warehouse, _read_sources(warehouse.spark, args), args.at, args.loads
    )


def replay_quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """Repair the quarantined actions whose label is known but for spaces and capitals."""
    replay.replay_actions(warehouse)


def renumber(warehouse: Warehouse, args: Namespace) -> None:
    """Store users and orders with ids from 1, and their lines and actions to match."""
    renumbering.renumber_users_and_orders(
        warehouse, _read_sources(warehouse.spark, args)
    )


def load_sellers(warehouse: Warehouse, args: Namespace) -> None:
    """Load the seller responses of one run, or a range of runs, into the ratings."""
    if args.fetched:
        land_responses(
            read_response_files(warehouse.spark, args.fetched, args.at), args.landing
        )
    runs = _runs_from_args(args)
    with run_log.logged(warehouse, [seller_feed.SELLERS.short_name], runs, _utc_now()):
        seller_feed.load_feed(warehouse, args.landing, runs.load_dates)


def refresh_marts(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild daily revenue and the weekly top products from the targets."""
    refresh_sales_marts(warehouse)


def build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build the whole warehouse from empty storage, or go on where a build stopped."""
    now = args.at or _utc_now()
    live = _read_sources(warehouse.spark, args)
    bootstrap.bootstrap(
        warehouse, args.archive, live, args.landing, now, _csv_layout_from_args(args)
    )
    return bootstrap.list_tables(warehouse)


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Process the files that have landed since this stream last ran."""
    writer = build_stream_writer(warehouse, args.name, args.source)
    if args.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Remove a table's superseded rows, and merge the small files that appends left."""
    table = _table(warehouse, args.table)
    if table.key:
        append_only.compact(warehouse, table)
    maintenance.compact_small_files(warehouse, table)


def expire(warehouse: Warehouse, args: Namespace) -> None:
    """Drop old staging days that loaded well, and print the folders that are no longer used."""
    table = _table(warehouse, args.table)
    attempts = run_log.read_attempts(warehouse, table.short_name)
    maintenance.drop_loaded_days(warehouse, table, attempts, args.keep_from)
    for folder in warehouse.retired_folders(table):
        print(folder)


def tables(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the tables with their numbers of rows."""
    return bootstrap.list_tables(warehouse)


def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL, in which target/orders is target_orders; add _final to deduplicate it."""
    return append_only.sql(warehouse, args.text)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if args.command == "queries":
        for name in QUERIES:
            print(f"{name}: {get_summary(name)}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        result = QUERIES[args.name](spark, args.source)
    else:
        result = args.job(Warehouse(spark, args.warehouse), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("quayside", description=__doc__)
    parser.set_defaults(tables=None, loads=LOADS, step=DAY, last=None)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def job(
        run: Callable, *options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(job=run)
        command.add_argument("warehouse", help="the warehouse's folder")
        for add in options:
            add(command)
        return command

    command = job(import_archive, _archive_options, _result_options)
    command.add_argument(
        "--dry-run", action="store_true", help="only list the refused lines"
    )
    job(fill_database)
    command = job(load, _range_options, _source_options, _table_options, _mode_option)
    command.add_argument(
        "--step-hours", dest="step", type=_hours, default=DAY, metavar="HOURS"
    )
    job(resume, _range_options, _source_options, _table_options, _mode_option)
    job(backfill_late, _source_options, _table_options)
    job(reload, _time_option, _source_options, _table_options)
    command = job(load_sellers, _range_options, _landing_option)
    command.add_argument(
        "--fetched", help="first land this folder of <response_id>.json files"
    )
    job(refresh_marts)
    job(replay_quarantine)
    job(renumber, _source_options)
    command = job(
        build, _archive_options, _source_options, _landing_option, _result_options
    )
    command.add_argument(
        "--at", type=datetime.fromisoformat, help="when the source was copied"
    )
    command = job(stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--source", required=True, help="the folder in which raw tables land"
    )
    command.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    job(compact).add_argument("table", help="such as target/appended_users")
    command = job(expire)
    command.add_argument("table", help="such as stage/order_items")
    command.add_argument(
        "--keep-from", type=date.fromisoformat, required=True, metavar="DATE"
    )
    job(tables, _result_options)
    job(sql, _result_options).add_argument("text", help="the statement")

    commands.add_parser("queries", help="List the ready-made queries.")
    command = commands.add_parser(
        "query", help="Run a ready-made query over raw tables."
    )
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument("source", help="the folder of the raw tables")
    _result_options(command)
    return parser


def _archive_options(command: ArgumentParser) -> None:
    switch = partial(command.add_argument, action=argparse.BooleanOptionalAction)
    command.add_argument(
        "--archive", required=True, help="the folder of users.csv and the others"
    )
    switch("--numbered", default=True, help="whether lines start with a line_no field")
    switch(
        "--line-breaks",
        help="whether a field may span lines; by default only in products.csv",
    )


def _mode_option(command: ArgumentParser) -> None:
    about = "merge into the targets, do so behind the quality gate, or only append"
    command.add_argument("--mode", choices=MODES, default="merge", help=about)


def _time_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--at", type=datetime.fromisoformat, required=True, help="logical time"
    )


def _range_options(command: ArgumentParser) -> None:
    _time_option(command)
    command.add_argument(
        "--last", type=datetime.fromisoformat, help="also all runs up to this"
    )


def _source_options(command: ArgumentParser) -> None:
    either = command.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--source", help="a folder with src_<table>.parquet for each table"
    )
    either.add_argument(
        "--database", action="store_true", help="read the shop's database"
    )


def _table_options(command: ArgumentParser) -> None:
    command.add_argument("--tables", nargs="+", help="only these source tables")
    command.add_argument(
        "--config",
        dest="loads",
        type=lambda path: read_loads(Path(path)),
        default=LOADS,
        help="a JSON file of tables and columns, instead of the built-in one",
    )


def _landing_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--landing", required=True, help="the folder of landed seller responses"
    )


def _result_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    command.add_argument(
        "--show", type=int, default=50, help="else print so many of its rows"
    )


def _load_and_log(warehouse: Warehouse, args: Namespace, runs: Runs) -> None:
    started_at = _utc_now()
    # The gate looks for an action's user and order outside the run's window too.
    sources = _read_sources(
        warehouse.spark, args, None if args.mode == "gated" else runs
    )
    run_log.load_and_log(
        warehouse, sources, runs, started_at, args.loads, MODES[args.mode]
    )


def _read_sources(
    spark: SparkSession, args: Namespace, runs: Runs | None = None
) -> daily.Sources:
    names = args.tables or list(args.loads)
    if args.database:
        return daily.extract_from_database(
            Database.from_settings(spark), names, runs, args.loads
        )
    # The files' own schemas are used, since the configuration deals with columns that drift.
    return {
        name: spark.read.parquet(f"{args.source}/src_{name}.parquet") for name in names
    }


def _table(warehouse: Warehouse, name: str) -> Table:
    if name not in (known := warehouse.tables()):
        raise SystemExit(
            f"There is no table {name}. The warehouse has: {', '.join(known)}"
        )
    return known[name]


def _runs_from_args(args: Namespace) -> Runs:
    return Runs.between(args.at, args.last or args.at, args.step)


def _csv_layout_from_args(args: Namespace) -> CsvLayout:
    return CsvLayout(args.numbered, args.line_breaks)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
