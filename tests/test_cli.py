from __future__ import annotations

import pytest

from quayside import cli
from quayside.marts import sales
from quayside.plans import run_log, seller_feed, targets
from quayside.plans.staging import LOADS
from quayside.sources.database import CONFIG_PREFIX, create_embedded_db_url
from quayside.streaming import events
from tests.helpers import (
    bag,
    collect_tables,
    day,
    reopen_warehouse,
    session_settings,
    write_tables,
)
from tests.small_shop import LIVE_ROWS


@pytest.fixture
def source(tmp_path) -> str:
    return write_tables(tmp_path / "raw", LIVE_ROWS)


@pytest.fixture
def run(warehouse, capsys):
    """Provide a function that runs a CLI command on the test warehouse and returns its stdout."""

    def run_command(command_line: str, *extra_args: str) -> str:
        command, *options = command_line.split()
        cli.main([command, warehouse.storage.root, *options, *extra_args])
        warehouse.refresh()
        return capsys.readouterr().out

    return run_command


def test_nightly_load_resume_and_partition_expiry(run, warehouse, source):
    source_options = f"--source {source} --tables orders order_items"
    run(f"load --at 2022-09-02 {source_options}")
    run(f"resume --at 2022-09-02 --last 2022-09-05 {source_options}")
    assert warehouse.read(run_log.RUN_LOG).count() == 4
    assert "|21 " in run("sql", "SELECT sum(order_id) FROM target_orders")

    expire_output = run("expire stage/orders --keep-from 2022-09-05")
    assert len(expire_output.splitlines()) == 2
    assert set(warehouse.partitions(LOADS["orders"].table)) == {day("09-05")}
    assert "order_items" in run("tables")


def test_marts_reflect_targets_and_redundant_maintenance_is_noop(
    run, warehouse, source
):
    run(f"load --source {source} --at 2022-09-02 --last 2022-09-05")
    run("refresh-marts")
    revenue_df = warehouse.read(sales.DAILY_REVENUE).select(
        "sale_date", "revenue", "cancelled_orders"
    )
    assert bag(revenue_df) == bag([(day("09-01"), 0, 1), (day("09-02"), 255 * 11, 0)])
    assert warehouse.read(sales.TOP_PRODUCTS).collect() == [
        (day("08-29"), 1, 1, 255, 255 * 11, 1)
    ]

    tables_before = collect_tables(warehouse)
    for table in ("target/products", "audit/load_runs"):
        run(f"compact {table}")
    run(f"backfill-late --source {source}")
    assert collect_tables(warehouse) == tables_before


def test_archive_loads_into_targets_via_database(spark, run, warehouse, archive_folder):
    command = f"import-archive --archive {archive_folder} --no-numbered"
    assert "duplicate_id" in run(command, "--dry-run")
    assert "source/users" not in warehouse.tables()
    assert "rows_filled" in run(command)
    with session_settings({f"{CONFIG_PREFIX}url": create_embedded_db_url(spark)}):
        run("fill-database")
        run("load --database --tables products --at 2022-08-24T06:00 --step-hours 6")
        run("reload --database --tables users --at 2022-08-26")
    assert warehouse.read(targets.PRODUCTS).count() == 2
    assert warehouse.read(targets.USERS).count() == 3


def test_load_sellers_is_idempotent(run, warehouse, tmp_path):
    (fetched_dir := tmp_path / "fetched").mkdir()
    (fetched_dir / "1.json").write_text(
        '[{"seller_id": 0, "status": "basic", "risk_score": 1}]'
    )
    for _ in range(2):
        run(
            f"load-sellers --at 2022-09-02 --landing {tmp_path}/landing --fetched {fetched_dir}"
        )
    assert warehouse.read(seller_feed.STAGED_RESPONSES).count() == 1
    assert warehouse.read(seller_feed.SELLERS).count() == 1


def test_stream_resumes_from_checkpoint_and_output_can_be_compacted(
    run, warehouse, tmp_path
):
    for rows in (LIVE_ROWS["src_user_actions"][:1], LIVE_ROWS["src_user_actions"]):
        run(
            f"stream pass_on_once --source {write_tables(tmp_path, {'src_user_actions': rows})}"
        )
    run("compact target/distinct_actions")
    assert reopen_warehouse(warehouse).read(events.DISTINCT_ACTIONS).count() == 4
    assert len(warehouse.partitions(events.DISTINCT_ACTIONS)[day("09-01")]) == 1


def test_queries_can_be_listed_and_saved(spark, source, tmp_path, capsys):
    cli.main(["queries"])
    assert "order_status: Every order" in capsys.readouterr().out
    cli.main(["query", "order_status", source, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_unknown_table_exits_with_error(run):
    with pytest.raises(SystemExit, match="no table"):
        run("compact target/nothing")
