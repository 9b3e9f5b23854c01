from __future__ import annotations

import json

import pytest

from quayside.functions.times import HOUR
from quayside.operators.history import OPEN_END
from quayside.plans import daily, targets
from quayside.plans.progress import EarlierRunMissing, get_high_watermark
from quayside.plans.runs import STAMP, Runs
from quayside.plans.staging import LOADS, extract, read_loads, stage
from quayside.sources.database import Database, create_embedded_db_url
from quayside.sources.inputs import read_input
from quayside.sources.warehouse import Warehouse
from tests.helpers import (
    at,
    bag,
    collect_tables,
    day,
    make_df,
    get_query_plan,
    reopen_warehouse,
    stopping_before_commit,
)
from tests.small_shop import (
    ALL_RUNS,
    LIVE_ROWS,
    RUN_TIMES,
    make_live_df,
    make_live_sources,
)


@pytest.fixture(scope="module")
def at_once(spark) -> dict:
    """Return a snapshot of all tables after loading every run in a single batch."""
    warehouse = Warehouse.scratch(spark)
    daily.load(warehouse, make_live_sources(), ALL_RUNS)
    return collect_tables(warehouse)


def test_targets_contain_accepted_rows(at_once):
    assert at_once[targets.USERS.name] == bag(
        [
            (1, None, "female", day("09-01"), at("09-02 08:00"), at("09-03")),
            (70_000, None, None, None, at("09-01 09:00"), at("09-02")),
        ]
    )
    assert at_once[targets.PRODUCTS.name] == bag(
        [
            (1, "tea", 11, at("09-01 13:00"), at("09-02 13:00"), at("09-02")),
            (1, "tea", 11, at("09-02 13:00"), OPEN_END, at("09-03")),
            (2, "salt", None, at("09-04 13:00"), OPEN_END, at("09-05")),
        ]
    )
    assert at_once[targets.ORDERS.name] == bag(
        [
            (10, at("09-01 23:59:59"), [1, 2], [None, 1], at("09-02")),
            (11, at("09-02"), [1], [255], at("09-03")),
        ]
    )
    assert at_once[targets.USER_ACTIONS.name] == bag(
        [
            (1, 10, "cancel_order", at("09-01 23:59:59"), at("09-02")),
            (1, 11, "create_order", at("09-02"), at("09-03")),
        ]
    )


def test_incremental_loads_with_rerun_match_single_batch(warehouse, at_once):
    for run_time in [*RUN_TIMES, RUN_TIMES[0]]:
        daily.load(reopen_warehouse(warehouse), make_live_sources(), Runs.at(run_time))
    assert collect_tables(warehouse) == at_once


def test_product_history_merge_is_atomic(warehouse, at_once):
    sources = make_live_sources("products")
    daily.load(warehouse, sources, Runs.at(RUN_TIMES[0]))
    before = collect_tables(warehouse)[targets.PRODUCTS.name]
    with stopping_before_commit(targets.PRODUCTS):
        daily.load(warehouse, sources, ALL_RUNS)
    assert collect_tables(warehouse)[targets.PRODUCTS.name] == before

    daily.load(reopen_warehouse(warehouse), sources, ALL_RUNS)
    assert collect_tables(warehouse).items() <= at_once.items()


def test_target_load_requires_previous_run(warehouse, at_once):
    sources = make_live_sources("users")
    daily.load(warehouse, sources, Runs.at(RUN_TIMES[0]))
    with pytest.raises(EarlierRunMissing):
        daily.load(warehouse, sources, Runs.at(RUN_TIMES[-1]))
    daily.catch_up(warehouse, sources, RUN_TIMES[-1])
    assert collect_tables(warehouse).items() <= at_once.items()
    assert get_high_watermark(warehouse, targets.USERS) == RUN_TIMES[-1]


def test_backfill_resumes_from_interrupted_batch(warehouse, at_once):
    sources = make_live_sources("users", "products")
    with stopping_before_commit(targets.PRODUCTS):
        daily.load_missing(warehouse, sources, RUN_TIMES[-1], rows_per_commit=5)
    assert get_high_watermark(warehouse, targets.USERS) == RUN_TIMES[1]
    staged_user_partitions = warehouse.partitions(LOADS["users"].table)

    daily.load_missing(warehouse, sources, RUN_TIMES[-1], rows_per_commit=5)
    assert (
        staged_user_partitions.items()
        <= warehouse.partitions(LOADS["users"].table).items()
    )
    assert collect_tables(warehouse).items() <= at_once.items()


def test_orders_target_requires_both_staging_tables(warehouse):
    with pytest.raises(ValueError, match="orders"):
        daily.load(warehouse, make_live_sources("order_items"), ALL_RUNS)
    with stopping_before_commit(LOADS["orders"].table):
        daily.load(warehouse, make_live_sources("orders", "order_items"), ALL_RUNS)
    assert collect_tables(warehouse)[targets.ORDERS.name] == {}


def test_run_rewrites_only_affected_partitions(warehouse):
    sources = make_live_sources("users")
    daily.load(warehouse, sources, Runs.at(RUN_TIMES[0]))
    before = warehouse.partitions(targets.USERS)
    daily.load(warehouse, sources, Runs.at(RUN_TIMES[1]))
    after = warehouse.partitions(targets.USERS)
    assert after[0] != before[0] and after[1] == before[1]


def test_rerun_overwrites_only_its_staging_and_quarantine_partitions(warehouse):
    load = LOADS["order_items"]
    order_items_df = make_live_df("order_items")
    stage(warehouse, order_items_df, load, ALL_RUNS)
    assert warehouse.read(load.quarantine).count() == 1
    stage(warehouse, order_items_df.limit(0), load, Runs.at(at("09-03")))
    assert bag(warehouse.read(load.table).select("load_date")) == {(day("09-02"),): 2}
    assert warehouse.read(load.quarantine).isEmpty()


def test_six_hourly_run_preserves_other_runs_of_same_day(warehouse):
    load = LOADS["products"]
    products_df = make_live_df("products")
    for run_time in ("09-01 06:00", "09-01 18:00", "09-01 06:00"):
        stage(warehouse, products_df, load, Runs.at(at(run_time), step=6 * HOUR))
    staged_df = warehouse.read(load.table).select("price", STAMP)
    assert bag(staged_df) == bag([(10, at("09-01 06:00")), (11, at("09-01 18:00"))])


def test_full_reload_overwrites_users_and_extends_product_history(warehouse):
    daily.load(warehouse, make_live_sources("users", "products"), Runs.at(RUN_TIMES[0]))
    snapshot = {
        "users": make_live_df("users"),
        "products": make_df("src_products", LIVE_ROWS["src_products"][2:3]),
    }
    daily.full_reload(warehouse, snapshot, at("09-09"))
    assert bag(warehouse.read(targets.USERS).select("user_id", STAMP)) == bag(
        [(1, at("09-09")), (3, at("09-09"))]
    )
    assert warehouse.read(targets.PRODUCTS).count() == 2


def test_single_run_pushes_down_filters_without_shuffle(spark, sample_folder):
    order_items_df = read_input(spark, sample_folder, "src_order_items")
    plan = get_query_plan(
        extract(order_items_df, LOADS["order_items"], Runs.at(at("09-02")))
    )
    assert "GreaterThanOrEqual(creation_time,2022-09-01T00:00)" in plan
    assert "LessThan(creation_time,2022-09-02T00:00)" in plan
    assert "Exchange" not in plan


def test_database_and_file_sources_produce_same_tables(spark, warehouse, at_once):
    database = Database(spark, create_embedded_db_url(spark), connections=2)
    sources = make_live_sources()
    database.append_together(sources)
    daily.load(
        warehouse, daily.extract_from_database(database, sources, ALL_RUNS), ALL_RUNS
    )
    assert collect_tables(warehouse) == at_once


def test_new_table_requires_only_configuration(warehouse, tmp_path, caplog):
    columns = [
        {"name": "id", "type": "bigint"},
        {"name": "by", "type": "string", "default": "van"},
    ]
    config_path = tmp_path / "loads.json"
    config_path.write_text(
        json.dumps({"parcels": {"time": "sent", "columns": columns}})
    )
    loads = read_loads(config_path)
    parcels_df = make_df(
        "sent timestamp_ntz, id string, kg int", [(at("09-01"), "7", 1)]
    )
    daily.backfill_all(warehouse, {"parcels": parcels_df}, at("09-02"), loads=loads)
    staged_df = warehouse.read(loads["parcels"].table)
    assert staged_df.collect() == [(7, "van", at("09-02"), day("09-02"))]
    assert "not loaded: sent, kg" in caplog.text
