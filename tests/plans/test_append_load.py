"""Test feature parity between the append-only and merge loads: schema evolution, SQL and marts."""

from __future__ import annotations

from dataclasses import replace

from quayside.marts.refresh import SALES_MARTS, refresh_sales_marts
from quayside.operators.conform import TargetColumn
from quayside.plans import append_load, append_only, daily
from quayside.plans.append_only import compact, read_deduplicated
from quayside.plans.runs import Runs
from quayside.plans.staging import LOADS
from quayside.sources.warehouse import Warehouse
from tests.helpers import at, bag, make_df, get_query_plan, reopen_warehouse
from tests.small_shop import ALL_RUNS, RUN_TIMES, make_live_sources


def test_added_column_is_preserved_in_log_after_version_close_and_compaction(warehouse):
    base_load = LOADS["products"]
    extended_load = replace(
        base_load,
        columns=(*base_load.columns, TargetColumn("unit", "string", default="kg")),
    )
    product_changes = [
        (1, "tea", day, at(f"09-0{day}"), at(f"09-0{day}")) for day in (1, 2, 3)
    ]
    sources = {"products": make_df("src_products", product_changes)}
    for run_time, load_config in zip(
        RUN_TIMES, [base_load, extended_load, base_load], strict=False
    ):
        append_load.load(
            reopen_warehouse(warehouse),
            sources,
            Runs.at(run_time),
            {"products": load_config},
        )
    warehouse.refresh()

    query = "SELECT price, unit, is_open FROM target_products_log_final"
    expected = bag([(1, None, False), (2, "kg", False), (3, None, True)])
    assert warehouse.read(append_load.PRODUCTS).count() == 5
    assert bag(append_only.sql(warehouse, query)) == expected
    assert compact(warehouse, append_load.PRODUCTS)
    assert bag(append_only.sql(warehouse, query)) == expected


def test_orders_are_deduplicated_only_for_reloaded_days(warehouse):
    sources = make_live_sources("order_items")
    for runs in (Runs.at(RUN_TIMES[0]), Runs.at(*RUN_TIMES[1:])):
        append_load.load(warehouse, sources, runs)
    initial_df = read_deduplicated(reopen_warehouse(warehouse), append_load.ORDERS)
    assert "Aggregate" not in get_query_plan(initial_df) and initial_df.count() == 2

    append_load.load(warehouse, sources, Runs.at(RUN_TIMES[0]))
    assert warehouse.read(append_load.ORDERS).count() == 3
    assert read_deduplicated(warehouse, append_load.ORDERS).count() == 2


def test_append_and_merge_loads_produce_identical_marts(spark, warehouse):
    merge_warehouse = Warehouse.scratch(spark)
    daily.load(merge_warehouse, make_live_sources(), ALL_RUNS)
    append_load.load(warehouse, make_live_sources(), ALL_RUNS)
    append_load.load(warehouse, make_live_sources("order_items"), ALL_RUNS)
    for target_warehouse in (merge_warehouse, warehouse):
        refresh_sales_marts(target_warehouse)
    for mart in SALES_MARTS:
        assert bag(warehouse.read(mart)) == bag(merge_warehouse.read(mart)) != {}
