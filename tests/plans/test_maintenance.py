from __future__ import annotations

import pytest

from quayside.plans import maintenance, seller_feed
from quayside.plans.maintenance import RENUMBERED_LINES, RENUMBERED_PRODUCTS
from quayside.plans.staging import LOADS, stage
from quayside.sources.tables import append
from quayside.sources.warehouse import Warehouse
from tests.helpers import (
    at,
    collect_tables,
    day,
    make_df,
    reopen_warehouse,
    stopping_before_commit,
)
from tests.small_shop import ALL_RUNS, make_live_df, make_live_sources

LOAD = LOADS["orders"]


def test_retention_drops_only_expired_partitions_whose_last_load_succeeded(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    stage(warehouse, make_live_df("orders"), LOAD, ALL_RUNS)
    log = [
        ("09-02", "failed"),
        ("09-02", "success"),
        ("09-03", "success"),
        ("09-03", "running"),
    ]
    log.append(("09-05", "success"))
    attempts_df = make_df(
        "load_runs", [(n, at(d), at(d), state) for n, (d, state) in enumerate(log)]
    )
    retention_cutoff = day("09-05")

    for expected_dropped in ({day("09-02")}, set()):
        assert (
            maintenance.drop_loaded_days(
                warehouse, LOAD.table, attempts_df, retention_cutoff
            )
            == expected_dropped
        )
        partition_dirs = {file.parent.name for file in tmp_path.rglob("*.parquet")}
        assert partition_dirs == {"load_date=2022-09-03", "load_date=2022-09-05"}
    with pytest.raises(ValueError, match="limited time"):
        maintenance.drop_loaded_days(
            warehouse, seller_feed.SELLERS, attempts_df, retention_cutoff
        )


def test_compaction_preserves_all_rows(warehouse):
    stage(warehouse, make_live_df("orders"), LOAD, ALL_RUNS)
    warehouse.publish(append(LOAD.table, warehouse.read(LOAD.table, {day("09-02")})))
    before = collect_tables(warehouse)
    assert maintenance.compact_small_files(warehouse, LOAD.table) == {day("09-02")}
    assert collect_tables(warehouse) == before
    assert len(warehouse.read(LOAD.table, {day("09-02")}).inputFiles()) == 1


def test_id_swap_is_idempotent_and_atomic_across_tables(warehouse):
    source_dfs = make_live_sources("products", "order_items").values()
    swap_df = make_df("product_id_changes", [(1, 1, 9), (2, 2, 1), (3, 9, 2)])
    with stopping_before_commit(RENUMBERED_LINES):
        maintenance.renumber_products(warehouse, *source_dfs, swap_df)
    assert collect_tables(warehouse) == {}

    for changes_df in (swap_df.filter("change_no < 3"), swap_df, swap_df):
        maintenance.renumber_products(
            reopen_warehouse(warehouse), *source_dfs, changes_df
        )
    for table in (RENUMBERED_PRODUCTS, RENUMBERED_LINES):
        ids_df = (
            reopen_warehouse(warehouse)
            .read(table)
            .select("original_product_id", "product_id")
        )
        assert set(ids_df.collect()) == {(1, 2), (2, 1)}
