"""Failure recovery and rerun tests for gated and append-only loads, renumbering and replay."""

from __future__ import annotations

from quayside.cli import main
from quayside.plans import append_load, daily, gated_load, renumbering, replay, targets
from quayside.plans.append_only import read_deduplicated
from quayside.plans.runs import Runs
from quayside.plans.staging import LOADS
from quayside.sources.warehouse import Warehouse
from tests.helpers import (
    at,
    bag,
    collect_tables,
    make_df,
    reopen_warehouse,
    stopping_before_commit,
    write_tables,
)
from tests.small_shop import ALL_RUNS, LIVE_ROWS, RUN_TIMES, make_live_sources


def test_quality_gate_excludes_failed_batch_from_target_until_fixed(warehouse):
    sources = make_live_sources("products")
    with stopping_before_commit(targets.PRODUCTS):
        gated_load.load(warehouse, sources, ALL_RUNS)
    gated_load.load(warehouse, sources, ALL_RUNS)
    assert bag(warehouse.read(targets.PRODUCTS).select("name")) == {("tea",): 2}
    assert warehouse.read(LOADS["products"].table).count() == 4

    fixed_sources = {
        "products": sources["products"].filter("price IS DISTINCT FROM -1")
    }
    gated_load.load(warehouse, fixed_sources, Runs.at(RUN_TIMES[-1]))
    assert bag(warehouse.read(targets.PRODUCTS).select("name")) == {
        ("tea",): 2,
        ("salt",): 1,
    }


def test_incremental_append_matches_merge_without_rewriting_files(spark, warehouse):
    sources = make_live_sources("users", "products")
    merged_warehouse = Warehouse.scratch(spark)
    data_dirs = set()
    daily.load(merged_warehouse, sources, ALL_RUNS)
    for runs in (Runs.at(RUN_TIMES[0]), ALL_RUNS, Runs.at(RUN_TIMES[0])):
        append_load.load(warehouse, sources, runs)
        previous_dirs = data_dirs
        data_dirs = set(sum(warehouse.partitions(append_load.PRODUCTS).values(), []))
        assert previous_dirs <= data_dirs
    for name, target in (("users", targets.USERS), ("products", targets.PRODUCTS)):
        deduplicated_df = read_deduplicated(warehouse, append_load.TABLES[name]).select(
            *target.columns
        )
        assert bag(deduplicated_df) == bag(merged_warehouse.read(target))


def test_renumbering_is_atomic_and_idempotent(warehouse):
    actions_table = renumbering.get_renumbered_table("user_actions")
    with stopping_before_commit(actions_table):
        renumbering.renumber_users_and_orders(warehouse, make_live_sources())
    assert (
        reopen_warehouse(warehouse)
        .read(renumbering.get_renumbered_table("orders"))
        .isEmpty()
    )
    for _ in range(2):
        renumbering.renumber_users_and_orders(
            reopen_warehouse(warehouse), make_live_sources()
        )
    ids_df = (
        reopen_warehouse(warehouse)
        .read(actions_table)
        .select("original_order_id", "order_id")
    )
    assert bag(ids_df) == bag([(10, 1), (10, 1), (11, 2), (12, 3)])
    assert reopen_warehouse(warehouse).revision(actions_table) == 1


def test_quarantine_replay_keeps_latest_action_per_key_and_is_idempotent(warehouse):
    actions = [(1, "create_order", 2), (1, " CANCEL_order", 3), (2, "create_order", 2)]
    actions += [
        (2, "Cancel_Order", 1),
        (3, "create_order ", 1),
        (4, "\tcreate_order", 1),
    ]
    rows = [
        (7, order_id, action, at("09-01"), at(f"09-0{written_day}"))
        for order_id, action, written_day in actions
    ]
    sources = {"user_actions": make_df("src_user_actions", rows)}
    daily.load(warehouse, sources, ALL_RUNS, {"user_actions": replay.LOAD})
    replay.replay_actions(warehouse)
    target_df = warehouse.read(replay.TARGET).select("order_id", "user_action")
    assert bag(target_df) == bag(
        [(1, "cancel_order"), (2, "create_order"), (3, "create_order")]
    )
    assert bag(warehouse.read(replay.LOAD.quarantine).select("order_id")) == {(4,): 1}

    tables_after_replay = collect_tables(warehouse)
    replay.replay_actions(warehouse)
    assert collect_tables(warehouse) == tables_after_replay


def test_cli_runs_gated_append_replay_and_renumber_jobs(warehouse, tmp_path):
    root = warehouse.storage.root
    source_args = ["--source", write_tables(tmp_path, LIVE_ROWS)]
    for mode in ("gated", "append"):
        main(
            [
                "load",
                root,
                *source_args,
                "--at",
                "2022-09-02",
                "--tables",
                "users",
                "--mode",
                mode,
            ]
        )
    main(["replay-quarantine", root])
    main(["renumber", root, *source_args])
    warehouse.refresh()
    tables = (
        targets.USERS,
        append_load.USERS,
        renumbering.get_renumbered_table("orders"),
    )
    assert [warehouse.read(table).count() for table in tables] == [2, 2, 3]


def test_order_arrays_explode_into_numbered_lines():
    schema = "order_id int, creation_time date, product_ids array<int>, product_quant array<int>"
    orders_df = make_df(schema, [(1, None, [5, None], [2, 3]), (2, None, [], [])])
    expected = [(1, None, 1, 5, 2, 2), (1, None, 2, None, 3, 2)]
    assert bag(targets.explode_order_lines(orders_df)) == bag(expected)
