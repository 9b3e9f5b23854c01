from __future__ import annotations

from quayside.plans import run_log, targets
from quayside.plans.runs import Runs
from quayside.plans.staging import LOADS
from tests.helpers import (
    at,
    bag,
    collect_tables,
    make_df,
    reopen_warehouse,
    stopping_before_commit,
)
from tests.small_shop import ALL_RUNS, RUN_TIMES, make_live_df, make_live_sources

NOW = at("09-10")


def test_resume_loads_failed_and_unattempted_runs_and_is_idempotent(warehouse):
    sources = make_live_sources("user_actions")
    run_log.load_and_log(warehouse, sources, Runs.at(RUN_TIMES[0]), NOW)
    loaded_partitions = warehouse.partitions(LOADS["user_actions"].table)
    with stopping_before_commit(targets.USER_ACTIONS):
        run_log.load_and_log(warehouse, sources, Runs.at(RUN_TIMES[1]), NOW)

    warehouse = reopen_warehouse(warehouse)
    assert run_log.resume(warehouse, sources, ALL_RUNS, NOW) == Runs.at(*RUN_TIMES[1:])
    assert (
        loaded_partitions.items()
        <= warehouse.partitions(LOADS["user_actions"].table).items()
    )
    assert warehouse.read(LOADS["user_actions"].table).count() == 3
    log_entries = warehouse.read(run_log.RUN_LOG).orderBy("run_no").collect()
    assert [(entry.run_no, entry.job_ts.day, entry.state) for entry in log_entries] == [
        (1, 2, "success"),
        (2, 3, "failed"),
        (3, 3, "success"),
        (4, 4, "success"),
        (5, 5, "success"),
    ]

    tables_after_resume = collect_tables(warehouse)
    assert not run_log.resume(warehouse, sources, ALL_RUNS, NOW)
    assert collect_tables(warehouse) == tables_after_resume


def test_pending_runs_are_tracked_per_table(warehouse):
    run_log.load_and_log(warehouse, make_live_sources("users"), ALL_RUNS, NOW)
    assert not run_log.get_pending_runs(warehouse, ["users"], ALL_RUNS)
    assert (
        run_log.get_pending_runs(warehouse, ["users", "products"], ALL_RUNS) == ALL_RUNS
    )


def test_concurrent_jobs_are_both_logged(warehouse):
    run = Runs.at(RUN_TIMES[0])
    with run_log.logged(warehouse, ["users"], run, NOW):
        with run_log.logged(reopen_warehouse(warehouse), ["sellers"], run, NOW):
            pass
    log_df = warehouse.read(run_log.RUN_LOG).select("run_no", "tables")
    assert bag(log_df) == bag([(1, ["sellers"]), (2, ["users"])])


def test_backfill_reloads_day_with_late_arriving_rows(warehouse):
    sources = make_live_sources("user_actions")
    on_time_sources = {
        "user_actions": sources["user_actions"].filter("action != 'cancel_order'")
    }
    run_log.load_and_log(warehouse, on_time_sources, ALL_RUNS, at("09-05 01:00"))

    assert run_log.backfill_missed(warehouse, sources, NOW) == Runs.at(at("09-02"))
    assert (
        warehouse.read(targets.USER_ACTIONS)
        .filter("user_action = 'cancel_order'")
        .count()
        == 1
    )
    assert not run_log.backfill_missed(warehouse, sources, NOW)


def test_record_audit_replaces_rows_of_same_attempt(warehouse):
    tables = {"actions": (make_live_df("user_actions"), "action_time")}
    for state in ("running", "success"):
        attempts_df = make_df("load_runs", [(1, at("09-02"), at("09-03"), state)])
        run_log.record_audit(
            warehouse, run_log.build_audit_entries(attempts_df, tables)
        )
    audit_df = warehouse.read(run_log.AUDIT).select(
        "state", "rows_read", "rows_committed"
    )
    assert bag(audit_df) == bag([("success", 1, 1)])
