from __future__ import annotations

import pytest

from quayside.plans import repairs, run_log
from quayside.plans.runs import Runs
from quayside.plans.staging import LOADS
from quayside.plans.targets import USER_ACTIONS
from tests.helpers import at, bag, day
from tests.small_shop import ALL_RUNS, make_live_df

LOAD = LOADS["user_actions"]
NOW = at("09-10")


@pytest.fixture
def half_loaded(warehouse):
    """Return a warehouse with the first two runs loaded, minus the late-arriving cancellation."""
    on_time_df = make_live_df("user_actions").filter("action != 'cancel_order'")
    runs = Runs.between(at("09-02"), at("09-03"))
    run_log.load_and_log(warehouse, {LOAD.name: on_time_df}, runs, at("09-03 01:00"))
    return warehouse


def test_restage_reports_emptied_partition(half_loaded):
    report_df = repairs.restage(
        half_loaded, make_live_df("user_actions").limit(0), LOAD, Runs.at(at("09-03"))
    )
    assert bag(report_df) == bag([(day("09-02"), 1, 1), (day("09-03"), 1, 0)])


def test_late_row_backfill_reports_only_affected_days(half_loaded):
    report_df = repairs.backfill_late_rows(
        half_loaded, make_live_df("user_actions"), LOAD, NOW
    )
    assert report_df.collect() == [(day("09-02"), 1, 2)]


def test_restart_reports_every_scheduled_day(half_loaded):
    report_df = repairs.restart(
        half_loaded, make_live_df("user_actions"), LOAD, USER_ACTIONS, ALL_RUNS, NOW
    )
    assert bag(report_df) == bag(
        [
            (day("09-02"), 1, False, 1, 1),
            (day("09-03"), 1, False, 1, 1),
            (day("09-04"), 0, True, 0, 0),
            (day("09-05"), 0, True, 0, 0),
        ]
    )
