from __future__ import annotations

import pytest

from quayside.functions.times import HOUR
from quayside.plans.progress import (
    EarlierRunMissing,
    get_loaded_windows,
    next_progress_mark,
)
from quayside.plans.runs import Runs
from quayside.plans.targets import USERS
from tests.helpers import at


def record_runs(warehouse, runs: Runs) -> list:
    warehouse.publish(marks=next_progress_mark(warehouse, USERS, runs))
    return get_loaded_windows(warehouse, USERS)


def test_days_before_initial_load_must_be_backfilled_in_order(warehouse):
    record_runs(warehouse, Runs.at(at("09-05")))
    disjoint_windows = [(at("09-01"), at("09-02")), (at("09-04"), at("09-05"))]
    assert record_runs(warehouse, Runs.at(at("09-02"))) == disjoint_windows
    assert record_runs(warehouse, Runs.at(at("09-05"))) == disjoint_windows
    with pytest.raises(EarlierRunMissing, match="from 2022-09-02"):
        record_runs(warehouse, Runs.at(at("09-04")))
    assert record_runs(warehouse, Runs.at(at("09-03"), at("09-04"))) == [
        (at("09-01"), at("09-05"))
    ]


def test_run_interval_can_change_but_gaps_are_rejected(warehouse):
    record_runs(warehouse, Runs.at(at("09-02")))
    with pytest.raises(EarlierRunMissing):
        record_runs(warehouse, Runs.at(at("09-02 12:00"), step=6 * HOUR))
    next_run_time = at("09-02 06:00")
    assert record_runs(warehouse, Runs.at(next_run_time, step=6 * HOUR)) == [
        (at("09-01"), next_run_time)
    ]
