from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from quayside.functions.times import DAY, HOUR
from quayside.plans.runs import Runs
from tests.helpers import at, make_single_column_df, day


def collect_run_timestamps(runs: Runs, event_times: list) -> dict:
    time_col = col("value")
    in_window_df = make_single_column_df("timestamp_ntz", event_times).filter(
        runs.take(time_col)
    )
    return dict(in_window_df.select(time_col, runs.stamp(time_col)).collect())


def test_window_includes_start_and_excludes_end():
    inside = [at("09-01"), at("09-01 23:59:59.999999")]
    outside = [at("08-31 23:59:59.999999"), at("09-02"), None]
    assert collect_run_timestamps(
        Runs.at(at("09-02")), inside + outside
    ) == dict.fromkeys(inside, at("09-02"))


def test_runs_need_not_start_at_midnight():
    runs = Runs.between(at("09-02 03:00"), at("09-02 09:00"), 6 * HOUR)
    expected = {
        at("09-01 21:00"): at("09-02 03:00"),
        at("09-02 03:00"): at("09-02 09:00"),
    }
    assert collect_run_timestamps(runs, [*expected, at("09-02 09:00")]) == expected


def test_consecutive_runs_merge_into_contiguous_windows(spark):
    run_times = [at("09-02"), at("09-03"), at("09-07")]
    runs = Runs.at(*reversed(run_times), run_times[0])
    assert runs.windows == [(at("09-01"), at("09-03")), (at("09-06"), at("09-07"))]
    assert [ts for (ts,) in runs.to_frame(spark).collect()] == run_times
    assert len(runs.load_dates) == 3 and day("09-04") not in runs.load_dates
    assert runs.before(at("09-03")) == Runs.at(at("09-02"))


def test_load_date_with_nonconsecutive_runs_is_counted_once():
    runs = Runs.at(at("09-01 18:00"), at("09-02"), at("09-02 12:00"), step=6 * HOUR)
    assert len(runs.spans) == len(runs.load_dates) == 2


def test_covering_runs_span_earliest_to_latest_timestamp():
    timestamps_df = make_single_column_df(
        "timestamp_ntz", [at("09-01"), None, at("09-03 12:00")]
    )
    assert Runs.covering([timestamps_df]) == Runs.between(at("09-02"), at("09-04"))
    assert not Runs.covering([timestamps_df.limit(0)])


def test_batches_cover_whole_days_without_gaps():
    days = ["01-01", "09-01", *["09-02"] * 5, "09-09", "09-10", "09-20"]
    timestamps_df = make_single_column_df("timestamp_ntz", [None, *map(at, days)])
    spans = [
        ("01-02", "09-02"),
        ("09-03", "09-03"),
        ("09-04", "09-11"),
        ("09-12", "09-21"),
    ]
    assert Runs.in_portions([timestamps_df], 2) == [
        Runs.between(at(first), at(last)) for first, last in spans
    ]


@pytest.mark.parametrize(
    "last, step", [("09-01", DAY), ("09-02 01:00", DAY), ("09-09", 7 * HOUR)]
)
def test_rejects_reversed_or_misaligned_run_ranges(last, step):
    with pytest.raises(ValueError):
        Runs.between(at("09-02"), at(last), step)
