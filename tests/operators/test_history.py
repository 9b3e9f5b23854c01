from __future__ import annotations

from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth

from quayside.functions.times import HOUR
from quayside.operators import history
from quayside.operators.history import OPEN_END, START
from quayside.operators.timeline import TimelinePartitioner
from tests.helpers import at, bag, day, make_df

VERSION_SCHEMA = "id int, price int, record_start timestamp_ntz"
HISTORY_SCHEMA = f"{VERSION_SCHEMA}, record_end timestamp_ntz"
STORED_HISTORY = [
    (1, 10, at("09-01"), at("09-05")),
    (1, 20, at("09-05"), OPEN_END),
    (2, 99, at("09-02"), OPEN_END),
]


def merge_and_collect(stored_rows: list[tuple], batch: list[tuple]) -> list[tuple]:
    changed_df, unaffected_df = history.merge_versions(
        make_df(HISTORY_SCHEMA, stored_rows), make_df(VERSION_SCHEMA, batch), "id"
    )
    return changed_df.union(unaffected_df).collect()


def test_new_version_closes_open_version_even_if_unchanged():
    closed_version = (2, 99, at("09-02"), at("09-09"))
    open_version = (2, 99, at("09-09"), OPEN_END)
    assert bag(merge_and_collect(STORED_HISTORY, [(2, 99, at("09-09"))])) == bag(
        [*STORED_HISTORY[:2], closed_version, open_version]
    )


def test_late_arriving_version_splits_existing_interval():
    split_versions = [
        (1, 10, at("09-01"), at("09-03")),
        (1, 15, at("09-03"), at("09-05")),
    ]
    assert bag(merge_and_collect(STORED_HISTORY, [(1, 15, at("09-03"))])) == bag(
        split_versions + STORED_HISTORY[1:]
    )


def test_out_of_order_and_replayed_batches_match_full_rebuild(any_size):
    rng = Random(0)
    hours = rng.sample(range(500), 90)
    versions = [
        (rng.choice([1, 1, 1, 2, 3]), n % 4, at("09-01") + n * HOUR) for n in hours
    ]
    stored_rows = []
    for batch in (versions[:30], versions[30:], versions[:30]):
        stored_rows = merge_and_collect(stored_rows, batch)
    assert bag(stored_rows) == bag(
        history.with_record_end(
            make_df(VERSION_SCHEMA, versions), TimelinePartitioner("id")
        )
    )


def test_validity_interval_includes_start_and_excludes_end():
    history_df = make_df(HISTORY_SCHEMA, STORED_HISTORY)
    assert bag(history.versions_as_of(history_df, at("09-01"))) == bag(
        STORED_HISTORY[:1]
    )
    assert bag(history.versions_as_of(history_df, at("09-05"))) == bag(
        STORED_HISTORY[1:]
    )
    assert bag(history.open_versions(history_df)) == bag(STORED_HISTORY[1:])


def test_collapses_only_consecutive_unchanged_versions(any_size):
    prices = [None] * 20 + [5] * 30 + [None]
    times = [at("09-01") + n * HOUR for n in range(len(prices))]
    versions_df = make_df(
        VERSION_SCHEMA, [(1, *version) for version in zip(prices, times)]
    )
    partitioner = TimelinePartitioner.measure(versions_df, "id", START)
    assert bag(
        history.collapse_unchanged(versions_df, partitioner, ["price"], n=F.count("*"))
    ) == bag(
        [
            (1, None, times[0], times[20], 20),
            (1, 5, times[20], times[50], 30),
            (1, None, times[50], OPEN_END, 1),
        ]
    )


def test_daily_snapshot_uses_version_valid_at_midnight():
    versions = [
        (1, 1, at("09-01 12:00")),
        (1, 2, at("09-04")),
        (1, 3, at("09-04 08:00")),
    ]
    snapshots_df = history.daily_snapshots(
        make_df(VERSION_SCHEMA, versions), "id", day("09-01"), day("09-05")
    )
    assert bag(
        snapshots_df.select(dayofmonth("day"), "price", "changes_in_day")
    ) == bag([(2, 1, 0), (3, 1, 0), (4, 2, 2), (5, 3, 0)])


def test_interval_defects_match_pairwise_comparison(any_size):
    rng = Random(3)
    intervals = {9: [(0, 1), (1, 2)]}
    expected = []
    for key, count in {1: 80, 2: 30}.items():
        starts = rng.choices(range(300), k=count)
        intervals[key] = [
            (start, start + rng.choice([-2, 0, 1, 2, 9])) for start in starts
        ]
        key_intervals = intervals[key]
        overlap_count = sum(
            sum(max(a, c) < min(b, d) for c, d in key_intervals) > 1
            for a, b in key_intervals
        )
        negative_count = sum(b < a for a, b in key_intervals)
        empty_count = sum(b == a for a, b in key_intervals)
        expected.append((key, count, negative_count, empty_count, overlap_count))
    start = at("09-01")
    rows = [
        (key, 0, start + a * HOUR, start + b * HOUR)
        for key in intervals
        for a, b in intervals[key]
    ]
    assert bag(
        history.find_interval_defects(make_df(HISTORY_SCHEMA, rows), "id")
    ) == bag(expected)
