"""Test time-sliced windows and as-of joins against pure Python reference implementations."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from quayside.operators.joins import BROADCAST_THRESHOLD_CONF
from quayside.operators.skew import HOT_KEY_ROWS
from quayside.operators.timeline import (
    TimelinePartitioner,
    as_of_join,
    lead_value,
    aggregate_preceding,
    lag_value,
)
from tests.helpers import bag, make_df, session_settings

# Threshold overrides that let small inputs exercise the as-of join strategies for long histories.
STRATEGIES = {
    "trying": {"MAX_VERSIONS_TO_TRY": 1000},
    "mixed": {"MAX_VERSIONS_TO_TRY": 5},
    "sorting": {"MAX_VERSIONS_TO_TRY": 0, "MAX_HOT_KEYS": 0},
}


@pytest.mark.parametrize("seed", range(2))
def test_window_functions_work_across_slice_boundaries(any_size, seed):
    rng, expected = Random(seed), []
    for key, count in {1: 150, None: 40, 2: 3, 3: 1}.items():
        times = sorted(rng.sample(range(1000), count))
        values = [rng.choice([None, 1, 5]) for _ in times]
        for index, (previous_value, next_value) in enumerate(
            zip([None, *values], [*values[1:], None])
        ):
            preceding_sum = sum(filter(None, values[:index])) or None
            expected.append(
                (
                    key,
                    times[index],
                    values[index],
                    previous_value,
                    next_value,
                    preceding_sum,
                )
            )

    df = make_df("key int, time int, value int", [r[:3] for r in expected])
    value = col("value")
    partitioner = TimelinePartitioner.measure(df, "key", "time")
    assert bool(partitioner.cuts) == (any_size == "hot")
    window_functions = {
        "lag": lag_value(value),
        "lead": lead_value(value),
        "sum": aggregate_preceding(F.sum, value),
    }
    assert bag(partitioner.annotate(df, "time", **window_functions)) == bag(expected)


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("limits", STRATEGIES.values(), ids=STRATEGIES)
def test_as_of_join_matches_latest_change_at_or_before_fact_time(
    any_size, monkeypatch, limits, seed
):
    for name, limit in limits.items():
        monkeypatch.setattr(f"quayside.operators.timeline.{name}", limit)
    choice = Random(seed).choice
    keys = [1] * 6 + [2, 3, None]
    times = [None, *[20] * 15, *range(40)]
    facts = [(choice([*keys, 4]), choice(times)) for _ in range(300)]
    changes = [
        (choice(keys), choice(times), choice([None, 1, 2]), n)
        for n in range(4 + 20 * seed)
    ]

    def get_expected_version(key, time) -> tuple:
        candidates = [
            c
            for c in changes
            if None not in (key, time, c[1]) and c[0] == key and c[1] <= time
        ]
        return (
            max(candidates, key=lambda c: (c[1], c[3]))[1:3]
            if candidates
            else (None, None)
        )

    joined_df = as_of_join(
        make_df("key int, time int", facts),
        make_df("key int, start int, price int, written int", changes),
        "key",
        "time",
        "start",
        order=["written"],
    )
    assert bag(joined_df) == bag(
        (*fact, *get_expected_version(*fact)) for fact in facts
    )


@pytest.fixture
def numbers(spark):
    """Yield 30,000 rows in a session with 16 shuffle partitions and no broadcasts or coalescing."""
    settings = {
        BROADCAST_THRESHOLD_CONF: "-1",
        HOT_KEY_ROWS: "1000",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(settings):
        yield spark.range(0, 30_000, 1, 8)


def largest_task(df) -> int:
    task_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return max(count for _, count in task_counts_df.collect())


@pytest.mark.parametrize("most_changed", [0, 1])
@pytest.mark.parametrize("time", ["id", "7", "NULL"])
def test_as_of_join_distributes_hot_key_across_partitions(numbers, time, most_changed):
    facts_df = numbers.selectExpr(
        "id", "if(id % 3 = 0, 0, id) key", f"CAST({time} AS BIGINT) time"
    )
    changes_df = numbers.selectExpr(
        f"if(id % 3 = 0, {most_changed}, id) key", "id start"
    )
    assert (
        largest_task(as_of_join(facts_df, changes_df, "key", "time", "start"))
        < 30_000 / 7
    )


def test_hot_key_is_distributed_when_sample_yields_no_slice_boundaries(numbers):
    facts_df = numbers.selectExpr(
        "id", "if(id % 3 = 0, 0, id) key", "CAST(NULL AS BIGINT) time"
    )
    partitioner = TimelinePartitioner.measure(facts_df, "key", "time")
    joined_df = partitioner.as_of(
        facts_df, "time", numbers.selectExpr("id key", "id start"), "start"
    )
    assert not partitioner.cuts and largest_task(joined_df) < 30_000 / 7


def test_window_distributes_hot_key_across_partitions(numbers):
    df = numbers.selectExpr("if(id % 3 = 0, 0, id) key", "id time")
    partitioner = TimelinePartitioner.measure(df, "key", "time")
    annotated_df = partitioner.annotate(df, "time", before=lag_value(col("time")))
    assert largest_task(annotated_df.filter("before IS DISTINCT FROM -1")) < 30_000 / 7
