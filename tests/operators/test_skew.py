"""Tests for hot key detection and skew-aware joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from quayside.operators import joins, skew
from tests.helpers import (
    at,
    bag,
    make_single_column_df,
    make_df,
    get_query_plan,
    session_settings,
)

NO_BROADCAST_CONFIG = {joins.BROADCAST_THRESHOLD_CONF: "-1"}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with key 0 and about a tenth with a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id"))
    return spark.range(0, 30_000, 1, 8).withColumn("key", key)


@pytest.mark.parametrize(
    "least_rows, partitions, hot",
    [(200, 16, {0, None}), (200, 2, {0}), (100_000, 16, set())],
)
def test_hot_keys_must_meet_row_count_and_partition_share_thresholds(
    skewed, least_rows, partitions, hot
):
    settings = {
        skew.HOT_KEY_ROWS: str(least_rows),
        "spark.sql.shuffle.partitions": str(partitions),
    }
    with session_settings(settings):
        assert set(skew.find_hot_keys(skewed, "key").sampled_rows) == hot


def test_split_count_scales_with_rows_per_key():
    assert skew.HotKeys({1: 10**9}).pieces == skew.MAX_SPLITS
    split_count = skew.HotKeys({1: 1000, None: 30}, rows_per_piece=10).pieces_of(
        "value"
    )
    splits_df = make_single_column_df("int", [1, 2, None]).select("value", split_count)
    assert dict(splits_df.collect()) == {1: 128, 2: 1, None: 4}


def test_timestamp_hot_key_matches_regardless_of_time_zone():
    is_hot = skew.HotKeys({at("09-01"): 100}).contain("value")
    assert (
        make_single_column_df("timestamp_ntz", [at("09-01"), at("09-02")])
        .filter(is_hot)
        .count()
        == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(any_size, how):
    keys = [1] * 40 + [9] * 40 + [None] * 40 + [2, 3]
    facts_df = make_df("key int, n int", [(key, n % 7) for n, key in enumerate(keys)])
    dimension_df = make_df(
        "key int, label string", [(1, "a"), (2, "b"), (4, "d"), (None, "none")]
    )
    assert bag(joins.lookup(facts_df, dimension_df, "key", how)) == bag(
        facts_df.join(dimension_df, "key", how)
    )


def test_lookup_distributes_hot_key_across_partitions(skewed):
    no_aqe_config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(
        {**NO_BROADCAST_CONFIG, **no_aqe_config, skew.HOT_KEY_ROWS: "1000"}
    ):
        joined_df = joins.lookup(skewed, skewed.groupBy("key").count(), "key")
        by_partition = joined_df.select(
            spark_partition_id().alias("task"), "count"
        ).groupBy("task")
        assert (
            max(
                row_count for _, row_count in by_partition.agg(count("count")).collect()
            )
            < 30_000 / 8
        )


def test_split_by_keys_isolates_matching_rows_for_small_batch(any_size):
    rows = [(1, None), (1, "a"), (2, None), (None, None)]
    batch_df = make_df(
        "id int, kind string", [(1, None), (1, None), (None, None), (9, "z")]
    )
    stored_df = make_df("id bigint, kind string", rows)
    affected, unaffected = map(
        bag, joins.split_by_keys(stored_df, batch_df, ["id", "kind"])
    )
    assert affected + unaffected == bag(rows)
    assert unaffected == (bag([(1, "a"), (2, None)]) if any_size == "small" else {})


def test_broadcasts_only_when_measured_size_is_within_threshold():
    small_df = make_single_column_df("string", ["a"] * 10)
    large_df = make_single_column_df("string", ["a" * 500] * 10)
    with session_settings({joins.BROADCAST_THRESHOLD_CONF: "2k"}):
        assert joins.is_broadcastable(small_df) and not joins.is_broadcastable(large_df)
    with session_settings(NO_BROADCAST_CONFIG):
        assert "Broadcast" not in get_query_plan(
            joins.lookup(large_df, small_df.distinct(), "value", "inner")
        )


@pytest.mark.parametrize(
    "setting, size", [("-1", -1), ("100", 100), ("7b", 7), ("3MB", 3 * 2**20)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, size):
    with session_settings({joins.BROADCAST_THRESHOLD_CONF: setting}):
        assert joins.get_broadcast_threshold(spark) == size


def test_lookup_rejects_join_types_incompatible_with_salting(skewed):
    with pytest.raises(ValueError, match="full"):
        joins.lookup(skewed, skewed.select("key"), "key", "full")
