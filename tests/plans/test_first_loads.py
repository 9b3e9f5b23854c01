"""Tests for the shuffle volume and file output of initial loads. All test data is synthetic."""

from __future__ import annotations

import json

import pytest

from quayside.functions.times import DAY, HOUR
from quayside.operators.joins import BROADCAST_THRESHOLD_CONF
from quayside.operators.keys import flag_orphans
from quayside.operators.latest import get_latest_range_partitioned
from quayside.plans import seller_feed, targets
from quayside.plans.runs import Runs
from quayside.plans.staging import LOADS, read_staged_batch, stage
from quayside.sources.json_files import land_responses
from quayside.sources.tables import ALL, Table, append
from quayside.sources.warehouse import Warehouse
from tests.helpers import at, bag, counting_records, make_df, session_settings

ROWS = 4000
TIMES = [at("09-01") + n % 240 * HOUR for n in range(ROWS)]
SOURCES = {
    "order_items": [(n, 1, 1, ts) for n, ts in enumerate(TIMES)],
    "user_actions": [(1, n, "create_order", ts, ts) for n, ts in enumerate(TIMES)],
}
BODY = json.dumps(
    [{"seller_id": n, "status": "basic", "risk_score": 0.5} for n in range(400)]
)
RESPONSES = [(n, at("09-02") + n * DAY, BODY) for n in range(10)]


@pytest.mark.parametrize("source", SOURCES)
def test_target_is_grouped_and_written_in_one_shuffle(warehouse, source):
    target = next(target for target in targets.TARGETS if target.source == source)
    load = LOADS[source]
    runs = Runs.between(at("09-02"), at("09-11"))
    stage(warehouse, make_df(f"src_{source}", SOURCES[source]), load, runs)
    staged = read_staged_batch(warehouse, load.table, runs)
    with counting_records() as record_counts:
        warehouse.publish(target.merge(warehouse, load, staged, runs))
    target_df = warehouse.read(target.table)
    assert target_df.count() == ROWS
    assert record_counts["shuffled"] < 1.1 * ROWS
    assert len(target_df.inputFiles()) < 2 * len(runs.load_dates)


def test_ratings_are_deduplicated_and_written_in_one_shuffle(warehouse):
    with counting_records() as record_counts:
        seller_feed.load_responses(warehouse, make_df("api_sellers", RESPONSES), ALL)
    assert warehouse.read(seller_feed.SELLERS).count() == ROWS
    assert record_counts["shuffled"] < 1.1 * ROWS


def test_range_partitioned_dedup_keeps_latest_row_for_hot_and_null_keys(any_size):
    rows = [(key, n % 2, n) for key in (1, None) for n in range(40)] + [
        (2, None, 0)
    ] * 2
    latest_df = get_latest_range_partitioned(
        make_df("id int, t int, n int", rows), ["id", "t"], ["n"], ["t", "id"]
    )
    assert bag(latest_df) == bag(
        [(1, 0, 38), (1, 1, 39), (None, 0, 38), (None, 1, 39), (2, None, 0)]
    )


def test_flag_orphans_avoids_shuffle_when_parents_exceed_broadcast_threshold(spark):
    with session_settings({BROADCAST_THRESHOLD_CONF: "1k"}):
        flagged_df = flag_orphans(
            spark.range(ROWS), "id", spark.range(2, ROWS), "orphan"
        )
        with counting_records() as record_counts:
            assert bag(flagged_df) == bag((n, n < 2) for n in range(ROWS))
    assert record_counts["shuffled"] == 0


def test_landed_responses_are_compressed(tmp_path):
    land_responses(make_df("api_sellers", RESPONSES), str(tmp_path))
    assert 0 < sum(file.stat().st_size for file in tmp_path.rglob("part-*")) < len(BODY)


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_tables_use_zstd_unless_session_sets_codec(spark, tmp_path, chosen):
    change = append(Table("target/ids", {"id": "bigint"}), spark.range(3))
    with session_settings(
        {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        Warehouse(spark, str(tmp_path)).publish(change)
    assert {file.name.split(".")[-2] for file in tmp_path.rglob("part-*")} == {
        chosen or "zstd"
    }
