"""Tests for the seller feed. All responses, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from quayside.plans import seller_feed
from quayside.plans.runs import Runs
from quayside.plans.seller_feed import REJECTS, SELLERS, load_feed
from quayside.runtime import ALLOW_DUPLICATE_JSON_KEYS
from quayside.sources.inputs import read_input
from quayside.sources.json_files import land_responses
from quayside.sources.warehouse import Warehouse
from tests.helpers import (
    at,
    bag,
    collect_tables,
    make_df,
    get_query_plan,
    reopen_warehouse,
    session_settings,
    stopping_before_commit,
)


def record(seller_id: object, risk_score: object) -> dict:
    return {"risk_score": risk_score, "seller_id": seller_id, "status": "basic"}


@pytest.fixture
def landing(tmp_path) -> str:
    responses = [
        (
            1,
            at("09-02"),
            json.dumps([record(0, 0.1), record(1, 0.1), record("2", 0.1)]),
        ),
        (2, at("09-02"), json.dumps([record(1, 0.9), record(1, 0.12345)], indent=2)),
        (3, at("09-03"), json.dumps([record(0, 0.5)])),
        (4, at("09-03"), '[{"seller_id": 0'),
    ]
    land_responses(make_df("api_sellers", responses), str(tmp_path))
    return str(tmp_path)


def test_keeps_latest_seller_record_per_run_and_raw_text_of_rejects(warehouse, landing):
    load_feed(warehouse, landing)
    assert bag(warehouse.read(SELLERS)) == bag(
        [
            (0, "basic", Decimal("0.1"), at("09-02")),
            (1, "basic", Decimal("0.1235"), at("09-02")),
            (0, "basic", Decimal("0.5"), at("09-03")),
        ]
    )
    assert bag(warehouse.read(REJECTS).drop("job_ts")) == bag(
        [
            (
                1,
                3,
                "bad_seller_id",
                '{"risk_score":0.1,"seller_id":"2","status":"basic"}',
            ),
            (4, 0, "bad_body", '[{"seller_id": 0'),
        ]
    )


def test_incremental_loads_with_failure_and_rerun_match_single_batch(
    spark, warehouse, landing
):
    with stopping_before_commit(SELLERS):
        load_feed(warehouse, landing, Runs.at(at("09-03")).load_dates)
    for run_time in ("09-03", "09-02", "09-03", "09-04"):
        load_feed(
            reopen_warehouse(warehouse), landing, Runs.at(at(run_time)).load_dates
        )
    single_batch_warehouse = Warehouse.scratch(spark)
    load_feed(single_batch_warehouse, landing)
    assert collect_tables(warehouse) == collect_tables(single_batch_warehouse)


def test_ratings_plan_parses_each_response_body_once(spark, sample_folder):
    parsed_df = seller_feed.parse(read_input(spark, sample_folder, "api_sellers"))
    assert (
        get_query_plan(
            seller_feed.get_latest_ratings(seller_feed.nest_records(parsed_df))
        ).count("parseJson")
        == 1
    )


def test_record_with_duplicate_json_keys_is_kept_regardless_of_session_config():
    body = '[{"seller_id": 1, "status": "basic", "risk_score": 0.5, "x": 1, "x": 2}]'
    with session_settings({ALLOW_DUPLICATE_JSON_KEYS: "false"}):
        parsed_df = seller_feed.parse(make_df("api_sellers", [(1, at("09-02"), body)]))
        assert (
            seller_feed.get_latest_ratings(seller_feed.nest_records(parsed_df)).count()
            == 1
        )
