"""Tests for how many times the nightly loads scan their input. All test data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from quayside.functions.times import HOUR
from quayside.operators.conform import TargetColumn, conform
from quayside.operators.rules import apply_rules
from quayside.plans import append_load, daily
from quayside.plans.runs import Runs
from quayside.plans.staging import LOADS, stage
from quayside.quality import gate
from quayside.queries import nightly
from quayside.queries.sql_text import read_query_sql
from quayside.sources.inputs import read_live_tables
from tests.helpers import (
    assert_matches_sql,
    at,
    bag,
    make_single_column_df,
    counting_records,
    make_df,
    write_tables,
)
from tests.small_shop import ALL_RUNS, LIVE_ROWS, make_live_sources

ROWS = 4000
# Both ends of the datetime range, a date in the Julian-Gregorian gap, and a time in a DST gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 2),
    datetime.max,
    datetime(1582, 10, 10),
    at("03-13 02:30"),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write ten days of source data in which 1% of users and order items are invalid."""
    id_timestamps = [(n, at("09-01") + n % 240 * HOUR) for n in range(ROWS)]
    tables = {
        "src_users": [
            (n, None, "male" if n % 100 else "?", None, ts, ts)
            for n, ts in id_timestamps
        ],
        "src_products": [
            (n // 2, "tea", n, at(f"09-{1 + n % 2 * 9:02}"), ts)
            for n, ts in id_timestamps
        ],
        "src_orders": id_timestamps,
        "src_order_items": [
            (n, 1, 1 if n % 100 else 256, ts) for n, ts in id_timestamps
        ],
        "src_user_actions": [(n, n, "create_order", ts, ts) for n, ts in id_timestamps],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def odd_shop(tmp_path_factory) -> str:
    """Write the small shop dataset with duplicates, null IDs and rows in and after the last run."""
    tables = {name: rows * 2 for name, rows in LIVE_ROWS.items()}
    for ts in map(at, ("09-20", "10-12 10:00", "10-13")):
        for id_ in (1, None):
            tables["src_users"] += [(id_, None, None, None, ts, ts)]
            tables["src_orders"] += [(id_, ts)]
            tables["src_order_items"] += [(id_, None, None, ts)] * 2
            tables["src_user_actions"] += [(id_, id_, None, ts, ts)] * 2
        tables["src_products"] += [(1, None, None, ts, ts)]
    return write_tables(tmp_path_factory.mktemp("odd_shop"), tables)


def test_runs_covering_includes_source_row_counts():
    sources = make_live_sources("orders", "order_items")
    runs = daily.runs_covering(sources)
    assert (runs, runs.row_counts) == (ALL_RUNS, {"orders": 3, "order_items": 4})
    assert not runs.since(at("09-03")).row_counts

    runs = daily.runs_covering(sources, through=at("09-02"))
    assert (runs, runs.row_counts) == (
        Runs.at(at("09-02")),
        {"orders": 1, "order_items": 2},
    )
    assert daily.runs_covering(sources, through=at("08-01")) == Runs.at(at("08-01"))
    assert daily.runs_covering(sources, through=at("10-01")).spans == (
        (at("09-02"), at("10-01")),
    )


@pytest.mark.parametrize(
    ("name", "scans", "bad"),
    [("orders", 1, 0), ("users", 1, 40), ("order_items", 2, 40)],
)
def test_backfill_does_not_count_or_deduplicate_twice(
    spark, warehouse, shop, name, scans, bad
):
    sources = read_live_tables(spark, shop, name)
    load = LOADS[name]
    runs = daily.runs_covering(sources)
    with counting_records() as record_counts:
        stage(warehouse, sources[name], load, runs)
    assert record_counts["read"] < (scans + 0.1) * ROWS
    assert warehouse.read(load.table).count() == ROWS - bad
    assert warehouse.read(load.quarantine).count() == bad


def test_open_and_closed_versions_share_one_staging_scan(spark, warehouse, shop):
    sources = read_live_tables(spark, shop, "products")
    runs = daily.runs_covering(sources)
    with counting_records() as record_counts:
        append_load.load(warehouse, sources, runs)
    assert record_counts["read"] < 2.1 * ROWS
    versions_df = warehouse.read(append_load.PRODUCTS).select("is_open", "appended_by")
    expected = [(True, at("09-02")), (False, at("09-11")), (True, at("09-11"))]
    assert bag(versions_df) == dict.fromkeys(expected, ROWS // 2)


def test_days_appended_once_are_counted_in_one_scan(spark, warehouse, shop):
    sources = read_live_tables(spark, shop, "order_items")
    append_load.load(warehouse, sources, daily.runs_covering(sources))
    with counting_records() as record_counts:
        report_rows = append_load.report_row_counts(warehouse).collect()
    assert record_counts["read"] < 1.1 * ROWS
    assert sum(row.rows_stored for row in report_rows) == ROWS - 40
    assert all(row.rows_visible == row.rows_stored for row in report_rows)


def test_superseded_row_is_counted_under_its_own_insertion_ts(warehouse):
    for runs in (
        Runs.at(at("09-02"), at("09-03")),
        Runs.at(at("09-02 06:00"), step=6 * HOUR),
    ):
        append_load.load(warehouse, make_live_sources("order_items"), runs)
    report_df = append_load.report_row_counts(warehouse).select(
        "insertion_ts", "rows_stored", "rows_visible"
    )
    expected = [(at("09-02"), 1, 1), (at("09-03"), 1, 0), (at("09-02 06:00"), 1, 1)]
    assert bag(report_df) == bag(expected)


def test_append_load_matches_sql_with_nulls_duplicates_and_future_rows(spark, odd_shop):
    result_df = nightly.append_only_load(spark, odd_shop)
    assert_matches_sql(result_df, odd_shop, read_query_sql("append_only_load"))


def test_order_items_without_validation_are_staged_in_one_scan(spark, warehouse, shop):
    sources = read_live_tables(spark, shop, "order_items")
    load = LOADS["order_items"].unchecked()
    runs = daily.runs_covering(sources)
    with counting_records() as record_counts:
        stage(warehouse, sources[load.name], load, runs)
    assert record_counts["read"] == warehouse.read(load.table).count() == ROWS


def test_only_narrowing_integer_casts_can_fail():
    values_df = make_single_column_df("int", [-(2**31), 7, None])
    widened_df, narrowed_df = (
        conform(values_df, [TargetColumn("value", dtype)])
        for dtype in ("bigint", "smallint")
    )
    valid_rows = [(7, None), (None, None)]
    assert bag(widened_df.select("value", "reason")) == bag(
        [(-(2**31), None), *valid_rows]
    )
    assert bag(narrowed_df.select("value", "reason")) == bag(
        [(None, "unreadable_value"), *valid_rows]
    )


def test_quality_gate_evaluates_and_records_batches_in_one_scan(spark, warehouse, shop):
    sources = read_live_tables(spark, shop, "orders")
    load = LOADS["orders"]
    runs = daily.runs_covering(sources)
    stage(warehouse, sources[load.name], load, runs)
    validated_df = apply_rules(warehouse.read(load.table), low_id=col("order_id") < 20)
    with counting_records() as record_counts:
        passed_runs, gate_results = gate.evaluate_batches(
            warehouse, gate.VERDICTS, validated_df, runs, 2
        )
        warehouse.publish(gate_results)
    assert record_counts["read"] < 1.1 * ROWS
    assert passed_runs == runs.since(at("09-03"))
    recorded_df = warehouse.read(gate.VERDICTS).select("rows_bad", "passed")
    assert bag(recorded_df) == {(20, False): 1, (0, True): 9}


@pytest.mark.parametrize("stamps", [[], EDGE_CASE_TIMESTAMPS])
def test_gate_results_preserve_timestamps_in_any_timezone_and_year(warehouse, stamps):
    schema = "insertion_ts timestamp_ntz, load_date date, reason string"
    validated_df = make_df(schema, [(ts, ts.date(), None) for ts in stamps])
    _, gate_results = gate.evaluate_batches(
        warehouse, gate.VERDICTS, validated_df, ALL_RUNS, 2
    )
    assert bag(gate_results.rows) == bag(
        (ts, ts.date(), 1, 0, True, 1) for ts in stamps
    )


def test_gated_load_matches_sql_with_nulls_duplicates_and_future_rows(spark, odd_shop):
    result_df = nightly.quality_gated_load(spark, odd_shop)
    assert_matches_sql(result_df, odd_shop, read_query_sql("quality_gated_load"))
