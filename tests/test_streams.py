"""Check that stream output is independent of batching, input order, restarts and replays."""

from __future__ import annotations

from collections import Counter
from functools import partial
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from quayside.plans.change_logs import (
    PRODUCT_HISTORY,
    USER_STATES,
    merge_product_changes,
)
from quayside.queries.sql_text import read_query_sql
from quayside.sources.commits import CommitLog
from quayside.streaming import events, loads
from quayside.streaming.batches import run_available_now
from quayside.streaming.jobs import STREAMS, build_stream_writer
from tests.helpers import at, bag, make_df, reopen_warehouse, run_sql, write_tables
from tests.odd_tables import generate_edge_case_tables

# Maps each stream to its sink table and the reference SQL query for its final contents.
RESULTS = {
    "stage_actions": (loads.STAGED_ACTIONS, "stream_stage_actions"),
    "upsert_users": (USER_STATES, "stream_users_upsert"),
    "track_products": (PRODUCT_HISTORY, "stream_products_scd2"),
    "pack_orders": (loads.PACKED_ORDERS, "stream_orders_pack"),
    "follow_sellers": (loads.LATEST_RATINGS, "stream_seller_feed"),
    "pass_on_once": (events.DISTINCT_ACTIONS, "stream_action_dedup"),
    "count_hourly": (events.HOURLY_ACTIONS, "stream_hourly_actions"),
    "find_quick_cancels": (events.QUICK_CANCELS, "stream_quick_cancels"),
    "price_sales": (events.HOURLY_SALES, "stream_priced_sales"),
}


def run_stream(warehouse, name: str, folder: str) -> None:
    """Run the stream as a fresh job, processing one new file per micro-batch."""
    run_available_now(
        build_stream_writer(
            reopen_warehouse(warehouse), name, folder, bytes_per_batch=1
        )
    )


def test_stream_limits_directories_per_partition(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr("quayside.streaming.batches.MAX_FOLDERS_PER_PARTITION", 2)
    for order_id in range(4):
        action = (1, order_id, "create_order", at("09-01"), at("09-01"))
        write_tables(tmp_path, {"src_user_actions": [action]})
    run_stream(warehouse, "stage_actions", str(tmp_path))
    (data_dirs,) = reopen_warehouse(warehouse).partitions(loads.STAGED_ACTIONS).values()
    assert (
        len(data_dirs),
        reopen_warehouse(warehouse).read(loads.STAGED_ACTIONS).count(),
    ) == (2, 4)


def stop_in_first_batch(run_job, after_commit: bool) -> None:
    original_commit = CommitLog.commit

    def inject_failure(*args) -> None:
        if after_commit:
            original_commit(*args)
        raise ConnectionError("stopped by the test")

    with patch.object(CommitLog, "commit", inject_failure):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job()


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_output_across_batches_and_restarts(warehouse, tmp_path, name):
    tables, (_, source_table) = generate_edge_case_tables(seed=3), STREAMS[name]
    rows = Random(0).sample(tables[source_table], len(tables[source_table]))
    folder = str(tmp_path)
    if name == "price_sales":
        products = tables["src_products"]
        write_tables(tmp_path, {"src_products": products})
        warehouse.publish(
            merge_product_changes(warehouse, make_df("src_products", products))
        )
    run_job = partial(run_stream, warehouse, name, folder)

    write_tables(tmp_path, {source_table: rows[0::3]})
    stop_in_first_batch(run_job, after_commit=True)
    write_tables(tmp_path, {source_table: rows[1::3]})
    stop_in_first_batch(run_job, after_commit=False)
    for batch_rows in (rows[2::3], []):
        write_tables(tmp_path, {source_table: batch_rows})
    run_job()

    sink_table, query_name = RESULTS[name]
    columns, expected = run_sql(folder, read_query_sql(query_name))
    assert expected and bag(
        reopen_warehouse(warehouse).read(sink_table).select(*columns)
    ) == bag(expected)


def test_sales_are_priced_from_streamed_product_history(warehouse, tmp_path):
    folder = write_tables(tmp_path, {"src_order_items": []})
    with pytest.raises(RuntimeError, match="to take prices from"):
        run_stream(warehouse, "price_sales", folder)
    for price, timestamp in [(10, at("07-01")), (20, at("09-01"))]:
        product = (1, "tea", price, timestamp, timestamp)
        order_item = (5, 1, 2, timestamp)
        write_tables(
            tmp_path, {"src_products": [product], "src_order_items": [order_item]}
        )
        run_stream(warehouse, "track_products", folder)
        run_stream(warehouse, "price_sales", folder)
    hourly_sales_df = (
        reopen_warehouse(warehouse)
        .read(events.HOURLY_SALES)
        .select("hour_start", "revenue")
    )
    assert dict(hourly_sales_df.collect()) == {at("07-01"): 20, at("09-01"): 40}


def test_rejected_rows_are_quarantined_with_reason(warehouse, odd_folder):
    expected = Counter(
        (
            ("unknown_gender",)
            if gender not in (None, "male", "female")
            else ("missing_update_ts",)
        )
        for _, _, gender, _, update_ts, _ in generate_edge_case_tables(seed=1)[
            "src_users"
        ]
        if update_ts is None or gender not in (None, "male", "female")
    )
    run_stream(warehouse, "upsert_users", odd_folder)
    assert (
        bag(
            reopen_warehouse(warehouse)
            .read(loads.get_quarantine_table("users"))
            .select("reason")
        )
        == expected
    )


def test_stream_raises_when_checkpoint_is_lost(warehouse, odd_folder):
    warehouse.publish(marks={"stream users: last batch": 4})
    with pytest.raises(RuntimeError, match="cannot resume"):
        run_stream(warehouse, "upsert_users", odd_folder)
