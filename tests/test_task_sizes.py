"""Check that larger tables produce more tasks, not larger ones, using synthetic shop data."""

from __future__ import annotations

import pytest

from quayside.functions.times import SECOND
from quayside.operators.joins import BROADCAST_THRESHOLD_CONF
from quayside.operators.skew import HOT_KEY_ROWS
from quayside.queries.catalog import QUERIES
from quayside.queries.sql_text import read_query_sql
from tests.helpers import (
    assert_matches_sql,
    at,
    counting_records,
    session_settings,
    write_tables,
)

ROWS_PER_TASK = 2000
SPARK_CONFIG = {
    "spark.quayside.rowsPerTask": str(ROWS_PER_TASK),
    HOT_KEY_ROWS: "100",
    BROADCAST_THRESHOLD_CONF: "-1",
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a skewed dataset of 40,000 order items over 14 days and return its path.

    Product 1 has a quarter of the items and a long change history; order 7 is a hot key.
    """

    def get_order_ts(order_id: int):
        return at("09-01") + 120 * order_id * SECOND

    order_ids = range(10_000)
    order_items = [
        (n // 4, n % 1103 if n % 4 else 1, n % 3, get_order_ts(n // 4))
        for n in range(38_500)
    ]
    order_items += [(7, 5, 1, get_order_ts(7))] * 1498 + [
        (None, 5, 1, get_order_ts(7)),
        (8, None, 1, None),
    ]
    products = [(n, "tea", n, get_order_ts(0), get_order_ts(0)) for n in range(2, 1100)]
    products += [
        (1, "bag", n, get_order_ts(15 * n), get_order_ts(15 * n)) for n in range(600)
    ]
    actions = [
        (n % 50, n, "create_order", get_order_ts(n), get_order_ts(n)) for n in order_ids
    ]
    actions += [
        (None, n, "cancel_order", get_order_ts(n + 1), get_order_ts(n + 1))
        for n in order_ids[::9]
    ]
    tables = {
        "src_users": [
            (n, None, None, None, get_order_ts(0), get_order_ts(0)) for n in range(48)
        ],
        "src_products": products,
        "src_orders": [(n, get_order_ts(n)) for n in order_ids if n % 1000 != 7],
        "src_order_items": order_items,
        "src_user_actions": actions,
    }
    return write_tables(tmp_path_factory.mktemp("shop"), tables)


def assert_correct_with_bounded_tasks(spark, query_name: str, data_dir: str) -> None:
    with session_settings(SPARK_CONFIG), counting_records() as record_counts:
        assert_matches_sql(
            QUERIES[query_name](spark, data_dir), data_dir, read_query_sql(query_name)
        )
    assert 0 < record_counts["largest_task"] < 2 * ROWS_PER_TASK


def test_task_size_is_bounded_for_skewed_foreign_key(spark, shop):
    assert_correct_with_bounded_tasks(spark, "fk_orphans", shop)


@pytest.mark.parametrize("name", ["daily_revenue", "order_totals"])
def test_task_size_is_bounded_for_item_pricing_and_aggregation(spark, shop, name):
    assert_correct_with_bounded_tasks(spark, name, shop)


@pytest.mark.parametrize("name", ["user_order_summary", "revenue_by_segment"])
def test_task_size_is_bounded_for_order_user_join(spark, shop, name):
    assert_correct_with_bounded_tasks(spark, name, shop)


def test_task_size_is_bounded_for_mart_backfill(spark, shop):
    assert_correct_with_bounded_tasks(spark, "target_daily_revenue", shop)
