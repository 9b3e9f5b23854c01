"""Compare sketch-based estimates with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from quayside.quality.statistics import DELAY_QUANTILES, find_frequent_values
from quayside.queries import marts, quality
from tests.helpers import run_sql


@pytest.fixture(params=["odd_folder", "large_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_sql_grouped(folder: str, query: str) -> dict[object, list]:
    """Run a two-column query and group the second column's values by the first."""
    groups = defaultdict(list)
    for key, value in run_sql(folder, query)[1]:
        groups[key].append(value)
    return dict(groups)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_keys_per_day_and_overall(spark, folder):
    expected = {}
    for column in ("order_id", "product_id"):
        from_clause = "FROM src_order_items WHERE creation_time IS NOT NULL"
        values_by_day = run_sql_grouped(
            folder, f"SELECT creation_time::DATE + 1, {column} {from_clause}"
        )
        values_by_day[None] = [
            value for values in values_by_day.values() for value in values
        ]
        for day, values in values_by_day.items():
            non_null = [value for value in values if value is not None]
            expected[day, column] = (len(non_null), approx_estimate(len(set(non_null))))
    actual = quality.approx_daily_distincts(spark, folder).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_active_users_over_rolling_windows(spark, folder):
    users = run_sql_grouped(
        folder,
        """SELECT action_time::DATE AS day, user_id FROM src_user_actions
           WHERE action = 'create_order' AND user_id IS NOT NULL AND day IS NOT NULL""",
    )

    def active_users(end_date, window_days: int):
        return approx_estimate(
            len(
                {
                    u
                    for d in users
                    if 0 <= (end_date - d).days < window_days
                    for u in users[d]
                }
            )
        )

    expected = {
        d: (len(users[d]), active_users(d, 1), active_users(d, 7), active_users(d, 28))
        for d in users
    }
    actual = marts.approx_active_users(spark, folder).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_arrival_delay_quantiles(spark, folder):
    from_clause = "FROM src_user_actions WHERE action_time IS NOT NULL"
    delays_by_day = run_sql_grouped(
        folder, f"SELECT action_time::DATE, written_at - action_time {from_clause}"
    )
    actual = quality.approx_arrival_delays(spark, folder).collect()
    assert sorted(row.action_date for row in actual) == sorted(delays_by_day)
    for row in actual:
        delays = [
            delay // timedelta(microseconds=1)
            for delay in delays_by_day[row.action_date]
        ]
        assert (row.row_count, row.max_delay) == (len(delays), max(delays))
        assert (
            min(delays)
            <= row.p50_delay
            <= row.p90_delay
            <= row.p99_delay
            <= row.max_delay
        )
        for name, quantile in DELAY_QUANTILES.items():
            assert sum(delay < row[name] for delay in delays) <= (
                quantile + 0.005
            ) * len(delays)
            assert sum(delay <= row[name] for delay in delays) >= (
                quantile - 0.005
            ) * len(delays)


def test_detects_hot_keys_in_large_tables(spark, folder):
    actual = quality.approx_hot_keys(spark, folder).collect()
    for table, column in {
        "src_order_items": "product_id",
        "src_user_actions": "user_id",
    }.items():
        query = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = Counter(dict(run_sql(folder, query)[1]))
        rows, total = [row for row in actual if row.table_name == table], counts.total()
        assert {row.key_value for row in rows} >= {
            k for k in counts if counts[k] >= total / 100
        }
        for row in rows:
            assert row.total_rows == total and counts[row.key_value] >= total / 200
            assert row.row_estimate == pytest.approx(
                counts[row.key_value], abs=total / 400
            )


def test_frequent_values_separates_keys_near_threshold_at_high_cardinality(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 ELSE id END AS key"
    )
    frequent_df = find_frequent_values(
        spark.range(0, 1_000_000, 1, 300).selectExpr(key_expr), "key", 0.0075
    )
    assert [row.key_value for row in frequent_df.collect()] == [-1]
