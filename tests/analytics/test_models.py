"""Evaluate the models on a time-based holdout set."""

from __future__ import annotations

from datetime import date
from math import isfinite

import pytest

from quayside.models import demand
from quayside.queries.marts import LEARN_UNTIL, cancel_risk_model, demand_forecast
from tests.helpers import bag, run_sql, write_tables
from tests.odd_tables import generate_edge_case_tables

LATER_ORDERS_SQL = f"""
    SELECT order_id, min(action_time) FILTER (action = 'create_order') AS created_at,
           bool_or(action = 'cancel_order') AS cancelled
    FROM src_user_actions
    WHERE order_id IS NOT NULL AND action_time IS NOT NULL
    GROUP BY order_id
    HAVING created_at >= '{LEARN_UNTIL}'
"""
FORECAST_DAYS_SQL = f"""
    SELECT product_id, DATE '{LEARN_UNTIL.date()}' + ahead::INTEGER AS day,
           coalesce(sum(product_quant) FILTER (creation_time::DATE = day), 0),
           coalesce(sum(product_quant) FILTER (creation_time::DATE = day - 7), 0)
    FROM src_order_items, range(7) days(ahead)
    WHERE product_id IS NOT NULL AND product_quant BETWEEN 1 AND 255
    GROUP BY product_id, day
    HAVING min(creation_time) < '{LEARN_UNTIL}'
"""


def test_cancel_risk_auc_and_calibration_on_holdout(spark, large_folder):
    scored = cancel_risk_model(spark, large_folder).toPandas()
    n_positive = scored.cancelled.sum()
    n_negative = (~scored.cancelled).sum()
    rank_sum = scored.risk.rank()[scored.cancelled].sum()
    roc_auc = (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert roc_auc >= 0.6
    assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), rel=0.25)


def test_cancel_risk_scores_every_order_without_data_leakage(
    spark, odd_folder, tmp_path
):
    scored = cancel_risk_model(spark, odd_folder).collect()
    assert bag(row[:3] for row in scored) == bag(
        run_sql(odd_folder, LATER_ORDERS_SQL)[1]
    )
    assert scored and all(0 <= row.risk <= 1 for row in scored)

    tables = generate_edge_case_tables(seed=1)
    tables["src_user_actions"] = [
        (user_id, order_id, action, action_time, written_at)
        for user_id, order_id, action, action_time, written_at in tables[
            "src_user_actions"
        ]
        if not (action == "cancel_order" and action_time and action_time >= LEARN_UNTIL)
    ]
    scored_without_labels_df = cancel_risk_model(spark, write_tables(tmp_path, tables))
    assert bag(scored_without_labels_df.select("order_id", "risk")) == bag(
        (row.order_id, row.risk) for row in scored
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_folder):
    forecast = demand_forecast(spark, large_folder).toPandas()
    abs_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert (
        abs_error
        <= 0.95 * (forecast.week_before_units - forecast.actual_units).abs().sum()
    )
    assert forecast.forecast_units.sum() == pytest.approx(
        forecast.actual_units.sum(), rel=0.25
    )


def test_forecast_covers_every_product_without_data_leakage(
    spark, odd_folder, tmp_path
):
    forecast = demand_forecast(spark, odd_folder).collect()
    assert bag(row[:4] for row in forecast) == bag(
        run_sql(odd_folder, FORECAST_DAYS_SQL)[1]
    )
    assert forecast and all(
        isfinite(row.forecast_units) and row.forecast_units >= 0 for row in forecast
    )

    order_items = generate_edge_case_tables(seed=1)["src_order_items"]
    train_tables = {
        "src_order_items": [
            item for item in order_items if item[-1] and item[-1] < LEARN_UNTIL
        ]
    }
    train_only_forecast_df = demand_forecast(
        spark, write_tables(tmp_path, train_tables)
    )
    assert bag(train_only_forecast_df.drop("actual_units")) == bag(
        row[:2] + row[3:] for row in forecast
    )


def test_forecast_level_uses_full_history():
    target = date(2022, 12, 5)
    recent = {target - demand.WEEK * lag: 100 for lag in range(2, 18, 2)}
    recent |= {target - demand.WEEK * lag: 300 for lag in (2, 6, 14)}
    older = {target - demand.WEEK * lag: 100 for lag in range(18, 80, 2)}
    assert demand.forecast_total_lines(recent, [target]) == [300]
    assert demand.forecast_total_lines(recent | older, [target]) == [100]
