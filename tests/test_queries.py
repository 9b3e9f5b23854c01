"""Check each query against its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.queries.catalog import QUERIES, get_summary
from quayside.queries.sql_text import read_query_sql
from tests.helpers import assert_matches_sql, get_query_plan

# These have no exact expected result; dedicated tests check their accuracy or output tables.
QUERIES_WITHOUT_SQL = {
    "approx_active_users",
    "approx_arrival_delays",
    "approx_daily_distincts",
    "approx_hot_keys",
    "cancel_risk_model",
    "demand_forecast",
    "warehouse_bootstrap",
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def verify(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    plan = get_query_plan(result_df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    if name in QUERIES_WITHOUT_SQL:
        result_df.collect()
    else:
        assert_matches_sql(result_df, folder, read_query_sql(name))


@pytest.fixture(scope="module")
def verdicts(request, spark):
    """Yield a future per selected case, run concurrently as small inputs leave Spark mostly idle."""
    items = (
        item for item in request.session.items if item.originalname == "test_query"
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"]) for item in items
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, folder): pool.submit(
            verify, spark, name, request.getfixturevalue(folder)
        )
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_summary():
    assert all(get_summary(name).endswith(".") for name in QUERIES)
