"""Tests for incremental loads: late and future-dated rows, schema evolution and performance."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from quayside.operators.conform import TargetColumn
from quayside.operators.history import END, OPEN_END, START
from quayside.plans import daily, targets
from quayside.plans.merge import (
    BY_END_MONTH,
    read_current_versions,
    merge_history,
    upsert,
)
from quayside.plans.progress import get_high_watermark
from quayside.plans.runs import Runs
from quayside.plans.staging import LOADS, extract, stage
from quayside.sources.tables import (
    TIMESTAMP_TYPE,
    Table,
    append,
    by_id_range,
    overwrite,
)
from quayside.sources.warehouse import Warehouse
from tests.helpers import (
    at,
    bag,
    collect_tables,
    counting_records,
    day,
    make_df,
    get_query_plan,
    reopen_warehouse,
)
from tests.small_shop import RUN_TIMES, make_live_df, make_live_sources
from tests.test_queries import SLOW_OPERATORS


def make_user_sources(*event_times: datetime) -> daily.Sources:
    rows = [
        (user_id, None, None, None, ts, at("09-01"))
        for user_id, ts in enumerate(event_times)
    ]
    return {"users": make_df("src_users", rows)}


@pytest.mark.parametrize("go_on", [daily.catch_up, daily.load_missing])
def test_future_dated_row_is_loaded_without_advancing_watermark(warehouse, go_on):
    initial_times = [at("09-01"), datetime(2031, 1, 1), datetime(9999, 12, 31)]
    daily.backfill_all(warehouse, make_user_sources(*initial_times), at("09-02 03:00"))
    assert get_high_watermark(warehouse, targets.USERS) == at("09-02")

    go_on(
        warehouse,
        make_user_sources(*initial_times, at("09-02"), at("09-03"), at("09-04")),
        at("09-05"),
    )
    assert bag(warehouse.read(targets.USERS).select("user_id")) == bag(
        zip([0, 1, 3, 4, 5])
    )
    (rejected_row,) = warehouse.read(daily.OUT_OF_RANGE_ROWS).collect()
    assert (
        rejected_row.reason == "time_out_of_range"
        and "9999-12-31" in rejected_row.raw_row
    )


def test_reload_after_late_rows_matches_fresh_load(spark, warehouse):
    product_rows = [
        (1, "tea", 10, at("09-02 12:00"), at("09-02 12:00")),
        (2, "salt", 1, at("09-01"), at("09-01")),
        (2, "salt", 2, at("09-02"), at("09-02")),
        (1, "tea", 20, at("09-02 09:00"), at("09-09")),
        (2, "salt", -1, at("09-02"), at("09-09")),
    ]
    user_rows = [
        (1, None, "male", day("01-01"), at("09-01"), at("09-01")),
        (1, None, "female", day("01-01"), at("09-02"), at("09-02")),
        (2, None, "male", None, at("09-02"), at("09-02")),
        (1, None, "female", day("02-02"), at("09-02"), at("09-09")),
        (2, None, "male", day("02-02"), at("09-02"), at("09-09")),
    ]
    sources = {
        "products": make_df("src_products", product_rows),
        "users": make_df("src_users", user_rows),
    }
    on_time_sources = {
        name: df.filter("written_at < '2022-09-09'") for name, df in sources.items()
    }
    fresh_warehouse = Warehouse.scratch(spark)
    both_runs = Runs.between(at("09-02"), at("09-03"))
    daily.load(fresh_warehouse, sources, both_runs)
    daily.load(warehouse, on_time_sources, both_runs)
    daily.load(warehouse, sources, Runs.at(at("09-03")))
    assert collect_tables(warehouse) == collect_tables(fresh_warehouse)
    prices_df = warehouse.read(targets.PRODUCTS).select("price", "record_end")
    assert bag(prices_df) == bag([(20, OPEN_END), (1, OPEN_END)])


def test_schema_evolution_propagates_and_preserves_new_column(warehouse):
    load = LOADS["users"]
    evolved_load = replace(
        load, columns=(*load.columns, TargetColumn("tier", "string", default="gold"))
    )
    sources = make_user_sources(at("09-01"), at("09-02"), at("09-03"))
    for run_time, load_config in zip(
        RUN_TIMES, [load, evolved_load, load], strict=False
    ):
        daily.load(
            reopen_warehouse(warehouse),
            sources,
            Runs.at(run_time),
            {"users": load_config},
        )
    warehouse.refresh()
    for table in map(warehouse.evolved, (load.table, targets.USERS)):
        tiers_df = warehouse.read(table).select("user_id", "tier")
        assert bag(tiers_df) == bag([(0, None), (1, "gold"), (2, None)])
    with pytest.raises(ValueError, match="would lose"):
        warehouse.publish(overwrite(targets.USERS, warehouse.read(targets.USERS)))


def test_run_prunes_source_date_partitions_and_scans_once(spark, warehouse, tmp_path):
    time_expr = (
        "TIMESTAMP_NTZ '2022-09-01' + make_dt_interval(id % 10) AS creation_time"
    )
    orders_df = spark.range(10_000, numPartitions=1).selectExpr(
        "id AS order_id", time_expr
    )
    dated_df = orders_df.selectExpr("*", "to_date(creation_time) AS business_date")
    dated_df.write.partitionBy("business_date").parquet(f"{tmp_path}/orders")
    source_df = spark.read.parquet(f"{tmp_path}/orders")
    with counting_records() as record_counts:
        stage(warehouse, source_df, LOADS["orders"], Runs.at(at("09-05")))
    assert warehouse.read(LOADS["orders"].table).count() == 1000
    assert 1000 <= record_counts["read"] < 1100


def test_small_upsert_does_not_shuffle_existing_rows(spark, warehouse):
    table = Table(
        "target/big", {"id": "bigint", "new": "boolean"}, by_id_range("id"), key=("id",)
    )
    warehouse.publish(
        append(table, spark.range(200_000).selectExpr("id", "false AS new"))
    )
    batch_df = spark.range(0, 200_000, 2000).selectExpr("id", "true AS new")
    with counting_records() as record_counts:
        warehouse.publish(upsert(warehouse, table, batch_df))
    assert record_counts["shuffled"] < 1000
    assert dict(warehouse.read(table).groupBy("new").count().collect()) == {
        True: 100,
        False: 199_900,
    }


def test_small_history_merge_does_not_shuffle_existing_versions(spark, warehouse):
    columns = {"id": "bigint", START: TIMESTAMP_TYPE, END: TIMESTAMP_TYPE}
    table = Table("target/long", columns, BY_END_MONTH, key=("id", START))

    def merge_new_versions(ids_df, start: str) -> None:
        versions_df = ids_df.selectExpr(
            "id", f"TIMESTAMP_NTZ '2022-{start}' AS {START}"
        )
        warehouse.publish(merge_history(warehouse, table, versions_df))

    merge_new_versions(spark.range(200_000), "09-01")
    with counting_records() as record_counts:
        merge_new_versions(spark.range(0, 200_000, 2000), "09-02")
    assert record_counts["shuffled"] < 3000
    end_counts_df = warehouse.read(table).groupBy(END).count()
    assert dict(end_counts_df.collect()) == {at("09-02"): 100, OPEN_END: 200_000}
    start_counts_df = read_current_versions(warehouse, table).groupBy(START).count()
    assert dict(start_counts_df.collect()) == {at("09-02"): 100, at("09-01"): 199_900}


def test_missing_optional_column_is_not_counted_in_defaults_used():
    users_df = make_live_df("users").drop("written_at").filter("user_id = 1")
    load = replace(LOADS["users"], null_as_default=True)
    birth_date_default_count = (
        extract(users_df, load, Runs.at(RUN_TIMES[0])).first().defaults_used
    )
    assert birth_date_default_count == 1


def test_load_write_plans_contain_no_slow_operators(warehouse):
    original_write = DataFrameWriter.parquet
    plans = []

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_query_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        for run_time in RUN_TIMES[:2]:
            daily.load(warehouse, make_live_sources(), Runs.at(run_time))
    assert len(plans) >= 28
    assert not [
        operator for operator in SLOW_OPERATORS for plan in plans if operator in plan
    ]
