"""Quality gate between staging and target that blocks action batches with too many invalid rows."""

from __future__ import annotations

import json
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, from_json, inline, lit, when

from quayside.operators.frames import summarise
from quayside.operators.joins import salted_join
from quayside.operators.keys import flag_orphans
from quayside.operators.rules import REASON, filter_valid, apply_rules, filter_rejected
from quayside.plans.runs import STAMP, Runs
from quayside.plans.staging import LOADS, read_staged_batch, replace_runs
from quayside.runtime import cached
from quayside.shop import ACTIONS
from quayside.sources.tables import (
    TIMESTAMP_TYPE,
    TableChange,
    Table,
    to_ddl,
    overwrite,
)
from quayside.sources.warehouse import Warehouse

STAGED = LOADS["user_actions"].table
RELEASED = replace(STAGED, name="stage/released_user_actions")
REJECTED = replace(
    STAGED,
    name="quarantine/gated_user_actions",
    columns={**STAGED.columns, REASON: "string"},
)
VERDICTS = Table(
    "audit/gate_verdicts",
    {
        STAMP: TIMESTAMP_TYPE,
        "load_date": "date",
        "rows_staged": "bigint",
        "rows_bad": "bigint",
        "passed": "boolean",
        "rows_released": "bigint",
    },
)


def validate_actions(
    staged: DataFrame, users: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` to actions with a null or unknown user, order or action type."""
    flagged = flag_orphans(staged, "user_id", users, "no_user")
    # There are about as many orders as actions, so skip the broadcast size check.
    shuffle_join = partial(salted_join, keys_from=staged)
    flagged = flag_orphans(flagged, "order_id", orders, "no_order", shuffle_join)
    return apply_rules(
        flagged,
        missing_user_id=col("user_id").isNull(),
        unknown_user_id=col("no_user"),
        missing_order_id=col("order_id").isNull(),
        unknown_order_id=col("no_order"),
        missing_user_action=col("user_action").isNull(),
        unknown_user_action=~col("user_action").isin(*ACTIONS),
    ).drop("no_user", "no_order")


def gate_actions(
    warehouse: Warehouse,
    users: DataFrame,
    orders: DataFrame,
    runs: Runs,
    max_invalid_percent: int = 2,
) -> None:
    """Validate the staged batch of each run and record the results.

    Invalid rows are quarantined. Valid rows from passing batches are released for the target;
    a failing batch releases nothing and stays in staging until it is fixed.
    """
    staged = read_staged_batch(warehouse, STAGED, runs)
    with cached(validate_actions(staged, users, orders)) as validated:
        passed_runs, audit_change = evaluate_batches(
            warehouse, VERDICTS, validated, runs, max_invalid_percent
        )
        released = filter_valid(validated).filter(passed_runs.include(col(STAMP)))
        warehouse.publish(
            replace_runs(warehouse, RELEASED, released, runs),
            replace_runs(warehouse, REJECTED, filter_rejected(validated), runs),
            audit_change,
        )


def evaluate_batches(
    warehouse: Warehouse,
    table: Table,
    validated: DataFrame,
    runs: Runs,
    max_invalid_percent: int,
) -> tuple[Runs, TableChange]:
    """Return the runs that pass the threshold and a change that records the results in ``table``.

    Both come from a single aggregation, which collects one row per run to the driver.
    """
    row_count = count("*")
    invalid_count = count(REASON)
    passed = 100 * invalid_count <= max_invalid_percent * row_count
    results = summarise(
        validated,
        [STAMP, "load_date"],
        rows_staged=row_count,
        rows_bad=invalid_count,
        passed=passed,
        rows_released=when(passed, row_count - invalid_count).otherwise(0),
    ).collect()
    failed_run_times = (result[STAMP] for result in results if not result.passed)
    preserved_results = warehouse.read(table).filter(~runs.include(col(STAMP)))
    all_results = preserved_results.unionByName(
        _verdicts_to_df(warehouse.spark, results)
    )
    return runs.without(failed_run_times), overwrite(table, all_results)


def _verdicts_to_df(spark: SparkSession, results: list[Row]) -> DataFrame:
    """Build a DataFrame from a JSON literal, as ``createDataFrame`` would start Python workers."""
    results_json = json.dumps(
        [row.asDict() for row in results], default=lambda time: time.isoformat()
    )
    parsed = from_json(lit(results_json), f"array<struct<{to_ddl(VERDICTS.columns)}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))
