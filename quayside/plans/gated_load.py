"""Daily load with a quality gate that holds batches with too many invalid rows in staging."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from quayside.operators.frames import labelled_union, summarise
from quayside.operators.rules import REASON, filter_valid, apply_rules, filter_rejected
from quayside.plans.daily import Loads, Sources
from quayside.plans.progress import next_progress_mark
from quayside.plans.runs import STAMP, Runs
from quayside.plans.staging import (
    LOADS,
    TableLoad,
    read_staged_batch,
    replace_runs,
    stage,
)
from quayside.plans.targets import TARGETS
from quayside.quality import gate
from quayside.runtime import cached, run_concurrently
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse


def load(
    warehouse: Warehouse,
    sources: Sources,
    runs: Runs,
    loads: Loads = LOADS,
    max_bad_percent: int = 2,
) -> None:
    """Stage each table's batches unfiltered and merge the valid rows of those that pass the gate.

    A row is invalid if it fails a column check. An action is also invalid if it contains a null or
    references a user or order missing from ``sources``. A held batch changes no target and does
    not block other batches; to release it, fix the source and rerun it. Each table's verdicts,
    quarantine and target are updated in one commit, so reruns and restarts are idempotent.
    """
    if "user_actions" in sources and not {"users", "orders"} <= sources.keys():
        raise ValueError(
            "Actions are checked against the source tables users and orders"
        )

    def load_table(name: str) -> None:
        table_load = loads[name]

        def filter_previously_accepted(df: DataFrame) -> DataFrame:
            valid_df = filter_valid(_validate_staged(df, table_load, sources))
            return valid_df.join(
                warehouse.read(get_verdict_table(name)).filter("passed"),
                STAMP,
                "left_semi",
            )

        stage(warehouse, sources[name], table_load.unchecked(), runs)
        batch_df = _validate_staged(
            read_staged_batch(warehouse, table_load.table, runs), table_load, sources
        )
        targets = [target for target in TARGETS if target.source == name]
        # Without a target, valid rows are only counted, so caching is unnecessary.
        with cached(batch_df) if targets else nullcontext():
            passed_runs, verdict_change = gate.evaluate_batches(
                warehouse, get_verdict_table(name), batch_df, runs, max_bad_percent
            )
            quarantine_change = replace_runs(
                warehouse,
                get_quarantine_table(table_load),
                filter_rejected(batch_df),
                runs,
            )
            accepted_df = filter_valid(batch_df).filter(passed_runs.include(col(STAMP)))
            changes, progress = [verdict_change, quarantine_change], {}
            for target in targets:
                progress |= next_progress_mark(warehouse, target.table, runs)
                changes += [
                    target.merge(
                        warehouse,
                        table_load,
                        accepted_df,
                        passed_runs,
                        filter_previously_accepted,
                    )
                ]
            warehouse.publish(*changes, marks=progress)

    run_concurrently(warehouse.spark, (partial(load_table, name) for name in sources))


def account(warehouse: Warehouse, loads: Loads = LOADS) -> DataFrame:
    """Report the gate verdict and target row count per source table and run."""
    join_keys = ["table_name", STAMP]
    verdicts_df = labelled_union(
        join_keys[0], {name: warehouse.read(get_verdict_table(name)) for name in loads}
    )
    run_ts_dfs = {
        target.source: warehouse.read(target.table).select(STAMP) for target in TARGETS
    }
    counts_df = summarise(
        labelled_union(join_keys[0], run_ts_dfs), join_keys, target_rows=count("*")
    )
    joined_df = verdicts_df.join(counts_df, join_keys, "left").withColumn(
        "held", ~col("passed")
    )
    return joined_df.select(
        *join_keys, "rows_staged", "rows_bad", "held", "target_rows"
    ).fillna(0)


def get_verdict_table(source_name: str) -> Table:
    """Return the table that stores gate verdicts for a source table, such as ``users``."""
    return replace(gate.VERDICTS, name=f"audit/verdicts_on_{source_name}")


def get_quarantine_table(table_load: TableLoad) -> Table:
    """Return the gate's quarantine table for invalid rows, including those of held batches."""
    table = table_load.table.with_columns({REASON: "string"})
    return replace(table, name=f"quarantine/gated_{table_load.name}")


def _validate_staged(
    staged_df: DataFrame, table_load: TableLoad, sources: Sources
) -> DataFrame:
    if table_load.name == "user_actions":
        staged_df = gate.validate_actions(
            staged_df, sources["users"], sources["orders"]
        )
    rules = (rule for column in table_load.columns for rule in column.faults().items())
    return apply_rules(staged_df, **dict(rules))
