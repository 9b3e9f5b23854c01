"""Detect drift between an incrementally loaded dimension and its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    size,
    struct,
    when,
)

from quayside.operators.latest import get_latest_records
from quayside.plans.runs import STAMP
from quayside.plans.staging import WRITTEN_AT


def detect_drift(
    source: DataFrame,
    target: DataFrame,
    key: str,
    compare_columns: Sequence[str],
    one_row_each: bool,
) -> DataFrame:
    """Compare the latest source and target records for each key, using null-safe equality.

    Returns one row per ``key_value`` and ``problem``. A key is ``missing`` if it is not in the
    target, or ``stale`` if values differ (listed in ``differing_columns``). If ``one_row_each``
    is set, a key with multiple target rows is reported as ``doubled``.
    """
    values = struct(*compare_columns)
    source_state = get_latest_records(
        source.select(key, WRITTEN_AT, values.alias("present")), [key], [WRITTEN_AT]
    )
    target_state = target.select(key, STAMP, values.alias("loaded"))
    target_state = get_latest_records(
        target_state, [key], [STAMP], stored_rows=count("*")
    )
    differences = (
        when(~col("present")[name].eqNullSafe(col("loaded")[name]), name)
        for name in sorted(compare_columns)
    )
    differing_columns = array_compact(array(*differences))
    target_count = col("stored_rows")
    problems = array(
        when(target_count.isNull(), "missing").when(
            size(differing_columns) > 0, "stale"
        ),
        when((target_count > 1) & one_row_each, "doubled"),
    )
    joined = source_state.join(target_state, key, "left").withColumn(
        "problem", explode(problems)
    )
    stale_columns = when(col("problem") == "stale", differing_columns).otherwise(
        array()
    )
    return joined.dropna(subset="problem").select(
        col(key).alias("key_value"), "problem", stale_columns.alias("differing_columns")
    )
