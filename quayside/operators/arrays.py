"""Convert between rows and parallel arrays, where each array index corresponds to one row.

``array_columns`` maps each array column name to the name of its element column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    posexplode,
    sort_array,
    struct,
    transform,
)

from quayside.operators.skew import HotKeys, find_hot_keys, repartition_by_range


def collect_arrays(
    df: DataFrame,
    key: Sequence[str],
    array_columns: Mapping[str, str],
    range_columns: Sequence[str] = (),
) -> DataFrame:
    """Group by ``key`` and collect parallel arrays with one element per input row.

    Elements are collected as one struct, because separate lists skip nulls and lose their
    alignment. They are sorted, nulls first, so the result is independent of input order.

    For hot keys in the first key column, duplicate elements are counted in parallel and only
    distinct ones are collected. The arrays must still fit in one row; add a chunk number to the
    key if they might not.

    If ``range_columns`` lists the key columns in any order, the result is range-partitioned by them.
    """
    return _collect_arrays(
        df, key, array_columns, find_hot_keys(df, key[0]), range_columns
    )


def with_collected_arrays(
    headers: DataFrame, details: DataFrame, key: str, array_columns: Mapping[str, str]
) -> DataFrame:
    """Attach each header's detail rows as arrays. Unmatched headers get empty arrays."""
    details = details.filter(col(key).isNotNull())
    if hot_keys := find_hot_keys(details, key):
        # Drop hot keys without a header to avoid collecting huge groups that the join discards.
        matched_keys = (
            headers.filter(hot_keys.contain(key)).select(key).distinct().collect()
        )
        details = details.filter(
            ~hot_keys.contain(key) | col(key).isin([value for (value,) in matched_keys])
        )
    joined = headers.join(
        _collect_arrays(details, [key], array_columns, hot_keys), key, "left"
    )
    return joined.withColumns({name: coalesce(name, array()) for name in array_columns})


def merge_arrays(
    df: DataFrame, key: Sequence[str], array_columns: Mapping[str, str]
) -> DataFrame:
    """Merge the arrays of rows with the same key, keeping elements aligned and sorted."""
    return _aggregate_to_arrays(
        df, key, flatten(collect_list(arrays_zip(*array_columns))), array_columns
    )


def explode_arrays(
    df: DataFrame, array_columns: Mapping[str, str], position: str | None = None
) -> DataFrame:
    """Explode parallel arrays into one row per index.

    Shorter and null arrays are padded with nulls, and rows with no elements are dropped.
    ``position`` names an optional output column for the 1-based index.
    """
    other_columns = [column for column in df.columns if column not in array_columns]
    zipped = arrays_zip(
        *(coalesce(name, array()).alias(name) for name in array_columns)
    )
    return df.select(
        *other_columns, posexplode(zipped).alias("_index", "_element")
    ).select(
        *other_columns,
        *([(col("_index") + 1).alias(position)] if position else []),
        *(
            col("_element")[name].alias(column)
            for name, column in array_columns.items()
        ),
    )


def _collect_arrays(
    df: DataFrame,
    key: Sequence[str],
    array_columns: Mapping[str, str],
    hot_keys: HotKeys,
    range_columns: Sequence[str] = (),
) -> DataFrame:
    fields = [col(column).alias(name) for name, column in array_columns.items()]
    elements = collect_list(struct(*fields))
    if not hot_keys:
        return _aggregate_to_arrays(
            repartition_by_range(df, range_columns, hot_keys.tasks),
            key,
            elements,
            array_columns,
        )
    hot_df, regular_df = hot_keys.split(df, key[0])
    element_counts = repartition_by_range(
        hot_df.groupBy(*key, *array_columns.values()).count(), range_columns
    )
    runs = collect_list(struct(*fields, col("count").cast("int").alias("_times")))
    encoded = element_counts.groupBy(*key).agg(sort_array(runs).alias("_runs"))
    decoded = encoded.select(
        *key, *(_run_length_decode(name).alias(name) for name in array_columns)
    )
    regular_df = repartition_by_range(regular_df, range_columns, hot_keys.tasks)
    return _aggregate_to_arrays(regular_df, key, elements, array_columns).union(decoded)


def _run_length_decode(name: str) -> Column:
    return flatten(
        transform("_runs", lambda run: array_repeat(run[name], run["_times"]))
    )


def _aggregate_to_arrays(
    df: DataFrame, key: Sequence[str], elements: Column, array_columns: Iterable[str]
) -> DataFrame:
    grouped = df.groupBy(*key).agg(sort_array(elements).alias("_elements"))
    return grouped.select(
        *key, *(col("_elements")[name].alias(name) for name in array_columns)
    )
