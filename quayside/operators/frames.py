"""DataFrame union and aggregation helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_all`, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def summarise(
    rows: DataFrame, group_cols: Sequence[str | Column], /, **aggs: Column
) -> DataFrame:
    """Aggregate ``rows`` by ``group_cols``, aliasing each aggregate with its keyword."""
    return rows.groupBy(*group_cols).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )


def total(column: str | Column) -> Column:
    """Sum ``column``, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
