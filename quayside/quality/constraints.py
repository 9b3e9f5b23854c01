"""Table-wide violation reports for constraints that a database would enforce on insert."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from quayside.operators.frames import summarise
from quayside.quality.statistics import measure


def find_key_violations(df: DataFrame, key: str, row_number_column: str) -> DataFrame:
    """Return one row per null or duplicate primary key value.

    ``variants`` counts the key's distinct rows, ignoring ``row_number_column``. One variant means
    harmless exact duplicates; more indicate a conflict that needs resolving.
    """
    data_columns = [column for column in df.columns if column != row_number_column]
    variants = summarise(
        df, data_columns, _rows=count("*"), _first=F.min(row_number_column)
    )
    per_key = summarise(
        variants,
        [col(key).alias("key_value")],
        row_count=F.sum("_rows"),
        variants=count("*"),
        **{f"first_{row_number_column}": F.min("_first")},
    )
    is_null = col("key_value").isNull()
    violation_type = when(is_null, "null_key").otherwise("duplicate").alias("problem")
    violations = per_key.filter(is_null | (col("row_count") > 1))
    return violations.select("key_value", violation_type, *per_key.columns[1:])


def find_unknown_labels(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Count rows per non-null value of ``column`` with no exact match in ``allowed_values``."""
    invalid = df.filter(~col(column).isin(*allowed_values))
    return summarise(
        invalid,
        [col(column).alias("bad_value")],
        column_name=lit(column),
        row_count=count("*"),
    )


def count_limit_violations(
    df: DataFrame, limits: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Count numeric values or string lengths outside inclusive limits per column, in one scan."""
    dtypes = dict(df.dtypes)

    def build_report(name: str, low: int, high: int) -> Column:
        value = measure(col(name), dtypes[name])
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("rows_checked"),
            count_if(value < low).alias("too_low"),
            count_if(value > high).alias("too_high"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    reports = array(*(build_report(name, *bounds) for name, bounds in limits.items()))
    return df.agg(reports.alias("reports")).select(inline("reports"))
