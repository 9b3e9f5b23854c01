"""Conform a source to a target schema by column name, to tolerate schema drift."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from quayside.functions.times import ISO_MICROS, whole_seconds
from quayside.operators.rules import (
    REASON,
    apply_rules,
    first_failure_reason,
    filter_rejected,
)

RAW_ROW = "raw_row"

# Null replacements for a warehouse without nullable columns. Numeric types use 0.
_ZERO_VALUES = {
    "string": "",
    "date": "1970-01-01",
    "timestamp_ntz": "1970-01-01 00:00:00",
}

# Widening integer casts cannot fail, so there is no need to scan for cast failures.
_LOSSLESS_CASTS = set(combinations(("tinyint", "smallint", "int", "bigint"), 2))


class MissingColumnError(ValueError):
    """Raised when a required column is missing from the source and has no default."""


@dataclass(frozen=True)
class TargetColumn:
    """A target column definition, with its source mapping and value constraints.

    If the source lacks the column, it is filled with ``default``, or null if it is ``optional``.
    A default never replaces a null. Nulls pass the ``labels``, ``minimum`` and ``maximum`` checks.
    """

    name: str
    type: str
    source: str | None = None
    default: Any = None
    optional: bool = False
    whole_seconds: bool = False
    nullable: bool = True
    labels: Sequence[str] = ()
    minimum: int | None = None
    maximum: int | None = None

    @property
    def source_name(self) -> str:
        return self.source or self.name

    def verbatim(self) -> TargetColumn:
        """Return a copy without value constraints or timestamp truncation."""
        return TargetColumn(
            self.name, self.type, self.source, self.default, self.optional
        )

    def faults(self) -> dict[str, Column]:
        value, conditions = col(self.name), {}
        if not self.nullable:
            conditions[f"missing_{self.name}"] = value.isNull()
        if self.labels:
            conditions[f"unknown_{self.name}"] = ~value.isin(*self.labels)
        if self.minimum is not None:
            conditions[f"{self.name}_too_low"] = value < self.minimum
        if self.maximum is not None:
            conditions[f"{self.name}_too_high"] = value > self.maximum
        return conditions

    def zero_value(self) -> Column:
        value = self.labels[0] if self.labels else _ZERO_VALUES.get(self.type, 0)
        return lit(value).cast(self.type)


def conform(df: DataFrame, columns: Sequence[TargetColumn]) -> DataFrame:
    """Select, rename and cast the target columns, adding a ``reason`` for rejected rows.

    A row is rejected if a value fails to cast or violates its column's constraints.
    ``raw_row`` holds the source row; see :func:`get_quarantine_rows`.
    """
    source_types = dict(df.dtypes)
    select_exprs = []
    cast_failures = {}
    constraint_failures = {}
    for column in columns:
        value = source = _source_value(df, column)
        source_type = source_types.get(column.source_name, column.type)
        if (source_type, column.type) in _LOSSLESS_CASTS:
            value = source.cast(column.type)
        elif source_type != column.type:
            value = source.try_cast(column.type)
            cast_failures[f"unreadable_{column.name}"] = (
                source.isNotNull() & value.isNull()
            )
        select_exprs.append(value.alias(column.name))
        constraint_failures.update(column.faults())
    raw_row = struct("*").alias(RAW_ROW)
    typed_df = df.select(
        *select_exprs, first_failure_reason(**cast_failures).alias(REASON), raw_row
    )
    for name in (column.name for column in columns if column.whole_seconds):
        typed_df = typed_df.withColumn(name, whole_seconds(col(name)))
    return apply_rules(typed_df, **constraint_failures)


def get_quarantine_rows(conformed_df: DataFrame) -> DataFrame:
    """Return the rejected rows, with each source row serialised as JSON for later repair."""
    raw_json = to_json(RAW_ROW, {"timestampNTZFormat": ISO_MICROS})
    return filter_rejected(conformed_df).withColumn(RAW_ROW, raw_json)


def find_unmapped_columns(df: DataFrame, columns: Sequence[TargetColumn]) -> list[str]:
    """Return the source columns that are not mapped to any target column."""
    mapped_names = {column.source_name for column in columns}
    return [name for name in df.columns if name not in mapped_names]


def fill_nulls_with_zero_values(
    df: DataFrame, columns: Sequence[TargetColumn]
) -> DataFrame:
    """Replace nulls in ``df`` as a warehouse without nullable columns would.

    A null becomes the column's first label or the zero value of its type. ``defaults_used``
    counts the replacements in each row.
    """
    null_count = sum(
        (col(column.name).isNull().cast("int") for column in columns), lit(0)
    )
    fill_exprs = {
        column.name: coalesce(column.name, column.zero_value()) for column in columns
    }
    return df.withColumns({**fill_exprs, "defaults_used": null_count})


def _source_value(df: DataFrame, column: TargetColumn) -> Column:
    if column.source_name in df.columns:
        return col(f"`{column.source_name}`")
    if column.default is None and not column.optional:
        raise MissingColumnError(
            f"No column {column.source_name} among {df.columns}, and no default"
        )
    return lit(column.default).cast(column.type)
