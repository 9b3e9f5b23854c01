"""Strictly typed JSON parsing.

``from_json`` accepts a single object as an array, ignores trailing content, and nulls a whole array
if one element is invalid. Variants preserve the original values, so each is validated separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def parse_json_array(text: Column, element_type: str = "variant") -> Column:
    """Parse a JSON array, returning null unless the entire input is one valid array.

    Elements that cannot be cast to ``element_type`` become null.
    """
    # Spark's parser ignores anything after the first value. Wrap the text in an array followed by
    # a sentinel, which is parsed as the second element only if there is no trailing content.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return _evaluate_once(
        try_parse_json(wrapped),
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == sentinel,
            try_variant_get(parsed, "$[0]", f"array<{element_type}>"),
        ),
    )


def parse_json_integer(value: Column) -> Column:
    """Cast a variant to bigint; null if it has quotes, a fraction or an exponent, or overflows."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def parse_json_fraction(value: Column, as_type: str) -> Column:
    """Cast a numeric variant in [0, 1] to ``as_type``, rounding half up; otherwise return null."""
    literal = to_json(value)
    is_below_one = literal.startswith("0")
    # A double is too imprecise near 1, so also check the upper bound as a decimal.
    in_range = literal.try_cast("double").between(0, 1) & (
        literal.try_cast("decimal(38,37)") <= 1
    )
    return when(is_below_one | in_range, literal.try_cast(as_type))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
