"""Tests for strict JSON parsing. The malformed inputs are synthetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.functions import array_size, col, parse_json

from quayside.functions.json_values import (
    parse_json_array,
    parse_json_fraction,
    parse_json_integer,
)
from tests.helpers import make_single_column_df
from tests.odd_tables import MALFORMED_BODIES


def read(expression, texts) -> dict:
    return dict(
        make_single_column_df("string", texts).select("value", expression).collect()
    )


def test_parse_json_array_requires_single_complete_array():
    expected = {
        "[]": 0,
        ' [1, {"a": []}, null]\n': 3,
        **dict.fromkeys(MALFORMED_BODIES),
    }
    assert read(array_size(parse_json_array(col("value"))), expected) == expected


def test_parse_json_array_accepts_duplicate_keys():
    text = '[{"n": 1, "n": 2}]'
    assert read(parse_json_array(col("value"), "struct<n:int>")["n"], [text]) == {
        text: [2]
    }


def test_parse_json_integer_rejects_quotes_fractions_and_exponents():
    expected = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(['"7"', "7.0", "7e0", "true", "null", "[7]", str(2**63)])
    assert read(parse_json_integer(parse_json("value")), expected) == expected


def test_parse_json_fraction_rounds_exact_decimal_half_up():
    rounded = {
        "0": "0",
        "1": "1",
        "1.000": "1",
        "0.12345": "0.1235",
        "0.1234499999999999999999": "0.1234",
        "0.99995": "1",
        "5e-1": "0.5",
        "5e-5": "0.0001",
        "1e-300": "0",
    }
    invalid = [
        "1.0000000000000000000001",
        "-0.00001",
        "-1e-300",
        "1e400",
        '"0.5"',
        "true",
        "{}",
    ]
    expected = {
        text: Decimal(value) for text, value in rounded.items()
    } | dict.fromkeys(invalid)
    assert (
        read(parse_json_fraction(parse_json("value"), "decimal(9,4)"), expected)
        == expected
    )
