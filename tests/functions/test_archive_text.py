"""Tests for the archive field parsers. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql.functions import col

from quayside.functions import archive_text
from tests.helpers import make_single_column_df


def parse_texts(parser, texts) -> dict:
    return dict(
        make_single_column_df("string", texts)
        .select("value", parser(col("value")))
        .collect()
    )


def test_parse_date_round_trips_full_two_digit_year_range():
    days = [date(1969, 1, 1) + timedelta(days=n) for n in range(36_525)]
    assert days[-1] == date(2068, 12, 31)
    expected = {f"{d:%d/%m/%y}": d for d in days} | {
        f"{d.day}/{d.month}/{d:%y}": d for d in days
    }
    assert parse_texts(archive_text.parse_date, expected) == expected


def test_parse_date_returns_null_for_invalid_input():
    texts = [
        "29/2/01",
        "31/4/90",
        "0/1/90",
        "1/13/90",
        "1/2/1990",
        " 1/2/90",
        "1/2/90\n",
        "١/2/90",
    ]
    assert parse_texts(archive_text.parse_date, texts) == dict.fromkeys(texts)


def test_parse_time_uses_same_pivot_year_and_ignores_dst():
    expected = {
        "24/8/22 9:05": datetime(2022, 8, 24, 9, 5),
        "31/12/69 23:59": datetime(1969, 12, 31, 23, 59),
        "13/03/22 02:30": datetime(2022, 3, 13, 2, 30),
        **dict.fromkeys(["24/8/22 24:00", "24/8/22 9:5", "24/8/22 9:05:00", "24/8/22"]),
    }
    assert parse_texts(archive_text.parse_time, expected) == expected


def test_parse_number_requires_one_to_nine_ascii_digits():
    expected = {"0": 0, "007": 7, "999999999": 999_999_999}
    expected |= dict.fromkeys(["1000000000", "-1", "+1", "1.0", " 1", "1\n", "٣"])
    assert parse_texts(archive_text.parse_number, expected) == expected


def test_parse_list_preserves_order_and_duplicates():
    expected = {
        "[]": [],
        "[ ]": [],
        "[2, 1,2]": [2, 1, 2],
        '["3", "1"]': [3, 1],
        '"[ 4 ]"': [4],
    }
    expected |= dict.fromkeys(
        ["[1,]", "[,]", "[1 2]", "[1, 2", " [1]", "[-1]", "[1234567890]"]
    )
    assert parse_texts(archive_text.parse_list, expected) == expected


def test_parse_list_handles_very_long_input():
    numbers = list(range(200_000))
    complete = str(numbers)
    truncated = str(numbers)[:-1]
    assert parse_texts(archive_text.parse_list, [complete, truncated]) == {
        complete: numbers,
        truncated: None,
    }


def test_parse_text_measures_length_in_code_points():
    expected = {"\U0001f375" * 3: "\U0001f375" * 3, " a ": " a ", "four": None}
    assert (
        parse_texts(partial(archive_text.parse_text, max_length=3), expected)
        == expected
    )


def test_missing_as_null_matches_only_exact_markers():
    expected = {"": None, "NaN": None, None: None, "nan": "nan", " ": " "}
    assert parse_texts(archive_text.missing_as_null, expected) == expected
