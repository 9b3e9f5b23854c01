"""Parsers for the text fields of the CSV archive. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Sentinel strings that the archive's exporter wrote for missing values.
MISSING_MARKERS = ("", "NaN")

_DAY_AND_MONTH = r"\A(\d{1,2})/(\d{1,2})/"
_TIME_OF_DAY = r" (?:[01]?\d|2[0-3]):[0-5]\d"
_YEARS_OF_1900S = r"69|[7-9]\d"
_NUMBER = r"\d{1,9}+"
# Possessive quantifiers keep Java's matcher iterative, avoiding a stack overflow on long lists.
_LIST = rf"\A\[ *+(?:{_NUMBER}(?: *+, *+{_NUMBER})*+)? *+\]\z"


def missing_as_null(text: Column) -> Column:
    """Convert empty strings and ``NaN`` to null. Other values are returned untrimmed."""
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_date(text: Column) -> Column:
    """Parse a valid ``d/m/yy`` date; years 69-99 are 19xx and 00-68 are 20xx."""
    return _to_iso_format(text, suffix="").try_cast("date")


def parse_time(text: Column) -> Column:
    """Parse a ``d/m/yy H:MM`` timestamp, with the same pivot year as :func:`parse_date`."""
    return _to_iso_format(text, suffix=_TIME_OF_DAY).try_cast("timestamp_ntz")


def parse_number(text: Column) -> Column:
    """Parse an unsigned integer of one to nine digits."""
    return when(text.rlike(rf"\A{_NUMBER}\z"), text.cast("int"))


def parse_text(text: Column, max_length: int) -> Column:
    """Return ``text`` unchanged if it has at most ``max_length`` code points."""
    return when(length(text) <= max_length, text)


def parse_list(text: Column, element_type: str = "int") -> Column:
    """Parse a list literal such as ``[1, 2]`` or ``["1", "2"]`` into an array, preserving order."""
    unquoted = replace(text, lit('"'))
    numbers = regexp_extract_all(unquoted, lit(_NUMBER), 0)
    return when(unquoted.rlike(_LIST), numbers.cast(f"array<{element_type}>"))


def _to_iso_format(text: Column, suffix: str) -> Column:
    def build_pattern(years: str) -> str:
        return rf"{_DAY_AND_MONTH}({years})({suffix})\z"

    re_1900s = build_pattern(_YEARS_OF_1900S)
    re_2000s = build_pattern(r"\d\d")
    return when(
        text.rlike(re_1900s), regexp_replace(text, re_1900s, "19$3-$2-$1$4")
    ).when(text.rlike(re_2000s), regexp_replace(text, re_2000s, "20$3-$2-$1$4"))
