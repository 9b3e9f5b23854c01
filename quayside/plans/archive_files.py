"""Definitions and validation rules for the four files of the CSV archive.

Rejection reasons, in evaluation order:

- ``bad_id``: the line's primary key is null or less than 1.
- ``unreadable``: a field is present but is not a valid date, time, number or list, or is too long.
- ``duplicate_id``: an earlier parseable line has the same ID.
- ``orphan``: the line references a user, order or product that is not imported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from quayside.functions.archive_text import (
    missing_as_null,
    parse_date,
    parse_list,
    parse_number,
    parse_text,
    parse_time,
)
from quayside.operators.keys import (
    KeySpan,
    get_first_occurrences,
    flag_orphans,
    flag_duplicates,
)
from quayside.operators.rules import REASON, filter_valid, apply_rules
from quayside.sources.csv_files import LINE_NO, CsvLayout
from quayside.sources.inputs import INPUT_COLUMNS
from quayside.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class ArchiveFile:
    """Definition of ``<name>.csv``: a parser for each text field and an optional primary key.

    Some actions reference users and orders that are missing from the archive. ``fills_gaps`` adds
    a placeholder row of nulls for each missing ID, so those actions are not rejected as orphans.
    Only files with ``free_text`` are known to contain multiline fields.
    """

    name: str
    parsers: Mapping[str, Callable[[Column], Column]]
    key: str | None = None
    fills_gaps: bool = False
    free_text: bool = False

    @property
    def input_name(self) -> str:
        return f"csv_{self.name}"

    @property
    def columns(self) -> Mapping[str, str]:
        return INPUT_COLUMNS[self.input_name]

    @property
    def quarantine(self) -> Table:
        return Table(
            f"quarantine/{self.input_name}", {**self.columns, REASON: "string"}
        )

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.csv"

    def layout(self, archive_layout: CsvLayout) -> CsvLayout:
        is_unset = archive_layout.line_breaks is None
        return (
            replace(archive_layout, line_breaks=self.free_text)
            if is_unset
            else archive_layout
        )


USERS_FILE = ArchiveFile(
    "users",
    {"birth_date": parse_date, "gender": partial(parse_text, max_length=6)},
    key="user_id",
    fills_gaps=True,
)
PRODUCTS_FILE = ArchiveFile(
    "products",
    {"name": partial(parse_text, max_length=50), "price": parse_number},
    key="product_id",
    free_text=True,
)
ORDERS_FILE = ArchiveFile(
    "orders",
    {
        "creation_time": parse_time,
        "product_ids": parse_list,
        "product_quant": parse_list,
    },
    key="order_id",
    fills_gaps=True,
)
ACTIONS_FILE = ArchiveFile(
    "user_actions",
    {"action": partial(parse_text, max_length=20), "action_time": parse_time},
)
FILES = (USERS_FILE, PRODUCTS_FILE, ORDERS_FILE, ACTIONS_FILE)


@dataclass(frozen=True)
class ValidatedFile:
    """A file's parsed ``lines`` with rejection reasons, and the ID range (``span``) to gap-fill."""

    file: ArchiveFile
    lines: DataFrame
    span: KeySpan | None = None

    def reject_orphans(self, child_df: DataFrame) -> DataFrame:
        """Mark child rows as rejected if they reference an ID not imported from this file."""
        key = self.file.key
        if self.span and not self.span.too_sparse:
            # After gap filling, the parent has every ID up to its maximum, so no join is needed.
            return apply_rules(child_df, orphan=~col(key).between(1, self.span.largest))
        flagged_df = flag_orphans(child_df, key, filter_valid(self.lines), "is_orphan")
        return apply_rules(flagged_df, orphan=col("is_orphan")).drop("is_orphan")


def validate_file(
    raw_df: DataFrame, file: ArchiveFile, persist: Callable[[DataFrame], DataFrame]
) -> ValidatedFile:
    """Run the checks that do not depend on other files. ``persist`` caches reused DataFrames."""
    parsed_df = persist(parse_lines(raw_df, file))
    if file.key is None:
        return ValidatedFile(file, parsed_df)
    first_occurrences_df = persist(
        get_first_occurrences(filter_valid(parsed_df), file.key, LINE_NO)
    )
    span = KeySpan.of(first_occurrences_df, file.key) if file.fills_gaps else None
    if span and span.too_sparse:
        log.warning("The ids of %s.csv are too sparse to fill: %s", file.name, span)
    flagged_df = flag_duplicates(parsed_df, first_occurrences_df, file.key, LINE_NO)
    validated_df = apply_rules(flagged_df, duplicate_id=col("is_repeat")).drop(
        "is_repeat"
    )
    return ValidatedFile(file, validated_df, span)


def parse_lines(raw_df: DataFrame, file: ArchiveFile) -> DataFrame:
    """Parse fields and apply row-level validation rules. ``raw`` holds the original values."""
    raw_fields = {name: missing_as_null(col("raw")[name]) for name in file.parsers}
    parsed_df = raw_df.withColumn("raw", struct("*")).withColumns(
        {name: parse(raw_fields[name]) for name, parse in file.parsers.items()}
    )
    key_rules = {"bad_id": coalesce(col(file.key) < 1, lit(True))} if file.key else {}
    parse_failures = (
        text.isNotNull() & col(name).isNull() for name, text in raw_fields.items()
    )
    return apply_rules(parsed_df, **key_rules, unreadable=reduce(or_, parse_failures))
