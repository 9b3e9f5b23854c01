from __future__ import annotations

import json
from datetime import date

import pytest

from quayside.operators import conform
from quayside.operators.conform import TargetColumn
from quayside.operators.rules import filter_valid
from tests.helpers import at, make_single_column_df, make_df


def test_columns_are_matched_by_name_and_cast():
    source_df = make_df(
        "extra int, b timestamp_ntz, a string, old string",
        [
            (0, at("09-01 10:00:01.9"), "2022-09-01 10:00:02.9", "42"),
            (0, None, None, None),
        ],
    )
    columns = [
        TargetColumn("id", "bigint", source="old", default=7),
        TargetColumn("a", "timestamp_ntz", whole_seconds=True),
        TargetColumn("b", "timestamp_ntz", whole_seconds=True),
        TargetColumn("origin", "string", default="shop"),
        TargetColumn("note", "string", optional=True),
    ]
    assert filter_valid(conform.conform(source_df, columns)).drop(
        conform.RAW_ROW
    ).collect() == [
        (42, at("09-01 10:00:02"), at("09-01 10:00:01"), "shop", None),
        (None, None, None, "shop", None),
    ]
    assert conform.find_unmapped_columns(source_df, columns) == ["extra"]


def test_missing_column_without_default_raises():
    with pytest.raises(conform.MissingColumnError, match="price"):
        conform.conform(
            make_single_column_df("int", [1]), [TargetColumn("price", "int")]
        )


def test_quarantined_rows_keep_reason_and_source_values():
    column = TargetColumn(
        "n", "int", source="value", nullable=False, minimum=0, maximum=255
    )
    conformed_df = conform.conform(
        make_single_column_df("string", ["0", "255", "256", "-1", "x", None]), [column]
    )
    quarantined_rows = conform.get_quarantine_rows(conformed_df).collect()
    reasons = {
        json.loads(row.raw_row).get("value"): row.reason for row in quarantined_rows
    }
    expected = {
        "256": "n_too_high",
        "-1": "n_too_low",
        "x": "unreadable_n",
        None: "missing_n",
    }
    assert reasons == expected


def test_fills_nulls_with_zero_value_of_column_type():
    columns = [
        TargetColumn("n", "int"),
        TargetColumn("born", "date"),
        TargetColumn("kind", "string", labels=["first", "second"]),
    ]
    df = make_df(
        "n int, born date, kind string", [(None, None, None), (5, None, "second")]
    )
    assert conform.fill_nulls_with_zero_values(df, columns).collect() == [
        (0, date(1970, 1, 1), "first", 3),
        (5, date(1970, 1, 1), "second", 1),
    ]
