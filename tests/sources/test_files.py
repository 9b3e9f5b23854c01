"""Tests for CSV and JSON file sources. Edge-case and malformed inputs are synthetic."""

from __future__ import annotations

from itertools import product

import pytest

from quayside.sources.csv_files import CsvLayout, read_csv, write_csv
from quayside.sources.json_files import (
    land_responses,
    read_response_files,
    read_responses,
)
from quayside.sources.tables import to_ddl
from tests.helpers import at, bag, day, make_df, session_settings
from tests.odd_tables import MALFORMED_BODIES, NAMES

COLUMNS = {"line_no": "bigint", "name": "string", "note": "string"}


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = NAMES + ["".join(chars) for chars in product('a ,"\\\r\n', repeat=3)]
    rows = [(n, text, text) for n, text in enumerate(texts)]
    write_csv(make_df(to_ddl(COLUMNS), rows), f"{tmp_path}/names.csv")
    assert bag(read_csv(spark, f"{tmp_path}/names.csv", COLUMNS)) == bag(rows)


def test_generates_line_numbers_for_unnumbered_csv(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(
        'name,note\r\nчай,"[1, 2]"\r\nsalt,\r\n'.encode()
    )
    df = read_csv(spark, f"{tmp_path}/plain.csv", COLUMNS, CsvLayout(numbered=False))
    assert df.collect() == [(1, "чай", "[1, 2]"), (2, "salt", None)]


def test_non_multiline_csv_is_split_and_preserves_line_order(spark, tmp_path):
    names = [f"name {n}" for n in range(3000)]
    (tmp_path / "long.csv").write_text(
        "name,note\n" + "".join(f"{name},\n" for name in names)
    )
    layout = CsvLayout(numbered=False, line_breaks=False)
    with session_settings({"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, f"{tmp_path}/long.csv", COLUMNS, layout)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert [row.name for row in df.orderBy("line_no").collect()] == names


@pytest.mark.parametrize(
    "split_bytes, line_breaks", [("2k", False), ("1g", False), ("2k", True)]
)
def test_line_numbers_continue_across_files_and_splits(
    spark, tmp_path, split_bytes, line_breaks
):
    for filename, line_numbers in (
        ("part-0.csv", range(1, 11)),
        ("part-1.csv", range(11, 3001)),
    ):
        (tmp_path / filename).write_text(
            "name,note\n" + "".join(f"{n},\n" for n in line_numbers)
        )
    with session_settings({"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_csv(spark, str(tmp_path), COLUMNS, CsvLayout(False, line_breaks))
        assert bag(df) == bag((n, str(n), None) for n in range(1, 3001))


def test_large_unsplittable_file_is_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quayside.sources.csv_files.BYTES_PER_TASK", 1000)
    (tmp_path / "long.csv").write_text("line_no,name,note\n" + "1,a,b\n" * 1000)
    assert read_csv(spark, f"{tmp_path}/long.csv", COLUMNS).rdd.getNumPartitions() == 6


@pytest.mark.parametrize(
    "text", ["line_no,note,name\n1,a,b\n", "line_no,name,note\none,a,b\n"]
)
def test_mismatched_header_or_malformed_row_raises(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="bad.csv"):
        read_csv(spark, f"{tmp_path}/bad.csv", COLUMNS).collect()


def test_landed_responses_round_trip_and_filter_by_date(spark, tmp_path):
    first_batch = [
        (n, at("09-02 00:00:00.000001"), body)
        for n, body in enumerate(MALFORMED_BODIES + NAMES)
    ]
    second_batch = [(-1, at("09-03"), "[\n]")]
    for responses in (first_batch, second_batch):
        land_responses(make_df("api_sellers", responses), str(tmp_path))
    assert bag(read_responses(spark, str(tmp_path))) == bag(first_batch + second_batch)
    assert bag(read_responses(spark, str(tmp_path), {day("09-03")})) == bag(
        second_batch
    )
    assert read_responses(spark, str(tmp_path), {day("09-04")}).isEmpty()


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_responses(spark, f"{tmp_path}/mistyped")


def test_response_ids_come_from_filenames_including_empty_files(spark, tmp_path):
    (tmp_path / "12.json").write_text("[\n]")
    (tmp_path / "13.json").touch()
    (tmp_path / "notes.txt").write_text("not a response")
    responses_df = read_response_files(spark, str(tmp_path), at("09-02"))
    assert bag(responses_df) == bag([(12, at("09-02"), "[\n]"), (13, at("09-02"), "")])
