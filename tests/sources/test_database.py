"""Tests for JDBC reads and writes against a database embedded in the Spark process."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from quayside.functions.times import HOUR
from quayside.sources.database import CONFIG_PREFIX, Database, create_embedded_db_url
from tests.helpers import at, bag, make_df, session_settings

SCHEMA = "id bigint, name string, time timestamp_ntz"
ROWS = [
    (1, "чай", at("03-27 02:30")),
    (1, "чай", at("03-27 02:30")),
    (2, None, at("09-01 23:59:59.999999")),
    (None, "", None),
]


@pytest.fixture(scope="module")
def database(spark):
    return Database(spark, create_embedded_db_url(spark), connections=3)


@pytest.fixture
def table(database):
    return database.new_name("things")


def test_append_matches_columns_by_name_and_preserves_timestamps(database, table):
    df = make_df(SCHEMA, ROWS)
    database.create(table, df.select(*reversed(df.columns)))
    database.append(df, table)
    assert bag(database.read(table, "time").select(*df.columns)) == bag(ROWS)


def test_read_windows_does_not_drop_or_duplicate_boundary_rows(database, table):
    rows = [(hour, "x", at("09-01") + hour * HOUR) for hour in range(-1, 100)]
    database.append(make_df(SCHEMA, rows + ROWS[-1:]), table)
    windows = [(at("09-01"), at("09-02")), (at("09-03"), at("09-05"))]
    actual_rows = database.read_windows(table, "time", windows).collect()
    assert sorted(row.id for row in actual_rows) == [*range(24), *range(48, 96)]
    assert database.read_windows(table, "time", []).isEmpty()


def test_multi_table_append_is_atomic_on_task_failure(database, table):
    other_table = database.new_name("others")
    valid_df = make_df(SCHEMA, ROWS)
    failing_id = when(col("id") == 2, raise_error(lit("lost"))).otherwise(col("id"))
    failing_df = valid_df.repartition(2).withColumn("id", failing_id)
    with pytest.raises(Exception, match="lost"):
        database.append_together({table: valid_df, other_table: failing_df})
    assert (
        database.read(table, "time").isEmpty()
        and database.read(other_table, "time").isEmpty()
    )


def test_repeated_task_commit_does_not_duplicate_rows(database, table):
    original_write = Database._write
    repeat_counts = [2]

    def duplicate_first_append(self, df, name, mode, *args):
        for _ in range(
            repeat_counts.pop() if mode == "append" and repeat_counts else 1
        ):
            original_write(self, df, name, mode, *args)

    with patch.object(Database, "_write", duplicate_first_append):
        database.append(make_df(SCHEMA, ROWS), table)
    assert not repeat_counts
    assert bag(database.read(table, "time")) == bag(ROWS)


def test_reads_connection_settings_from_session_config(spark):
    # The URL and password are dummy values; no connection is opened.
    settings = {
        "url": "jdbc:none://example.invalid",
        "password": "made-up",
        "connections": "2",
    }
    with session_settings(
        {CONFIG_PREFIX + key: value for key, value in settings.items()}
    ):
        database = Database.from_settings(spark)
    assert (database.url, database.connections) == (settings["url"], 2)
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError, match="url"):
        Database.from_settings(spark)
