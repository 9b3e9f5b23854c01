from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quayside.functions import times
from tests.helpers import at, make_single_column_df

# Timestamps in DST gaps or overlaps of the session or JVM time zone, and one just before the epoch.
EDGE_CASE_TIMESTAMPS = [
    at("03-13 02:30:00.5"),
    at("03-27 02:30"),
    at("11-06 01:30"),
    datetime(1969, 12, 31, 23),
]
MICROSECOND = timedelta(microseconds=1)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1000, 1, 1), datetime(9000, 1, 1)), min_size=20))
def test_timestamp_arithmetic_matches_python(timestamps):
    value = col("value")
    df = (
        make_single_column_df("timestamp_ntz", timestamps + EDGE_CASE_TIMESTAMPS)
        .withColumn("second", times.whole_seconds(value))
        .withColumn("hour", times.hour_start(value))
        .withColumn("run", times.period_end(value, times.DAY, 3 * times.HOUR))
        .withColumn("week", times.week_start(value))
        .withColumn("due", times.load_date(value))
        .withColumn("micros", times.micros_between(times.timestamp(times.EPOCH), value))
    )
    for row in df.collect():
        assert row.second == row.value.replace(microsecond=0)
        assert row.hour == row.second.replace(minute=0, second=0)
        assert row.run.hour == 3 and row.run - times.DAY <= row.value < row.run
        assert row.week == row.value.date() - row.value.weekday() * times.DAY
        assert row.due == row.value.date() + times.DAY
        assert row.micros == (row.value - times.EPOCH) // MICROSECOND


def test_truncation_preserves_null_timestamps():
    df = make_single_column_df("timestamp_ntz", [None]).select(
        times.whole_seconds(col("value"))
    )
    assert df.collect() == [(None,)]


def test_timestamp_literals_ignore_time_zone(spark):
    assert (
        list(spark.range(1).select(*map(times.timestamp, EDGE_CASE_TIMESTAMPS)).first())
        == EDGE_CASE_TIMESTAMPS
    )
