"""SCD Type 2 histories: one row per version, valid from ``record_start`` until ``record_end``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from quayside.functions.times import timestamp
from quayside.operators.joins import lookup
from quayside.operators.latest import get_latest_records, upsert_rows
from quayside.operators.timeline import (
    TimelinePartitioner,
    lead_value,
    aggregate_preceding,
    lag_value,
)

START = "record_start"
END = "record_end"

# Sentinel end timestamp for a version that is still current.
OPEN_END = datetime(2100, 1, 1)


def build_versions(
    changes: DataFrame, key: str, time_col: str, order: Sequence[str]
) -> DataFrame:
    """Keep the latest change by ``order`` per key and ``time_col`` (renamed ``record_start``)."""
    timestamped_df = changes.filter(col(time_col).isNotNull()).withColumnRenamed(
        time_col, START
    )
    return get_latest_records(timestamped_df, [key, START], order)


def with_record_end(versions: DataFrame, partitioner: TimelinePartitioner) -> DataFrame:
    """Set ``record_end`` to the start of the key's next version, leaving the last one open."""
    with_end_df = partitioner.annotate(versions, START, **{END: lead_value(col(START))})
    return with_end_df.withColumn(END, coalesce_open_end(col(END)))


def numbered(versions: DataFrame, partitioner: TimelinePartitioner) -> DataFrame:
    """Add a sequential ``version_no``, starting at 1 for each key."""
    counted_df = partitioner.annotate(
        versions, START, version_no=aggregate_preceding(F.sum, lit(1))
    )
    return counted_df.withColumn(
        "version_no", (coalesce("version_no", lit(0)) + 1).cast("int")
    )


def merge_versions(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    order: Sequence[str] = (),
    delete_condition: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge ``batch`` into ``history`` and return the rows of changed and of unchanged keys.

    A new version closes the open one, and a late-arriving one splits the version it falls into.
    A version with an existing start replaces the stored one unless that is greater by ``order``,
    so the merge is idempotent. ``history`` may omit versions that ended before the batch's
    earliest start. Stored versions matching ``delete_condition`` are removed first, leaving no gap.
    """
    version_starts = history.select(key, START).union(batch.select(key, START))
    partitioner = TimelinePartitioner.measure(version_starts, key, START)
    changed_keys = batch.select(key)
    if delete_condition is not None:
        changed_keys = changed_keys.union(history.filter(delete_condition).select(key))
        history = history.filter(~delete_condition)
    flagged_df = lookup(
        history, changed_keys.distinct().withColumn("_in_batch", lit(True)), key
    )
    unchanged_df = flagged_df.filter(col("_in_batch").isNull()).drop("_in_batch")
    affected_df = flagged_df.filter("_in_batch").drop("_in_batch", END)
    merged_df = upsert_rows(affected_df, batch, [key, START], order)
    return (
        with_record_end(merged_df, partitioner).select(*history.columns),
        unchanged_df,
    )


def open_versions(history: DataFrame) -> DataFrame:
    """Return the current (open-ended) versions."""
    return history.filter(col(END) == timestamp(OPEN_END))


def versions_as_of(
    history: DataFrame, as_of: datetime, through: datetime | None = None
) -> DataFrame:
    """Return the versions valid at ``as_of``, or at any time from then to ``through`` if given."""
    had_started = col(START) <= timestamp(through or as_of)
    had_not_ended = (col(END) > timestamp(as_of)) | (col(END) == timestamp(OPEN_END))
    return history.filter(had_started & had_not_ended)


def collapse_unchanged(
    versions: DataFrame,
    partitioner: TimelinePartitioner,
    tracked_cols: Sequence[str],
    **aggs: Column,
) -> DataFrame:
    """Collapse each run of consecutive versions with equal ``tracked_cols`` into one history row.

    Comparison is null-safe, and reverting to earlier values starts a new run. ``aggs`` are
    computed over the versions of each run.
    """
    values = struct(*tracked_cols)
    lag_lead_df = partitioner.annotate(
        versions, START, _before=lag_value(values), _next=lead_value(col(START))
    )
    run_start = when(~values.eqNullSafe(col("_before")), col(START))
    runs_df = partitioner.annotate(
        lag_lead_df, START, _opened=aggregate_preceding(F.max, run_start)
    )
    return (
        runs_df.groupBy(
            partitioner.key,
            *tracked_cols,
            coalesce(run_start, "_opened").alias("_start"),
        )
        .agg(
            coalesce_open_end(max_by("_next", START)).alias(END),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        .select(partitioner.key, *tracked_cols, col("_start").alias(START), END, *aggs)
    )


def daily_snapshots(
    versions: DataFrame, key: str, first_day: date, last_day: date
) -> DataFrame:
    """Return each key's version as of the start of each ``day`` from ``first_day`` to ``last_day``.

    ``changes_in_day`` counts the versions that start on that day. Versions are pre-aggregated to
    one row per key and day, so the date range bounds the size of each window partition.
    """
    version = struct(START, *(c for c in versions.columns if c not in (key, START)))
    start_day = to_date(START)
    starts_at_midnight = col(START) == start_day.cast("timestamp_ntz")
    daily_df = (
        versions.filter(start_day <= lit(last_day))
        .groupBy(
            key,
            greatest(start_day, lit(first_day - timedelta(days=1))).alias("_changed"),
        )
        .agg(
            count("*").alias("_changes"),
            F.max(when(starts_at_midnight, version)).alias("_midnight"),
            F.max(version).alias("_closing"),
        )
    )
    window = Window.partitionBy(key).orderBy("_changed")
    intervals_df = daily_df.withColumns(
        {
            "_opening": coalesce("_midnight", lag("_closing").over(window)),
            "_until": coalesce(
                date_sub(lead("_changed").over(window), 1), lit(last_day)
            ),
        }
    )
    is_change_day = col("day") == col("_changed")
    return (
        intervals_df.withColumn("day", explode(sequence("_changed", "_until")))
        .withColumn(
            "_valid", when(is_change_day, col("_opening")).otherwise(col("_closing"))
        )
        .filter((col("day") >= lit(first_day)) & col("_valid").isNotNull())
        .select(
            key,
            "day",
            "_valid.*",
            when(is_change_day, col("_changes")).otherwise(0).alias("changes_in_day"),
        )
    )


def find_interval_defects(history: DataFrame, key: str) -> DataFrame:
    """Count total, negative-length, zero-length and overlapping versions per key with a defect.

    This avoids a self-join. Sorted by start, a version overlaps another if it starts before the
    maximum preceding end, shares its start, or ends after the next version starts.
    """
    start, end = col(START), col(END)
    has_positive_length = start < end
    # Zero- and negative-length versions are grouped under a null start: counted, but never overlaps.
    per_start_df = history.groupBy(
        key, when(has_positive_length, start).alias("_start")
    ).agg(
        count("*").alias("versions"),
        count_if(end < start).alias("negative_versions"),
        count_if(end == start).alias("empty_versions"),
        F.max(END).alias("_end"),
    )
    intervals_df = TimelinePartitioner.measure(history, key, START).annotate(
        per_start_df.filter(col("_start").isNotNull()),
        "_start",
        _reach=aggregate_preceding(F.max, col("_end")),
        _next=lead_value(col("_start")),
    )
    has_overlap = (
        (col("versions") > 1)
        | (col("_reach") > col("_start"))
        | (col("_next") < col("_end"))
    )
    count_cols = [
        "versions",
        "negative_versions",
        "empty_versions",
        "overlapping_versions",
    ]
    return (
        intervals_df.withColumn(
            "overlapping_versions", when(has_overlap, col("versions"))
        )
        .unionByName(
            per_start_df.filter(col("_start").isNull()), allowMissingColumns=True
        )
        .groupBy(key)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
        .filter(greatest(*count_cols[1:]) > 0)
    )


def coalesce_open_end(end: Column) -> Column:
    """Replace a null ``end`` with the ``OPEN_END`` sentinel."""
    return coalesce(end, timestamp(OPEN_END))
