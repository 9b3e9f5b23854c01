"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` use the session time zone and shift timestamps that fall in a
daylight-saving gap. These functions use only intervals and windows, so they are zone-independent.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_add, expr, to_date, trunc, when

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)

# Spark's default JSON timestamp format only has millisecond precision.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def timestamp(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would interpret it in the local time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval(duration: timedelta) -> Column:
    """Build an interval literal in whole seconds."""
    return expr(f"INTERVAL '{duration // SECOND}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated towards zero."""
    return (end - start).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def period_start(ts: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``ts``.

    This is much cheaper than calendar arithmetic. Spark allows only one time window per
    projection, so add each such column in a separate step.
    """
    return _period_boundary(ts, duration, timedelta(), "start")


def period_end(
    ts: Column, duration: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Like :func:`period_start`, but return the exclusive end. ``offset`` shifts all windows."""
    return _period_boundary(ts, duration, offset, "end")


def whole_seconds(ts: Column) -> Column:
    """Truncate ``ts`` to seconds, the warehouse's timestamp precision."""
    return period_start(ts, SECOND)


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return period_start(ts, HOUR)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(day), "week")


def load_date(ts: Column) -> Column:
    """Return a row's scheduled load date: the day after its business timestamp."""
    return date_add(to_date(ts), 1)


def _period_boundary(
    ts: Column, duration: timedelta, offset: timedelta, boundary: str
) -> Column:
    # F.window drops rows with null timestamps, so use a placeholder and restore the null after.
    window = F.window(
        coalesce(ts, timestamp(EPOCH)),
        f"{duration // SECOND} seconds",
        startTime=f"{offset // SECOND} seconds",
    )
    return when(ts.isNotNull(), window[boundary])
