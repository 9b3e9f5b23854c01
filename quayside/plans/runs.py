"""Logical run times. The run at T loads the rows with an event time in [T - step, T).

Nothing here reads the system clock, so any past run is reproducible. A job processes all its runs
in a single Spark plan, with the same result as running them sequentially.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from quayside.functions.times import DAY, EPOCH, SECOND, interval, period_end, timestamp
from quayside.operators.frames import union_all

STAMP = "insertion_ts"


def is_in_calendar_range(time: Column) -> Column:
    """Check that ``time`` can be assigned to a run. No run can be later than 9999-12-31."""
    return (time >= timestamp(datetime.min)) & (
        time < timestamp(datetime(9999, 12, 31))
    )


@dataclass(frozen=True)
class DateRanges:
    """A set of dates, stored as inclusive, non-overlapping ranges."""

    ranges: tuple[tuple[date, date], ...]

    def __contains__(self, day: object) -> bool:
        return day is not None and any(
            first <= day <= last for first, last in self.ranges
        )

    def __len__(self) -> int:
        return sum((last - first).days + 1 for first, last in self.ranges)


@dataclass(frozen=True)
class Runs:
    """Spans of consecutive runs, stored as (first, last) logical times in ascending order.

    ``row_counts`` holds the number of rows to load per source, if :meth:`covering` computed it.
    It is only used to size tasks and is not propagated to subsets of the runs.
    """

    spans: tuple[tuple[datetime, datetime], ...]
    step: timedelta = DAY
    row_counts: Mapping[str, int] = field(
        default_factory=dict, compare=False, repr=False
    )

    def __post_init__(self) -> None:
        if self.step < SECOND or self.step % SECOND or DAY % self.step:
            raise ValueError(
                f"A step must divide a day into whole seconds, unlike {self.step}"
            )
        for first, last in self.spans:
            if last < first:
                raise ValueError(
                    f"The last run, {last}, lies before the first, {first}"
                )
            if (first - EPOCH) % self.step != self._offset or (
                last - first
            ) % self.step:
                raise ValueError(f"Runs must lie whole steps of {self.step} apart")

    @classmethod
    def between(cls, first: datetime, last: datetime, step: timedelta = DAY) -> Runs:
        return cls(((first, last),), step)

    @classmethod
    def at(cls, *run_times: datetime, step: timedelta = DAY) -> Runs:
        spans: list[tuple[datetime, datetime]] = []
        for run_time in sorted(set(run_times)):
            is_consecutive = spans and spans[-1][1] + step == run_time
            spans.append((spans.pop()[0] if is_consecutive else run_time, run_time))
        return cls(tuple(spans), step)

    @classmethod
    def covering(
        cls,
        time_dfs: Iterable[DataFrame],
        step: timedelta = DAY,
        through: datetime | None = None,
        source_names: Sequence[str] = (),
    ) -> Runs:
        """Return the midnight-aligned runs covering all times in the single-column ``time_dfs``.

        ``through`` sets the last run. If ``source_names`` is given, row counts per source are
        computed in the same pass.
        """
        times_df = _filter_loadable_times(time_dfs)
        if through:
            times_df = times_df.filter(col("time") < timestamp(through))
        count_exprs = (
            count_if(col("frame") == index) for index in range(len(source_names))
        )
        earliest, latest, *counts = times_df.agg(
            F.min("time"), F.max("time"), *count_exprs
        ).first()
        if earliest is None:
            return cls.at(through, step=step) if through else cls((), step)
        first, last = (
            time - (time - EPOCH) % step + step for time in (earliest, latest)
        )
        span = (min(first, through), through) if through else (first, last)
        return cls((span,), step, dict(zip(source_names, counts)))

    @classmethod
    def in_portions(
        cls, time_dfs: Iterable[DataFrame], rows_per_chunk: int
    ) -> list[Runs]:
        """Split the daily runs :meth:`covering` the times into chunks by row count.

        A chunk ends as soon as it reaches ``rows_per_chunk`` rows.
        """
        counts_per_run = (
            _filter_loadable_times(time_dfs)
            .groupBy(period_end(col("time"), DAY))
            .count()
            .collect()
        )
        chunks: list[tuple[datetime, datetime]] = []
        rows_in_chunk = rows_per_chunk
        for run_time, row_count in sorted(counts_per_run):
            if rows_in_chunk >= rows_per_chunk:
                chunks.append((chunks[-1][1] + DAY if chunks else run_time, run_time))
                rows_in_chunk = 0
            chunks[-1] = (chunks[-1][0], run_time)
            rows_in_chunk += row_count
        return [cls.between(first, last) for first, last in chunks]

    def __bool__(self) -> bool:
        return bool(self.spans)

    @property
    def load_dates(self) -> DateRanges:
        ranges: list[tuple[date, date]] = []
        for first, last in self.spans:
            overlaps_previous = ranges and ranges[-1][1] == first.date()
            ranges.append(
                (ranges.pop()[0] if overlaps_previous else first.date(), last.date())
            )
        return DateRanges(tuple(ranges))

    @property
    def windows(self) -> list[tuple[datetime, datetime]]:
        """The half-open event-time windows that the runs load."""
        return [(first - self.step, last) for first, last in self.spans]

    def before(self, time: datetime) -> Runs:
        """Return the runs strictly before the run at ``time``."""
        spans = (
            (first, min(last, time - self.step))
            for first, last in self.spans
            if first < time
        )
        return Runs(tuple(spans), self.step)

    def through(self, cutoff: datetime) -> Runs:
        """Return the runs scheduled at or before ``cutoff``."""
        return self.before(
            cutoff - (cutoff - EPOCH - self._offset) % self.step + self.step
        )

    def since(self, time: datetime) -> Runs:
        """Return the run at ``time`` and all later runs."""
        spans = ((max(first, time), last) for first, last in self.spans if last >= time)
        return Runs(tuple(spans), self.step)

    def without(self, run_times: Iterable[datetime]) -> Runs:
        """Return all runs except those at ``run_times``."""
        runs = self
        for time in run_times:
            runs = Runs(
                runs.before(time).spans + runs.since(time + self.step).spans, self.step
            )
        return runs

    def take_from(self, day: Column) -> Column:
        """Return a predicate for dates that overlap any run's window."""
        return _any_of(
            day.between(start.date(), (end - SECOND).date())
            for start, end in self.windows
        )

    def take(self, time: Column) -> Column:
        """Return a predicate for event times in any run's window, suitable for pushdown."""
        return _any_of(
            (time >= timestamp(start)) & (time < timestamp(end))
            for start, end in self.windows
        )

    def stamp(self, time: Column) -> Column:
        """Map an event time to the logical time of the run that loads it."""
        return period_end(time, self.step, self._offset)

    def include(self, load_ts: Column) -> Column:
        """Return a predicate for load timestamps that belong to these runs."""
        return _any_of(
            load_ts.between(timestamp(first), timestamp(last))
            for first, last in self.spans
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per run with its ``insertion_ts``."""
        first = self.spans[0][0] if self else EPOCH
        count = (self.spans[-1][1] - first) // self.step + 1 if self else 0
        load_ts = timestamp(first) + interval(self.step) * col("id")
        candidate_runs = spark.range(0, count, 1, 1).select(load_ts.alias(STAMP))
        return candidate_runs.filter(self.include(col(STAMP)))

    @property
    def _offset(self) -> timedelta:
        """The offset of each day's first run from midnight."""
        return (self.spans[0][0] - EPOCH) % self.step if self.spans else timedelta()


def _filter_loadable_times(time_dfs: Iterable[DataFrame]) -> DataFrame:
    indexed_dfs = (
        df.toDF("time").withColumn("frame", lit(i)) for i, df in enumerate(time_dfs)
    )
    return union_all(indexed_dfs).filter(is_in_calendar_range(col("time")))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
