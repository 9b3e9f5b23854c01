"""Skew-aware, time-ordered window operations: lag, lead, running aggregates and as-of joins.

A window partitioned by key sends all rows of a hot key to one task. To avoid that, hot keys are
split into time slices at sampled boundaries, and the window is partitioned by key and slice.
Values needed from other slices are computed from one summary row per slice and added to each
slice as boundary rows. Other keys use a single slice and incur no extra cost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lag,
    last,
    lead,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    sequence,
    split,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from quayside.operators.joins import lookup
from quayside.operators.latest import get_latest_records
from quayside.operators.skew import (
    MAX_HOT_KEYS,
    HotKeys,
    find_hot_keys_in_sample,
    salt_column,
    sample_for_skew,
)
from quayside.runtime import cached

# Oversampling and keeping every nth point as a boundary gives slices of roughly equal size.
_SAMPLES_PER_BOUNDARY = 8

# Up to this many versions per key, a range join is cheaper than shuffling and sorting the facts.
MAX_VERSIONS_TO_TRY = 512


@dataclass(frozen=True)
class WindowExpression:
    """A window expression computed from other rows with the same key."""

    value: Column
    over_window: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]


def lag_value(value: Column) -> WindowExpression:
    """Build an expression for ``value`` in the previous row; null for the first row."""
    return WindowExpression(
        value, lambda column, window: lag(column).over(window), max_by
    )


def lead_value(value: Column) -> WindowExpression:
    """Build an expression for ``value`` in the next row; null for the last row."""
    return WindowExpression(
        value, lambda column, window: lead(column).over(window), min_by
    )


def aggregate_preceding(
    aggregate: Callable[[Column], Column], value: Column
) -> WindowExpression:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over all preceding rows; null for the first row."""
    return WindowExpression(
        value,
        lambda column, window: aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda column, time: aggregate(column),
    )


@dataclass(frozen=True)
class TimelinePartitioner:
    """Splits hot keys into time slices. The choice of boundaries does not affect results.

    ``TimelinePartitioner(key)`` does no slicing. Use it when each key has few rows by design,
    such as one per load.
    """

    key: str
    hot: HotKeys = HotKeys()
    cuts: tuple[str, ...] = ()
    time_type: DataType | None = None

    @classmethod
    def measure(cls, rows: DataFrame, key: str, time: str) -> TimelinePartitioner:
        """Sample ``rows`` for hot keys and slice boundaries, reusable for derived DataFrames."""
        with cached(sample_for_skew(rows.select(key, time))) as sample_df:
            if not (hot_keys := find_hot_keys_in_sample(sample_df, key)):
                return cls(key, hot_keys)
            times_df = sample_df.filter(
                hot_keys.contain(key) & col(time).isNotNull()
            ).select(time)
            sample_size = hot_keys.pieces * _SAMPLES_PER_BOUNDARY
            fraction = min(1.0, sample_size / sum(hot_keys.sampled_rows.values()))
            sorted_df = times_df.sample(fraction, seed=1).orderBy(time)
            points = (
                sorted_df.limit(2 * sample_size)
                .select(col(time).cast("string"))
                .collect()
            )
        boundaries = tuple(
            point for (point,) in points[:: max(1, len(points) // hot_keys.pieces)]
        )
        return cls(key, hot_keys, boundaries, rows.schema[time].dataType)

    def annotate(
        self, rows: DataFrame, time: str, **window_exprs: WindowExpression
    ) -> DataFrame:
        """Add one column per window expression. Times must be non-null and unique within a key."""
        if not self.cuts:
            window = Window.partitionBy(self.key).orderBy(time)
            return rows.withColumns(
                {
                    name: expr.over_window(expr.value, window)
                    for name, expr in window_exprs.items()
                }
            )

        values = {f"_{name}": expr.value for name, expr in window_exprs.items()}
        slice_id = self._if_hot(self._cuts_before(col(time)))
        sliced_df = rows.withColumns({"_slice": slice_id, "_place": lit(0), **values})

        def build_window_columns(window: WindowSpec, prefix: str) -> list[Column]:
            return [
                expr.over_window(col(f"_{name}"), window).alias(prefix + name)
                for name, expr in window_exprs.items()
            ]

        summary_df = (
            sliced_df.filter(self.hot.contain(self.key))
            .groupBy(self.key, "_slice")
            .agg(
                *(
                    expr.summarise(col(f"_{name}"), col(time)).alias(f"_{name}")
                    for name, expr in window_exprs.items()
                )
            )
        )
        # A boundary row at each end of a slice represents all the slices on that side.
        boundary_df = summary_df.select(
            self.key,
            "_slice",
            *build_window_columns(Window.partitionBy(self.key).orderBy("_slice"), "_"),
        ).withColumn("_place", explode(lit([-1, 1])))
        slice_window = Window.partitionBy(self.key, "_slice").orderBy("_place", time)
        return (
            sliced_df.unionByName(boundary_df, allowMissingColumns=True)
            .select(*rows.columns, "_place", *build_window_columns(slice_window, ""))
            .filter(col("_place") == 0)
            .drop("_place")
        )

    def as_of(
        self, facts_df: DataFrame, time: str, versions_df: DataFrame, start: str
    ) -> DataFrame:
        """As-of join with a single sort of both sides. Requires one version per key and start."""
        key = self.key
        payload_cols = [column for column in versions_df.columns if column != key]
        right_df = versions_df.select(
            key, col(start).alias("_time"), struct(*payload_cols).alias("_version")
        )
        left_df = facts_df.withColumn("_time", col(time))
        partition_cols = [key]
        if self.hot:
            partition_cols.append("_slice")
            right_df = self._offer_to_slices(right_df)
            left_df = left_df.withColumn(
                "_slice", self._if_hot(self._slice_of_fact(facts_df, time))
            )

        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("_time", col("_version").isNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            self.hot.deal(
                left_df.unionByName(right_df, allowMissingColumns=True), *partition_cols
            )
            .withColumn("_found", last("_version", ignorenulls=True).over(window))
            .filter(col("_version").isNull())
            .select(*facts_df.columns, "_found.*")
        )

    def _offer_to_slices(self, versions_df: DataFrame) -> DataFrame:
        """Assign versions to slices, carrying each slice's last one forward until superseded."""
        sliced_df = versions_df.withColumn(
            "_slice", self._if_hot(self._cuts_before(col("_time")))
        )
        next_slice = lead("_slice", default=len(self.cuts)).over(
            Window.partitionBy(self.key).orderBy("_slice")
        )
        forward_filled_df = (
            sliced_df.filter(self.hot.contain(self.key))
            .groupBy(self.key, "_slice")
            .agg(
                F.max("_time").alias("_time"),
                max_by("_version", "_time").alias("_version"),
            )
            .withColumn("_next", next_slice)
            .filter(col("_slice") < col("_next"))
            .withColumn("_slice", explode(sequence(col("_slice") + 1, "_next")))
            .drop("_next")
        )
        return sliced_df.unionByName(forward_filled_df)

    def _slice_of_fact(self, facts_df: DataFrame, time: str) -> Column:
        """Return each fact's slice ID, salting null and hot timestamps (repeated boundaries)."""
        event_time = col(time)
        time_slice = self._cuts_before(event_time)
        slice_id = when(
            event_time.isNull(), -1 - salt_column(facts_df, self.hot.pieces)
        )
        if slice_counts := {
            boundary: n + 1 for boundary, n in Counter(self.cuts).items() if n > 1
        }:
            count_map = map_from_arrays(
                self._times(slice_counts), lit(list(slice_counts.values()))
            )
            time_slice += coalesce(
                salt_column(facts_df, try_element_at(count_map, event_time)), lit(0)
            )
        return slice_id.otherwise(time_slice)

    def _cuts_before(self, time: Column) -> Column:
        """Count the slice boundaries before ``time`` using binary search."""
        if not self.cuts:
            return lit(0)
        boundaries = self._times(self.cuts)
        steps = [1 << power for power in reversed(range(len(self.cuts).bit_length()))]

        def advance(count: Column, step: Column) -> Column:
            return when(
                get(boundaries, count + step - 1) < time, count + step
            ).otherwise(count)

        return F.aggregate(lit(steps), lit(0), advance)

    def _times(self, time_strings: Iterable[str]) -> Column:
        return split(lit(",".join(time_strings)), ",").cast(ArrayType(self.time_type))

    def _if_hot(self, slice_id: Column) -> Column:
        return when(self.hot.contain(self.key), slice_id).otherwise(0)


def as_of_join(
    facts_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    time: str,
    start: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Join each fact to the latest change for its key that starts at or before the fact's time.

    Ties on ``start`` are resolved by taking the last change in ``order``. Every fact is returned
    exactly once, with nulls if no change matches.

    Most keys have few changes and use a range join, which avoids shuffling the facts if the
    changes can be broadcast. Keys with long histories use a union and sort instead, so no fact
    is compared with more than ``MAX_VERSIONS_TO_TRY`` versions.
    """
    changes_df = changes_df.filter(col(key).isNotNull() & col(start).isNotNull())

    def sort_based_join(facts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        times_df = facts_df.select(key, time).union(changes_df.select(key, start))
        versions_df = get_latest_records(changes_df, [key, start], order).drop(*order)
        return TimelinePartitioner.measure(times_df, key, time).as_of(
            facts_df, time, versions_df, start
        )

    def range_join(facts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        payload_cols = [
            column for column in changes_df.columns if column not in (key, *order)
        ]
        # A change superseded at the same start time has an empty interval, so it matches no fact.
        valid_to = lead(start).over(
            Window.partitionBy(key).orderBy(start, *order, *payload_cols)
        )
        intervals_df = changes_df.select(key, *payload_cols, valid_to.alias("_until"))
        is_before_end = col("_until").isNull() | (col(time) < col("_until"))
        join_condition = (col(start) <= col(time)) & is_before_end
        return lookup(facts_df, intervals_df, key, where=join_condition).drop("_until")

    hot_keys_df = (
        changes_df.groupBy(key).count().filter(col("count") > MAX_VERSIONS_TO_TRY)
    )
    hot_keys = [value for value, _ in hot_keys_df.limit(MAX_HOT_KEYS + 1).collect()]
    if not hot_keys:
        return range_join(facts_df, changes_df)
    if len(hot_keys) > MAX_HOT_KEYS:
        return sort_based_join(facts_df, changes_df)
    is_hot = col(key).isNotNull() & col(key).isin(hot_keys)
    range_joined_df = range_join(facts_df.filter(~is_hot), changes_df.filter(~is_hot))
    return range_joined_df.unionByName(
        sort_based_join(facts_df.filter(is_hot), changes_df.filter(is_hot))
    )
