"""Integer key operations: duplicate detection, gap filling, ID remapping and foreign key checks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
)

from quayside.operators.frames import summarise
from quayside.operators.joins import is_broadcastable, lookup
from quayside.operators.skew import find_hot_keys, summarise_skewed
from quayside.operators.timeline import (
    TimelinePartitioner,
    as_of_join,
    aggregate_preceding,
)
from quayside.runtime import materialise

# Gap filling scales with the largest ID. This cap stops one outlier generating billions of rows.
MAX_IDS_PER_ROW = 1000

_IDS_PER_TASK = 10_000_000
_LEAPS_PER_PASS = 3


@dataclass(frozen=True)
class KeySpan:
    """The distinct key count and maximum key of a table with positive keys."""

    count: int
    largest: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeySpan:
        """Compute the span of a DataFrame that is unique on ``key``."""
        count, max_key = df.agg(F.count(key), F.max(key)).first()
        return cls(count, max_key or 0)

    @property
    def too_sparse(self) -> bool:
        return self.largest > MAX_IDS_PER_ROW * self.count

    @property
    def fillers(self) -> int:
        return 0 if self.too_sparse else self.largest - self.count


def get_first_occurrences(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return one row per key, with its minimum ``order_col`` and an ``is_repeated`` flag."""
    return summarise(
        df, [key], first_number=F.min(order_col), is_repeated=F.count("*") > 1
    )


def flag_duplicates(
    df: DataFrame, first_occurrences: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Add ``is_repeat``, true for rows after their key's entry in :func:`get_first_occurrences`.

    Only duplicated keys are joined. There are usually few enough to broadcast, avoiding a shuffle.
    """
    duplicate_keys = first_occurrences.filter("is_repeated").select(key, "first_number")
    is_duplicate = coalesce(col(order_col) > col("first_number"), lit(False))
    return lookup(df, duplicate_keys, key).select(
        *df.columns, is_duplicate.alias("is_repeat")
    )


def fill_key_gaps(df: DataFrame, key: str, span: KeySpan) -> DataFrame:
    """Add a row of nulls for each missing key from 1 to the maximum, unless keys are too sparse.

    ``df`` must be unique on ``key``. Only the keys are joined, so full rows are not shuffled.
    """
    if not span.fillers:
        return df
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism, span.largest // _IDS_PER_TASK
    )
    all_keys = spark.range(1, span.largest + 1, 1, num_tasks).toDF(key)
    missing_keys = all_keys.join(df.select(key), key, "left_anti")
    return df.unionByName(missing_keys, allowMissingColumns=True)


def flag_orphans(
    df: DataFrame,
    key: str,
    parents: DataFrame,
    flag_col: str,
    join_fn: Callable | None = None,
) -> DataFrame:
    """Add ``flag_col``, true for rows whose key is non-null and has no match in ``parents``.

    If no ``join_fn`` is given and the parent keys are too large to broadcast, the missing keys
    are computed first. There are usually few enough to broadcast, so full rows are not shuffled.
    """
    parent_keys = parents.select(key).distinct().withColumn("_known", lit(True))
    if join_fn is None and not is_broadcastable(parent_keys):
        missing_df = materialise(missing_parents(df, key, parents))
        orphan_keys = missing_df.select(
            col("missing_id").alias(key), lit(True).alias("_missing")
        )
        is_missing = col("_missing").isNotNull()
        return lookup(df, orphan_keys, key).select(
            *df.columns, is_missing.alias(flag_col)
        )
    is_orphan = col(key).isNotNull() & col("_known").isNull()
    return (join_fn or lookup)(df, parent_keys, key).select(
        *df.columns, is_orphan.alias(flag_col)
    )


def missing_parents(children: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Return each ``missing_id`` in ``children`` but not ``parents``, with a ``child_rows`` count.

    Both tables' keys are counted in one aggregation. Spark would push an anti join below the
    aggregation, leaving a single task to sort all children of a hot parent key.
    """
    is_child = col("_is_child")
    child_keys = children.select(key, lit(True).alias("_is_child"))
    all_keys = child_keys.union(parents.select(key, lit(False))).filter(
        col(key).isNotNull()
    )
    counts_df = summarise_skewed(
        all_keys,
        [key],
        find_hot_keys(all_keys, key),
        child_rows=count_if(is_child),
        is_missing=bool_and(is_child),
    )
    return counts_df.filter("is_missing").select(
        col(key).alias("missing_id"), "child_rows"
    )


def find_gap_ranges(
    parents: DataFrame, children: DataFrame, group_col: str, key: str
) -> DataFrame:
    """Return the key ranges missing from ``parents``, from 1 to the maximum key of each group.

    ``child_rows`` counts the ``children`` that reference a key in the gap. Cost depends on row
    count, not gap length: both tables' keys are sorted together, and all keys between two
    consecutive parent keys belong to the same gap.
    """
    parent_flag = lit(True).alias("present")
    child_flag = lit(False)
    all_keys = parents.select(group_col, key, parent_flag).union(
        children.select(group_col, key, child_flag)
    )
    all_keys = all_keys.filter(col(key) >= 1)
    counts_df = summarise(
        all_keys, [group_col, key], present=F.max("present"), seen=F.count("*")
    )
    parent_key = when(col("present"), col(key))
    annotated_df = TimelinePartitioner.measure(all_keys, group_col, key).annotate(
        counts_df, key, before=aggregate_preceding(F.max, parent_key)
    )
    gap_keys = annotated_df.withColumn(
        "gap_start", coalesce("before", lit(0)) + 1
    ).filter(~col("present") | (col(key) > col("gap_start")))
    gaps_df = summarise(
        gap_keys,
        [group_col, "gap_start"],
        gap_end=F.min(parent_key) - 1,
        gap_length=F.min(parent_key) - col("gap_start"),
        child_rows=F.sum(when(col("present"), 0).otherwise(col("seen"))),
    )
    return gaps_df.filter(col("gap_end").isNotNull())


def resolve_id_changes(
    changes: DataFrame, order_col: str, old_col: str, new_col: str
) -> DataFrame:
    """Resolve ID ``changes`` as if applied in order, returning ``id``, ``final_id`` and ``hops``.

    IDs that never change are omitted. Each change links to the first later change from its new
    ID, so chains only run forward and cannot cycle, even if IDs are reused. Each iteration
    quadruples the length of every link, so a chain of a million changes takes ten iterations.
    """
    # Bitwise NOT reverses the order without overflow, so an as-of join finds the next change.
    id_changes = changes.filter(col(old_col) != col(new_col)).select(
        bitwise_not(order_col).alias("move"),
        col(old_col).alias("id"),
        col(new_col).alias("final_id"),
    )
    next_changes = id_changes.select(
        col("id").alias("final_id"), col("move").alias("next_move")
    )
    links = as_of_join(id_changes, next_changes, "final_id", "move", "next_move")
    links = materialise(links.withColumn("hops", lit(1)))

    has_next = col("next_move").isNotNull()
    while not (unresolved_df := links.filter(has_next)).isEmpty():
        for _ in range(_LEAPS_PER_PASS):
            unresolved_df = _extend_chains(unresolved_df, links)
        links = materialise(links.filter(~has_next).unionByName(unresolved_df))

    first_change = F.max(struct("move", "final_id", "hops")).alias("first")
    return (
        links.groupBy("id")
        .agg(first_change)
        .select("id", "first.final_id", "first.hops")
    )


def _extend_chains(chains: DataFrame, links: DataFrame) -> DataFrame:
    """Extend each of ``chains`` by its next link.

    A resolved chain joins to its own link and is left unchanged, which avoids null join keys. Both
    sides are reshuffled, so AQE can split a skewed partition when many links lead to one change.
    """
    next_links = links.select(
        *(col(name).alias(f"on_{name}") for name in links.columns)
    )
    has_next = col("next_move").isNotNull()
    return chains.join(
        next_links, coalesce("next_move", "move") == col("on_move")
    ).select(
        "move",
        "id",
        when(has_next, col("on_final_id")).otherwise(col("final_id")).alias("final_id"),
        when(has_next, col("on_next_move")).alias("next_move"),
        (col("hops") + when(has_next, col("on_hops")).otherwise(0)).alias("hops"),
    )


def remap_ids(df: DataFrame, key: str, resolved_ids: DataFrame) -> DataFrame:
    """Replace ``key`` with its final ID from :func:`resolve_id_changes`."""
    mapping_df = resolved_ids.select(
        col("id").alias(key), col("final_id").alias("_final")
    )
    remapped_df = lookup(df, mapping_df, key).withColumn(key, coalesce("_final", key))
    return remapped_df.select(*df.columns)
