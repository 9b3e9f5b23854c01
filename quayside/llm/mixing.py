"""Resample a corpus so that each source contributes a target share of the word count."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from quayside.llm.columns import (
    carried,
    count_words,
    encode_source_key,
    source_key,
    text_or_empty,
    unpack_carried,
)
from quayside.llm.prefix_sums import hash_band, hash_slice, with_prefix_sum
from quayside.llm.scratch import store
from quayside.operators.frames import total
from quayside.operators.joins import lookup
from quayside.operators.numbering import add_dense_ids

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""

# Decimal sums are order-independent, so sampling boundaries fall in the same documents on reruns.
_COPIES_TYPE = "decimal(30,12)"
_OFFSET_RESOLUTION = 10**9


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name; ``None`` matches the null source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(source_key() == encode_source_key(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default)))
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that cycles ``weights`` over the sources in code point order, nulls last.

    Ranking is range-partitioned, so it scales to high-cardinality sources such as web crawl hosts.
    """
    if min(weights, default=-1) < 0:
        raise ValueError("A cycle needs a weight, and none may be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumn("key", source_key())
        ranked = keyed.join(add_dense_ids(keyed, "key", "rank"), "key")
        weight = lit([*map(float, weights)])[(col("rank") - 1) % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`with_copy_counts` assigns."""
    copy_counts = _count_copies(
        docs, weight_fn, share, max_repeats, seed, keep_text=True
    )
    repeats = explode(array_repeat(lit(0), col("copies")))
    return unpack_carried(copy_counts.select("carried", repeats))


def with_copy_counts(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Add the number of ``copies`` of each document in the mix, using systematic sampling.

    Also adds the document's ``size`` in words and its source's ``source_size`` and ``target``.
    The word budget, ``share`` of the total word count, is allocated to sources by weight. Targets
    are capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.

    A document's expected copy count is target / source_size. These are accumulated within each
    source, starting from a random per-source offset, and a document is sampled once for each
    integer boundary its interval crosses. Its count is therefore the expected count rounded up or
    down. Documents are ordered by size, with a seeded hash as the tiebreaker, so each source is
    off target by less than its longest document. The prefix sum is computed per slice, so no task
    processes an entire source.

    - All rows are preserved, and duplicate rows are sampled as separate documents. The result is
      deterministic for the same rows and seed, regardless of partitioning.
    - Null or blank text has size 0 and is never sampled. Null is treated as a regular source.
    - If ``max_repeats`` copies of every weighted source cannot fill the budget, the mix is smaller.
    - Other columns pass through unless an output column has the same name. If ``keep_text`` is
      false, ``text`` is dropped and never shuffled.
    """
    copy_counts = _count_copies(docs, weight_fn, share, max_repeats, seed, keep_text)
    output_columns = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unpack_carried(copy_counts, **output_columns)


def with_target_sizes(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    Uses water-filling: every uncapped source gets the same number of words per unit of weight.
    That level is raised until no more sources hit their cap, with one aggregation per iteration.
    """
    weight = col("weight")
    cap = (col("source_size") * max_repeats).cast("double")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(weight * level, cap))
        level = next_level


def _count_copies(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float,
    max_repeats: int,
    seed: int,
    keep_text: bool,
) -> DataFrame:
    spark = docs.sparkSession
    slice_cols = ["size", "band", "slice"]
    sized_docs = docs.select(
        carried() if keep_text else carried().dropFields("text").alias("carried"),
        source_key().alias("key"),
        count_words(text_or_empty()).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
    ).withColumns({"band": hash_band(spark, "lot"), "slice": hash_slice(spark, "lot")})
    slice_counts = store(
        sized_docs.groupBy("key", "carried.source", *slice_cols).count()
    )

    sources = slice_counts.groupBy("key", "source").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    weighted_sources = weight_fn(sources).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    targets = with_target_sizes(store(weighted_sources), share, max_repeats)
    targets = targets.select("key", "source_size", "target")

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    expected_copies = sampling_rate.cast(_COPIES_TYPE)
    # Reduce the operands' decimal precision so that the product is not rounded.
    slice_total = expected_copies.cast("decimal(18,12)") * col("count").cast(
        "decimal(18,0)"
    )
    prefix_sums = with_prefix_sum(
        lookup(sized_docs, targets, "key").withColumn("expected", expected_copies),
        "expected",
        group=["key"],
        slices=slice_cols,
        order=["lot"],
        totals_from=lookup(slice_counts, targets, "key").withColumn(
            "expected", slice_total.cast(_COPIES_TYPE)
        ),
    )
    interval_start = col("sum_before") + _random_offset(seed)
    copies = floor(interval_start + col("expected")) - floor(interval_start)
    return prefix_sums.withColumn("copies", copies.cast("int"))


def _random_offset(seed: int) -> Column:
    """Return a seeded pseudorandom offset in [0, 1) for each source."""
    return (
        pmod(xxhash64(lit(seed), "key"), _OFFSET_RESOLUTION) / _OFFSET_RESOLUTION
    ).cast(_COPIES_TYPE)
