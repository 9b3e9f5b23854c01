"""Deduplicate lines across documents to remove boilerplate (menus, footers, cookie notices)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from quayside.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    carried,
    text_or_empty,
    unpack_carried,
)
from quayside.llm.scratch import store
from quayside.operators.joins import lookup


def deduplicate_lines_with_stats(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds. The deduplication key is the line with ASCII whitespace trimmed
    and ASCII letters lowercased. If a key has at least ``min_length`` code points and occurs in at
    least ``min_documents`` documents, all its occurrences are removed. With ``keep_first``, those
    in the lowest ``doc_id`` containing the key are kept. Keys are compared by a 128-bit hash.

    The aggregation uses only hashes and positions. Each text is shuffled at most once, to join it
    with the positions to drop. Only built-in Spark functions are used.

    - All rows are preserved. Null or empty text counts as one empty line and is returned empty.
    - Rows sharing a ``doc_id`` count as one document, but each row's text is filtered separately.
      Null is a valid id and is never considered the lowest.
    - Lines that repeat only within a single document are kept.
    - Other columns pass through unless an output column has the same name.
    """
    deduplicated = _remove_duplicate_lines(docs, min_documents, min_length, keep_first)
    return unpack_carried(
        deduplicated, **{name: col(name) for name in ("text", "n_lines", "n_dropped")}
    )


def deduplicate_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_lines_with_stats`, returning only the input columns."""
    return unpack_carried(
        _remove_duplicate_lines(docs, min_documents, min_length, keep_first),
        text=col("text"),
    )


def _remove_duplicate_lines(
    docs: DataFrame, min_documents: int, min_length: int, keep_first: bool
) -> DataFrame:
    lines = store(_hash_lines(docs, min_length))
    duplicate_keys = store(_find_duplicate_keys(lines, min_documents))
    lines_to_drop = lookup(lines, duplicate_keys, "key", "inner")
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            ~col("doc_id").eqNullSafe(col("first_doc_id"))
        )
    drop_positions = lines_to_drop.groupBy(
        struct("doc_id", "text_hash").alias("identity")
    )
    drop_positions = drop_positions.agg(collect_set("position").alias("lost"))

    join_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    joined = docs.select(carried(), join_key.alias("identity")).join(
        drop_positions, "identity", "left"
    )
    split_docs = joined.select(
        "carried", "lost", _split_lines("carried.text").alias("lines")
    )
    all_positions = sequence(lit(0), array_size("lines") - 1)
    retained_lines = transform(
        array_except(all_positions, "lost"), lambda i: col("lines")[i]
    )
    unchanged_text = when(col("lost").isNull(), text_or_empty("carried.text"))
    return split_docs.select(
        "carried",
        unchanged_text.otherwise(array_join(retained_lines, "\n")).alias("text"),
        array_size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("lost"), lit(0)).cast("long").alias("n_dropped"),
    )


def _split_lines(text_col: str) -> Column:
    return split(text_or_empty(text_col), "\n", -1)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hashed key of each line whose key meets ``min_length``."""
    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    lines = texts.select(
        "*", posexplode(_split_lines("text")).alias("position", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    key = unhex(md5(ascii_lower(trimmed)))
    eligible_lines = lines.filter(length(trimmed) >= min_length)
    return eligible_lines.select("doc_id", "text_hash", "position", key.alias("key"))


def _find_duplicate_keys(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the keys that occur in at least ``min_documents`` documents.

    Both steps use map-side aggregation, so a line present in every document is not a hot key.
    """
    docs_by_key = lines.select("key", "doc_id").distinct().groupBy("key")
    doc_counts = docs_by_key.agg(
        count("*").alias("documents"), F.min("doc_id").alias("first_doc_id")
    )
    return doc_counts.filter(col("documents") >= min_documents).select(
        "key", "first_doc_id"
    )
