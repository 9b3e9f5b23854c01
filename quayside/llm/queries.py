"""Corpus operators with their production settings, each run on a full table read from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    col,
    crc32,
    create_map,
    lit,
    sha2,
    sort_array,
    transform,
)

from quayside.llm import mixing, packing, quality, search
from quayside.llm.embedding_dedup import cluster_embeddings
from quayside.llm.jaccard import jaccard_components
from quayside.llm.license_scan import NOTICES, scan_licenses
from quayside.llm.line_dedup import deduplicate_lines_with_stats
from quayside.llm.tokens import Vocabulary
from quayside.llm.url_filter import Rule, classify_urls
from quayside.llm.vectors import quantise

CONTEXT_LENGTH = 2048
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# The most common notices. The license report counts their occurrences separately.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from ``<folder>/<table>.parquet`` (a file or a directory)."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in 2048-token sequences that match the corpus mix."""
    return pieces_with_checksums(read_table(spark, folder, "documents")).drop("ids")


def pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and add a CRC-32 to each piece so that a loader can verify its ``ids``."""
    pieces = packing.pack_documents(
        docs, Vocabulary.from_file(), END_OF_DOCUMENT, CONTEXT_LENGTH
    )
    other_cols = ["doc_tokens", "sequence_id", "offset", "source", "queue_start", "ids"]
    return pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *other_cols
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.with_copy_counts(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), keep_text=False
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to term matches."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    classified = classify_urls(pages, URL_RULES).drop("url")
    return classified.withColumn("terms", array_join("terms", ","))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the rest."""
    docs = deduplicate_lines_with_stats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return docs.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability of being prose, using a model fit on the same corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.with_quality_score(docs, quality.fit_quality_model(docs)).drop(
        "text"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document mentions, with their restrictiveness as ``score``."""
    scanned = scan_licenses(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    base_hits = F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES))
    label_map = create_map(
        *(lit(x) for name in BASE_NOTICES for x in (name, NOTICES[name]))
    )
    base_labels = array_distinct(
        transform(base_hits, lambda hit: label_map[hit["phrase"]])
    )
    return scanned.select(
        "doc_id",
        "n_words",
        array_size(base_hits).cast("long").alias("n_base"),
        array_min(base_hits["word"]).alias("first_word"),
        array_max(base_hits["word"]).alias("last_word"),
        array_join(sort_array(base_labels), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
        "expression",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edge count, cluster and keep flag at cosine similarity >= 0.9."""
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return cluster_embeddings(embeddings, threshold=0.9).drop("embedding")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find every 50th id's top 5 neighbours by inner product, on vectors quantised to 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("vector")
    )
    return search.top_k(
        search.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.75 over five-word shingles."""
    return jaccard_components(
        read_table(spark, folder, "documents"), width=5, threshold=0.75
    )
