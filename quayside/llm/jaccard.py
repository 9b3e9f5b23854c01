"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingle sets."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from quayside.llm.arrays import flatten_lists, lengths_to_offsets
from quayside.llm.columns import text_or_empty
from quayside.llm.components import connected_components, with_component_id
from quayside.llm.divide_skip import InvertedIndex
from quayside.llm.scratch import store
from quayside.llm.shingles import prefilter_shingle_sets
from quayside.operators.frames import total
from quayside.operators.joins import lookup

# Approximate search overhead per set in a shard, expressed as an equivalent number of shingles.
_LOAD_PER_SET = 64


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    shard_shingles: int = 100_000,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Each text becomes a set of ``width``-word shingles, splitting on ASCII whitespace and
    lowercasing A to Z. Two texts are linked if their Jaccard similarity is at least ``threshold``,
    and ``component_id`` is the smallest ID in the connected component. The result is exact, barring
    64-bit hash collisions.

    1. A prefilter excludes documents that share too few shingles with the rest of the corpus. The
       remaining sets are deduplicated.
    2. The sets are partitioned into shards of about ``shard_shingles``, mostly co-locating similar
       ones. Two linked sets always share one of their rarest shingles (prefix filtering), so those
       posting lists determine which shards a set must query.
    3. Within a shard, DivideSkip finds the sets that have the required overlap with each query.
    4. A set first queries only the shard of each list's hub (its most typical set). Only sets that
       end up outside the hub's component then query the list's other shards. A huge cluster of
       near-duplicates thus costs about one search per member, and its pairs are never enumerated.

    - A text with fewer than ``width`` words is one shingle. A null or blank text has no shingles
      and no links. A row with a null ``doc_id`` has no links either.
    - Rows that share a ``doc_id`` are all returned, and that ID gets the links of all their texts.
    - Other columns are ignored. Empty input produces empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    rows = store(prefilter_shingle_sets(texts, width, ratio))
    candidates = rows.filter(col("fingerprint").isNotNull())
    sets = store(
        candidates.groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("node"), any_value("shingles").alias("shingles"))
        .withColumn("set_id", xxhash64("fingerprint"))
    )
    nodes = sets.select("fingerprint", "node")
    doc_nodes = lookup(candidates.select("fingerprint", "doc_id"), nodes, "fingerprint")
    components = _find_components(
        sets, doc_nodes.select("doc_id", "node"), ratio, shard_shingles
    )
    return with_component_id(rows.select("doc_id", "n_shingles"), components, "doc_id")


def keep_one_per_group(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each :func:`jaccard_components` cluster."""
    components = jaccard_components(docs, width, threshold)
    duplicates = store(components.filter("doc_id != component_id").select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _find_components(
    sets: DataFrame,
    duplicate_edges: DataFrame,
    threshold: Fraction,
    shard_shingles: int,
) -> DataFrame:
    sharded_sets = store(_assign_shards(sets, threshold, shard_shingles))
    postings = sharded_sets.withColumn("shingle", explode("short"))
    hub = F.min(struct("unusual", "node", "shard"))
    hubs = store(
        postings.groupBy("shingle")
        .agg(hub.alias("hub"), (F.min("shard") != F.max("shard")).alias("is_spread"))
        .select("shingle", "is_spread", "hub.node", "hub.shard")
        .toDF("shingle", "is_spread", "hub", "hub_shard")
    )
    queries = postings.select("shingle", "set_id", "node", "load", "largest_partner")

    hub_routes = lookup(
        queries, hubs.select("shingle", "hub_shard"), "shingle", "inner"
    )
    hub_routes = hub_routes.select("set_id", "load", col("hub_shard").alias("shard"))
    initial_routes = store(hub_routes.distinct())
    edges = _find_similarity_edges(
        sharded_sets, initial_routes, threshold, shard_shingles
    )
    components = connected_components(edges.union(duplicate_edges))

    # If two similar sets are not yet connected, at least one is outside their list's hub component.
    cross_shard = with_component_id(hubs.filter("is_spread"), components, "hub")
    cross_shard = store(
        cross_shard.select("shingle", col("component_id").alias("hub_component"))
    )
    pending = lookup(
        with_component_id(queries, components, "node"), cross_shard, "shingle", "inner"
    )
    pending = pending.filter("component_id != hub_component")
    shards = postings.groupBy("shingle", "shard").agg(
        F.min("n_shingles").alias("smallest")
    )
    size_filter = col("smallest") <= col("largest_partner")
    shard_routes = lookup(
        store(pending), store(shards), "shingle", "inner", size_filter
    )
    extra_routes = store(
        shard_routes.select("set_id", "load", "shard").subtract(initial_routes)
    )
    if extra_routes.isEmpty():
        return components
    edges = _find_similarity_edges(
        sharded_sets, extra_routes, threshold, shard_shingles
    )
    return connected_components(edges.union(components))


def _assign_shards(
    sets: DataFrame, threshold: Fraction, shard_shingles: int
) -> DataFrame:
    """Return the sets that share enough shingles to have a match, each assigned a ``shard``."""
    profiles = store(_profile_sets(sets, threshold))
    n_shards = max(1, ceil(profiles.agg(total("load")).first()[0] / shard_shingles))
    partition_counts = profiles.groupBy("home").agg(
        _num_partitions(shard_shingles).alias("parts")
    )
    joined = lookup(profiles, store(partition_counts.filter("parts > 1")), "home")
    salt = pmod("set_id", coalesce("parts", lit(1)))
    sharded = joined.withColumn(
        "shard", (pmod(xxhash64("home"), n_shards) + salt) % n_shards
    )
    return sharded.drop("home", "parts").join(
        sets.select("set_id", "node", "shingles"), "set_id"
    )


def _profile_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's filtering and partitioning statistics from global shingle frequencies.

    ``short`` is the prefix: enough of the set's rarest shared shingles that the rest alone cannot
    reach the threshold. ``home`` is the partition key: the smallest hash among its more frequent
    shingles, which near-duplicates usually share. ``unusual`` is the fraction of its shingles
    outside that frequent group.
    """
    postings = sets.select("set_id", "n_shingles", explode("shingles").alias("shingle"))
    frequencies = store(postings.groupBy("shingle").count().filter("count > 1"))
    shared = lookup(postings, frequencies, "shingle", "inner").groupBy(
        "set_id", "n_shingles"
    )
    ranked = shared.agg(
        sort_array(collect_list(struct("count", "shingle"))).alias("lists")
    )

    size = col("n_shingles")
    n_shared = array_size("lists").cast("long")
    numer, denom = threshold.as_integer_ratio()
    prefix_length = n_shared - F.ceil(size * numer / denom) + 1
    median_count = get("lists", (n_shared / 2).cast("int"))["count"]
    frequent = F.filter("lists", lambda entry: 2 * entry["count"] > median_count)
    return ranked.filter(prefix_length > 0).select(
        "set_id",
        "n_shingles",
        n_shared.alias("n_shared"),
        (size + _LOAD_PER_SET).alias("load"),
        (floor(n_shared * (numer + denom) / numer) - size).alias("largest_partner"),
        F.slice("lists.shingle", 1, prefix_length.cast("int")).alias("short"),
        array_min(frequent["shingle"]).alias("home"),
        (1 - array_size(frequent) / size).alias("unusual"),
    )


def _find_similarity_edges(
    sharded_sets: DataFrame, routes: DataFrame, threshold: Fraction, shard_shingles: int
) -> DataFrame:
    """Return edges that connect each query set to all similar sets in the shards it is routed to.

    A shard with many queries is replicated so that each task handles a bounded block of them.
    """
    blocks = store(
        routes.groupBy("shard").agg(_num_partitions(shard_shingles).alias("blocks"))
    )
    sets = sharded_sets.select(
        "set_id", "node", "shard", "shingles", "n_shared", "unusual"
    )
    indexed = lookup(sets, blocks, "shard", "inner").withColumn("visits", lit(False))
    indexed = indexed.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    queries = lookup(routes.drop("load"), blocks, "shard", "inner")
    queries = queries.join(sets.drop("shard"), "set_id")
    block = pmod(xxhash64("shard", "set_id"), "blocks")
    queries = queries.withColumns({"visits": lit(True), "block": block})
    grouped = indexed.unionByName(queries).groupBy("shard", "block")
    schema = "node long, root long"
    return grouped.applyInArrow(lambda table: _search_shard(table, threshold), schema)


def _search_shard(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the matches, skipping sets already connected to the query.

    Queries and indexed sets are both sorted most typical first, as those connect the most sets.
    """
    table = table.sort_by(
        [(name, "ascending") for name in ("visits", "unusual", "node")]
    )
    n_indexed = len(table) - pc.sum(table["visits"]).as_py()
    shingles, sizes = flatten_lists(table["shingles"])
    offsets = lengths_to_offsets(sizes)
    n_shared = table["n_shared"].to_numpy()
    index = InvertedIndex(shingles[: offsets[n_indexed]], sizes[:n_indexed])
    nodes = table["node"].to_numpy()
    roots = nodes.copy()

    numer, denom = threshold.as_integer_ratio()
    for i in range(n_indexed, len(table)):
        list_ids = index.lists_of(shingles[offsets[i] : offsets[i + 1]])
        min_overlap = -(-(sizes[:n_indexed] + sizes[i]) * numer // (numer + denom))
        max_overlap = np.minimum(n_shared[:n_indexed], min(len(list_ids), n_shared[i]))
        candidates = np.flatnonzero(
            (min_overlap <= max_overlap) & (roots[:n_indexed] != roots[i])
        )
        while (
            match := index.first_reaching(list_ids, candidates, min_overlap)
        ) is not None:
            min_root, max_root = sorted((roots[match], roots[i]))
            roots[roots == max_root] = min_root
            candidates = candidates[
                (candidates > match) & (roots[candidates] != min_root)
            ]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _num_partitions(shard_shingles: int) -> Column:
    return F.ceil(F.sum("load") / shard_shingles)
