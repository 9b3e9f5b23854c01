"""Exact maximum inner product search using a sharded M-tree."""

from __future__ import annotations

from dataclasses import dataclass, fields
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from quayside.llm.arrays import to_list_array
from quayside.llm.mtree import MTree
from quayside.llm.scratch import store, materialize_in_batches
from quayside.llm.vectors import to_matrix, rows_per_block
from quayside.operators.skew import salt_column

ENTRIES_SCHEMA = (
    "shard long, page long, vec_id long, vector array<long>, parent_distance double,"
    " radius double, child long"
)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
# An inner product fits in 64 bits if both vectors have a squared norm below this limit.
_MAX_SQUARED_NORM = 9e18


@dataclass(frozen=True)
class VectorIndex:
    """One M-tree per shard, materialized in the ``entries`` table for reuse across searches."""

    entries: DataFrame
    shards: int
    shard_rows: int


def build_index(
    vectors: DataFrame, shard_rows: int | None = None, page_size: int = 256
) -> VectorIndex:
    """Index each ``vec_id`` and integer ``vector``; see ``vectors.quantise`` for float vectors.

    Rows are split into shards of about ``shard_rows`` (default: ``vectors.rows_per_block``).
    Shards are assigned by salting, so repeated vectors or ids do not cause skew. A row is skipped
    if its id, its vector or any component is null, or if its norm is large enough for scores to
    overflow 64 bits. Rows are not deduplicated.
    """
    if page_size < 2:
        raise ValueError("A page must hold at least two entries")
    valid_df = _filter_valid_vectors(vectors)
    num_rows, max_dim = valid_df.agg(count("*"), F.max(array_size("vector"))).first()
    shard_rows = shard_rows or rows_per_block(
        valid_df.sparkSession, num_rows, max_dim or 1
    )
    num_shards = max(1, ceil(num_rows / shard_rows))

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        matrix = to_matrix(table["vector"], np.int64)
        tree = MTree.build(table["vec_id"].to_numpy(), matrix, page_size)
        num_entries, dim = tree.vector.shape
        columns = {field.name: getattr(tree, field.name) for field in fields(tree)}
        lists = to_list_array(tree.vector.ravel(), np.full(num_entries, dim))
        return pa.table(
            {"shard": np.full(num_entries, key[0].as_py()), **columns, "vector": lists}
        )

    by_shard = valid_df.withColumn("shard", salt_column(valid_df, num_shards)).groupBy(
        "shard"
    )
    return VectorIndex(
        store(by_shard.applyInArrow(build_shard, ENTRIES_SCHEMA)),
        num_shards,
        shard_rows,
    )


def top_k(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int | None = None,
    copies_at_once: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` follows the schema and validation rules of :func:`build_index`. ``skip_own``
    excludes matches with the query's own id. Queries are split into blocks of about ``block_rows``
    (default: the shard size). Each (shard, block) pair is handled by one task, which searches the
    tree best-first and emits ``k`` rows per query. Blocks run in batches that each shuffle at most
    ``copies_at_once`` copies of the index.

    Ties go to the smaller ``vec_id``. A query with fewer than ``k`` candidates returns them all,
    and one with none returns no rows. Shorter vectors are zero-padded. Queries are deduplicated by
    id, keeping the lexicographically greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    unique_queries = store(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    num_blocks = max(1, ceil(unique_queries.count() / (block_rows or index.shard_rows)))

    def search_shard(entries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(entries) or not len(block):
            return _HITS_SCHEMA.empty_table()
        tree = _tree_from_entries(entries)
        query_ids = block["vec_id"].to_numpy()
        vectors = to_matrix(block["vector"], np.int64, tree.vector.shape[1])
        hits, _ = tree.search(vectors, k, query_ids if skip_own else None)
        return pa.table(
            [query_ids[hits.query], hits.vec_id, hits.score], schema=_HITS_SCHEMA
        )

    query_blocks = unique_queries.withColumn(
        "block", pmod(xxhash64("vec_id"), num_blocks)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )

    def search_batch(block_ids: range) -> DataFrame:
        trees = index.entries.withColumn("block", _explode_range(block_ids))
        batch_queries = query_blocks.filter(
            col("block").between(block_ids[0], block_ids[-1])
        )
        replicated = batch_queries.withColumn(
            "shard", _explode_range(range(index.shards))
        )
        cogrouped = trees.groupBy("shard", "block").cogroup(
            replicated.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score long"
        )
        ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(col("rank") <= k)

    return materialize_in_batches(num_blocks, copies_at_once, search_batch)


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("long"), lit(values[-1]).cast("long")))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))


def _tree_from_entries(entries: pa.Table) -> MTree:
    entries = entries.sort_by("page")
    scalar_cols = {
        f.name: entries[f.name].to_numpy() for f in fields(MTree) if f.name != "vector"
    }
    return MTree(vector=to_matrix(entries["vector"], np.int64), **scalar_cols)
