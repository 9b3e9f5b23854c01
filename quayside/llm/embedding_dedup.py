"""Cluster near-duplicate embeddings by cosine similarity and select one row per cluster."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_size,
    arrow_udf,
    coalesce,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    pmod,
    unhex,
    when,
    xxhash64,
)

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.columns import carried, unpack_carried
from quayside.llm.components import (
    connected_components,
    merge_labels,
    with_component_id,
)
from quayside.llm.cosine_tiles import TiledVectors, normalize_rows
from quayside.llm.scratch import store, materialize_in_batches
from quayside.llm.vectors import is_finite, to_matrix, rows_per_block
from quayside.operators.joins import lookup

# Number of cells along the first principal axis, where unit vectors project into [-1, 1].
_NUM_CELLS = 256


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_rows: int | None = None,
    copies_at_once: int = 32,
) -> DataFrame:
    """Cluster rows by linking every pair with ``embedding`` cosine similarity >= ``threshold``.

    Adds ``n_links`` (number of directly linked rows), ``component_id`` (the smallest ``vec_id`` in
    the connected component) and ``kept`` (whether that is the row's own ID). The search is exact.

    Identical vectors are deduplicated first. The distinct vectors are range-partitioned along their
    first principal axis into blocks of about ``block_rows`` (default: ``vectors.rows_per_block``),
    and each is compared only with blocks close enough on that axis to contain a match. A task
    compares two blocks in tiles, leading dimensions first, and stops early when the residual norms
    rule out reaching the threshold. It returns link counts and a spanning forest, never the pairs.

    Pruning improves as more of the variance lies in the leading axes. Isotropic vectors require
    comparing every pair of blocks, as with any exact method. Even then, block pairs are processed
    in batches, so the shuffle holds at most ``copies_at_once`` copies of a vector.

    - All rows are returned. A row has no links if its ``vec_id`` or vector is null, or the vector
      is zero, empty, or has a null or non-finite component.
    - Shorter vectors are treated as zero-padded. Duplicate rows link to each other.
    - Other columns pass through unless they share a name with an output column.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite(vector)
        & exists(vector, lambda x: x != 0)
    )
    fingerprint = when(is_valid, unhex(md5(vector.cast("string"))))
    rows = embeddings.select(carried(), fingerprint.alias("fingerprint"))

    by_fingerprint = rows.filter(F.col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    distinct = store(
        by_fingerprint.agg(
            F.min("carried.vec_id").cast("long").alias("node"),
            F.count("*").alias("copies"),
            any_value("carried.embedding").alias("embedding"),
        )
    )
    axes = _compute_principal_axes(distinct)
    binned = store(distinct.withColumn("cell", _assign_cell(vector, axes[:, 0])))
    counts = np.zeros(_NUM_CELLS, np.int64)
    for cell, count in binned.groupBy("cell").count().collect():
        counts[cell] = count
    block_rows = block_rows or rows_per_block(
        binned.sparkSession, int(counts.sum()), len(axes)
    )
    blocks, max_offset = _assign_blocks(
        binned, lengths_to_offsets(counts), threshold, block_rows
    )
    matches = materialize_in_batches(
        max_offset + 1,
        copies_at_once // 2,
        lambda offsets: _compare_block_pairs(
            _build_block_pairs(blocks, offsets), axes, threshold
        ),
    )

    link_counts = matches.groupBy("fingerprint").agg(F.sum("links").alias("links"))
    nodes = distinct.drop("embedding").join(link_counts, "fingerprint", "left")
    nodes = with_component_id(
        nodes, connected_components(matches.select("node", "root")), "node"
    )
    clustered = lookup(rows, store(nodes), "fingerprint")
    vec_id = F.col("carried.vec_id").cast("long")
    component = coalesce("component_id", vec_id)
    return unpack_carried(
        clustered,
        n_links=coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1,
        component_id=component,
        kept=component.eqNullSafe(vec_id),
    )


def _compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the normalized vectors' second-moment matrix, as columns.

    Columns are ordered by descending eigenvalue. The vectors are not centred, so rotating them
    onto these axes preserves inner products.
    """
    dim = vectors.agg(F.max(array_size("embedding"))).first()[0] or 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = normalize_rows(
                to_matrix(batch["embedding"], np.float64, dim)
            )
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"entry": np.arange(dim**2), "moment": moments.ravel()})

    parts = vectors.select("embedding").mapInArrow(
        accumulate_moments, "entry long, moment double"
    )
    sums = parts.groupBy("entry").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.bincount(sums["entry"].to_numpy(), sums["moment"].to_numpy(), dim**2)
    return np.linalg.eigh(moments.reshape(dim, dim))[1][:, ::-1].copy()


def _assign_cell(vector: Column, axis: np.ndarray) -> Column:
    @arrow_udf("int")
    def project_to_cell(vectors: pa.Array) -> pa.Array:
        proj = normalize_rows(to_matrix(vectors, np.float64, len(axis))) @ axis
        return pa.array(
            np.clip((proj + 1) * (_NUM_CELLS / 2), 0, _NUM_CELLS - 1).astype(np.int32)
        )

    return project_to_cell(vector)


def _assign_blocks(
    binned: DataFrame, cell_starts: np.ndarray, threshold: float, block_rows: int
) -> tuple[DataFrame, int]:
    """Add each vector's ``block`` and its ``first`` and ``last`` candidate blocks.

    Also returns the maximum offset between two blocks that need to be compared.
    """
    starts, cell = lit(cell_starts), F.col("cell")
    # Hash each vector to a position within its cell, so a skewed cell is split across many blocks.
    position = starts[cell] + pmod(
        xxhash64("fingerprint"), starts[cell + 1] - starts[cell]
    )

    # Upper bound, in cells, on the distance between linked unit vectors along any axis.
    radius = ceil(sqrt(2 - 2 * threshold) * _NUM_CELLS / 2) + 1
    positions = {
        "block": position,
        "first": starts[greatest(cell - radius, lit(0))],
        "last": starts[least(cell + radius + 1, lit(_NUM_CELLS))] - 1,
    }
    blocks = binned.withColumns(
        {col: floor(pos / block_rows) for col, pos in positions.items()}
    )
    ends = cell_starts[np.minimum(np.arange(_NUM_CELLS) + radius + 1, _NUM_CELLS)]
    return blocks, ceil((ends - cell_starts[:-1]).max() / block_rows)


def _build_block_pairs(blocks: DataFrame, offsets: range) -> DataFrame:
    """Replicate each vector once per candidate block pair ``(low, high)`` at these ``offsets``."""
    step = explode(
        lit(sorted({sign * offset for offset in offsets for sign in (-1, 1)}))
    )
    other = F.col("block") + F.col("step")
    replicas = blocks.withColumn("step", step).filter(
        other.between(F.col("first"), F.col("last"))
    )
    pair_key = {"low": least("block", other), "high": greatest("block", other)}
    return replicas.withColumns(pair_key).drop("step", "first", "last")


def _compare_block_pairs(
    pairs: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Return each linked vector's ``links`` count and spanning tree ``root``, per block pair."""

    def compare_blocks(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("cell", "ascending")])
        blocks = table["block"].to_numpy()
        copies = table["copies"].to_numpy()
        matrix = to_matrix(table["embedding"], np.float64, len(axes))
        vectors = TiledVectors(matrix, axes, threshold)
        links = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for tile in vectors.links(
            *(np.flatnonzero(blocks == block.as_py()) for block in key)
        ):
            links[tile.rows] += tile.linked @ copies[tile.columns]
            links[tile.columns] += np.einsum("i,ij->j", copies[tile.rows], tile.linked)
            merge_labels(
                roots, *tile.pairs(roots[tile.rows, None] != roots[tile.columns])
            )
        result = table.select(["fingerprint", "node"]).append_column(
            "links", pa.array(links)
        )
        return result.append_column("root", table["node"].take(roots)).filter(links > 0)

    schema = "fingerprint binary, node long, links long, root long"
    return pairs.groupBy("low", "high").applyInArrow(compare_blocks, schema)
