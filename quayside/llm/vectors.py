"""Helpers for vector columns and their conversion to NumPy matrices within tasks."""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

from quayside.llm.arrays import flatten_lists
from quayside.runtime import get_shuffle_partitions

# Each task processes two blocks, using roughly ten times one block's size in memory.
_BLOCK_BYTES = 32 * 2**20
# Below this size, task startup takes longer than comparing two blocks.
_MIN_BLOCK_ROWS = 8192
_PAIRS_PER_PARTITION = 4


def rows_per_block(spark: SparkSession, num_rows: int, dim: int) -> int:
    """Return the block size in rows for a pairwise block comparison of ``num_rows`` vectors.

    A vector is shuffled once per block it is compared with, so blocks are as large as task memory
    allows while still producing enough pairs to keep all shuffle partitions busy.
    """
    num_blocks = sqrt(2 * _PAIRS_PER_PARTITION * get_shuffle_partitions(spark))
    return min(
        max(_MIN_BLOCK_ROWS, ceil(num_rows / num_blocks)),
        ceil(_BLOCK_BYTES / (8 * dim)),
    )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def quantise(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector fails :func:`is_finite`."""
    quantised = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantised)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type, dim: int = 0
) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim`` (default: the maximum length)."""
    components, lengths = flatten_lists(vectors)
    max_dim = max(dim, lengths.max(initial=1))
    matrix = np.zeros((len(lengths), max_dim), dtype)
    matrix[np.arange(max_dim) < lengths[:, None]] = components
    return matrix[:, : dim or max_dim]
