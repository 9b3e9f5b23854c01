"""Tiled cosine similarity search within a task, using upper bounds to safely prune pairs early."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Sized so that one tile's bounds fit in the CPU cache.
TILE_ROWS = 512
_PROBE_ROWS = 256
# Bounds are computed in float32. This exceeds the rounding error that one dimension can add.
_ERROR_PER_DIMENSION = 2.0**-22


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two so squaring cannot overflow. Cosine similarity is unchanged."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Tile(NamedTuple):
    """Adjacency block where ``linked[i, j]`` is true if ``rows[i]`` matches ``columns[j]``."""

    rows: np.ndarray
    columns: np.ndarray
    linked: np.ndarray

    def pairs(self, mask: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector indices of the matching pairs selected by ``mask``."""
        row_idx, col_idx = np.nonzero(self.linked & mask)
        return self.rows[row_idx], self.columns[col_idx]


class TiledVectors:
    """Vectors rotated onto their principal ``axes``, so the most informative dimensions come first.

    Cosine similarity is at most the dot product of the leading dimensions plus the product of the
    residual norms. Each step tightens this bound with one matrix multiplication, using two extra
    columns: one adds the new residual term and the other subtracts the previous one.
    """

    def __init__(self, matrix: np.ndarray, axes: np.ndarray, threshold: float):
        self._exact = rescale_rows(matrix)
        self._norms = np.linalg.norm(self._exact, axis=1)
        self._threshold = threshold
        self._floor = np.float32(threshold - (len(axes) + 8) * _ERROR_PER_DIMENSION)

        rotated = (self._exact / self._norms[:, None]) @ axes
        prune_dim = _choose_pruning_dimension(rotated, threshold)
        n_dims = len(axes)
        self._steps = []
        prev_residual_norms = np.zeros(len(rotated))
        for start, end in pairwise(
            sorted({0, prune_dim, (prune_dim + n_dims) // 2, n_dims})
        ):
            residual_norms = np.linalg.norm(rotated[:, end:], axis=1)
            step = np.column_stack(
                [rotated[:, start:end], residual_norms, prev_residual_norms]
            )
            self._steps.append(step.astype(np.float32))
            prev_residual_norms = residual_norms

    def links(self, left: np.ndarray, right: np.ndarray) -> Iterator[Tile]:
        """Yield tiles of matches between rows in ``left`` and higher-indexed rows in ``right``."""
        for rows in _split_into_tiles(left):
            for columns in _split_into_tiles(right):
                if rows[0] < columns[-1] and (
                    candidates := self._within_reach(rows, columns)
                ):
                    yield self._decided(*candidates)

    def _within_reach(self, rows: np.ndarray, columns: np.ndarray) -> tuple | None:
        """Prune a tile to the rows and columns that may meet the threshold, or return None."""
        prev_bounds = None
        for step in self._steps:
            row_vectors = step[rows]
            row_vectors[:, -1] *= -1
            bounds = row_vectors @ step[columns].T
            if prev_bounds is not None:
                bounds += prev_bounds
            row_mask = bounds.max(axis=1) >= self._floor
            if not row_mask.any():
                return None
            bounds = bounds[row_mask]
            col_mask = bounds.max(axis=0) >= self._floor
            rows, columns = rows[row_mask], columns[col_mask]
            prev_bounds = bounds.compress(col_mask, axis=1)
        return rows, columns

    def _decided(self, rows: np.ndarray, columns: np.ndarray) -> Tile:
        """Verify candidate pairs on the unrotated vectors in double precision."""
        cosines = self._exact[rows] @ self._exact[columns].T
        cosines /= np.multiply.outer(self._norms[rows], self._norms[columns])
        return Tile(
            rows, columns, (cosines >= self._threshold) & (rows[:, None] < columns)
        )


def _choose_pruning_dimension(rotated: np.ndarray, threshold: float) -> int:
    """Estimate from a sample how many leading dimensions are needed to prune most rows of a tile.

    Checking bounds any earlier is wasted work. The choice affects performance only, never results.
    """
    sample = rotated[:: -(-len(rotated) // _PROBE_ROWS)]
    n_dims = rotated.shape[1]
    is_dissimilar = sample @ sample.T < threshold
    for dim in range(1, n_dims, -(-n_dims // 16)):
        leading = np.column_stack(
            [sample[:, :dim], np.linalg.norm(sample[:, dim:], axis=1)]
        )
        if (
            is_dissimilar & (leading @ leading.T >= threshold)
        ).mean() * TILE_ROWS < 0.25:
            return dim
    return n_dims


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[start : start + TILE_ROWS] for start in range(0, len(rows), TILE_ROWS)]
