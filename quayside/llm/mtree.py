"""An M-tree index (Ciaccia, Patella and Zezula, 1997) over the integer vectors of a single task.

Inner product is not a metric, so each vector is augmented with one component that raises its norm
to the maximum norm, and queries are augmented with a zero. A higher inner product then corresponds
to a smaller Euclidean distance, so the triangle inequality can be used to prune entire pages.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from functools import cached_property
from math import ceil, inf, sqrt
from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import enumerate_runs, lengths_to_offsets

NO_CHILD = -1
_MAX_FAN_OUT = 32
# Bounds are widened by this fraction of the vector norms, which far exceeds any rounding error.
_TOLERANCE = 1e-6
# Query batches are sized so that a page's score matrix, and the queues, have about this many cells.
_CELLS_PER_GROUP = 2**18
_NO_SCORE = np.iinfo(np.int64).min


class Hits(NamedTuple):
    """Search results as parallel arrays, sorted by query and then by descending score."""

    query: np.ndarray
    """Row index of the query."""
    vec_id: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class MTree:
    """M-tree entries stored as parallel arrays, sorted by page. Page 0 is the root."""

    page: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray
    parent_distance: np.ndarray
    """Distance from the entry's vector to that of its parent routing entry; 0 in the root."""
    radius: np.ndarray
    """Covering radius: the maximum distance to any vector in the entry's subtree; 0 in a leaf."""
    child: np.ndarray
    """The entry's child page; ``NO_CHILD`` in a leaf."""

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> MTree:
        """Bulk-load a tree by recursively partitioning oversized pages around sampled pivots."""
        squared_norms = (vectors * vectors).sum(axis=1)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        rng = np.random.default_rng(0)
        pages = []
        pending = deque([(np.arange(len(ids)), np.zeros(len(ids)))])
        while pending:
            members, parent_distances = pending.popleft()
            if len(members) <= page_size:
                radii = np.zeros(len(members))
                children = np.full(len(members), NO_CHILD)
            else:
                fan_out = min(
                    page_size, _MAX_FAN_OUT, 1 + 3 * len(members) // (2 * page_size)
                )
                pivots, clusters = _partition_points(points[members], fan_out, rng)
                children = len(pages) + len(pending) + 1 + np.arange(len(clusters))
                radii = np.zeros(len(clusters))
                for entry, (pivot, cluster) in enumerate(
                    zip(members[pivots], clusters, strict=True)
                ):
                    distances = np.linalg.norm(
                        points[members[cluster]] - points[pivot], axis=1
                    )
                    radii[entry] = distances.max()
                    pending.append((members[cluster], distances))
                members = members[pivots]
                parent_distances = parent_distances[pivots]
            pages.append(
                (
                    np.full(len(members), len(pages)),
                    members,
                    parent_distances,
                    radii,
                    children,
                )
            )
        page, members, *routing_fields = map(np.concatenate, zip(*pages, strict=True))
        return cls(page, ids[members], vectors[members], *routing_fields)

    def search(
        self, queries: np.ndarray, k: int, skip_ids: np.ndarray | None = None
    ) -> tuple[Hits, int]:
        """Return the top ``k`` hits for each query and the number of scores computed.

        ``queries`` must not be empty. Scores are exact integers, and ties go to the smaller id.
        ``skip_ids`` holds one id per query to exclude from that query's results.
        """
        batch_size = ceil(
            _CELLS_PER_GROUP
            / max(len(self.page_starts), np.diff(self.page_starts).max())
        )
        results, num_scores = [], 0
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            search = _BatchSearch(
                self, queries[batch], k, None if skip_ids is None else skip_ids[batch]
            )
            hits = search.run()
            results.append(hits._replace(query=hits.query + start))
            num_scores += search.computed
        return Hits(*map(np.concatenate, zip(*results, strict=True))), num_scores

    @cached_property
    def longest_square(self) -> float:
        return float((self.vector * self.vector).sum(axis=1).max())

    @cached_property
    def page_starts(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self.page))


class _BatchSearch:
    """Batched best-first search, in which queries visiting the same page share a matrix product.

    Each query has a priority queue of pages ordered by their distance lower bound. A query ends
    when the smallest bound exceeds its search radius (``_reach``), the distance to its current
    k-th best hit.
    """

    def __init__(
        self, tree: MTree, queries: np.ndarray, k: int, skip_ids: np.ndarray | None
    ):
        self._tree = tree
        self._skip_ids = skip_ids
        self.computed = 0
        squared_norms = (queries * queries).sum(axis=1).astype(np.float64)
        # Partial sums are bounded by the product of the norms, and float64 is exact below 2^53.
        fits_float64 = sqrt(squared_norms.max() * tree.longest_square) < 2**52
        self._queries = queries.astype(np.float64 if fits_float64 else np.int64)
        self._squares = (squared_norms + tree.longest_square)[:, None]
        self._slack = _TOLERANCE * (np.sqrt(squared_norms) + sqrt(tree.longest_square))

        self._scores = np.full((len(queries), k), _NO_SCORE, self._queries.dtype)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._reach = np.full(len(queries), inf)
        # Indexed by (query, page). The lower bound, _least, is NaN for pages that are not queued.
        self._to_parent = np.zeros((len(queries), len(tree.page_starts) - 1))
        self._least = np.full_like(self._to_parent, np.nan)
        self._least[:, 0] = 0

    def run(self) -> Hits:
        """Run the search, doubling the pages dequeued per step to limit the number of steps."""
        pages_per_step = 1
        while (is_candidate := self._least <= self._reach[:, None]).any():
            nearest_pages = np.argsort(self._least, axis=1)[:, :pages_per_step]
            query_idx, ranks = np.nonzero(
                np.take_along_axis(is_candidate, nearest_pages, axis=1)
            )
            pages = nearest_pages[query_idx, ranks]
            for page in np.unique(pages):
                self._open(page, query_idx[pages == page])
            self._least[query_idx, pages] = np.nan
            pages_per_step *= 2
        is_hit = self._scores > _NO_SCORE
        return Hits(
            np.nonzero(is_hit)[0],
            self._ids[is_hit],
            self._scores[is_hit].astype(np.int64),
        )

    def _open(self, page: int, query_idx: np.ndarray) -> None:
        """Score a page's entries, skipping those that stored distances prune for every query."""
        tree = self._tree
        query_idx = query_idx[self._least[query_idx, page] <= self._reach[query_idx]]
        query_to_parent = self._to_parent[query_idx, page]
        search_radius = self._reach[query_idx]
        entries = np.arange(*tree.page_starts[page : page + 2])
        entry_to_parent = tree.parent_distance[entries]
        radius = tree.radius[entries]
        lower = (query_to_parent - search_radius).min(initial=inf)
        upper = (query_to_parent + search_radius).max(initial=-inf)
        entries = entries[
            (entry_to_parent + radius >= lower) & (entry_to_parent - radius <= upper)
        ]
        if not len(entries):
            return
        scores = (
            self._queries[query_idx]
            @ tree.vector[entries].astype(self._queries.dtype).T
        )
        self.computed += scores.size
        if tree.child[entries[0]] == NO_CHILD:
            has_hit = scores.max(axis=1) >= self._scores[query_idx, -1]
            self._keep_best(query_idx[has_hit], tree.vec_id[entries], scores[has_hit])
        else:
            child_idx = np.ix_(query_idx, tree.child[entries])
            self._to_parent[child_idx] = self._distances(query_idx, scores)
            self._least[child_idx] = self._to_parent[child_idx] - tree.radius[entries]

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        top_scores = self._scores[query_idx]
        top_ids = self._ids[query_idx]
        wins_tie = (scores == top_scores[:, -1:]) & (ids < top_ids[:, -1:])
        is_better = (scores > top_scores[:, -1:]) | wins_tie
        if self._skip_ids is not None:
            is_better &= ids != self._skip_ids[query_idx, None]
        rows, columns = np.nonzero(is_better)

        k = top_ids.shape[1]
        query_rows = np.append(np.repeat(np.arange(len(query_idx)), k), rows)
        ids = np.append(top_ids, ids[columns])
        scores = np.append(top_scores, scores[is_better])
        top_idx = np.lexsort((ids, ~scores.astype(np.int64), query_rows))
        top_idx = top_idx[enumerate_runs(np.bincount(query_rows))[1] < k].reshape(-1, k)
        self._scores[query_idx], self._ids[query_idx] = scores[top_idx], ids[top_idx]
        kth_scores = scores[top_idx[:, -1:]]
        distances = np.where(
            kth_scores > _NO_SCORE, self._distances(query_idx, kth_scores), inf
        )
        self._reach[query_idx] = distances[:, 0] + self._slack[query_idx]

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self._squares[query_idx] - 2.0 * scores))


def _partition_points(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sample pivots and return their indices, with the indices of the points nearest to each."""
    pivots = rng.choice(len(points), num_clusters, replace=False)
    assignments = np.argmax(points @ points[pivots].T, axis=1)
    assignments[pivots] = np.arange(num_clusters)
    clusters = [
        np.flatnonzero(assignments == cluster_id) for cluster_id in range(num_clusters)
    ]
    if max(map(len, clusters)) > 1 + 0.9 * (len(points) - num_clusters):
        # Split evenly: duplicate vectors tie on every pivot and would form one long chain of pages.
        clusters = np.array_split(np.concatenate(clusters), num_clusters)
        pivots = np.array([cluster[0] for cluster in clusters])
    return pivots, clusters
