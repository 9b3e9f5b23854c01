"""T-occurrence search over the inverted index of one shard.

Implements DivideSkip and MergeSkip from Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (2008).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush
from math import log2

import numpy as np

from quayside.llm.arrays import lengths_to_offsets

# Cost of a probe relative to merging, as measured in the paper. Sets the number of long lists.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the IDs of the sets that contain it."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        self._sets = len(sizes)
        self._shingles, list_ids = np.unique(shingles, return_inverse=True)
        self._lengths = np.bincount(list_ids)
        self._starts = lengths_to_offsets(self._lengths)
        # Concatenate all posting lists into one sorted array of encoded (list ID, set ID) keys.
        self._entries = np.sort(
            list_ids * self._sets + np.repeat(np.arange(self._sets), sizes)
        )
        self._holders = (self._entries % self._sets).tolist()

    def lists_of(self, query: np.ndarray) -> np.ndarray:
        """Return the posting list IDs for the query shingles in the index, shortest list first."""
        list_ids = np.minimum(
            np.searchsorted(self._shingles, query), len(self._shingles) - 1
        )
        list_ids = list_ids[self._shingles[list_ids] == query]
        return list_ids[np.argsort(self._lengths[list_ids], kind="stable")]

    def first_reaching(
        self, list_ids: np.ndarray, candidates: np.ndarray, min_overlap: np.ndarray
    ) -> int | None:
        """Return the first candidate in at least ``min_overlap[set_id]`` of the lists, or ``None``.

        ``candidates`` must be sorted ascending. A set that meets its overlap threshold must appear
        in some of the short lists, so only those are merged. The long lists are probed only for
        the sets that the merge yields.
        """
        if not len(candidates) or len(list_ids) < (
            t_min := int(min_overlap[candidates].min())
        ):
            return None
        n_long = min(
            t_min - 1,
            int(t_min / (_PROBE_COST * log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])
        for set_id, count in self._merge_skip(
            short_lists, t_min - n_long, candidates.tolist()
        ):
            missing = min_overlap[set_id] - count
            if missing <= n_long and missing <= self._probe(long_lists, set_id):
                return set_id
        return None

    def _merge_skip(
        self, list_ids: np.ndarray, t_min: int, set_ids: list[int]
    ) -> Iterator[tuple]:
        """Yield ``(set_id, count)`` for each of ``set_ids`` in at least ``t_min`` of the lists."""
        postings, heap, target = self._holders, [], 0
        starts = self._starts[list_ids].tolist()
        ends = self._starts[list_ids + 1].tolist()
        popped = [(0, pos, end) for pos, end in zip(starts, ends, strict=True)]
        while (target_idx := bisect_left(set_ids, target)) < len(set_ids):
            target = set_ids[target_idx]
            for _, pos, end in popped:
                if (pos := bisect_left(postings, target, pos, end)) < end:
                    heappush(heap, (postings[pos], pos, end))
            if len(heap) < t_min:
                return

            min_id, popped = heap[0][0], []
            while heap and heap[0][0] <= max(min_id, target - 1):
                popped.append(heappop(heap))
            if len(popped) < t_min:
                # Skip ahead: no ID below the t_min-th smallest list head can be in enough lists.
                popped += [heappop(heap) for _ in range(t_min - 1 - len(popped))]
                target = max(target, heap[0][0])
            elif min_id == target:
                yield min_id, len(popped)
                target += 1
            else:
                target = max(target, min_id)

    def _probe(self, list_ids: np.ndarray, set_id: int) -> int:
        """Count the lists that contain ``set_id``, using one binary search per list."""
        keys = list_ids * self._sets + set_id
        positions = np.minimum(
            np.searchsorted(self._entries, keys), len(self._entries) - 1
        )
        return int(np.count_nonzero(self._entries[positions] == keys))
