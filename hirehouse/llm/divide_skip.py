"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

DivideSkip and MergeSkip follow Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches".
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's coefficient for weighing merge cost against probe cost.
MU = 0.0085


class InvertedIndex:
    """Index mapping each token to the sorted IDs of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, holders: np.ndarray, n_sets: int):
        self._n_sets = n_sets
        self._tokens, list_ids = np.unique(tokens, return_inverse=True)
        self._postings = np.sort(list_ids * n_sets + holders)
        self._bounds = np.searchsorted(
            self._postings, np.arange(len(self._tokens) + 1) * n_sets
        )
        self._holders = (self._postings % n_sets).tolist()

    def search(
        self, query: np.ndarray, threshold: int, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets in ``wanted`` that contain at least ``threshold`` of the query tokens.

        ``wanted`` must be sorted ascending and the tokens distinct. Returns set IDs and exact
        overlap counts. The longest posting lists are excluded from the merge and probed by binary
        search only for sets with enough matches in the short lists to still reach the threshold.
        """
        list_ids = np.searchsorted(self._tokens, query)
        list_ids = list_ids[self._tokens.take(list_ids, mode="clip") == query]
        if len(list_ids) < threshold:
            return wanted[:0], wanted[:0]
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        n_long = min(
            threshold - 1, int(threshold / (MU * math.log2(lengths.max()) + 1))
        )
        long_lists, short_lists = np.split(list_ids[np.argsort(-lengths)], [n_long])
        merged = list(
            self._merge_skip(short_lists, threshold - n_long, wanted.tolist())
        )
        candidates, overlaps = np.array(merged, np.int64).reshape(-1, 2).T
        probes = np.sort(long_lists)[:, None] * self._n_sets + candidates
        hits = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        overlaps = overlaps + hits.sum(axis=0)
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, wanted: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Merge posting lists with a heap, skipping sets that cannot reach the threshold."""
        set_ids = self._holders
        spans = zip(
            self._bounds[list_ids].tolist(), self._bounds[list_ids + 1].tolist()
        )
        heap = [(set_ids[cursor], cursor, end) for cursor, end in spans]
        heapify(heap)
        while len(heap) >= threshold:
            popped = [heappop(heap) for _ in range(threshold)]
            target_idx = bisect_left(wanted, popped[-1][0])
            if target_idx == len(wanted):
                return
            target = wanted[target_idx]
            if popped[0][0] == target:
                while heap and heap[0][0] == target:
                    popped.append(heappop(heap))
                yield target, len(popped)
                target += 1
            for _, cursor, end in popped:
                cursor = bisect_left(set_ids, target, cursor, end)
                if cursor < end:
                    heappush(heap, (set_ids[cursor], cursor, end))
