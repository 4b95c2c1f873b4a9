"""T-occurrence search in an inverted index using DivideSkip (Li, Lu and Lu, ICDE 2008).

A query's shortest posting lists are merged with the heap-based MergeSkip algorithm, and the
resulting candidates are looked up in its long posting lists by binary search.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from holdfast.llm.batches import lengths_to_offsets, concat_ranges, find_run_offsets

# The paper's cost ratio of a probe to a merge step, which sets how many lists count as long.
PROBE_COST = 0.0085
MIN_DENSE_LIST_LENGTH = 16
PROBE_BATCH_SIZE = 1 << 20


def merge_skip(
    posting_lists: Sequence[Sequence[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values in at least ``threshold`` sorted, non-empty lists."""
    heap = [(postings[0], list_id, 0) for list_id, postings in enumerate(posting_lists)]
    heapify(heap)
    while len(heap) >= threshold:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield value, len(popped)
            target = value + 1
        else:
            # Values below the head of the threshold-th list cannot appear in enough lists.
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            position = bisect_left(posting_lists[list_id], target, position)
            if position < len(posting_lists[list_id]):
                heappush(heap, (posting_lists[list_id][position], list_id, position))


class InvertedIndex:
    """Index mapping each token to a sorted posting list of the ids of the sets that contain it.

    With near-duplicates, most posting lists contain almost every set. These dense lists are
    represented by their complements and counted for all sets at once before searching the rest.
    """

    def __init__(self, token_sets: Sequence[np.ndarray]):
        self.size = len(token_sets)
        tokens = np.concatenate(token_sets)
        order = np.argsort(tokens, kind="stable")
        self._holders = np.repeat(
            np.arange(self.size), [len(token_set) for token_set in token_sets]
        )[order]
        self._starts = find_run_offsets(tokens[order])
        self._tokens = tokens[order[self._starts[:-1]]]
        self._lengths = np.diff(self._starts)
        list_ids = np.repeat(np.arange(len(self._tokens)), self._lengths)
        self._postings = list_ids * self.size + self._holders

        self._is_dense = self._lengths > max(MIN_DENSE_LIST_LENGTH, self.size // 2)
        possible_postings = (
            np.flatnonzero(self._is_dense)[:, None] * self.size + np.arange(self.size)
        ).ravel()
        self._gaps = (
            possible_postings[~_contains(self._postings, possible_postings)] % self.size
        )
        self._gap_starts = lengths_to_offsets(
            (self.size - self._lengths) * self._is_dense
        )

    def search(self, query: np.ndarray, min_overlaps: np.ndarray) -> np.ndarray:
        """Return the ids of sets that share at least ``min_overlaps[id]`` tokens with the query."""
        list_ids = np.searchsorted(self._tokens, query[_contains(self._tokens, query)])
        dense_ids = list_ids[self._is_dense[list_ids]]
        list_ids = list_ids[~self._is_dense[list_ids]]
        gaps = self._gaps[
            concat_ranges(
                self._gap_starts[dense_ids], self.size - self._lengths[dense_ids]
            )
        ]
        matches_needed = (
            min_overlaps - len(dense_ids) + np.bincount(gaps, minlength=self.size)
        )
        is_candidate = (matches_needed > 0) & (matches_needed <= len(list_ids))
        if is_candidate.any():
            set_ids, overlaps = self._divide_skip(
                list_ids, int(matches_needed[is_candidate].min()), is_candidate
            )
            matches_needed[set_ids] -= overlaps
        return np.flatnonzero(matches_needed <= 0)

    def _divide_skip(
        self, list_ids: np.ndarray, threshold: int, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and overlap counts of the candidate sets that may reach ``threshold``."""
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        n_long = int(threshold / (PROBE_COST * log2(self._lengths[list_ids[-1]]) + 1))
        short_ids, long_ids = np.split(
            list_ids, [len(list_ids) - min(n_long, threshold - 1)]
        )
        posting_set_ids = memoryview(self._holders)
        spans = zip(
            self._starts[short_ids].tolist(), self._starts[short_ids + 1].tolist()
        )
        merged = merge_skip(
            [posting_set_ids[start:end] for start, end in spans],
            threshold - len(long_ids),
        )
        hits = [hit for hit in merged if is_candidate[hit[0]]]
        set_ids, overlaps = np.array(hits, np.int64).reshape(-1, 2).T
        for batch in np.array_split(
            long_ids, 1 + len(long_ids) * len(set_ids) // PROBE_BATCH_SIZE
        ):
            overlaps += _contains(
                self._postings, batch[:, None] * self.size + set_ids
            ).sum(axis=0)
        return set_ids, overlaps


def _contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_array.take(np.searchsorted(sorted_array, values), mode="clip") == values
    )
