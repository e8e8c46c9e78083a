"""T-occurrence search over the inverted index of one cell of shingle sets.

A set shares T shingles with the query if it occurs in T of the query's posting lists. DivideSkip
(Li, Lu and Lu, ICDE 2008) merges only the short lists, using a heap that skips ahead, and then
looks up the remaining candidates in the long lists by binary search. This implementation
deduplicates identical posting lists and stores each one with a weight.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from tagloom.llm.hashing import GOLDEN_GAMMA, mix64
from tagloom.llm.ragged import RaggedArray

# Cost of a binary search probe relative to a heap operation, taken from the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Sorted posting lists of set ids for the shingles that occur in at least two sets."""

    def __init__(self, sets: RaggedArray):
        order = np.argsort(sets.values, kind="stable")
        shingles = sets.values[order]
        boundaries = np.flatnonzero(shingles[1:] != shingles[:-1]) + 1
        postings = RaggedArray(
            sets.owners[order], np.concatenate([[0], boundaries, [len(order)]])
        )
        shared = np.flatnonzero(postings.lengths > 1)
        list_hashes = postings.holding(
            mix64(postings.values.view(np.uint64) + GOLDEN_GAMMA)
        ).sums()[shared]
        _, unique_indices, weights = np.unique(
            list_hashes, return_index=True, return_counts=True
        )
        length_order = np.argsort(
            postings.lengths[shared[unique_indices]], kind="stable"
        )
        postings = postings.take(shared[unique_indices][length_order])
        weights = weights[length_order]

        list_ids = postings.owners[np.argsort(postings.values, kind="stable")]
        self._lists_of = RaggedArray.of_lengths(
            list_ids, np.bincount(postings.values, minlength=len(sets))
        )
        self._postings = postings.values.tolist()
        self._bounds = postings.offsets.tolist()
        self._weights = weights.tolist()
        self.n_shared = self._lists_of.holding(weights[list_ids]).sums()
        self.n_postings = self._lists_of.holding(
            (weights * postings.lengths)[list_ids]
        ).sums()

    def search(
        self, query: int, min_overlaps: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``set_id, overlap`` for each candidate that reaches its minimum query overlap.

        The overlap is exact. The caller may clear entries of ``candidate_mask`` between results.
        """
        threshold = int(min_overlaps[np.frombuffer(candidate_mask, bool)].min())
        short_lists = self._lists_of[query].tolist()
        long_lists = []
        long_weight = 0
        max_length = self._bounds[short_lists[-1] + 1] - self._bounds[short_lists[-1]]
        max_long_weight = threshold / (_PROBE_COST * math.log2(max_length) + 1)
        while long_weight + self._weights[short_lists[-1]] <= max_long_weight:
            long_weight += self._weights[short_lists[-1]]
            long_lists.append(short_lists.pop())

        for candidate, count in self._merge_skip(
            short_lists, threshold - long_weight, candidate_mask
        ):
            max_overlap = count + long_weight
            min_overlap = int(min_overlaps[candidate])
            for list_id in reversed(long_lists):
                if max_overlap < min_overlap:
                    break
                if self._first_from(list_id, candidate) != candidate:
                    max_overlap -= self._weights[list_id]
            if max_overlap >= min_overlap:
                yield candidate, max_overlap

    def _merge_skip(
        self, list_ids: list[int], threshold: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``set_id, weight`` for candidates that reach the threshold in the given lists."""
        heap: list[tuple[int, int]] = []
        popped, target = list(list_ids), 0
        while (target := candidate_mask.find(1, target)) >= 0:
            while heap and heap[0][0] < target:
                popped.append(heappop(heap)[1])
            for list_id in popped:
                if (head := self._first_from(list_id, target)) is not None:
                    heappush(heap, (head, list_id))
            if not heap:
                return
            top, popped, count = heap[0][0], [], 0
            while heap and (
                heap[0][0] == top or count + self._weights[heap[0][1]] < threshold
            ):
                popped.append(heappop(heap)[1])
                count += self._weights[popped[-1]]
            if count >= threshold:
                if candidate_mask[top]:
                    yield top, count
                target = top + 1
            elif heap:
                # The popped lists cannot reach the threshold alone, so skip to the next head.
                target = heap[0][0]
            else:
                return

    def _first_from(self, list_id: int, target: int) -> int | None:
        end = self._bounds[list_id + 1]
        position = bisect_left(self._postings, target, self._bounds[list_id], end)
        return self._postings[position] if position < end else None


def find_similar_pairs(
    sets: RaggedArray,
    is_query: np.ndarray,
    groups: np.ndarray,
    min_percent: int,
    merge: bool,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``query, other, overlap`` for sets in different groups that meet the Jaccard threshold.

    With ``merge``, each pair merges its two groups, so only pairs that connect separate groups are
    searched for. A large cluster of near-duplicates then costs one search per set instead of one
    comparison per pair.
    """
    index = InvertedIndex(sets)
    sizes = sets.lengths
    groups = groups.copy()
    candidate_mask = bytearray(len(sets))
    is_candidate = np.frombuffer(candidate_mask, bool)
    is_pending = np.ones(len(sets), bool)
    centrality_order = np.argsort(-index.n_postings / sizes, kind="stable")
    for query in centrality_order[is_query[centrality_order]].tolist():
        is_pending[query] = False
        min_overlaps = -(-min_percent * (sizes + sizes[query]) // (100 + min_percent))
        is_feasible = min_overlaps <= np.minimum(index.n_shared, index.n_shared[query])
        is_candidate[:] = is_pending & is_feasible & (groups != groups[query])
        if not is_candidate.any():
            continue
        for other, overlap in index.search(query, min_overlaps, candidate_mask):
            yield query, other, overlap
            if merge:
                in_other_group = groups == groups[other]
                groups[in_other_group], is_candidate[in_other_group] = (
                    groups[query],
                    False,
                )
