"""T-occurrence search over the posting lists of one shard of sets.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). A query's posting lists are split into long and short lists.
The short lists are merged with a heap, skipping set ids that cannot reach the occurrence threshold,
and each remaining candidate is looked up in the long lists by binary search. Near duplicates
produce hundreds of identical lists, so these are collapsed into a single weighted list.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from votegaps.llm.batches import run_offsets, segment_sums
from votegaps.llm.words import mix64

# Coefficient from the paper that controls the fraction of lists treated as long.
_MU = 0.0085

# A posting list of sorted set ids, and the number of query shingles that share it.
WeightedList = tuple[list[int], int]


class InvertedIndex:
    """Maps each shingle to the indices of the ``sets`` that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = [len(shingle_set) for shingle_set in sets]
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self._members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self._offsets = run_offsets(shingles[order])
        self._shingles = shingles[order[self._offsets[:-1]]]
        list_hashes = segment_sums(
            mix64(self._members.astype(np.uint64) + 1), self._offsets
        )
        _, first_indices, inverse = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._first_equal = first_indices[inverse]
        self._lists: dict[int, list[int]] = {}

    def similar(
        self,
        query: np.ndarray,
        threshold: Fraction,
        is_candidate: Callable[[int], bool],
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for candidates with Jaccard similarity of at least ``threshold``.

        ``is_candidate`` is evaluated lazily during the search, so it may depend on earlier results.
        """
        numerator = threshold.numerator
        denominator = threshold.denominator
        query_size = len(query)

        def next_candidate(set_id: int) -> int:
            for set_id in range(set_id, len(self.sizes)):
                smaller, larger = sorted((query_size, self.sizes[set_id]))
                if smaller * denominator >= larger * numerator and is_candidate(set_id):
                    return set_id
            return len(self.sizes)

        def required_overlap(set_id: int) -> int:
            return -(
                -(query_size + self.sizes[set_id])
                * numerator
                // (numerator + denominator)
            )

        if next_candidate(0) < len(self.sizes):
            min_overlap = math.ceil(threshold * query_size)
            yield from divide_skip(
                self._lists_of(query), min_overlap, required_overlap, next_candidate
            )

    def _lists_of(self, query: np.ndarray) -> list[WeightedList]:
        indices = np.searchsorted(self._shingles, query) % len(self._shingles)
        weights = Counter(
            self._first_equal[indices[self._shingles[indices] == query]].tolist()
        )
        for index in weights.keys() - self._lists.keys():
            start, end = self._offsets[index : index + 2]
            self._lists[index] = self._members[start:end].tolist()
        return [(self._lists[index], weight) for index, weight in weights.items()]


def divide_skip(
    posting_lists: Sequence[WeightedList],
    min_overlap: int,
    required_overlap: Callable[[int], int],
    next_candidate: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield (set id, overlap) for sets that reach ``required_overlap(set_id)``.

    ``min_overlap`` is a lower bound on the required overlap. ``next_candidate`` returns the first
    candidate id at or after its argument.
    """
    if sum(weight for _, weight in posting_lists) < min_overlap:
        return
    short_lists = sorted(posting_lists, key=lambda weighted: len(weighted[0]))
    long_weight = min(
        min_overlap - 1,
        int(min_overlap / (_MU * math.log2(len(short_lists[-1][0])) + 1)),
    )
    long_lists: list[WeightedList] = []
    remaining_weight = long_weight
    while remaining_weight:
        postings, weight = short_lists.pop()
        long_lists.append((postings, min(weight, remaining_weight)))
        if weight > remaining_weight:
            short_lists.append((postings, weight - remaining_weight))
        remaining_weight -= long_lists[-1][1]

    for set_id, occurrences in _merge_skip(
        short_lists, min_overlap - long_weight, next_candidate
    ):
        max_overlap = occurrences + long_weight
        required = required_overlap(set_id)
        for postings, weight in reversed(long_lists):
            if max_overlap < required:
                break
            position = bisect_left(postings, set_id)
            if position == len(postings) or postings[position] != set_id:
                max_overlap -= weight
        if max_overlap >= required:
            yield set_id, max_overlap


def _merge_skip(
    posting_lists: Sequence[WeightedList],
    min_overlap: int,
    next_candidate: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield (set id, total weight) for candidates that reach ``min_overlap``, using MergeSkip.

    Lists are popped until their total weight reaches ``min_overlap``. Ids below the last one popped
    cannot qualify and are skipped.
    """
    heap = [
        (postings[0], list_index)
        for list_index, (postings, _) in enumerate(posting_lists)
    ]
    heapify(heap)
    while heap:
        min_id = pivot = heap[0][0]
        popped, weight = [], 0
        while heap and (weight < min_overlap or heap[0][0] == pivot):
            pivot, list_index = heappop(heap)
            popped.append(list_index)
            weight += posting_lists[list_index][1]
        if weight < min_overlap:
            return
        target = next_candidate(pivot)
        if target == min_id:
            yield target, weight
            target = next_candidate(target + 1)
        for list_index in popped:
            postings = posting_lists[list_index][0]
            position = bisect_left(postings, target)
            if position < len(postings):
                heappush(heap, (postings[position], list_index))
