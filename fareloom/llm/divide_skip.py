"""T-occurrence search within a shard: find the sets on at least T of a query's posting lists.

DivideSkip (Li, Lu and Lu, 2008) splits the lists by length, merges the short ones with a heap that
skips sets unable to reach T, and probes the long ones for the remaining candidates by binary search.

Dense lists, which cover a large fraction of the shard, are probed as bitmaps. If a query has at
least T dense lists, as in a cluster of near-duplicates, any set can reach T without a short list.
The merge then cannot skip anything, so the bitmaps are summed over the whole shard, whose size is
bounded.
"""

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import numpy as np

from fareloom.llm.batches import concat_ranges, run_starts, segment_indices

# The paper's coefficient for the cost of a probe relative to a merge step.
PROBE_COST = 0.0085
# A list is dense, and stored as a bitmap, if it reaches both this size and this fraction of all sets.
DENSE_MIN_SETS = 32
DENSE_MIN_FRACTION = 1 / 16
# Maximum number of probes per vectorised block.
PROBE_BLOCK_SIZE = 2**20

_EMPTY_ARRAY = np.zeros(0, np.int64)


class InvertedIndex:
    """Maps each token to a posting list: the sorted ids of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(tokens, kind="stable")
        self.n_sets = len(counts)
        self.postings = segment_indices(counts)[order]
        self.starts = run_starts(tokens[order])
        self.tokens = tokens[order[self.starts]]
        lengths = np.diff(self.starts, append=len(order))
        list_ids = segment_indices(lengths)
        # Encode all lists in one sorted array, so a single searchsorted call can probe many lists.
        self.places = list_ids * self.n_sets + self.postings
        self.entries = self.postings.tolist()

        self.crowded = lengths >= max(DENSE_MIN_SETS, DENSE_MIN_FRACTION * self.n_sets)
        self.bitmap_of = np.cumsum(self.crowded) - 1
        self.bitmaps = np.zeros((self.crowded.sum(), self.n_sets), bool)
        in_dense_list = self.crowded[list_ids]
        self.bitmaps[
            self.bitmap_of[list_ids[in_dense_list]], self.postings[in_dense_list]
        ] = True

    def search(
        self, tokens: np.ndarray, threshold: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set ids below ``id_limit`` with at least ``threshold`` matches, and their counts."""
        list_ids = np.minimum(
            np.searchsorted(self.tokens, tokens), len(self.tokens) - 1
        )
        list_ids = list_ids[self.tokens[list_ids] == tokens]
        list_ids = list_ids[self.postings[self.starts[list_ids]] < id_limit]
        if len(list_ids) < threshold:
            return _EMPTY_ARRAY, _EMPTY_ARRAY
        is_dense = self.crowded[list_ids]
        bitmap_ids = self.bitmap_of[list_ids[is_dense]]
        list_ids = list_ids[~is_dense]
        lengths = (
            np.searchsorted(self.places, list_ids * self.n_sets + id_limit)
            - self.starts[list_ids]
        )
        if len(bitmap_ids) < threshold:
            candidates, counts = self._divide_skip(
                list_ids, lengths, threshold - len(bitmap_ids)
            )
            counts += self.bitmaps[np.ix_(bitmap_ids, candidates)].sum(axis=0)
        else:
            # Any set could reach the threshold from the bitmaps alone, so a merge could skip nothing.
            candidates = np.arange(id_limit)
            sparse_postings = self.postings[
                concat_ranges(self.starts[list_ids], lengths)
            ]
            counts = np.bincount(sparse_postings, minlength=id_limit)
            counts += self.bitmaps[bitmap_ids, :id_limit].sum(axis=0, dtype=np.int32)
        return candidates[counts >= threshold], counts[counts >= threshold]

    def _divide_skip(
        self, list_ids: np.ndarray, lengths: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        by_length = np.argsort(-lengths)
        n_long = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long = by_length[:n_long]
        short = by_length[n_long:]
        starts = self.starts[list_ids[short]]
        merged = merge_skip(
            self.entries,
            starts.tolist(),
            (starts + lengths[short]).tolist(),
            threshold - n_long,
        )
        candidates, counts = np.array(merged, np.int64).reshape(-1, 2).T
        lists_per_block = max(1, PROBE_BLOCK_SIZE // max(1, len(candidates)))
        for offset in range(0, n_long, lists_per_block):
            probe_keys = (
                list_ids[long[offset : offset + lists_per_block], None] * self.n_sets
                + candidates
            )
            nearest = self.places.take(
                np.searchsorted(self.places, probe_keys), mode="clip"
            )
            counts += (nearest == probe_keys).sum(axis=0)
        return candidates, counts


def merge_skip(
    entries: list[int], starts: list[int], ends: list[int], threshold: int
) -> list[tuple[int, int]]:
    """Return (value, count) for values in at least ``threshold`` sorted slices of ``entries``."""
    heap = [(entries[start], start, end) for start, end in zip(starts, ends)]
    heapify(heap)
    matches = []
    while len(heap) >= threshold:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            matches.append((smallest, len(popped)))
            skip_to = smallest + 1
        else:
            # No value below the threshold-th smallest list head can appear in enough lists.
            popped.extend(heappop(heap) for _ in range(threshold - 1 - len(popped)))
            skip_to = heap[0][0]
        for _, pos, end in popped:
            pos = bisect_left(entries, skip_to, pos, end)
            if pos < end:
                heappush(heap, (entries[pos], pos, end))
    return matches
