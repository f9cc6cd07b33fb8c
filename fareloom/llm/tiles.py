"""Exact, tiled Hamming distance comparison of 64-bit fingerprints within a task.

Fingerprints within Hamming distance r also differ by at most r in popcount, the number of set
bits. Sorting by popcount therefore allows most pairs of distant tiles to be pruned.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np

# Fingerprints per tile, chosen so that the pairwise XOR of two tiles fits in a core's cache.
TILE = 256


def find_spanning_edges(
    one: np.ndarray, other: np.ndarray | None, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that span the connected components of matches, at most one per fingerprint.

    Fingerprints match if their Hamming distance is at most ``radius``. They are compared between
    the two sets, or within ``one`` if ``other`` is None.
    """
    sides = [one] if other is None else [one, other]
    fingerprints = np.concatenate(
        [side[np.lexsort((side, np.bitwise_count(side)))] for side in sides]
    )
    roots = np.arange(len(fingerprints))
    for rows, columns in iter_candidate_tile_pairs(
        np.bitwise_count(fingerprints), len(one), other is None, radius
    ):
        is_match = (
            np.bitwise_count(fingerprints[rows, None] ^ fingerprints[columns]) <= radius
        )
        if is_match.any():
            left, right = np.nonzero(is_match & (roots[rows, None] != roots[columns]))
            roots = _union_pairs(roots, left + rows.start, right + columns.start)
    non_roots = np.flatnonzero(fingerprints != fingerprints[roots])
    return fingerprints[non_roots], fingerprints[roots[non_roots]]


def iter_candidate_tile_pairs(
    weights: np.ndarray, n_left: int, is_self_join: bool, radius: int
) -> Iterator[tuple[slice, slice]]:
    """Yield tile pairs whose popcount ranges are within ``radius``. Each side must be sorted."""

    def split_into_tiles(start: int, end: int) -> list[tuple[slice, int, int]]:
        spans = [
            slice(offset, min(offset + TILE, end)) for offset in range(start, end, TILE)
        ]
        return [
            (span, int(weights[span.start]), int(weights[span.stop - 1]))
            for span in spans
        ]

    left_tiles = split_into_tiles(0, n_left)
    right_tiles = split_into_tiles(n_left, len(weights))
    pairs = (
        combinations_with_replacement(left_tiles, 2)
        if is_self_join
        else product(left_tiles, right_tiles)
    )
    for (rows, left_min, left_max), (columns, right_min, right_max) in pairs:
        if right_min - left_max <= radius and left_min - right_max <= radius:
            yield rows, columns


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each element's root, the smallest index in its set."""
    while len(left):
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
