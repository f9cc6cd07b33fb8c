"""Bin packing by dominance reduction, followed by best-fit decreasing for the remaining items.

A set of items dominates another if the other's items can be partitioned into groups that are each
no larger than a distinct item of the first. If a set dominates all sets containing a given item,
some optimal packing uses it as a bin (Martello and Toth, 1990), so that bin can be fixed.

Both steps operate on item counts per size and fill identical bins in bulk. Time and memory
therefore depend on the capacity rather than on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

# Maximum items in a dominating set. Additional items of the same size cannot affect any decision.
_MAX_FIXED_ITEMS = 3


class BinGroup(NamedTuple):
    """A group of ``n_bins`` identical bins. ``contents`` maps item size to count per bin."""

    n_bins: int
    contents: dict[int, int]


def pack_sizes(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack items into bins, given the item count for each size."""
    fixed_bins, remaining = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Fixing a bin only removes alternatives, so a set stays dominant while its items are available.
    The search repeats until it finds no more dominating sets.
    """
    remaining = Counter(counts)
    fixed_bins = []
    n_fixed = -1
    free_sizes = [
        size
        for size in sorted(remaining)
        for _ in range(min(remaining[size], _MAX_FIXED_ITEMS))
    ]

    def consume_items(size: int, n_items: int) -> None:
        remaining[size] -= n_items
        size_slice = slice(
            bisect_left(free_sizes, size), bisect_right(free_sizes, size)
        )
        free_sizes[size_slice] = [size] * min(remaining[size], _MAX_FIXED_ITEMS)

    while n_fixed < len(fixed_bins):
        n_fixed = len(fixed_bins)
        for size in sorted(remaining, reverse=True):
            while remaining[size]:
                consume_items(size, 1)
                dominant_items = _find_dominant_items(free_sizes, capacity - size)
                consume_items(size, -1)
                if dominant_items is None:
                    break
                contents = Counter([size, *dominant_items])
                fixed_bins.append(
                    BinGroup(
                        min(
                            remaining[item_size] // n
                            for item_size, n in contents.items()
                        ),
                        contents,
                    )
                )
                for item_size, n_items in contents.items():
                    consume_items(item_size, fixed_bins[-1].n_bins * n_items)
    return fixed_bins, +remaining


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Place each item, largest first, in the fullest bin that can hold it.

    Adding an item makes that bin even fuller, so it receives as many items of that size as fit.
    """
    bins_by_residual: list[tuple[int, BinGroup]] = []

    def add_bin_group(residual: int, n_bins: int, contents: dict[int, int]) -> None:
        if n_bins and contents:
            insort(
                bins_by_residual,
                (residual, BinGroup(n_bins, contents)),
                key=lambda entry: entry[0],
            )

    for size, n_items in sorted(counts.items(), reverse=True):
        while n_items:
            best_fit_index = bisect_left(
                bins_by_residual, size, key=lambda entry: entry[0]
            )
            has_fit = best_fit_index < len(bins_by_residual)
            residual, bins = (
                bins_by_residual.pop(best_fit_index)
                if has_fit
                else (capacity, BinGroup(n_items, {}))
            )
            per_bin = min(residual // size, n_items)
            n_filled = min(bins.n_bins, n_items // per_bin)
            add_bin_group(
                residual - per_bin * size, n_filled, bins.contents | {size: per_bin}
            )
            add_bin_group(residual, bins.n_bins - n_filled, bins.contents)
            n_items -= n_filled * per_bin
    return [bins for _, bins in bins_by_residual]


def _find_dominant_items(free_sizes: list[int], residual: int) -> list[int] | None:
    """Return up to two free items that dominate all other uses of the residual capacity, or None if unproven."""
    n_fitting = bisect_right(free_sizes, residual)
    if not n_fitting:
        return []
    largest = free_sizes[n_fitting - 1]
    if largest == residual or n_fitting == 1 or sum(free_sizes[:2]) > residual:
        return [largest]
    if n_fitting > 2 and sum(free_sizes[:3]) <= residual:
        return None
    if _max_pair_sum(free_sizes, n_fitting, residual) <= largest:
        return [largest]
    # Pair the largest item with the largest one that still fits. This dominates any pair whose smaller
    # item is no larger than that second item, and all pairs if no two intermediate items fit together.
    n_pairable = bisect_right(free_sizes, residual - largest, hi=n_fitting - 1)
    intermediate_sizes = free_sizes[n_pairable : min(n_pairable + 2, n_fitting - 1)]
    if n_pairable and (
        len(intermediate_sizes) < 2 or sum(intermediate_sizes) > residual
    ):
        return [largest, free_sizes[n_pairable - 1]]
    return None


def _max_pair_sum(free_sizes: list[int], n_fitting: int, residual: int) -> int:
    """Return the largest sum of two free items that fits in the residual capacity."""
    max_sum, low, high = 0, 0, n_fitting
    while low < high and low + 1 < (
        high := bisect_right(free_sizes, residual - free_sizes[low], hi=high)
    ):
        max_sum = max(max_sum, free_sizes[low] + free_sizes[high - 1])
        low = bisect_right(free_sizes, free_sizes[low])
    return max_sum
