"""Numeric kernels that run in Python inside Spark tasks, always on pre-aggregated rows."""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sigma_bounds(n: int, total: int, sum_squares: int, sigmas: int) -> tuple[int, int]:
    """Return the exact min and max integers within ``sigmas`` standard deviations of the mean."""
    scaled_margin = math.isqrt(sigmas**2 * (n * sum_squares - total**2))
    return -((scaled_margin - total) // n), (total + scaled_margin) // n


class PriceTails:
    """Buffers a series' lowest and highest distinct prices in cents, with exact overall sums."""

    def __init__(self, n_at_each_end: int) -> None:
        self.n_at_each_end = n_at_each_end
        self.cents = np.zeros(0)
        self.counts = np.zeros(0, np.int64)
        self.sums = np.zeros(3, object)
        self.has_gap = False

    def extend(self, cents: np.ndarray, counts: np.ndarray) -> None:
        """Append the next prices, which must arrive in ascending order."""
        self.sums += _power_sums(cents, counts)
        self.cents, self.counts = np.append(self.cents, cents), np.append(
            self.counts, counts
        )
        if len(self.cents) > 2 * self.n_at_each_end:
            middle = slice(self.n_at_each_end, -self.n_at_each_end)
            self.cents, self.counts = np.delete(self.cents, middle), np.delete(
                self.counts, middle
            )
            self.has_gap = True

    def clip(self, sigmas: int) -> dict[str, int | float]:
        """Clip until no outliers remain, or until a bound reaches prices no longer buffered."""
        remaining_sums = self.sums
        start = 0
        stop = len(self.cents)
        for n_rounds in count():
            low, high = sigma_bounds(*remaining_sums, sigmas)
            low = max(_round_bound_inward(low, math.inf), self.cents[start])
            high = min(_round_bound_inward(high, -math.inf), self.cents[stop - 1])
            inlier_range = self.cents.searchsorted(low), self.cents.searchsorted(
                high, "right"
            )
            result = {"n_prices": self.sums[0], "n_rounds": n_rounds}
            if inlier_range == (start, stop):
                return result | {
                    "n_kept": remaining_sums[0],
                    "avg_price": remaining_sums[1] / (100 * remaining_sums[0]),
                }
            if (
                self.has_gap
                and not inlier_range[0] < self.n_at_each_end < inlier_range[1]
            ):
                return result | {"n_rounds": n_rounds + 1, "low": low, "high": high}
            outliers = np.r_[start : inlier_range[0], inlier_range[1] : stop]
            remaining_sums = remaining_sums - _power_sums(
                self.cents[outliers], self.counts[outliers]
            )
            start, stop = inlier_range


def _power_sums(cents: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the count, sum and sum of squares of the prices as arbitrary-precision integers."""
    if cents.max() < math.sqrt(2**62 / counts.sum()):
        cents = cents.astype(np.int64)
    else:
        cents, counts = np.frompyfunc(int, 1, 1)(cents), counts.astype(object)
    return np.array([int(counts @ cents**power) for power in range(3)], object)


def _round_bound_inward(bound: int, direction: float) -> float:
    """Convert a bound to a non-negative, finite double, rounding towards ``direction``."""
    rounded = float(min(max(bound, 0), sys.float_info.max))
    is_outside = rounded < bound if direction > 0 else rounded > bound
    return math.nextafter(rounded, direction) if is_outside else rounded


def _iter_series_slices(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    """Yield the key, cents and counts of each contiguous slice of one series within a batch."""
    for batch in batches:
        cents = batch["cents"].to_numpy()
        counts = batch["n"].to_numpy()
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        series_keys = batch.select(keys).take(starts).to_pylist()
        yield from zip(
            series_keys, np.split(cents, starts[1:]), np.split(counts, starts[1:])
        )


def clip_series(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    sigmas: int,
    n_at_each_end: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Run one sigma clipping pass over price counts ``n``, sorted by series and ``cents``."""

    def iter_results() -> Iterator[dict]:
        for series_key, slices in groupby(
            _iter_series_slices(batches, keys), itemgetter(0)
        ):
            tails = PriceTails(n_at_each_end)
            for _, cents, counts in slices:
                tails.extend(cents, counts)
            yield series_key | tails.clip(sigmas)

    rows = iter_results()
    while chunk := list(islice(rows, 4096)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def day_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of series and their ``days`` to one co-occurrence matrix per horizon.

    Each entry sums 1 / (number of observed days) over the series observed on both of its days. This
    is a single matrix product, whose size depends on the number of days and not of series.
    """
    for batch in batches:
        horizons = batch["days_ahead"].to_numpy()
        for horizon in np.unique(horizons):
            day_lists = batch["days"].filter(horizons == horizon)
            days, day_indices = np.unique(
                day_lists.flatten().to_numpy(), return_inverse=True
            )
            incidence = np.zeros((len(day_lists), len(days)))
            incidence[day_lists.value_parent_indices().to_numpy(), day_indices] = 1
            overlap = incidence.T @ (incidence / incidence.sum(axis=1, keepdims=True))
            left, right = overlap.nonzero()
            yield pa.record_batch(
                {
                    "days_ahead": np.full(len(left), horizon),
                    "day": days[left],
                    "other_day": days[right],
                    "overlap": overlap[left, right],
                }
            )


def solve_day_levels(days: pa.Table, overlaps: pa.Table) -> pa.Table:
    """Add each day's fixed effect relative to the first day as ``level``, for one horizon.

    The level is null for days that are not connected to the first day.
    """
    days = days.sort_by("day")
    sorted_days = days["day"].to_numpy()
    indices = tuple(
        sorted_days.searchsorted(overlaps[c].to_numpy()) for c in ("day", "other_day")
    )
    overlap = np.zeros((len(sorted_days), len(sorted_days)))
    overlap[indices] = overlaps["overlap"].to_numpy()

    connected = frontier = np.arange(len(sorted_days)) == 0
    while frontier.any():
        frontier = overlap[frontier].any(axis=0) & ~connected
        connected = connected | frontier

    unknowns = connected.nonzero()[0][1:]
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    levels = np.zeros(len(sorted_days))
    levels[unknowns] = np.linalg.solve(
        laplacian[np.ix_(unknowns, unknowns)], days["excess"].to_numpy()[unknowns]
    )
    return days.append_column("level", pa.array(levels, mask=~connected))
