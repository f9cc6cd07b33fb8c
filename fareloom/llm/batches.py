"""Executor-side text processing: size-bounded batches as NumPy arrays of bytes, words and hashes."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate text bytes per batch, to bound task memory. A single longer document may exceed it.
BATCH_BYTES = 2**20

BatchColumns = dict[str, np.ndarray | pa.Array | list]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

SPACE_BYTE = 32

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class PortableBroadcast:
    """A broadcast that serializes its value's classes too, for executors without this package."""

    def __init__(self, context: SparkContext, value: object) -> None:
        self._pickled = context.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> object:
        """The deserialized value, for use inside a task."""
        return cloudpickle.loads(self._pickled.value)


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], size_columns: Sequence[str], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices whose ``size_columns`` total at most ``max_bytes``, excluding the last row."""
    for batch in batches:
        lengths = [
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
            for name in size_columns
        ]
        row_sizes = np.sum(lengths, axis=0)
        starts = run_starts((np.cumsum(row_sizes) - row_sizes) // max_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_text_partitions(
    rows: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    columns: str,
    size_columns: Sequence[str] = ("text",),
    batch_bytes: int | None = None,
) -> DataFrame:
    """Apply a function to each partition, passed as small batches. ``size_columns`` must be non-null."""
    schema = arrow_schema(columns)
    max_bytes = batch_bytes or BATCH_BYTES

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in partition_func(
            split_batches_by_size(batches, size_columns, max_bytes)
        ):
            yield pa.RecordBatch.from_pydict(result, schema)

    return rows.mapInArrow(process_partition, columns)


def map_text_batches(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], BatchColumns],
    columns: str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Apply a kernel to small batches of rows. The ``text`` column must be non-null."""
    return map_text_partitions(
        rows, partial(map, kernel), columns, batch_bytes=batch_bytes
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], BatchColumns],
    columns: str,
) -> DataFrame:
    """Apply a kernel to each group. The caller must ensure that group sizes are bounded."""
    schema = arrow_schema(columns)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(kernel(group), schema)

    return rows.groupBy(*keys).applyInArrow(process_group, columns)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def segment_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def is_first_occurrence(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each hash within its group."""
    return ~pd.Index(hashes + groups.astype(np.uint64) * GOLDEN_RATIO_64).duplicated()


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine the ``length`` consecutive hashes from each start into one n-gram hash."""
    combined = np.zeros(len(starts), np.uint64)
    for step in range(length):
        combined ^= hashes[step:][starts]
        combined *= GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(29)
    return combined


def pack_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to eight bytes from each start into a 64-bit integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each byte span."""
    lengths = ends - starts
    hashes = (
        mix64(pack_leading_bytes(data, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(1, n_extra_chunks)
    chunk_starts = np.repeat(starts[long_spans], n_extra_chunks) + 8 * chunk_indices
    chunk_hashes = mix64(
        pack_leading_bytes(
            data,
            chunk_starts,
            np.repeat(ends[long_spans], n_extra_chunks) - chunk_starts,
        )
    )
    hashes[long_spans] += segment_sums(
        mix64(chunk_hashes + chunk_indices.astype(np.uint64) * GOLDEN_RATIO_64),
        counts_to_offsets(n_extra_chunks),
    )
    return hashes


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes A-Z and a-z."""
    return (data | np.uint8(32)) - np.uint8(97) < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes 0-9."""
    return data - np.uint8(48) < 10


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes A-Z."""
    return data - np.uint8(65) < 26


class WordSpans(NamedTuple):
    """The byte spans of a batch's words. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spaced(self) -> "Texts":
        """Return each word with one trailing space, so consecutive words form a phrase."""
        span_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words = Texts.of(
            to_binary_column(self.data, span_offsets).take(
                2 * np.arange(len(self.starts))
            )
        )
        bounds = words.bounds + np.arange(len(words.bounds))
        data = np.full(bounds[-1], SPACE_BYTE, np.uint8)
        is_word = np.ones(bounds[-1], bool)
        is_word[bounds[1:] - 1] = False
        data[is_word] = words.data
        return Texts(data, bounds)


class Texts(NamedTuple):
    """The concatenated bytes of a batch's texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column that contains no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            self.data + is_ascii_upper(self.data).view(np.uint8) * np.uint8(32),
            self.bounds,
        )

    def words(self, inside: np.ndarray | None = None) -> WordSpans:
        """Tokenize into runs of bytes selected by the ``inside`` mask (default: non-whitespace)."""
        inside = ~is_whitespace(self.data) if inside is None else inside
        continues_word = np.zeros(len(inside) + 1, bool)
        np.logical_and(inside[:-1], inside[1:], out=continues_word[1:-1])
        continues_word[self.bounds] = False
        starts = np.flatnonzero(inside > continues_word[:-1])
        ends = np.flatnonzero(inside > continues_word[1:]) + 1
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def to_binary_column(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the raw bytes of each segment of an array's rows."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    byte_offsets = pa.py_buffer(np.asarray(row_offsets, np.int64) * row_bytes)
    buffers = [
        None,
        byte_offsets,
        pa.py_buffer(np.ascontiguousarray(values).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(row_offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list column. Nulls count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(), lengths
