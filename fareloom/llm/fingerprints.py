"""Document fingerprints based on locally consistent parsing.

Each text is split into phrases, each phrase is hashed, and the hash sequence is parsed recursively
until one root hash remains. Boundaries come from deterministic coin tossing (Cole and Vishkin,
1986), which depends only on local context. Identical substrings therefore produce the same phrases
at any offset, except near their ends. A fingerprint is the root hash followed by a MinHash sketch
of all phrase hashes.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    substring_index,
    try_divide,
    when,
    zip_with,
)

from fareloom.llm.batches import (
    BATCH_BYTES,
    GOLDEN_RATIO_64,
    BatchColumns,
    Texts,
    counts_to_offsets,
    mix64,
    concat_ranges,
    split_batches_by_size,
    map_text_partitions,
)
from fareloom.llm.corpus import repartition_if_small, texts

SKETCH_CELLS = 64
# Shorter phrases are common in unrelated texts, so they only fill cells that have no longer phrase.
DISTINCTIVE_BYTES = 8
# Four rounds reduce 64-bit hashes to six labels, which limits a phrase to twelve symbols.
COIN_TOSS_ROUNDS = 4

_POSITION_MULTIPLIERS = mix64(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)
_EMPTY_CELL = "ffff"


class ParseLevel(NamedTuple):
    """Phrase hashes (``names``) and byte lengths for one level of the parse tree.

    The phrases of text ``rows[i]`` span ``bounds[i]:bounds[i + 1]``.
    """

    names: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    def row_of_each(self) -> np.ndarray:
        """Return the row index of the text containing each phrase."""
        return np.repeat(self.rows, np.diff(self.bounds))


def fingerprint_texts(
    df: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace text columns with fingerprint columns, by default ``text`` with ``fingerprint``.

    Identical texts get identical fingerprints, nulls are treated as empty strings, and long texts
    are not truncated. All rows are preserved, including duplicates. Other columns may have any
    Arrow-compatible type and pass through unless their name matches an output column.
    """
    columns = dict(columns or {"text": "fingerprint"})
    text_exprs = {
        new: coalesce(col(old).cast("string"), lit("")) for old, new in columns.items()
    }
    df = df.withColumns(text_exprs).drop(*(columns.keys() - text_exprs.keys()))
    # Use positional column names, since Spark would parse a dot in a name as a nested field path.
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    text_cols = [positional_df.columns[df.columns.index(name)] for name in text_exprs]

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, text_cols, BATCH_BYTES // 2):
            encoded = pa.concat_arrays(
                [batch[name] for name in text_cols]
            ).dictionary_encode()
            fingerprints = pa.array(compute_fingerprints(encoded.dictionary)).take(
                encoded.indices
            )
            for i, name in enumerate(text_cols):
                field_idx = batch.schema.get_field_index(name)
                batch = batch.set_column(
                    field_idx, name, fingerprints.slice(i * len(batch), len(batch))
                )
            yield batch

    return positional_df.mapInArrow(fingerprint_partition, positional_df.schema).toDF(
        *df.columns
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of phrases two fingerprints share, from 0 to 1 (identical texts)."""
    cells = [
        regexp_extract_all(substring_index(fingerprint, ":", -1), lit("...."), 0)
        for fingerprint in (left, right)
    ]
    matches = array_compact(
        zip_with(*cells, lambda a, b: when(a != b, False).when(a != _EMPTY_CELL, True))
    )
    return aggregate(
        matches,
        array(lit(0), lit(0)),
        lambda acc, is_match: array(acc[0] + is_match.cast("int"), acc[1] + 1),
        lambda acc: coalesce(try_divide(acc[0], acc[1]), lit(1.0)),
    )


def extract_signatures(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_bytes`` bytes.

    The columns are ``doc_id``, ``level``, ``start``, ``end`` and ``name`` (the phrase hash).
    Offsets are in UTF-8 bytes. Documents that share a long passage share phrase hashes within it.
    """

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            for level_number, level in enumerate(
                parse_levels(Texts.of(batch["text"])), 1
            ):
                offsets = counts_to_offsets(level.lengths)
                is_long = level.lengths >= min_bytes
                doc_starts = np.repeat(
                    offsets[level.bounds[:-1]], np.diff(level.bounds)
                )
                yield {
                    "doc_id": batch["doc_id"].take(level.row_of_each()[is_long]),
                    "level": np.full(is_long.sum(), level_number),
                    "start": (offsets[:-1] - doc_starts)[is_long],
                    "end": (offsets[1:] - doc_starts)[is_long],
                    "name": level.names[is_long].view(np.int64),
                }

    schema = "doc_id long, level int, start long, end long, name long"
    return map_text_partitions(
        repartition_if_small(texts(docs)), extract_partition, schema
    )


def compute_fingerprints(column: pa.Array) -> list[str]:
    """Return each text's fingerprint as ``<root hash>:<sketch>``, both in hexadecimal."""
    root_hashes = np.zeros(len(column), np.uint64)
    cells = np.full(len(column) * SKETCH_CELLS, 2**64 - 1, np.uint64)
    for level in parse_levels(Texts.of(column)):
        root_hashes[level.rows] = level.names[level.bounds[:-1]]
        is_short = (level.lengths < DISTINCTIVE_BYTES).astype(np.uint64)
        # Keep the lowest bit clear so that a populated cell never equals the empty sentinel.
        ranks = is_short << np.uint64(62) | level.names >> np.uint64(16) << np.uint64(1)
        cell_idx = (level.names % np.uint64(SKETCH_CELLS)).view(np.int64)
        np.minimum.at(cells, level.row_of_each() * SKETCH_CELLS + cell_idx, ranks)
    sketches = cells.astype(">u2").reshape(len(column), SKETCH_CELLS)
    return [
        f"{root:016x}:{sketch.tobytes().hex()}"
        for root, sketch in zip(root_hashes.tolist(), sketches)
    ]


def parse_levels(batch: Texts) -> Iterator[ParseLevel]:
    """Yield parse levels bottom-up, dropping each text once it is reduced to a single phrase."""
    rows = np.flatnonzero(np.diff(batch.bounds))
    bounds = np.append(batch.bounds[rows], len(batch.data))
    level = ParseLevel(batch.data, np.ones(len(batch.data), np.int32), bounds, rows)
    while len(level.rows):
        level = _merge_blocks(_merge_runs(level))
        yield level
        counts = np.diff(level.bounds)
        if (counts == 1).any():
            is_active = np.repeat(counts > 1, counts)
            bounds = counts_to_offsets(counts[counts > 1])
            rows = level.rows[counts > 1]
            level = ParseLevel(
                level.names[is_active], level.lengths[is_active], bounds, rows
            )


def _merge_runs(level: ParseLevel) -> ParseLevel:
    """Run-length encode the symbols, since coin tossing requires adjacent symbols to differ."""
    is_boundary = np.ones(len(level.names) + 1, bool)
    np.not_equal(level.names[1:], level.names[:-1], out=is_boundary[1:-1])
    is_boundary[level.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    hashes = level.names[starts] + counts.view(np.uint64) * GOLDEN_RATIO_64
    lengths = level.lengths[starts] * counts
    return ParseLevel(
        hashes, lengths, np.searchsorted(boundaries, level.bounds), level.rows
    )


def _merge_blocks(level: ParseLevel) -> ParseLevel:
    """Merge symbols into phrases, starting a new phrase at each local maximum of the labels."""
    labels = level.names
    for _ in range(COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, level.bounds[:-1])
    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[level.bounds[1:] - 1] = False
    is_boundary[level.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    weighted = (
        level.names * _POSITION_MULTIPLIERS[concat_ranges(0, np.diff(boundaries))]
    )
    hashes, lengths = (
        np.add.reduceat(values, boundaries[:-1]) for values in (weighted, level.lengths)
    )
    return ParseLevel(
        mix64(hashes), lengths, np.searchsorted(boundaries, level.bounds), level.rows
    )


def _deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Reduce the label alphabet while keeping adjacent labels distinct.

    Each new label encodes the index and value of the lowest bit in which the old label differs
    from its predecessor.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return np.bitwise_count(lowest_bit - 1) * np.uint8(2) + (labels & lowest_bit > 0)
