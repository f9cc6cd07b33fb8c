"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by the same offset of less than one period. Two occurrences of a window therefore share
a shorter n-gram, the anchor, that starts at a cover position in both. Only anchors are hashed
across the whole corpus. Duplicate anchors are extended to the full windows that contain them, and
only those windows are compared. No pairs are generated, so the cost per occurrence of a passage
does not depend on how often it repeats.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, size, xxhash64

from fareloom.llm.batches import (
    BatchColumns,
    Texts,
    WordSpans,
    to_binary_column,
    counts_to_offsets,
    span_coverage_mask,
    flatten_list_column,
    to_list_column,
    map_text_batches,
    mix64,
    concat_ranges,
    run_starts,
    segment_indices,
    segment_sums,
    hash_ngrams,
)
from fareloom.llm.corpus import repartition_if_small, settle, texts
from fareloom.llm.exchange import PassageEntries, Exchange
from fareloom.llm.repeats import PartedTexts
from fareloom.sources.folders import temporary_folder

WINDOW_WORDS = 35
# Perfect difference sets by period: every residue is the difference of two members of the set.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Estimate used to size the anchor search's buckets; an inaccurate value only affects their size.
BYTES_PER_WORD = 5

_ROW_KEY = ["owner", "tag"]
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "removed array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class AnchorScheme:
    """The sparsest anchor sampling in which an anchor spans at least a third of the window."""

    window: int

    @property
    def period(self) -> int:
        """The modulus of the difference cover."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (self.window - period + 1) >= self.window
        )

    def anchors(self, batch: pa.RecordBatch) -> PassageEntries:
        """Return entries for the anchor n-grams, which start at cover positions."""
        words = Texts.of(batch["text"]).words()
        anchor_length = self.window - self.period + 1
        n_starts = np.maximum(words.counts() - anchor_length + 1, 0)
        cover_mask = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        starts = concat_ranges(words.bounds[:-1], n_starts)[
            cover_mask[concat_ranges(0, n_starts) % self.period]
        ]
        return _entries(batch, words, starts, anchor_length)

    def extensions(self, batch: pa.RecordBatch) -> PassageEntries:
        """Return entries for the full windows that contain an anchor listed in ``positions``."""
        words = Texts.of(batch["text"]).words()
        anchor_starts, row_indices = _resolve_word_indices(batch, words)
        min_start = np.maximum(
            anchor_starts - self.period + 1, words.bounds[row_indices]
        )
        max_start = np.minimum(
            anchor_starts, words.bounds[row_indices + 1] - self.window
        )
        is_valid = min_start <= max_start
        starts = np.flatnonzero(
            span_coverage_mask(
                min_start[is_valid], max_start[is_valid] + 1, len(words.starts)
            )
        )
        return _entries(batch, words, starts, self.window)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every run of ``window`` words that occurs more than once, within or across documents.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words joined by
    single spaces) and ``removed`` (spans of word positions, end exclusive) for every row. All
    occurrences are removed, including those in duplicate rows; heavily duplicated rows are spread
    across tasks. Nothing is removed from null, empty or short texts, and long texts are not
    truncated. A null ID is treated like any other, extra columns are ignored, and empty input
    returns no rows. Windows are considered equal if their 64-bit hashes and their buckets match.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    scheme = AnchorScheme(window)
    keyed_df = repartition_if_small(texts(docs)).withColumns(
        {"owner": coalesce("doc_id", xxhash64("text")), "tag": F.hash("text")}
    )
    anchor_density = len(DIFFERENCE_COVERS[scheme.period]) / scheme.period
    make_exchange = partial(
        Exchange,
        summarise=_group_positions_by_row,
        columns="owner long, tag int, positions array<int>",
        record_width=2,
    )
    with temporary_folder(docs.sparkSession) as folder:
        partitioned_texts = PartedTexts.of(keyed_df, _ROW_KEY, folder)
        n_anchors = partitioned_texts.n_bytes / BYTES_PER_WORD * anchor_density
        duplicate_anchors_df = settle(
            make_exchange(scheme.anchors).run(keyed_df, _ROW_KEY, n_anchors), folder
        )
        n_windows = (
            duplicate_anchors_df.agg(F.sum(size("positions"))).first()[0] or 0
        ) / anchor_density
        candidates_df = partitioned_texts.join(duplicate_anchors_df)
        duplicates_df = settle(
            make_exchange(scheme.extensions).run(candidates_df, _ROW_KEY, n_windows)
        )
    return map_text_batches(
        partitioned_texts.join(duplicates_df, "left"),
        partial(_remove_duplicate_windows, window),
        _RESULT_SCHEMA,
    )


def _entries(
    batch: pa.RecordBatch, words: WordSpans, starts: np.ndarray, length: int
) -> PassageEntries:
    hashes = words.hashes()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    row_indices = segment_indices(np.diff(np.searchsorted(starts, words.bounds)))
    tags = batch["tag"].to_numpy().astype(np.int64) << 32
    records = [
        batch["owner"].to_numpy()[row_indices],
        tags[row_indices] | (starts - words.bounds[row_indices]),
    ]
    return PassageEntries(
        keys=hash_ngrams(hashes, starts, length),
        routes=mix64(prefix_sums[starts + length] - prefix_sums[starts]),
        records=np.column_stack(records),
    )


def _group_positions_by_row(records: np.ndarray, _counts: np.ndarray) -> BatchColumns:
    owners = records[:, 0]
    tags = (records[:, 1] >> 32).astype(np.int32)
    starts = run_starts(owners, tags)
    positions = to_list_column(
        records[:, 1].astype(np.int32), np.append(starts, len(records))
    )
    return {"owner": owners[starts], "tag": tags[starts], "positions": positions}


def _resolve_word_indices(
    batch: pa.RecordBatch, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row ``positions`` as batch-wide word indices, and the row index of each."""
    positions, counts = flatten_list_column(batch["positions"])
    row_indices = segment_indices(counts)
    return words.bounds[row_indices] + positions, row_indices


def _remove_duplicate_windows(window: int, batch: pa.RecordBatch) -> BatchColumns:
    words = Texts.of(batch["text"]).words()
    starts, _ = _resolve_word_indices(batch, words)
    removed_mask = span_coverage_mask(starts, starts + window, len(words.starts))
    spans = Texts(removed_mask, words.bounds).words(inside=removed_mask)
    row_offsets = np.repeat(words.bounds[:-1], spans.counts())
    span_bounds = [spans.starts - row_offsets, spans.ends - row_offsets]
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts(),
        "n_removed": segment_sums(removed_mask, words.bounds, np.int64),
        "kept_text": _joined(words, ~removed_mask),
        "removed": to_list_column(
            pa.StructArray.from_arrays(span_bounds, ["start", "end"]), spans.bounds
        ),
    }


def _joined(words: WordSpans, keep_mask: np.ndarray) -> pa.Array:
    """Join each text's words selected by ``keep_mask`` with single spaces."""
    bounds = counts_to_offsets(segment_sums(keep_mask, words.bounds, np.int64))
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask]
    has_leading_space = np.ones(len(starts) + 1, bool)
    has_leading_space[bounds] = False
    lengths = ends - starts + has_leading_space[1:]
    data = words.data[concat_ranges(starts, lengths)]
    byte_offsets = counts_to_offsets(lengths)
    data[byte_offsets[has_leading_space] - 1] = ord(" ")
    return to_binary_column(data, byte_offsets[bounds]).view(pa.string())
