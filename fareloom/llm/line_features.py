"""Numeric features for lines of text, independent of vocabulary and language."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fareloom.llm.batches import (
    Texts,
    is_first_occurrence,
    concat_ranges,
    segment_indices,
    segment_sums,
    hash_ngrams,
)

# Byte classes, numbered from 1. Class 0 covers all other bytes: symbols and control characters.
_BYTE_CLASSES = {
    "blank": string.whitespace.encode(),
    "small": string.ascii_lowercase.encode(),
    "capital": string.ascii_uppercase.encode(),
    "foreign": bytes(range(128, 256)),
    "digit": string.digits.encode(),
    "stop": b".?",
    "pause": b",;:'\"()-",
    "shout": b"!",
}
_BYTE_CLASS_IDS = {name: class_id for class_id, name in enumerate(_BYTE_CLASSES, 1)}
_BYTE_CLASS_LOOKUP = np.array(
    [
        sum(
            _BYTE_CLASS_IDS[name]
            for name in _BYTE_CLASSES
            if byte in _BYTE_CLASSES[name]
        )
        for byte in range(256)
    ],
    np.uint8,
)
# Word count breakpoints for the line length and document length features.
_WORD_COUNT_THRESHOLDS = np.array([2, 4, 8, 16, 32, 64])
# Lines scored per block, which bounds the memory used by line and neighbour features.
BLOCK_LINES = 2**13


class LineFeatures(NamedTuple):
    """Features of the non-blank lines. The lines of text ``i`` span ``bounds[i]:bounds[i + 1]``.

    ``own`` holds line-level features and ``setting`` holds document context features.
    """

    own: np.ndarray
    setting: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def alone(self) -> np.ndarray:
        """Return the line-level and document context features, without neighbour features."""
        return np.hstack([self.own, self.setting])

    def with_neighbours(self, block: slice = slice(None)) -> np.ndarray:
        """Return the ``alone`` features plus feature deltas for the previous and next lines."""
        line_idx = np.arange(*block.indices(len(self.own)))
        features = self.own[block]
        next_doc_idx = np.searchsorted(self.bounds, line_idx, side="right")
        prev_idx = np.maximum(line_idx - 1, self.bounds[next_doc_idx - 1])
        next_idx = np.minimum(line_idx + 1, self.bounds[next_doc_idx] - 1)
        return np.hstack(
            [
                features,
                self.setting[block],
                self.own[prev_idx] - features,
                self.own[next_idx] - features,
            ]
        )

    def weighed(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``with_neighbours() @ weights`` block by block."""
        scores = np.empty(len(self.own))
        for start in range(0, len(scores), BLOCK_LINES):
            block = slice(start, start + BLOCK_LINES)
            scores[block] = self.with_neighbours(block) @ weights
        return scores


def extract_line_features(column: pa.Array) -> LineFeatures:
    """Extract features for every non-blank line in a text column."""
    texts = Texts.of(column)
    words = texts.words()
    words_after_newline = np.searchsorted(
        words.starts, np.flatnonzero(texts.data == ord("\n"))
    )
    line_word_bounds = np.union1d(words_after_newline, words.bounds)
    bounds = np.searchsorted(line_word_bounds, words.bounds)
    n_words = np.diff(line_word_bounds)
    n_lines = np.diff(bounds)

    byte_classes = _BYTE_CLASS_LOOKUP[texts.data]
    word_lengths = words.ends - words.starts
    n_bytes = segment_sums(word_lengths, line_word_bounds)
    line_byte_bounds = np.append(words.starts, len(byte_classes))[line_word_bounds]
    byte_ratios = [
        segment_sums(byte_classes == class_id, line_byte_bounds, np.int32) / n_bytes
        for class_id in range(len(_BYTE_CLASSES) + 1)
        if class_id != _BYTE_CLASS_IDS["blank"]
    ]

    hashes = words.hashes()
    word_positions = concat_ranges(0, words.counts())
    trigrams = hash_ngrams(
        np.append(np.zeros(2, np.uint64), hashes), np.arange(len(hashes)), 3
    )
    trigrams = np.where(word_positions < 2, word_positions.astype(np.uint64), trigrams)
    first_byte_class = byte_classes[words.starts]
    last_byte_class = byte_classes[words.ends - 1]
    word_flags = [
        word_lengths <= 3,
        word_lengths >= 16,
        first_byte_class == 0,
        first_byte_class == _BYTE_CLASS_IDS["capital"],
        last_byte_class == 0,
        (hashes == np.roll(hashes, 1)) & (word_positions > 0),
        ~is_first_occurrence(hashes, segment_indices(n_words)),
        ~is_first_occurrence(trigrams, segment_indices(words.counts())),
    ]
    word_ratios = [
        segment_sums(flag, line_word_bounds, np.int32) / n_words for flag in word_flags
    ]

    line_features = [
        *byte_ratios,
        *word_ratios,
        np.minimum(n_bytes / n_words, 20) / 20,
        first_byte_class[line_word_bounds[:-1]] == _BYTE_CLASS_IDS["capital"],
        last_byte_class[line_word_bounds[1:] - 1] == _BYTE_CLASS_IDS["stop"],
        _short_line_features(n_words),
    ]
    line_positions = concat_ranges(0, n_lines)
    context_features = [
        np.ones(len(n_words)),
        line_positions == 0,
        line_positions == np.repeat(n_lines, n_lines) - 1,
        _short_line_features(np.repeat(words.counts(), n_lines)),
    ]
    return LineFeatures(
        _to_feature_matrix(line_features),
        _to_feature_matrix(context_features),
        n_bytes + n_words,
        bounds,
    )


def _short_line_features(n_words: np.ndarray) -> np.ndarray:
    """Return a log-scale ramp per threshold, from 1 at half the threshold to 0 at the threshold."""
    return np.clip(np.log2(_WORD_COUNT_THRESHOLDS / n_words[:, None]), 0, 1)


def _to_feature_matrix(columns: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([column.astype(np.float32) for column in columns])
