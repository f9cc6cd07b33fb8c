"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of each distinct word.

A byte-level BPE pre-tokenizes text with a fixed regex and never merges across those boundaries.
Splitting a text where that regex is guaranteed to split therefore yields the same ids.
"""

import json

import numpy as np
import pyarrow as pa

from fareloom.llm.batches import (
    Texts,
    to_binary_column,
    counts_to_offsets,
    is_ascii_letter,
    is_whitespace,
    concat_ranges,
    segment_sums,
    hash_spans,
)

# Cache capacity, in words and in token ids.
CACHE_SLOTS = 2**21
CACHE_IDS = 2**23
# Number of words passed to the tokenizer as a single input.
WORDS_PER_CALL = 256

# Two- and three-byte UTF-8 characters with a lead byte at or above these are never whitespace.
_NON_SPACE_2_BYTE_LEAD = 0xC3
_NON_SPACE_3_BYTE_LEAD = 0xE4


def supports_word_caching(definition: str) -> bool:
    """Return whether the tokenizer JSON is a plain byte-level BPE, whose words can be cached."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(map(_is_split_safe, config["added_tokens"]))
    )


def _is_split_safe(added: dict) -> bool:
    content = added["content"]
    has_inner_boundary = _find_word_boundaries(Texts.of(pa.array([content]))).size > 2
    return content.isascii() and not (
        has_inner_boundary or added["lstrip"] or added["rstrip"]
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets where texts can safely be split.

    These are text boundaries, whitespace after a character known not to be whitespace, and periods
    or commas after an ASCII letter.
    """
    data = texts.data
    ends_non_space = data - np.uint8(33) < 94
    ends_non_space[1:] |= data[:-1] >= _NON_SPACE_2_BYTE_LEAD
    ends_non_space[2:] |= data[:-2] >= _NON_SPACE_3_BYTE_LEAD
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_non_space[:-1] & is_whitespace(data[1:])) | (
        is_ascii_letter(data[:-1]) & is_period_or_comma[1:]
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes whole texts with any tokenizer, without caching."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids = [self._ids(text, in_words=False) for text in column.to_pylist()]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def _ids(self, text: str | list[str], in_words: bool) -> np.ndarray:
        # Pass one input per call so that the tokenizer only uses this task's core.
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text], in_words, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class CachingEncoder(Encoder):
    """Encoder with a direct-mapped cache keyed by word hash. Requires ``supports_word_caching``."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._clear(CACHE_IDS)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(column)
        if self.n_ids + len(texts.data) > len(self.ids):
            self._clear(max(CACHE_IDS, len(texts.data)))
        boundaries = _find_word_boundaries(texts)
        hashes = hash_spans(texts.data, boundaries[:-1], boundaries[1:]).view(np.int64)
        entries = self.slots.take(hashes & (CACHE_SLOTS - 1), axis=0)
        misses = np.flatnonzero(entries[:, 0] != hashes)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            words = to_binary_column(texts.data, boundaries).take(misses[first_indices])
            new_entries = np.column_stack([new_hashes, self._learn(words)])
            entries[misses] = new_entries[inverse]
            self.slots[new_hashes & (CACHE_SLOTS - 1)] = new_entries
        starts = entries[:, 1] >> 32
        counts = entries[:, 1] & (2**32 - 1)
        tokens_per_text = segment_sums(
            counts, np.searchsorted(boundaries, texts.bounds)
        )
        return self.ids[concat_ranges(starts, counts)], tokens_per_text

    def _clear(self, capacity: int) -> None:
        self.slots = np.zeros((CACHE_SLOTS, 2), np.int64)
        self.ids, self.n_ids = np.zeros(capacity, np.uint32), 0

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode the words, cache their ids and return ``offset << 32 | count`` for each word."""
        strings = words.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunk_starts = range(0, len(strings), WORDS_PER_CALL)
        ids = np.concatenate(
            [
                self._ids(strings[start : start + WORDS_PER_CALL], True)
                for start in chunk_starts
            ]
        )
        token_offsets = counts_to_offsets(self.token_bytes[ids])
        id_offsets = self.n_ids + np.searchsorted(token_offsets, Texts.of(words).bounds)
        self.ids[self.n_ids : self.n_ids + len(ids)] = ids
        self.n_ids += len(ids)
        return id_offsets[:-1] << 32 | np.diff(id_offsets)
