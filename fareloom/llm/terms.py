"""Case-insensitive tokenization of text in any script.

A term is a run of letters, marks and digits, so any punctuation or whitespace is a delimiter. In
scripts written without spaces, a run can span a whole sentence, so those runs are tokenized into
overlapping character bigrams.
"""

import unicodedata

import numpy as np

from fareloom.llm.batches import (
    Texts,
    WordSpans,
    is_ascii_letter,
    is_digit,
    concat_ranges,
)

# Unicode character name prefixes of the scripts that have no spaces between words.
UNSPACED_SCRIPTS = (
    *("CJK", "IDEOGRAPHIC", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA"),
    *("THAI", "LAO", "KHMER", "MYANMAR"),
)

_SEPARATOR, _SPACED, _UNSPACED = range(3)
_MAX_CHARACTER_BYTES = 4


def tokenize_terms(batch: Texts) -> WordSpans:
    """Return all term spans, sorted by start offset. They index a lowercased copy of the batch."""
    spaced, unspaced = split_script_runs(batch)
    if not len(unspaced.starts):
        return spaced
    bigram_starts, bigram_ends = _find_character_bigrams(unspaced)
    starts = np.sort(np.append(spaced.starts, bigram_starts))
    ends = np.sort(np.append(spaced.ends, bigram_ends))
    return WordSpans(spaced.data, starts, ends, np.searchsorted(starts, batch.bounds))


def split_script_runs(batch: Texts) -> tuple[WordSpans, WordSpans]:
    """Return the runs in spaced and unspaced scripts separately. Invalid UTF-8 ends a run."""
    lowered = batch.lowered()
    byte_classes = (is_ascii_letter(batch.data) | is_digit(batch.data)).view(np.uint8)
    _normalise_non_ascii(lowered, byte_classes)
    empty = np.zeros(0, np.int64)
    unspaced = WordSpans(lowered.data, empty, empty, np.zeros_like(batch.bounds))
    if byte_classes.max(initial=0) == _UNSPACED:
        unspaced = lowered.words(byte_classes == _UNSPACED)
    return lowered.words(byte_classes == _SPACED), unspaced


def _normalise_non_ascii(batch: Texts, byte_classes: np.ndarray) -> None:
    """Case-fold multi-byte characters and set the class of their bytes, both in place."""
    data = batch.data
    lead_offsets = np.flatnonzero(batch.data >= 0xC0)
    text_ends = batch.bounds[np.searchsorted(batch.bounds, lead_offsets, side="right")]
    sizes = np.minimum(
        2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0),
        text_ends - lead_offsets,
    )
    byte_mask = np.arange(_MAX_CHARACTER_BYTES) < sizes[:, None]
    offsets = concat_ranges(lead_offsets, sizes)
    packed = np.zeros(byte_mask.shape, np.uint8)
    packed[byte_mask] = data[offsets]
    distinct, inverse = np.unique(
        packed.view(np.uint32).reshape(-1), return_inverse=True
    )

    bytes_dtype = f"S{_MAX_CHARACTER_BYTES}"
    classified = [
        _classify_character(encoded) for encoded in distinct.view(bytes_dtype).tolist()
    ]
    classes = np.repeat(
        np.array([char_class for char_class, _ in classified], np.uint8)[inverse], sizes
    )
    folded_bytes = np.array([folded for _, folded in classified], bytes_dtype)[
        inverse
    ].view(np.uint8)
    in_term = classes != _SEPARATOR
    byte_classes[offsets[in_term]] = classes[in_term]
    data[offsets[in_term]] = folded_bytes[byte_mask.reshape(-1)][in_term]


def _classify_character(encoded: bytes) -> tuple[int, bytes]:
    """Return a character's class and its bytes, case-folded if that preserves the byte length."""
    character = encoded.decode(errors="replace")[0]
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR, encoded
    char_class = (
        _UNSPACED
        if unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS)
        else _SPACED
    )
    folded = character.casefold().encode()
    return char_class, folded if len(folded) == len(encoded) else encoded


def _find_character_bigrams(runs: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of all character bigrams and single-character runs."""
    offsets = concat_ranges(runs.starts, runs.ends - runs.starts)
    starts = offsets[runs.data[offsets] >= 0xC0]
    run_indices = np.searchsorted(runs.starts, starts, side="right") - 1
    padded_starts = np.append(starts, [len(runs.data)] * 2)
    is_term_start = (padded_starts[1:-1] < runs.ends[run_indices]) | (
        starts == runs.starts[run_indices]
    )
    return (
        starts[is_term_start],
        np.minimum(padded_starts[2:], runs.ends[run_indices])[is_term_start],
    )
