"""Test locally consistent parsing and fingerprint-based text similarity."""

from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import fingerprints
from fareloom.llm.batches import GOLDEN_RATIO_64, Texts, mix64
from tests.builders import values
from tests.llm.corpora import make_documents, make_edge_case_rows, random_text


def reference_levels(text):
    """Parse the text symbol by symbol and return each level's phrases as (hash, length) pairs."""

    def hash64(number):
        return int(mix64(np.array([number % 2**64], np.uint64))[0])

    def coin_toss_label(label, previous_label):
        bit_index = next(
            bit for bit in range(64) if (label ^ previous_label) >> bit & 1
        )
        return 2 * bit_index + (label >> bit_index & 1)

    def merge_block(block):
        weighted_sum = sum(
            symbol * (hash64(position) | 1)
            for position, (symbol, _) in enumerate(block, 1)
        )
        return hash64(weighted_sum), sum(length for _, length in block)

    phrases, levels = [(byte, 1) for byte in text.encode()], []
    while len(phrases) > bool(levels):
        runs = [(*phrase, len(list(run))) for phrase, run in groupby(phrases)]
        symbols = [
            ((symbol + n * int(GOLDEN_RATIO_64)) % 2**64, n * length)
            for symbol, length, n in runs
        ]
        labels = [symbol for symbol, _ in symbols]
        for _ in range(fingerprints.COIN_TOSS_ROUNDS):
            labels = list(map(coin_toss_label, labels, [labels[0] ^ 1, *labels]))
        interior = range(1, len(labels) - 1)
        boundaries = [
            0,
            *(i for i in interior if labels[i - 1] < labels[i] > labels[i + 1]),
            None,
        ]
        levels.append(
            phrases := [
                merge_block(symbols[start:end])
                for start, end in zip(boundaries, boundaries[1:])
            ]
        )
    return levels


@pytest.mark.parametrize(
    "text", ["", "a", "aaab", "é𝔸" * 40, random_text(1, 400, 30)], ids=len
)
def test_parse_matches_reference(text):
    levels = fingerprints.parse_levels(Texts.of(pa.array([text])))
    actual = [
        list(zip(level.names.tolist(), level.lengths.tolist())) for level in levels
    ]
    assert actual == reference_levels(text)


def test_each_level_covers_full_text_and_halves_phrase_count():
    rng = Random(0)
    texts = ["".join(rng.choices("abc", k=n)) for n in range(1, 99)] + [
        "ab" * 300,
        "a" * 500,
    ]
    sizes = np.array([len(text) for text in texts])
    previous_counts = sizes.copy()
    for level in fingerprints.parse_levels(Texts.of(pa.array(texts))):
        assert (
            np.add.reduceat(level.lengths, level.bounds[:-1]) == sizes[level.rows]
        ).all()
        assert (np.diff(level.bounds) <= (previous_counts[level.rows] + 1) // 2).all()
        previous_counts[level.rows] = np.diff(level.bounds)
    assert (previous_counts == 1).all()


def test_fingerprints_are_unique_per_text_and_independent_of_batching():
    rng = Random(1)
    texts = sorted({"".join(rng.choices("ab\0", k=n % 14)) for n in range(900)})
    batched = fingerprints.compute_fingerprints(pa.array(texts))
    assert batched == [
        fingerprints.compute_fingerprints(pa.array([text]))[0] for text in texts
    ]
    assert len(set(batched)) == len(texts)


def test_interior_signatures_are_independent_of_passage_offset(docs):
    passage = random_text("passage", 500)
    prefixes = ["", "x", "é" * 7, random_text("lead", 123)]
    rows = make_documents(
        [prefix + passage + random_text(prefix, 20) for prefix in prefixes]
    )
    signatures = (
        fingerprints.extract_signatures(docs(rows), min_bytes=1)
        .where("level <= 3")
        .toPandas()
    )
    signatures["start"] -= [len(prefixes[n].encode()) for n in signatures.doc_id]
    interior = signatures[signatures.start.between(300, len(passage) - 300)]
    doc_counts = interior.groupby(["level", "start", "name"]).size()
    assert len(doc_counts) > 500 and set(doc_counts) == {len(prefixes)}


def test_similarity_approximates_fraction_of_shared_text(spark):
    text = random_text(1, 600)
    others = [
        text,
        f"shifted {text}",
        random_text(1, 400) + random_text(2, 200),
        random_text(3, 600),
        None,
    ]
    pairs = [(n, text, other) for n, other in enumerate(others)] + [(5, "", None)]
    pairs_df = spark.createDataFrame(pairs, "n int, a string, b string")
    fingerprints_df = fingerprints.fingerprint_texts(pairs_df, {"a": "a", "b": "of_b"})
    similarities = [
        row[1]
        for row in values(
            fingerprints_df.select(
                "n", fingerprints.fingerprint_similarity("a", "of_b")
            )
        )
    ]
    assert (
        similarities == pytest.approx([1, 1, 0.5, 0, 0, 1], abs=0.15)
        and similarities[0] == 1
    )


def test_edge_case_rows_keep_columns_and_equal_texts_share_fingerprint(docs):
    input_df = docs(make_edge_case_rows()).withColumnRenamed("score", "fingerprint")
    fingerprints_df = fingerprints.fingerprint_texts(input_df)
    assert fingerprints_df.columns == input_df.drop("text").columns
    actual = values(fingerprints_df, "fingerprint")
    assert len(actual) == len(make_edge_case_rows())
    assert len(set(actual)) == len({row["text"] or "" for row in make_edge_case_rows()})


def test_empty_input_has_no_fingerprints(docs):
    assert fingerprints.fingerprint_texts(docs([])).collect() == []
    assert fingerprints.extract_signatures(docs(make_documents([None]))).collect() == []
