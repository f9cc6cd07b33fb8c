"""Test language identification on held-out documents, short texts, unseen scripts and edge cases."""

import re
import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import octet_length

from fareloom.llm import language_id, plans
from fareloom.llm.corpus import bounded_sample
from fareloom.llm.language_id import TrainingConfig
from tests.builders import values
from tests.llm.corpora import (
    make_invalid_utf8_documents,
    make_documents,
    make_edge_case_rows,
)

# Syllables for three synthetic languages. The first two partially overlap.
SYLLABLES = {
    "ka": "ka mi ro tu na se",
    "lo": "lo pe ro tu na vi",
    "жи": "жи ла до ре му",
}
FAST_TRAINING = TrainingConfig(bucket_bits=14, min_steps=150)


def random_language_text(language, seed, n_words):
    rng = Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model():
    rows = [
        {"lang": lang, "text": random_language_text(lang, n, 80)}
        for lang in SYLLABLES
        for n in range(60)
    ]
    return language_id.fit_identifier(pa.Table.from_pylist(rows), FAST_TRAINING)


def test_identifies_languages_of_held_out_documents(
    spark, sample_folder, sample_documents
):
    predictions = (
        plans.document_languages(spark, sample_folder)
        .toPandas()
        .merge(sample_documents)
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(model):
    labels = np.array(["ka", "lo"] * 500)
    words = pa.array(
        [random_language_text(lang, 1000 + n, 1) for n, lang in enumerate(labels)]
    )
    predictions = language_id.predict(model, words)
    is_correct = predictions["lang_pred"] == labels
    assert is_correct.mean() < 0.93 and predictions["score"].mean() == pytest.approx(
        is_correct.mean(), abs=0.06
    )
    assert (
        predictions["accepted"].mean() > 0.5
        and is_correct[predictions["accepted"]].mean() > 0.95
    )


def test_unknown_script_is_rejected_and_prediction_uses_full_text(model):
    texts = [
        "ενα δυο τρια " * 50,
        f"{random_language_text('ka', 1, 300)} {random_language_text('жи', 1, 3000).upper()}",
    ]
    predictions = language_id.predict(model, pa.array(texts))
    assert (
        predictions["accepted"].tolist() == [False, True]
        and predictions["lang_pred"][1] == "жи"
    )


def test_evidence_is_independent_of_block_boundaries(model, monkeypatch):
    texts = pa.array(
        [
            random_language_text("ka", 1, 40),
            "",
            random_language_text("жи", 2, 3),
            "a",
            random_language_text("lo", 3, 90),
        ]
    )
    baseline = model.evidence(texts)
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 7)
    for actual, expected in zip(model.evidence(texts), baseline):
        assert actual == pytest.approx(expected, abs=1e-4)


def test_training_and_prediction_tolerate_invalid_utf8(spark):
    input_df = make_invalid_utf8_documents(spark)
    result_df = language_id.identify_languages(
        input_df, language_id.train_identifier(input_df, FAST_TRAINING)
    )
    assert values(result_df, "doc_id", "lang_pred") == [(0, "xx"), (1, "und")]


def test_training_sample_includes_rare_language(docs):
    rows = make_documents(
        [random_language_text("ka", n, 30) for n in range(300)], lang="ka"
    )
    rows.append(
        {"doc_id": 999, "text": random_language_text("жи", 0, 30), "lang": "жи"}
    )
    trained_model = language_id.train_identifier(
        docs(rows), TrainingConfig(max_docs=6, min_steps=20)
    )
    assert trained_model.languages == ["ka", "жи"]


@pytest.mark.parametrize("max_bytes", [40_000, 200_000])
def test_learns_every_language_when_texts_exceed_sample_budget(docs, max_bytes):
    langs = [*SYLLABLES] * 3
    rows = make_documents(
        [random_language_text(lang, n, 20_000) for n, lang in enumerate(langs)]
    )
    input_df = docs([row | {"lang": lang} for row, lang in zip(rows, langs)])
    trained_model = language_id.train_identifier(
        input_df, replace(FAST_TRAINING, max_bytes=max_bytes)
    )
    result_df = language_id.identify_languages(input_df, trained_model)
    assert values(result_df, "doc_id", "lang_pred") == list(enumerate(langs))


def test_sample_stratifies_byte_budget_and_draws_excerpts_across_long_text(docs):
    rows = make_documents(["a" * 100_000 + "é" * 50_000, "short"], lang="long")
    rows += make_documents(
        [f"{n:0100}" for n in range(900)], lang="many"
    ) + make_documents(["x"], lang="rare")
    input_df = docs(rows).select("doc_id", "text", "lang")
    sample = bounded_sample(
        input_df, octet_length("text"), 500, 20_001, "lang"
    ).toPandas()
    text_by_lang = sample.groupby("lang").text.sum()
    sizes = {lang: len(text.encode()) for lang, text in text_by_lang.items()}
    assert sizes == pytest.approx(
        {"long": 10_000, "many": 10_000, "rare": 1}, rel=0.005
    )
    assert (
        "short" in text_by_lang["long"]
        and min(map(text_by_lang["long"].count, "aé")) > 1500
    )


def test_logits_match_reference_subword_average(model):
    def hash_to_bucket(subword):
        state = (subword[0] + 1) * 0x9E3779B1 % 2**32
        for byte in subword[1:]:
            state = ((state ^ state >> 15) + byte + 1) * 0x9E3779B1 % 2**32
        return state >> 32 - FAST_TRAINING.bucket_bits

    def reference_logits(text):
        words = [
            b"\0" + word.encode() + b"\0"
            for word in re.findall("[a-zа-я]+", text.lower())
        ]
        subwords = [
            w[i - n : i]
            for w in words
            for n in range(2, 6)
            for i in range(n, len(w) + 1)
        ]
        vectors = model.vectors[
            [bucket for bucket in map(hash_to_bucket, subwords) if bucket]
        ]
        return vectors.mean(axis=0)[:-1] @ model.weights

    texts = [
        "a",
        "Kami-ROTU, 12 x",
        random_language_text("жи", 7, 50).title(),
        random_language_text("lo", 8, 200),
    ]
    expected = np.array([reference_logits(text) for text in texts])
    assert model.evidence(pa.array(texts))[0] == pytest.approx(expected, abs=1e-4)


def test_tie_is_broken_by_language_name_and_rejected(model):
    predictions = language_id.predict(
        model._replace(weights=0 * model.weights), pa.array(["lope"])
    )
    assert [column[0] for column in predictions.values()] == [
        "ka",
        pytest.approx(1 / 3),
        False,
    ]


def test_edge_case_rows_get_only_trained_language_unless_without_letters(docs):
    input_df = docs([*make_edge_case_rows(), {"doc_id": 1, "text": "12 € … ²"}])
    result_df = language_id.identify_languages(
        input_df, language_id.train_identifier(input_df, FAST_TRAINING)
    )
    assert values(result_df, "lang_pred", "score") == [("und", 0)] * 6 + [("xx", 1)] * 9


def test_empty_training_set_predicts_undetermined(docs):
    untrained_model = language_id.train_identifier(docs([]))
    result_df = language_id.identify_languages(
        docs(make_documents(["word"])), untrained_model
    )
    assert values(result_df) == [(0, "und", 0, False)]
    assert language_id.identify_languages(docs([]), untrained_model).collect() == []
