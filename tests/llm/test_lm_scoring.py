"""Test document scoring, and check the GRU against a reference loop and numerical gradients."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fareloom.llm import corpus, gru, lm_scoring, plans
from fareloom.sources.folders import stage
from tests.builders import values
from tests.llm.corpora import (
    sort_rows,
    tokenize_lowercase,
    make_documents,
    make_edge_case_rows,
    random_text,
)

COLUMNS = ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture
def network():
    template = gru.Network.untrained(np.ones((3, 4)), width=5, seed=0)
    return template.shaped(
        np.random.default_rng(1).normal(0, 0.5, template.flat().size)
    )


def reference_sequence_score(network, units):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(5), 0
    for previous, unit in zip([gru.END_UNIT, *units], units):
        input_proj = network.inputs[:, previous]
        hidden_proj = state @ network.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(unit, 4)
        total += log_softmax(state @ network.class_weights + network.class_bias)[
            class_id
        ]
        total += log_softmax(
            state @ network.unit_weights[class_id] + network.unit_bias[class_id]
        )[index_in_class]
    return total


def reference_scores(rows, is_held_out):
    doc_tokens = [[*tokenize_lowercase(row["text"]), None] for row in rows]
    held_out_flags = [is_held_out(row["doc_id"]) for row in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(doc_tokens, held_out_flags)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    result = []
    for row, tokens, held_out in zip(rows, doc_tokens, held_out_flags):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        result.append(
            (row["doc_id"], held_out, len(tokens), n_known, counts.total(), score)
        )
    return [
        (*row[:5], pytest.approx(row[5], rel=1e-9, abs=1e-9))
        for row in sort_rows(result)
    ]


def test_batched_windowed_likelihoods_match_full_document_reference(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "LANE_TOKENS", 50)
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 12, n), gru.END_UNIT] for n in (0, 3, 31, 32, 200, 0, 7, 64)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    actual = gru.log_likelihoods(
        network, np.concatenate(sequences).astype(np.uint16), offsets
    )
    assert actual == pytest.approx(
        [reference_sequence_score(network, sequence) for sequence in sequences]
    )


def test_backpropagation_matches_numeric_gradients(network):
    sequences = [[5, 9, 2, 0], [11, 5, 0]]
    targets = np.concatenate(sequences)[:, None]
    inputs = np.roll(targets, 1)
    gradients = gru.backward(
        network, gru.forward(network, inputs, np.zeros((1, 5))), inputs, targets
    )

    def loss(vector):
        return -sum(
            reference_sequence_score(network.shaped(vector), sequence)
            for sequence in sequences
        )

    params = network.flat()
    numeric_gradients = [
        (loss(params + d) - loss(params - d)) / 2e-6 for d in 1e-6 * np.eye(len(params))
    ]
    assert gradients.flat() == pytest.approx(numeric_gradients, abs=1e-6)


def test_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_folder, sample_documents
):
    scored_df = plans.document_likelihoods(spark, sample_folder)
    rows = sample_documents.to_dict("records")
    expected = reference_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
    )
    assert values(scored_df, *COLUMNS) == expected
    held_out = scored_df.where("held_out").toPandas()
    assert (
        held_out.score > held_out.base_score
    ).mean() > 0.95 and held_out.score.max() < 0


def test_score_depends_on_word_order_and_probabilities_sum_to_at_most_one(docs):
    words = "a b c d e f".split()
    eval_texts = [" ".join(words), " ".join(reversed(words)), "", "new", *words]
    rows = make_documents(eval_texts + [" ".join(words)] * 600)
    scored_df = lm_scoring.score_documents(docs(rows), col("doc_id") < len(eval_texts))
    scores = values(scored_df.where("held_out"), "doc_id", "base_score", "score")
    assert (
        scores[0][1] == pytest.approx(scores[1][1]) and scores[0][2] > scores[1][2] + 5
    )
    assert 0.5 < sum(10 ** row[2] for row in scores) <= 1


def test_scoring_with_trained_model_matches_held_out_scoring(docs):
    rows = make_documents(
        [None, "never seen", *(random_text(n, 30, 40) for n in range(60))]
    )
    model = lm_scoring.train_model(docs(rows[5:]))
    actual = values(lm_scoring.score_with_model(docs(rows[:5]), model))
    scored_df = lm_scoring.score_documents(docs(rows), col("doc_id") < 5)
    expected = values(scored_df.where("held_out").drop("held_out"))
    assert actual == [pytest.approx(row) for row in expected]


def test_scores_are_independent_of_file_layout_and_partitioning(
    spark, docs, tmp_path, monkeypatch
):
    rows = (
        make_documents([random_text(n, 80, 60) for n in range(200)])
        + [{"text": random_text(0, 9, 60)}] * 100
    )
    config = lm_scoring.TrainingConfig(warm_up_tokens=2000, shard_tokens=1500)
    scores_per_run = []
    for n_files in (1, 5):
        staged_df = stage(docs(rows).repartition(n_files), str(tmp_path))
        scored_df = lm_scoring.score_documents(staged_df, col("doc_id") < 20, config)
        scores_per_run.append(
            [score for _, score in values(scored_df, "doc_id", "score")]
        )
        monkeypatch.setattr(corpus, "MAX_SPREAD_BYTES", 0)
    assert scores_per_run[0] == pytest.approx(scores_per_run[1])


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    encoded_df = spark.range(1003).select(
        lit(1).alias("doc_id"), lit(b"\0\0").alias("units")
    )
    shards_df = lm_scoring._assign_shards(encoded_df, 0, 1, 10)
    assert values(shards_df, "shard") == list(range(10))
    assert values(shards_df, "copies") == [100] * 7 + [101] * 3


def test_score_combines_unit_likelihood_with_word_probability_within_unit(docs):
    texts = [random_text(n, 30, 40) for n in range(40)]
    config = lm_scoring.TrainingConfig(width=5, n_classes=3, class_size=4)
    model = lm_scoring.train_model(docs(make_documents(texts)), config)
    counts = Counter(word for text in texts for word in tokenize_lowercase(text))
    words = [*counts, "unseen"]
    single_word_df = docs(make_documents(words)).select(
        "doc_id", "text", lit(True).alias("held_out")
    )
    encoded = values(
        lm_scoring._encode(single_word_df, model.vocabulary), "doc_id", "units"
    )
    unit_by_word = {word: units[0] for word, (_, units) in zip(words, encoded)}
    oov_units = {*model.vocabulary.endings, model.vocabulary.other_unit}

    def reference_score(text):
        units = [unit_by_word[word] for word in tokenize_lowercase(text)]
        score = reference_sequence_score(
            model.network, [*units, gru.END_UNIT]
        ) / math.log(10)
        for word, unit in zip(tokenize_lowercase(text), units):
            mass = sum(
                n + 0.5 for other, n in counts.items() if unit_by_word[other] == unit
            )
            score += math.log10(
                (counts[word] + 0.5) / (mass + 0.5 * (unit in oov_units))
            )
        return score

    eval_texts = ["", "UNSEEN", texts[0], random_text("other", 200, 40)]
    actual = values(
        lm_scoring.score_with_model(docs(make_documents(eval_texts)), model),
        "doc_id",
        "score",
    )
    assert [score for _, score in actual] == pytest.approx(
        [*map(reference_score, eval_texts)], rel=1e-5
    )


@pytest.mark.usefixtures("in_small_parts")
def test_rare_words_and_edge_case_rows_are_counted_exactly(docs):
    rows = (
        make_documents([f"The THE {random_text(n, 50, 9000)}" for n in range(40)])
        + make_edge_case_rows()
    )
    config = lm_scoring.TrainingConfig(warm_up_tokens=2000)
    scored_df = lm_scoring.score_documents(
        docs(rows), col("doc_id").between(0, 9), config
    )
    assert values(scored_df, *COLUMNS) == reference_scores(
        rows, lambda doc_id: doc_id in range(10)
    )
    assert all(-math.inf < score < 0 for score in values(scored_df, "score"))


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_empty_training_set_has_no_known_tokens(docs, texts):
    scored_df = lm_scoring.score_documents(docs(make_documents(texts)), lit(True))
    assert values(scored_df, *COLUMNS) == reference_scores(
        make_documents(texts), lambda _: True
    )
