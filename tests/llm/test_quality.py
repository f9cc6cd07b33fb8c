"""Tests for the CRF against brute force, and for the classifier on held-out and edge-case data."""

from itertools import product
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from fareloom.llm import crf, line_features, plans, quality
from fareloom.llm.corpus import read_documents, read_labels
from tests.builders import values
from tests.llm.corpora import make_documents, make_edge_case_rows

LABEL_SCHEMA = "doc_id long, quality int"


def sentence(seed, mark=""):
    """Generate a random sentence. A non-empty `mark` is appended to each word to simulate junk."""
    rng = Random(seed)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(12)]
    return " ".join(word + mark for word in words).capitalize() + "."


@pytest.mark.parametrize("swept_items", [0, 2, 100])
def test_marginals_likelihood_and_gradient_match_brute_force(monkeypatch, swept_items):
    monkeypatch.setattr(crf, "SWEPT_ITEMS", swept_items)
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 1, 5, 7])
    features = rng.normal(size=(7, 3))
    theta = rng.normal(size=4)
    labellings = np.array(list(product([0, 1], repeat=7)))
    n_agreements = sum(labellings[:, i] == labellings[:, i + 1] for i in (1, 2, 3, 5))
    feature_sums = np.column_stack([labellings @ features, n_agreements])
    probabilities = np.exp(feature_sums @ theta) / np.exp(feature_sums @ theta).sum()

    params = crf.CrfParams(theta[:3], theta[3])
    chains = crf.Chains(bounds)
    assert params.marginals(features, bounds) == pytest.approx(
        probabilities @ labellings
    )
    loss, gradient = crf.negative_log_likelihood(
        params, features, labellings[45], chains
    )
    assert loss == pytest.approx(-np.log(probabilities[45]))
    assert gradient == pytest.approx(probabilities @ feature_sums - feature_sums[45])


@pytest.mark.parametrize("coupling", [-3, 0, 12])
def test_recursive_doubling_matches_sequential_marginals_on_long_chains(
    monkeypatch, coupling
):
    bounds = np.array([0, 257, 260, 772, 6000])
    params = crf.CrfParams(np.ones(1), coupling)
    unary_scores = np.random.default_rng(1).normal(0, 5, bounds[-1])
    doubling_marginals = params.marginals_from(unary_scores, bounds)
    monkeypatch.setattr(crf, "SWEPT_ITEMS", bounds[-1])
    assert doubling_marginals == pytest.approx(
        params.marginals_from(unary_scores, bounds), abs=1e-9
    )


def test_neighbour_features_cross_block_but_not_document_boundaries(monkeypatch):
    monkeypatch.setattr(line_features, "BLOCK_LINES", 3)
    texts = ["\n".join(map(sentence, range(n, 2 * n))) for n in (1, 0, 7, 2, 0)]
    doc_features = [
        line_features.extract_line_features(pa.array([text])).with_neighbours()
        for text in texts
    ]
    weights = np.random.default_rng(2).normal(size=doc_features[0].shape[1])
    batch_scores = line_features.extract_line_features(pa.array(texts)).weighed(weights)
    assert batch_scores == pytest.approx(np.vstack(doc_features) @ weights)


def test_document_score_matches_brute_force_over_line_labellings(docs):
    texts = ["\n".join(sentence(n + k, "#" * k) for k in range(n)) for n in range(1, 7)]
    doc_features = [
        line_features.extract_line_features(pa.array([text])) for text in texts
    ]
    weights = np.random.default_rng(3).normal(
        0, 0.2, doc_features[0].with_neighbours().shape[1]
    )
    model = quality.Classifier(
        crf.CrfParams(weights, 0.7), crf.CrfParams(np.array([0.3, 1.5]), 0)
    )

    def reference_score(text, features):
        labellings = np.array(list(product([0, 1], repeat=len(features.own))))
        n_agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        potentials = np.exp(
            labellings @ features.with_neighbours() @ weights + 0.7 * n_agreements
        )
        marginals = potentials @ labellings / potentials.sum()
        good_fraction = np.average(
            marginals, weights=[len(line) + 1 for line in text.split("\n")]
        )
        return 1 / (1 + np.exp(-0.3 - 1.5 * (4 * good_fraction - 2)))

    actual = values(
        quality.score_quality(docs(make_documents(texts)), model), "doc_id", "score"
    )
    expected = list(map(reference_score, texts, doc_features))
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-5)


def test_predicts_held_out_labels(spark, sample_folder):
    scored_pdf = plans.document_quality(spark, sample_folder).toPandas()
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    )
    held_out = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(f"{sample_folder}/labels.parquet")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_label_sampling_is_independent_of_partitioning(spark, sample_folder):
    docs_df = read_documents(spark, sample_folder)
    labels_df = read_labels(spark, sample_folder)
    first, second = (
        quality.train_classifier(docs_df.repartition(n), labels_df, 50) for n in (1, 4)
    )
    assert first.field.weights.tolist() == second.field.weights.tolist()


def test_learns_line_scores_from_document_labels(spark, docs):
    texts = [
        "\n".join(
            sentence(9 * n + line, "##" * (n % 2 and line != n % 5))
            for line in range(5)
        )
        for n in range(80)
    ]
    labels_df = spark.createDataFrame([(n, 1 - n % 2) for n in range(80)], LABEL_SCHEMA)
    model = quality.train_classifier(docs(make_documents(texts)), labels_df)
    mixed_text = f"{sentence(-1)}\n\n{sentence(-2, '##')}\n{sentence(-3, '##')}\r\n"
    (row,) = quality.score_quality(docs(make_documents([mixed_text])), model).collect()
    assert [round(score) for score in row.line_scores] == [
        1,
        0,
        0,
    ] and not row.predicted


def test_scoring_and_filtering_agree_on_edge_case_rows_and_labels(spark, docs):
    labels = [
        (-7, 1),
        (-7, 1),
        (None, 0),
        (-100, 1),
        (-104, 0),
        (-106, 0),
        (-105, None),
        (5, 7),
    ]
    input_df = docs(make_edge_case_rows()).withColumn(
        "not_for_arrow", expr("INTERVAL 1 YEAR")
    )
    model = quality.train_classifier(
        input_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    scored = values(
        quality.score_quality(input_df, model), "doc_id", "score", "predicted"
    )
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row[1] <= 1 for row in scored
    )
    assert [row[1] for row in scored if row[0] in range(-103, -99)] == [0] * 4

    filtered_df = quality.filter_by_quality(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert values(filtered_df, "doc_id") == [row[0] for row in scored if row[2]]


def test_empty_training_set_gives_neutral_score(spark, docs):
    model = quality.train_classifier(docs([]), spark.createDataFrame([], LABEL_SCHEMA))
    assert values(
        quality.score_quality(docs(make_documents(["a b"])), model), "score"
    ) == [0.5]
    assert quality.score_quality(docs([]), model).collect() == []
