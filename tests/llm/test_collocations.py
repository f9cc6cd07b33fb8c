"""Test phrase counts and collocations against a pure-Python reference implementation."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64

from fareloom.llm import collocations, plans, sql, suffix_trees
from fareloom.llm.collocations import (
    CollocationConfig,
    count_phrases,
    mine_collocations,
)
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    make_invalid_utf8_documents,
    tokenize_lowercase,
    make_documents,
    make_edge_case_rows,
    random_text,
)


def reference_counts(rows, max_words):
    counts = Counter()
    for row in rows:
        lang = "und" if row.get("lang") is None else row["lang"]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", row["text"] or ""):
            words = tokenize_lowercase(segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang, tuple(words[start:end])] += 1
    return counts


def reference_collocations(rows, config):
    counts = reference_counts(rows, config.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= config.min_count
    }
    nested = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= config.nested_pct * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - nested:
        count, split_points = counts[lang, words], range(1, len(words))
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
        ]
        left, right = min(
            split_counts, key=lambda pair: 10**6 * count * count // (pair[0] * pair[1])
        )
        score = 10**6 * count * count // (left * right)
        scored.append((-score, -count, " ".join(words).encode(), lang, left, right))
    ranks, result = Counter(), []
    for score, count, phrase, lang, left, right in sorted(scored):
        ranks[lang] += 1
        result.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -count,
                left,
                right,
                counts[lang, ()],
                -score,
            )
        )
    return sorted(row for row in result if row[1] <= config.n_best)


def make_skewed_corpus(n_rows=120):
    """Build documents heavily skewed toward one unigram, one bigram and one trigram."""
    rng = Random(11)
    parts = ["the"] * 12 + ["of THE"] * 6 + ["a b c"] * 6 + ["é", "￿", "𝔸", "É"]
    parts += [f"w{n}" for n in range(25)] + list(".,;:!?\n\r\x0b\x0c\t")
    texts = [" ".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(n_rows)]
    langs = ["en", "en", "en", "de", None, "und", ""]
    return [row | {"lang": rng.choice(langs)} for row in make_documents(texts)]


@pytest.fixture
def in_many_batches(spark, monkeypatch):
    monkeypatch.setattr(suffix_trees, "SENDING_BYTES", 3000)
    monkeypatch.setattr(collocations, "HEAT_PHRASES", 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_sample_corpus_matches_sql(spark, sample_folder):
    result_df = plans.top_collocations(spark, sample_folder)
    assert_matches_sql(result_df, sql.TOP_COLLOCATIONS, sample_folder)


def test_edge_case_rows_match_reference(docs):
    rows = make_skewed_corpus() + make_edge_case_rows()
    assert values(mine_collocations(docs(rows))) == reference_collocations(
        rows, CollocationConfig()
    )


@pytest.mark.usefixtures("as_if_large", "in_many_batches")
def test_small_budget_staged_ranking_and_longer_phrases_match_reference(docs):
    rows = make_skewed_corpus()
    config = CollocationConfig(max_words=5, min_count=3, nested_pct=70, n_best=25)
    result_df = mine_collocations(docs(rows), config, budget=40_000)
    assert values(result_df) == reference_collocations(rows, config)


@pytest.mark.usefixtures("in_many_batches")
@pytest.mark.parametrize(
    "budget, max_slots", [(2**30, 2**20), (30_000, 2**20), (30_000, 3)]
)
def test_counts_are_independent_of_budget_and_max_slots(
    docs, monkeypatch, budget, max_slots
):
    monkeypatch.setattr(suffix_trees, "MAX_SLOTS", max_slots)
    rows = make_skewed_corpus()
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_counts(rows, 3).items()
        if count >= 2
    ]
    assert values(count_phrases(docs(rows), 3, 2, budget)) == sorted(expected)


@pytest.mark.usefixtures("in_many_batches")
def test_two_stage_shuffle_preserves_counts(docs, monkeypatch):
    monkeypatch.setattr(suffix_trees, "MAX_DIRECT_GROUPS", 4)
    rows = make_skewed_corpus() + make_edge_case_rows()[:-1]
    counts = reference_counts(rows, 3).items()
    expected = [
        (lang, " ".join(words), len(words), count) for (lang, words), count in counts
    ]
    assert values(count_phrases(docs(rows), 3, 1, 30_000)) == sorted(expected)


def test_two_stage_shuffle_reduces_bundle_count_with_many_groups(docs, monkeypatch):
    monkeypatch.setattr(suffix_trees, "SENDING_BYTES", 300)
    budget, df = 15_000, docs(
        make_documents([random_text(n, 60) for n in range(200)], lang="en")
    )
    df = df.select("text", "lang", xxhash64("lang").alias("lang_hash"))
    partitioning = suffix_trees.partition_vertically(df, 3, budget)

    def collect_shuffle_stats():
        grouped_bundles = suffix_trees.route_suffix_bundles(
            df, partitioning, budget
        ).groupBy("group")
        groups = values(grouped_bundles.agg(F.sum(length("cuts")), F.count("*")))
        return [group[:2] for group in groups], sum(group[2] for group in groups)

    direct_sizes, n_direct_bundles = collect_shuffle_stats()
    monkeypatch.setattr(suffix_trees, "MAX_DIRECT_GROUPS", 4)
    two_stage_sizes, n_two_stage_bundles = collect_shuffle_stats()
    assert (
        two_stage_sizes == direct_sizes and 10 * n_two_stage_bundles < n_direct_bundles
    )


def test_frequent_prefixes_are_extended_until_groups_fit_budget(docs):
    budget = 40_000
    df = docs(make_skewed_corpus()).select("text", xxhash64("lang").alias("lang_hash"))
    partitioning = suffix_trees.partition_vertically(df, 3, budget)
    suffixes = suffix_trees.Suffixes(df.toArrow().combine_chunks().to_batches()[0], 3)
    groups, prefix_lengths = partitioning.assign(suffixes)
    assert set(prefix_lengths) == {1, 2, 3}

    costs = np.bincount(groups, suffixes.costs(suffixes.places))
    assert np.count_nonzero(costs) <= 1.5 * costs.sum() / budget
    # Only a single-leaf group may exceed the budget, because it arrives pre-aggregated.
    oversized_offsets = suffixes.words.starts[
        np.isin(groups, np.flatnonzero(costs > budget))
    ]
    assert {
        suffixes.words.data[offset : offset + 5].tobytes()
        for offset in oversized_offsets
    } == {b"a b c"}


def test_suffix_counts_are_aggregated_incrementally_across_batches():
    counts = np.array([2**32 - 1], np.uint32).tobytes()
    row = {"lang": "en", "words": b"a b ", "counts": counts, "cuts": b"\x02"}
    tree = suffix_trees.Subtrees.grown_from(
        [pa.RecordBatch.from_pylist([row])] * 50, 2, 300
    )
    assert tree.counts.tolist() == [50 * (2**32 - 1)]


def test_overlaps_nesting_and_ties_match_hand_computed_values(docs):
    texts = [
        "a a a a",
        "p q r. p q r. p q. p q",
        "x y z, x y z, x y, x y, x y",
        "é f;é f;W f!w f",
    ]
    result_df = mine_collocations(
        docs(make_documents(texts)), CollocationConfig(min_count=2)
    )
    assert values(result_df, "rank", "phrase", "a", "l", "r", "score") == [
        (1, "x y", 5, 5, 5, 1_000_000),
        (2, "p q r", 2, 4, 2, 500_000),
        (3, "w f", 2, 2, 4, 500_000),
        (4, "é f", 2, 2, 4, 500_000),
        (5, "x y z", 2, 5, 2, 400_000),
        (6, "a a a", 2, 4, 3, 333_333),
    ]


def test_scores_are_exact_beyond_64_bits(spark, tmp_path):
    count = 3 * 10**15
    rows = [("en", "x", 1, count), ("en", "y", 1, count + 1), ("en", "x y", 2, count)]
    counts_df = spark.createDataFrame(
        rows, "lang string, phrase string, n_words int, count long"
    )
    candidates_df = collocations._drop_nested_phrases(counts_df, CollocationConfig())
    assert values(
        collocations._score_candidates(candidates_df, counts_df, str(tmp_path)), "score"
    ) == [999_999]


def test_invalid_utf8_bytes_are_treated_as_words(spark):
    result_df = mine_collocations(
        make_invalid_utf8_documents(spark), CollocationConfig(min_count=1)
    )
    assert values(result_df.select(col("phrase").cast("binary"), "n")) == [
        (b"ab \xff cd\xc3", 4)
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"]])
def test_corpus_without_words_returns_no_rows(docs, texts):
    result_df = mine_collocations(docs(make_documents(texts)))
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert result_df.isEmpty()
