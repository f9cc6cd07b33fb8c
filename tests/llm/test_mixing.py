"""Test source mixing: hand-computed targets, exact word budgets and the output documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from fareloom.llm import mixing, plans
from fareloom.llm.mixing import MixConfig
from tests.builders import values
from tests.llm.corpora import make_edge_case_rows, random_text, words_of


def sources(word_counts):
    """Build ten-word documents totaling the given word count for each source."""
    names = [
        name for name, n_words in word_counts.items() for _ in range(n_words // 10)
    ]
    return [
        {"doc_id": n, "text": random_text(n, 10), "source": name}
        for n, name in enumerate(names)
    ]


def summarize_by_source(plan_df, rows):
    targets, taken = {}, Counter()
    for row in plan_df.collect():
        source = rows[row.doc_id]["source"]
        targets[source] = row.target
        taken[source] += row.taken
    return targets, taken


@pytest.mark.usefixtures("either_way")
def test_excess_is_redistributed_until_no_source_exceeds_cap(docs):
    # Weights are assigned in code point order, nulls last: B 5, a 2, é 1, null 5. The budget is 2,355 words.
    rows = sources({"a": 400, None: 100, "é": 1020, "B": 50})
    targets, taken = summarize_by_source(mixing.plan_mix(docs(rows)), rows)
    assert targets == pytest.approx({"B": 100, "a": 800, "é": 1255, None: 200})
    assert taken == {"B": 100, "a": 800, "é": 1255, None: 200}


@pytest.mark.usefixtures("either_way")
def test_prefix_sums_match_sequential_scan_in_key_order(docs):
    rows = [
        {"doc_id": n, "text": random_text(n, n % 23), "source": "aaabc"[n % 5]}
        for n in range(400)
    ]
    plan_df = mixing.plan_mix(docs(rows), MixConfig(share=1.1))
    sorted_rows = plan_df.orderBy(xxhash64(lit(0), "row_key")).collect()
    taken = Counter()
    for source in "abc":
        source_rows = [
            row for row in sorted_rows if rows[row.doc_id]["source"] == source
        ]
        remaining = int(source_rows[0].target + 0.5)
        for row in source_rows * 2:
            taken[row.doc_id] += min(remaining, row.size)
            remaining -= min(remaining, row.size)
    assert dict(values(plan_df, "doc_id", "taken")) == taken


def test_explicit_weights_exclude_unlisted_sources(docs):
    rows = sources({"a": 100, "b": 100, "c": 100})
    _, taken = summarize_by_source(
        mixing.plan_mix(docs(rows), MixConfig({"a": 3, "b": 1}, 0.2)), rows
    )
    assert taken == {"a": 45, "b": 15, "c": 0}


def test_sample_corpus_meets_budgets_regardless_of_partitioning(
    spark, sample_folder, sample_documents
):
    plan_df = plans.source_mix(spark, sample_folder)
    for _, group in plan_df.toPandas().merge(sample_documents).groupby("source"):
        assert group["size"].tolist() == [len(words_of(text)) for text in group.text]
        assert abs(group.taken.sum() - group.target.max()) <= 0.5
        epochs = group.taken / group["size"]
        assert epochs.max() <= min(2, epochs.min() + 1) and (epochs % 1 > 0).sum() <= 1
    repartitioned_df = spark.read.parquet(
        f"{sample_folder}/documents.parquet"
    ).repartition(5)
    assert values(mixing.plan_mix(repartitioned_df).drop("row_key")) == values(plan_df)


def test_mix_repeats_documents_and_truncates_last_at_budget(docs):
    input_df = docs([{"doc_id": 1, "text": " é\t b\nc  d ", "n_chars": 11}])
    mixed_df = mixing.mix_sources(input_df)
    assert mixed_df.dtypes == input_df.dtypes
    assert values(mixed_df, "text", "n_chars") == [(" é\t b", 5), (" é\t b\nc  d ", 11)]
    assert values(mixed_df, "doc_id") == [1, 1]


def test_edge_case_rows_meet_word_budget(docs):
    mixed_texts = values(mixing.mix_sources(docs(make_edge_case_rows())), "text")
    n_words = sum(len(words_of(row["text"])) for row in make_edge_case_rows())
    assert all(map(words_of, mixed_texts))
    assert sum(len(words_of(text)) for text in mixed_texts) == pytest.approx(
        1.5 * n_words, abs=1
    )


@pytest.mark.parametrize("rows", [[], [{"doc_id": 1, "text": None}]])
def test_corpus_without_words_has_zero_allocation(docs, rows):
    assert values(mixing.plan_mix(docs(rows)), "target", "taken") == [(0, 0)] * len(
        rows
    )
