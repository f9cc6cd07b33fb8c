"""Tests for substring deduplication against a brute-force sliding-window reference."""

from collections import Counter

import pytest

from fareloom.llm import plans, repeats, sql, substring_dedup
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    sort_rows,
    make_documents,
    make_edge_case_rows,
    random_text,
    words_of,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_dedup(rows, window):
    tokenized = [words_of(row["text"]) for row in rows]
    ngrams_by_doc = [
        [tuple(t[i : i + window]) for i in range(len(t) - window + 1)]
        for t in tokenized
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = []
    for row, words, ngrams in zip(rows, tokenized, ngrams_by_doc):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(window)
        }
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        result.append((row["doc_id"], len(words), len(removed), kept_text))
    return sort_rows(result)


@pytest.mark.parametrize("period, cover", substring_dedup.DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_sample_corpus_matches_reference_sql(spark, sample_folder):
    result_df = plans.repeated_passages(spark, sample_folder)
    assert_matches_sql(result_df, sql.REPEATED_PASSAGES, sample_folder)


@pytest.mark.usefixtures("either_way")
def test_removes_full_window_duplicates_at_any_offset_but_not_shorter_ones(docs):
    texts = [
        f"{random_text((a, b, n, side), offset)}\n{random_text((a, b, n), n)} {random_text((side, a, b, n), b % 3)}"
        for a in range(21)
        for b in range(21)
        for n in (34, 35)
        for side, offset in enumerate((a, b))
    ]
    texts += [
        "la " * 35,
        "lo " * 36,
        f"{random_text(1, 40)} then {random_text(1, 40)}",
        random_text(1, 40).upper(),
    ]
    texts += [f"{random_text(n, 5)} {random_text('hot', 55)}" for n in range(300)]
    rows = make_documents(texts) + make_edge_case_rows()
    assert values(
        substring_dedup.remove_duplicate_substrings(docs(rows)), *COLUMNS
    ) == reference_substring_dedup(rows, 35)


@pytest.mark.parametrize("window", [1, 4, 9, 50])
def test_custom_window_matches_brute_force_on_repetitive_text(docs, window):
    rows = make_documents([random_text(n % 17, 4 * n, vocabulary=3) for n in range(30)])
    result_df = substring_dedup.remove_duplicate_substrings(docs(rows), window)
    assert values(result_df, *COLUMNS) == reference_substring_dedup(rows, window)


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_across_salt_buckets_each_get_a_result(docs, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 100_000)
    rows = [
        {"doc_id": doc_id, "text": random_text(doc_id, 40)} for doc_id in (7, None)
    ] * 2000
    rows += make_documents(
        [
            f"before {random_text(7, 40)} after",
            random_text(None, 36),
            random_text("alone", 50),
        ]
    )
    assert values(
        substring_dedup.remove_duplicate_substrings(docs(rows)), *COLUMNS
    ) == reference_substring_dedup(rows, 35)


def test_removed_spans_use_word_offsets(docs):
    result_df = substring_dedup.remove_duplicate_substrings(
        docs(make_documents(["a b c x a b c", "a b c y"])), 3
    )
    spans = values(result_df.selectExpr("doc_id", "inline(removed)"))
    assert spans == [(0, 0, 3), (0, 4, 7), (1, 0, 3)]


def test_empty_input_returns_no_rows(docs):
    assert substring_dedup.remove_duplicate_substrings(docs([])).collect() == []
