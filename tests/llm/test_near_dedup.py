"""Test the Jaccard similarity join, index search and connected components against brute force."""

from random import Random

import numpy as np
import pytest

from fareloom.llm import near_dedup, plans, sql
from fareloom.llm.cliques import find_cliques
from fareloom.llm.components import find_connected_components
from fareloom.llm.divide_skip import InvertedIndex
from fareloom.llm.near_dedup import SimilarityConfig
from fareloom.sources.folders import create_scratch_folder
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    sort_rows,
    tokenize_lowercase,
    make_documents,
    make_edge_case_rows,
    random_text,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def reference_near_dedup(rows, config=SimilarityConfig()):
    n, shingle_sets = config.words, []
    for words in (tokenize_lowercase(row["text"]) for row in rows):
        shingle_sets.append(
            {
                tuple(words[i : i + n])
                for i in range(max(len(words) - n + 1, bool(words)))
            }
        )

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= config.percent * (len(a) + len(b) - overlap)

    neighbors = [
        {j for j, b in enumerate(shingle_sets) if j != i and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    result = []
    for i, row in enumerate(rows):
        visited = {i}
        while frontier := set().union(*(neighbors[j] for j in visited)) - visited:
            visited |= frontier
        ids = {rows[j]["doc_id"] for j in visited} - {None}
        result.append(
            (
                row["doc_id"],
                len(shingle_sets[i]),
                min(ids, default=None),
                len(neighbors[i]),
            )
        )
    return sort_rows(result)


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_sample_corpus_matches_brute_force_and_sql(
    spark, sample_folder, sample_documents
):
    result_df = plans.near_copies(spark, sample_folder)
    assert values(result_df) == reference_near_dedup(
        sample_documents.to_dict("records")
    )
    assert_matches_sql(result_df, sql.NEAR_DUPLICATES, sample_folder)


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize("count_links", [True, False])
def test_clusters_chains_thresholds_and_edge_case_rows_match_brute_force(
    docs, count_links
):
    chain = random_text("chain", 400).split()
    texts = [
        apply_random_edits(random_text("family", 80), n, n % 4) for n in range(120)
    ]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 340, 8)]
    texts += [
        f"{random_text('header', 30)} {random_text(n, n % 12)}" for n in range(60)
    ]
    texts += [
        random_text("exactly", 19),
        random_text("exactly", 24),
        random_text("under", 18),
        random_text("under", 23),
    ]
    texts += ["Two  Words", "two words", "two words more", "É", "é"]
    Random(1).shuffle(texts)
    rows = make_documents(texts) + make_edge_case_rows()
    result_df = near_dedup.find_near_duplicates(
        docs(rows), count_links=count_links
    ).drop("kept", "row_key")
    assert values(result_df) == [
        row if count_links else row[:-1] for row in reference_near_dedup(rows)
    ]


@pytest.mark.parametrize("percent", [20, 75, 90])
def test_all_clique_members_are_pairwise_similar(spark, percent):
    rng, shingle_sets = Random(percent), []
    for i in range(200):
        core = range(1000 * (i % 2), 1000 * (i % 2) + 100)
        extra = rng.sample(range(2000, 2050), i % 13)
        shingle_sets.append({*rng.sample(core, 100 - rng.randrange(45)), *extra})
    rows = [
        (n, len(s), 2, sorted(s), len(s), n % 2, 100)
        for n, s in enumerate(shingle_sets)
    ]
    columns = ["set_id", "size", "n_docs", "shingles", "load", "family", "family_size"]
    cliques_df = find_cliques(
        spark.createDataFrame(rows, columns), percent, create_scratch_folder(spark)
    )
    members = values(cliques_df, "set_id", "root", "n_links")
    assert len({root for _, root, _ in members}) == 2
    for set_id, root, n_links in members:
        shingles, clique = shingle_sets[set_id], [
            shingle_sets[other_id]
            for other_id, other_root, _ in members
            if other_root == root
        ]
        assert n_links == 2 * (len(clique) - 1)
        assert all(
            100 * len(shingles & other) >= percent * len(shingles | other)
            for other in clique
        )


def test_dense_cluster_is_counted_without_shard_probes(docs, monkeypatch):
    original_search = near_dedup._Shards._search
    probe_counts = []

    def search_spy(shards, probes_df, at_home):
        probe_counts.append(probes_df.count())
        return original_search(shards, probes_df, at_home)

    monkeypatch.setattr(near_dedup, "SHARD_SHINGLES", 2000)
    monkeypatch.setattr(near_dedup._Shards, "_search", search_spy)
    rows = make_documents(
        [apply_random_edits(random_text("family", 120), n, 1) for n in range(300)]
    )
    assert values(
        near_dedup.find_near_duplicates(docs(rows)), *COLUMNS
    ) == reference_near_dedup(rows)
    assert probe_counts == [0]


def test_templated_documents_below_threshold_are_pruned_before_search(
    docs, monkeypatch
):
    original_sharded = near_dedup._sharded
    searched_counts = []

    def sharded_spy(sets_df, *args):
        searched_counts.append(sets_df.count())
        return original_sharded(sets_df, *args)

    def fill_template(seed):
        words = enumerate(random_text("form", 200).split())
        return " ".join(
            f"field{seed}" if position % 30 == 25 else word for position, word in words
        )

    monkeypatch.setattr(near_dedup, "_sharded", sharded_spy)
    rows = make_documents(
        [*map(fill_template, range(150)), f"{fill_template(0)} and more"]
    )
    assert values(
        near_dedup.find_near_duplicates(docs(rows)), *COLUMNS
    ) == reference_near_dedup(rows)
    assert searched_counts == [2]


def test_custom_shingle_size_and_threshold_match_brute_force(docs):
    rows = make_documents([random_text(n, n % 25, vocabulary=5) for n in range(150)])
    config = SimilarityConfig(2, 55)
    assert values(
        near_dedup.find_near_duplicates(docs(rows), config), *COLUMNS
    ) == reference_near_dedup(rows, config)


@pytest.mark.parametrize("n_sets", [1, 30, 400])
def test_index_search_returns_exactly_the_sets_meeting_min_overlap(n_sets):
    rng = np.random.default_rng(n_sets)
    shingle_sets = [
        np.unique(rng.zipf(1.3, rng.integers(1, 60)) % 300) for _ in range(n_sets)
    ]
    index = InvertedIndex(
        np.concatenate(shingle_sets),
        np.array([len(shingles) for shingles in shingle_sets]),
    )
    for query in shingle_sets[:40]:
        id_limit = rng.integers(n_sets + 1)
        overlaps = [
            len(np.intersect1d(query, other)) for other in shingle_sets[:id_limit]
        ]
        for min_overlap in range(1, len(query) + 1):
            expected = [
                (n, overlap)
                for n, overlap in enumerate(overlaps)
                if overlap >= min_overlap
            ]
            assert list(zip(*index.search(query, min_overlap, id_limit))) == expected


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(10, 20)), (7, 7)]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), create_scratch_folder(spark)
    )
    star_roots = dict.fromkeys([*range(10, 20), 50], 10)
    assert dict(values(roots_df)) == dict.fromkeys(chain, 100) | star_roots


def test_deduplication_keeps_first_row_per_component(docs):
    rows = make_documents(
        [random_text(1, 50), random_text(1, 49), random_text(2, 50), "", None]
    )
    input_df = docs([*rows, rows[0], {"doc_id": None, "text": random_text(2, 49)}])
    deduped_df = near_dedup.drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert values(deduped_df, "doc_id") == [0, 2, 3, 4]


def test_empty_input_has_no_near_duplicates(docs):
    assert near_dedup.find_near_duplicates(docs([])).collect() == []
