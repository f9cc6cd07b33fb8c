"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit, xxhash64
from xxhash import xxh64_intdigest

from fareloom.llm import plans, simhash, tiles
from tests.builders import values
from tests.llm.corpora import (
    make_invalid_utf8_documents,
    sort_rows,
    tokenize_lowercase,
    make_documents,
    make_edge_case_rows,
    random_text,
)


def reference_fingerprint(text):
    words = tokenize_lowercase(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [bits.count("1") for bits in zip(*(f"{h:064b}" for h in hashes))]
    return sum(2 ** (63 - i) for i, n in enumerate(bit_counts) if 2 * n > len(hashes))


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, radius=4):
    pairs = combinations(set(fingerprints), 2)
    return connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= radius]
    )


def reference_result(rows, radius=4):
    fingerprinted = [
        (row["doc_id"], reference_fingerprint(row["text"])) for row in rows
    ]
    groups = reference_groups([fp for _, fp in fingerprinted], radius)
    result = []
    for doc_id, fp in fingerprinted:
        member_ids = [
            other_id for other_id, other_fp in fingerprinted if other_fp in groups[fp]
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        result.append((doc_id, f"{fp:016x}", min_id, len(member_ids)))
    return sort_rows(result)


def found(docs_df, **options):
    groups_df = simhash.find_near_copies(docs_df, **options)
    return values(groups_df.withColumn("fingerprint", simhash.to_hex()))


def flip_random_bits(rng, value, n_bits, among=64):
    return value ^ sum(2**bit for bit in rng.sample(range(among), n_bits))


def make_synthetic_fingerprints():
    """Generate isolated values, chains with steps within and beyond the radius, and a dense cluster."""
    rng = Random(5)
    fingerprints = {0, 15, 2**64 - 1, 2**63 - 1}
    for _ in range(120):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            fingerprints.add(
                value := flip_random_bits(rng, value, rng.choice([1, 4, 4, 5]))
            )
    dense_cluster = {
        flip_random_bits(rng, value, rng.randrange(9), among=24) for _ in range(400)
    }
    return np.array(sorted(fingerprints | dense_cluster), np.uint64)


def test_sample_corpus_matches_brute_force(spark, sample_folder, sample_documents):
    rows = sample_documents.to_dict("records")
    assert values(plans.simhash_groups(spark, sample_folder)) == reference_result(rows)


@pytest.mark.usefixtures("either_way")
def test_near_duplicates_and_edge_case_rows_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_SIZE", 30)
    variants = [
        f"{random_text(n % 3, 400)} {random_text(('edit', n), n % 17)}"
        for n in range(90)
    ]
    short_texts = [
        "a",
        "A b",
        "a  B\tc",
        "a b c d",
        "a b c d e",
        "a a a a a a b",
        *["the same"] * 40,
    ]
    rows = make_documents(variants + short_texts) + make_edge_case_rows()
    expected = reference_result(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert found(docs(rows)) == expected


def reference_retained_rows(rows, seen_rows):
    known_fingerprints = {reference_fingerprint(row["text"]) for row in seen_rows}
    rows = sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"]))
    fingerprinted = [(reference_fingerprint(row["text"]), row) for row in rows]
    groups = reference_groups([*known_fingerprints, *(fp for fp, _ in fingerprinted)])
    representatives = {}
    for fp, row in fingerprinted:
        representatives.setdefault(groups[fp], (row["doc_id"], row["text"]))
    return sort_rows(
        [
            representative
            for group, representative in representatives.items()
            if not group & known_fingerprints
        ]
    )


@pytest.mark.parametrize("n_seen", [0, 12])
def test_deduplication_keeps_one_row_per_unseen_component(docs, n_seen):
    variants = make_documents(
        [
            f"{random_text(n // 15, 400)} {random_text(('edit', n), n % 17)}"
            for n in range(45)
        ]
    )
    seen_rows = variants[:n_seen]
    rows = variants[n_seen:] + make_edge_case_rows()
    known_df = simhash.compute_simhashes(docs(seen_rows)) if n_seen else None
    deduped_df = simhash.drop_near_duplicates(docs(rows), known_df)
    assert deduped_df.columns == docs(rows).columns
    assert values(deduped_df, "doc_id", "text") == reference_retained_rows(
        rows, seen_rows
    )
    assert (
        reference_retained_rows(rows, seen_rows) == reference_retained_rows(rows, [])
    ) == (not n_seen)


@pytest.mark.parametrize("texts", [[], [None]])
def test_null_known_fingerprint_drops_no_rows(spark, docs, texts):
    known_df = spark.createDataFrame([(None,), (-1,)], "fingerprint long")
    assert (
        values(
            simhash.drop_near_duplicates(docs(make_documents(texts)), known_df), "text"
        )
        == texts
    )


@pytest.mark.parametrize("radius", [0, 24])
def test_custom_radius_matches_brute_force(docs, monkeypatch, radius):
    monkeypatch.setattr(simhash, "CELL_SIZE", 20)
    rows = make_documents([random_text(n % 35, 30) for n in range(40)])
    assert found(docs(rows), radius=radius) == reference_result(rows, radius)


def test_tied_bits_are_zero_and_hashes_match_spark_xxhash64(docs):
    expected = xxhash64(lit("a b c d")).bitwiseAND(xxhash64(lit("b c d é")))
    fingerprints_df = simhash.compute_simhashes(docs(make_documents(["A b\nc d é"])))
    assert values(fingerprints_df.select(col("fingerprint") == expected)) == [True]


@pytest.mark.parametrize("tile", [1, 16, 256])
def test_tiled_comparison_matches_brute_force_components(monkeypatch, tile):
    monkeypatch.setattr(tiles, "TILE", tile)
    fingerprints = make_synthetic_fingerprints()[:: 3 if tile == 1 else 1]
    members, roots = tiles.find_spanning_edges(fingerprints, None, 4)
    assert len(set(members)) == len(members)
    edges = zip(members.tolist(), roots.tolist())
    assert connected_components(fingerprints.tolist(), edges) == reference_groups(
        fingerprints.tolist()
    )


def test_prunes_exactly_the_tile_pairs_beyond_radius(monkeypatch):
    monkeypatch.setattr(tiles, "TILE", 2)
    pairs = tiles.iter_candidate_tile_pairs(
        np.array([1, 2, 6, 7, 12, 30], np.uint8), 6, True, 4
    )
    assert [(left.start, right.start) for left, right in pairs] == [
        (0, 0),
        (0, 2),
        (2, 2),
        (4, 4),
    ]


@pytest.mark.parametrize(
    "n_values, n_masks", [(100, 1), (10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_fingerprints_within_radius_match_under_at_least_one_mask(n_values, n_masks):
    masks = simhash.build_block_masks(n_values, 4)
    rng = Random(1)
    assert len(masks) == n_masks
    for diff_bits in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(not mask & diff_bits for mask in masks)


@pytest.fixture
def connect(spark, monkeypatch, tmp_path):
    """Provide a function that clusters fingerprints using small cell and slab sizes.

    It returns the (node, root) edges and each task's counts of local and replicated
    (`visiting`) rows.
    """
    monkeypatch.setattr(simhash, "CELL_SIZE", 40)
    monkeypatch.setattr(simhash, "SLAB_SIZE", 50)
    original_compare = simhash._compared

    def run_clustering(fingerprints):
        task_sizes = []

        def spy_compare(candidates_df, *args):
            is_replica = (
                col("visiting") if "visiting" in candidates_df.columns else lit(False)
            )
            by_task = candidates_df.groupBy("cell", "slab", "block")
            counts_df = by_task.agg(count_if(~is_replica), count_if(is_replica))
            task_sizes.extend(row[-2:] for row in counts_df.collect())
            return original_compare(candidates_df, *args)

        monkeypatch.setattr(simhash, "_compared", spy_compare)
        fingerprints_df = spark.createDataFrame(fingerprints.view(np.int64)).toDF(
            "fingerprint"
        )
        roots = values(simhash.cluster_fingerprints(fingerprints_df, 4, str(tmp_path)))
        return [(node % 2**64, root % 2**64) for node, root in roots], np.array(
            task_sizes
        )

    return run_clustering


@pytest.mark.usefixtures("either_size")
def test_oversized_cell_is_split_into_slabs_without_changing_components(connect):
    fingerprints = make_synthetic_fingerprints()
    edges, task_sizes = connect(fingerprints)
    assert connected_components(fingerprints.tolist(), edges) == reference_groups(
        fingerprints.tolist()
    )
    assert task_sizes.max() < 2 * 50 and task_sizes[:, 1].any()


def test_finds_cross_slab_edges(connect, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_SIZE", 10_000)
    fingerprints = make_synthetic_fingerprints()
    edges, _ = connect(fingerprints)
    assert connected_components(fingerprints.tolist(), edges) == reference_groups(
        fingerprints.tolist()
    )


def test_dense_cluster_is_merged_without_all_pairs_comparison(connect):
    dense_cluster = np.arange(2**13, dtype=np.uint64)
    edges, task_sizes = connect(dense_cluster)
    assert {root for _, root in edges} == {0} and len(edges) == len(dense_cluster)
    n_pairs = sum(
        n_local * (n_replicas or n_local / 2) for n_local, n_replicas in task_sizes
    )
    assert n_pairs < 200 * len(dense_cluster)


def test_invalid_utf8_is_hashed_as_raw_bytes(spark):
    expected = [
        f"{xxh64_intdigest(text, 42):016x}" for text in (b"ab \xff cd\xc3", b"\x80")
    ]
    assert [row[1] for row in found(make_invalid_utf8_documents(spark))] == expected


def test_empty_input_returns_no_rows(docs):
    assert found(docs([])) == []
