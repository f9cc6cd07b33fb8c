"""Tests for tokenization, bin packing and sequence assembly against reference implementations."""

import json
import math
import os
import zlib
from collections import Counter
from functools import cache
from itertools import chain
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fareloom.llm import bin_packing, packing, plans, tokens
from tests.builders import values
from tests.llm.corpora import (
    make_invalid_utf8_documents,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    random_text,
)


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


def reference_chunks(tokenizer_json, rows, capacity):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    chunks = []
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            id_bytes = np.array(ids[start:end], "<u4").tobytes()
            chunks.append((row["doc_id"], chunk_index, start, end - start, id_bytes))
    return sort_rows(chunks)


def expand_packed_bins(packed):
    return sorted(
        [*Counter(contents).elements()] for n, contents in packed for _ in range(n)
    )


def reference_best_fit_free_space(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        if not any(free >= size for free in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(free for free in free_space if free >= size))
        ] -= size
    return sorted(free_space)


@cache
def fewest_bins(sizes, capacity, room=0):
    if not sizes:
        return 0
    return min(
        (size > room)
        + fewest_bins(
            sizes[:i] + sizes[i + 1 :], capacity, (room, capacity)[size > room] - size
        )
        for i, size in enumerate(sizes)
    )


def test_caching_encoder_matches_uncached_encoder(definition, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 64)
    monkeypatch.setattr(tokens, "CACHE_IDS", 5000)
    fragments = [
        *"ab sé.,'1\n\t\r\x1c\x7f\0\x85\xa0 　航𝔸",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = Random(0)
    cached = tokens.CachingEncoder(definition)
    uncached = tokens.Encoder(definition)
    for _ in range(40):
        texts = pa.array(["".join(rng.choices(fragments, k=n % 30)) for n in range(60)])
        for actual, expected in zip(cached.encode(texts), uncached.encode(texts)):
            assert actual.tolist() == expected.tolist()


def test_word_caching_requires_plain_byte_level_tokenizer(definition):
    lowercase_config = json.loads(definition) | {"normalizer": {"type": "Lowercase"}}
    assert tokens.supports_word_caching(
        definition
    ) and not tokens.supports_word_caching(json.dumps(lowercase_config))


def test_dominance_reduction_preserves_optimality():
    rng, items_per_bin = Random(1), set()
    for _ in range(300):
        sizes = sorted(rng.randint(rng.choice([1, 5, 7]), 20) for _ in range(8))
        fixed_bins, remaining = bin_packing.reduce_by_dominance(Counter(sizes), 30)
        fixed_bins, remaining = expand_packed_bins(fixed_bins), sorted(
            remaining.elements()
        )
        assert sorted(chain(remaining, *fixed_bins)) == sizes and all(
            sum(items) <= 30 for items in fixed_bins
        )
        assert len(fixed_bins) + fewest_bins(tuple(remaining), 30) == fewest_bins(
            tuple(sizes), 30
        )
        items_per_bin |= set(map(len, fixed_bins))
    assert items_per_bin == {1, 2, 3}


def test_best_fit_selects_tightest_bin():
    assert expand_packed_bins(
        bin_packing.best_fit_decreasing(Counter([1, 4, 5, 7]), 10)
    ) == [[5, 4, 1], [7]]


def test_best_fit_on_counts_matches_per_item_reference():
    rng = Random(2)
    for _ in range(200):
        sizes = rng.choices(rng.sample(range(1, 41), rng.randint(1, 12)), k=120)
        bins = expand_packed_bins(bin_packing.best_fit_decreasing(Counter(sizes), 40))
        assert sorted(chain(*bins)) == sorted(sizes)
        assert sorted(
            40 - sum(items) for items in bins
        ) == reference_best_fit_free_space(sizes, 40)


def test_packing_plan_stays_small_for_trillions_of_items():
    rng = Random(3)
    counts = {size: rng.randrange(10**13) // size for size in range(1, 2049)}
    packed = bin_packing.pack_sizes(counts, 2048)
    packed_counts = Counter()
    for n_bins, contents in packed:
        packed_counts.update(
            {size: n_bins * n_items for size, n_items in contents.items()}
        )
    assert packed_counts == counts and len(packed) <= 3 * 2048


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_complementary_lengths_are_paired_regardless_of_partitioning(
    spark, n_partitions
):
    lengths = [1 + n % 2047 for n in range(16_000)]
    lengths_df = spark.createDataFrame(
        pa.table({"length": lengths + [2048 - n for n in lengths]})
    )
    packed_pdf = packing.pack_chunks(lengths_df.repartition(n_partitions)).toPandas()
    assert packed_pdf.groupby("sequence_id").length.sum().tolist() == [2048] * 16_000


@pytest.mark.usefixtures("either_size")
def test_equal_length_chunks_are_shuffled_deterministically(docs):
    input_df = docs(make_documents([""] * 60)).withColumn("length", lit(3))
    packed_df = packing.pack_chunks(input_df, 10)
    assert packed_df.dtypes[:-2] == input_df.drop("sequence_id").dtypes
    placements = values(packed_df, "sequence_id", "offset", "doc_id")
    assert [row[:2] for row in placements] == [(n // 3, n % 3 * 3) for n in range(60)]
    assert [row[2] for row in placements] != list(range(60))
    assert (
        values(packing.pack_chunks(input_df, 10), "sequence_id", "offset", "doc_id")
        == placements
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_chunks(spark.createDataFrame([(length,)], "length int"), 10)


def test_sample_corpus_packing_is_near_optimal(
    spark, sample_folder, sample_documents, definition
):
    packed_df = plans.packed_sequences(spark, sample_folder)
    chunks = reference_chunks(definition, sample_documents.to_dict("records"), 2048)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert (
        values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    n_sequences = len(set(values(packed_df, "sequence_id")))
    assert n_sequences <= math.ceil(sum(chunk[3] for chunk in chunks) / 2048) + 2


@pytest.mark.usefixtures("either_way")
def test_edge_case_rows_round_trip_through_sequences(docs, definition):
    rows = make_documents(
        [" a" * n for n in (510, 511, 512, 1023)]
        + [random_text(n, n) for n in range(200)]
    )
    rows += make_edge_case_rows()
    packed_df = packing.pack_chunks(
        packing.tokenize_into_chunks(docs(rows), capacity=512), 512
    )
    sequences = dict(
        values(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == reference_chunks(definition, rows, 512)
    assert max(map(len, sequences.values())) == 4 * 512


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark, definition):
    expected = reference_chunks(
        definition, make_documents(["ab \ufffd cd\ufffd", "\ufffd"]), 2048
    )
    assert (
        values(packing.tokenize_into_chunks(make_invalid_utf8_documents(spark)))
        == expected
    )


def test_empty_input_returns_no_sequences(docs):
    assert plans.packing_layout(docs([])).collect() == []
