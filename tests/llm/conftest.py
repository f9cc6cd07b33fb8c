"""Fixtures for the corpus operators."""

from functools import partial

import pandas as pd
import pytest

from fareloom.llm import batches, corpus, exchange, lm_scoring, near_dedup, sanitising
from tests.llm.corpora import documents


@pytest.fixture
def docs(spark):
    """Return a factory for document DataFrames."""
    return partial(documents, spark)


@pytest.fixture
def in_small_parts(monkeypatch, as_if_large):
    """Force many batches, buckets, relays and shards on a small corpus, and disable broadcasts."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 3000)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(corpus, "MAX_SPREAD_BYTES", 0)
    monkeypatch.setattr(exchange, "BUCKET_ENTRIES", 2000)
    monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", 4)
    monkeypatch.setattr(lm_scoring, "MAX_FREQUENT_WORDS", 2000)
    monkeypatch.setattr(near_dedup, "LISTED_SHARDS", 5)
    monkeypatch.setattr(near_dedup, "SHARD_SHINGLES", 500)
    monkeypatch.setattr(sanitising, "SCREEN_BITS", 64)


@pytest.fixture(params=["whole", "in small parts"])
def either_way(request):
    """Parametrize a test over the default and reduced size limits."""
    if request.param != "whole":
        request.getfixturevalue("in_small_parts")


@pytest.fixture(scope="session")
def sample_documents(sample_folder):
    return pd.read_parquet(f"{sample_folder}/documents.parquet")
