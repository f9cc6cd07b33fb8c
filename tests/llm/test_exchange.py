"""Test that the repeated-entry shuffle stays small for hot keys and is deterministic on retry."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from fareloom.llm import exchange
from fareloom.llm.near_dedup import SimilarityConfig
from tests.builders import values
from tests.llm.corpora import make_documents, random_text

SEARCH = exchange.Exchange(
    SimilarityConfig(words=1).entries, None, "n long", record_width=1
)


@pytest.fixture
def sent(spark, in_small_parts, monkeypatch):
    """Return a function that collects one task's shuffle output as (bucket, keys) rows."""
    monkeypatch.setattr(exchange, "map_groups", lambda df, *_: df)

    def run(texts, search=SEARCH):
        df = spark.createDataFrame(
            pa.Table.from_pylist(make_documents(texts))
        ).coalesce(1)
        df = df.select("text", xxhash64("text").alias("content"))
        return values(search.run(df, ["content"], 100_000), "bucket", "keys")

    return run


def test_hot_key_is_shuffled_once_regardless_of_row_order(sent):
    texts = [f"hot {random_text(n, 2, 10**9)}" for n in range(3000)]
    shuffle_rows = sent(texts)
    keys = np.frombuffer(b"".join(keys for _, keys in shuffle_rows), np.uint64)
    assert np.count_nonzero(keys) == 2 * len(texts) + 1
    assert shuffle_rows == sent(texts[::-1])


def test_task_deduplicates_texts_before_shuffle(sent):
    texts = [random_text("copied", 20, 10**9)] * 3000 + [
        random_text(n, 2, 10**9) for n in range(500)
    ]
    shuffle_rows = sent(texts, replace(SEARCH, across_owners=True))
    assert (
        len(np.frombuffer(b"".join(keys for _, keys in shuffle_rows), np.uint64))
        == 20 + 2 * 500
    )


def test_shuffle_rows_per_batch_are_bounded_regardless_of_bucket_count(
    sent, monkeypatch
):
    texts = [random_text("one batch", 5000, 10**9)]
    assert len(sent(texts)) == 8
    monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", 50)
    assert len(sent(texts)) == 50
