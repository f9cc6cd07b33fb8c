"""Tests that skewed keys and replicated rows are spread across tasks with exact row counts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from fareloom.llm import repeats
from fareloom.llm.corpus import settle


@pytest.fixture
def stored(spark):
    """Skewed data: 20,000 100-byte rows for key 0, 20,000 empty texts for key 1, 50 unique keys."""
    key = when(col("id") < 40_000, col("id") % 2).otherwise(col("id"))
    text = when(key == 1, "").otherwise("x" * 36)
    return settle(
        spark.range(0, 40_050, 1, 1).select(key.alias("key"), text.alias("text"))
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_salts_hot_keys_into_size_bounded_buckets(
    spark, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(repeats, "PART_BYTES", 100_000)
    salted = repeats.PartedTexts.of(stored, ["key"], str(tmp_path))
    bucket_sizes = Counter(salted.in_parts().select("key", "part").collect())
    assert Counter(key for key, _ in bucket_sizes).most_common(3)[:2] == [
        (0, 20),
        (1, 13),
    ]
    assert len(bucket_sizes) == 20 + 13 + 50 and max(bucket_sizes.values()) < 2000

    lookup_df = spark.createDataFrame(
        [(0, "hot"), (40_001, "cold")], "key long, name string"
    )
    joined_df = salted.join(lookup_df, "left")
    assert joined_df.columns == ["key", "text", "name"]
    assert Counter(row.name for row in joined_df.collect()) == {
        "hot": 20_000,
        "cold": 1,
        None: 20_049,
    }
    assert salted.join(lookup_df).count() == 20_001


def test_bucket_size_grows_to_cap_broadcast_hot_keys(stored, tmp_path, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 1)
    monkeypatch.setattr(repeats, "MAX_PARTED_KEYS", 2)
    salted = repeats.PartedTexts.of(stored, ["key"], str(tmp_path))
    assert salted.n_bytes == 36 * 20_050
    assert salted.hot_keys.collect() == [(0, 2)]


def test_replicated_rows_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(repeats, "RUN_COPIES", 1000)
    counts = {"many": 20_001, "a run": 1000, "one": 1, "none": 0, "unknown": None}
    replicated_df = repeats.replicate_rows(
        spark.createDataFrame(counts.items(), "name string, n int"), "n"
    )
    rows = replicated_df.withColumn("task", spark_partition_id()).collect()
    assert replicated_df.columns == ["name"]
    assert Counter(row.name for row in rows) == {
        "many": 20_001,
        "a run": 1000,
        "one": 1,
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
