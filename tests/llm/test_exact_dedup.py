"""Test exact deduplication against a Python reference, including hash collisions and hot keys."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, xxhash64

from fareloom.llm import exact_dedup, plans, sql
from fareloom.sources.folders import create_scratch_folder, stage
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    sort_rows,
    make_documents,
    make_edge_case_rows,
    random_text,
)

ROWS = make_documents(
    [random_text(n % 150, 8) for n in range(200)] + ["hot"] * 100 + ["Hot", "hot "]
)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["text"] or ""].append(row["doc_id"])
    result = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = sha256(text.encode()).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return sort_rows(result)


def test_sample_corpus_matches_sql(spark, sample_folder):
    assert_matches_sql(
        plans.exact_copies(spark, sample_folder), sql.EXACT_DUPLICATES, sample_folder
    )


@pytest.mark.parametrize("bucket_bytes, key_bits", [(2**30, 63), (500, 63), (500, 3)])
def test_result_is_unaffected_by_bucket_splits_overflow_pages_and_collisions(
    docs, bucket_bytes, key_bits
):
    result_df = exact_dedup.find_exact_duplicates(
        docs(ROWS + make_edge_case_rows()), bucket_bytes, key_bits
    )
    assert values(result_df.drop("row_key")) == reference_exact_dedup(
        ROWS + make_edge_case_rows()
    )


def test_oversized_buckets_split_and_duplicates_use_overflow_pages(spark, docs):
    keyed_df = docs(ROWS).select(
        "text", shiftrightunsigned(xxhash64("text"), 1).alias("key")
    )
    directory_df, depth = exact_dedup.build_directory(
        keyed_df, 1000, 63, create_scratch_folder(spark)
    )
    bucketed = keyed_df.withColumn("slot", shiftright("key", 63 - depth)).join(
        directory_df, "slot"
    )
    bucketed = bucketed.toPandas()
    distinct = bucketed.drop_duplicates("text")
    bucket_sizes = (
        (distinct.text.str.len() + exact_dedup.ENTRY_BYTES)
        .groupby(distinct.bucket)
        .sum()
    )
    assert len(bucketed) == len(ROWS) and bucket_sizes.max() <= 1000
    assert bucketed.depth.min() < bucketed.depth.max() == depth
    assert bucketed[bucketed.text == "hot"].n_pages.min() >= 4


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_spread_across_pages(spark, doc_id):
    columns = lit(doc_id).cast("long").alias("doc_id"), lit(random_text(1, 20)).alias(
        "text"
    )
    input_df = stage(spark.range(20_000, numPartitions=1).select(*columns))
    page_counts_df = (
        exact_dedup.build_index(input_df, 20_000, 63).groupBy("bucket", "page").count()
    )
    assert max(values(page_counts_df, "count")) < 400
    result_df = (
        exact_dedup.find_exact_duplicates(input_df, 20_000)
        .groupBy("kept", "group_size")
        .count()
    )
    assert values(result_df) == [(False, 20_000, 19_999), (True, 20_000, 1)]


@pytest.mark.parametrize("bucket_bytes", [2**30, 500])
def test_deduplication_keeps_one_complete_row_per_text(docs, bucket_bytes):
    input_df = docs(ROWS + make_edge_case_rows())
    deduped_df = exact_dedup.drop_copies(input_df, bucket_bytes)
    assert deduped_df.dtypes == input_df.dtypes
    assert values(deduped_df, "doc_id") == [
        row[0] for row in reference_exact_dedup(ROWS + make_edge_case_rows()) if row[3]
    ]
    columns = ("doc_id", "text", "lang", "source")
    assert set(values(deduped_df, *columns)) <= set(values(input_df, *columns))


def test_empty_input_has_no_duplicates(docs):
    assert exact_dedup.find_exact_duplicates(docs([])).collect() == []
