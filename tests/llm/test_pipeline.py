"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import corpus_pipeline
from fareloom.llm.corpus import read_documents
from fareloom.sources.folders import stage
from tests.builders import values
from tests.llm.corpora import SCHEMA, make_documents, make_edge_case_rows, words_of


def n_words(pdf):
    return sum(len(words_of(text)) for text in pdf.text)


def test_each_stage_processes_previous_stage_output(
    spark, sample_folder, sample_documents
):
    df = read_documents(spark, sample_folder)
    results = []
    for _, transform in corpus_pipeline.STAGES:
        df = stage(transform(spark, df, sample_folder))
        results.append(df.toPandas())
    filtered, exact_deduped, near_deduped, mixed, packed = results
    assert all(list(result) == list(sample_documents) for result in results[:-1])

    labels = pd.read_parquet(f"{sample_folder}/labels.parquet")
    pass_rates = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.98
    assert sorted(exact_deduped.doc_id) == sorted(filtered.groupby("text").doc_id.max())
    assert set(near_deduped.doc_id) < set(exact_deduped.doc_id)
    assert set(mixed.doc_id) <= set(near_deduped.doc_id)
    assert n_words(mixed) == pytest.approx(1.5 * n_words(near_deduped), abs=10)
    assert Counter(packed[packed.piece == 0].doc_id) == Counter(mixed.doc_id)


@pytest.mark.parametrize(
    "rows, kept",
    [([], set()), (make_edge_case_rows(), {-104, -105, -106, -7, None, 2**63 - 1})],
)
def test_handles_empty_and_edge_case_corpora(spark, docs, tmp_path, rows, kept):
    docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    empty_labels = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32()}
    ).empty_table()
    pq.write_table(empty_labels, tmp_path / "labels.parquet")
    assert set(values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")) == kept


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist(make_documents([*"abc"]), SCHEMA),
        tmp_path / "documents.parquet",
    )

    def run_filter_stages(*conditions):
        stages = [
            (
                f"stage_{n}",
                lambda _spark, df, _folder, condition=condition: df.where(condition),
            )
            for n, condition in enumerate(conditions)
        ]
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "work"), stages
        )

    failing_condition = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        run_filter_stages("text != 'a'", failing_condition)
    assert values(run_filter_stages(failing_condition, "text != 'c'"), "text") == ["b"]
    assert values(run_filter_stages(failing_condition, failing_condition), "text") == [
        "b"
    ]
