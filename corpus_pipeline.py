"""Pipeline that turns a raw corpus into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT [--keep WORK]

The command writes the sequences with their token ids. ``run`` returns their layout, with a checksum
of the ids. With ``--keep``, an interrupted run resumes after the last completed stage.

Each stage takes a session, the output of the previous stage, and the data folder. All but the last
preserve the input schema, regardless of column names. Every stage accepts an empty DataFrame, and
texts are never truncated.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.llm import exact_dedup, mixing, near_dedup, packing, plans, quality
from fareloom.llm.corpus import read_documents, settle
from fareloom.session import session_builder
from fareloom.sources.folders import ScratchFolderChain, draft, exists
from fareloom.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the folder's labels.

    Null and blank texts are dropped too. Each row is scored on its own text, regardless of its id.
    """
    return quality.filter_by_quality(docs, plans.quality_model(spark, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id (nulls last)."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate similar texts, keeping the row with the smallest id per group (nulls last).

    A text without words is never treated as a near-duplicate.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Upsample or downsample documents so that each source, including null, meets its budget.

    Repeated rows keep their id. Texts without words are dropped.
    """
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence, once per occurrence of the row.

    A null or empty text becomes a single end token.
    """
    return plans.packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, folder: str, stages: Sequence[tuple] = STAGES
) -> DataFrame:
    """Run the stages on a folder's documents, materializing each as Parquet in shared storage."""
    docs = read_documents(spark, folder)
    scratch_folders = ScratchFolderChain(spark)
    for _, transform in stages:
        with scratch_folders.next_folder() as stage_folder:
            docs = settle(transform(spark, docs, folder), stage_folder)
    return docs


def run_with_checkpoints(
    spark: SparkSession,
    folder: str,
    checkpoint_folder: str,
    stages: Sequence[tuple] = STAGES,
) -> DataFrame:
    """Like ``run``, but checkpoint each stage by name and resume from the latest checkpoint.

    Checkpoints are written atomically. Each corpus needs its own ``checkpoint_folder``.
    """
    paths = [table_path(checkpoint_folder, name) for name, _ in stages]
    n_done = max(
        (n for n, path in enumerate(paths, 1) if exists(spark, path)), default=0
    )
    docs = (
        spark.read.parquet(paths[n_done - 1])
        if n_done
        else read_documents(spark, folder)
    )
    for (_, transform), path in zip(stages[n_done:], paths[n_done:]):
        with draft(spark, path) as staging_folder:
            transform(spark, docs, folder).write.parquet(staging_folder)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("out", help="a new folder for the training sequences")
    parser.add_argument(
        "--keep", metavar="WORK", help="keep the stages' results here, to resume"
    )
    arguments = parser.parse_args()
    session = session_builder("corpus-pipeline").getOrCreate()
    if arguments.keep:
        mixed = run_with_checkpoints(
            session, arguments.data, arguments.keep, STAGES[:-1]
        )
    else:
        mixed = run(session, arguments.data, STAGES[:-1])
    packing.assemble_sequences(
        packing.pack_chunks(packing.tokenize_into_chunks(mixed))
    ).write.parquet(arguments.out)
