"""Predefined corpus queries: each takes a SparkSession and a data folder and returns a DataFrame.

Queries that train a model hold out one fold of the documents for evaluation, flagged ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fareloom.llm import (
    collocations,
    exact_dedup,
    language_id,
    lm_scoring,
    mixing,
    near_dedup,
    packing,
    quality,
    sanitising,
    simhash,
    substring_dedup,
    whitening,
)
from fareloom.llm.corpus import in_fold, read_documents, read_embeddings, read_labels
from fareloom.llm.personal_data import PII_DETECTORS

# Held-out fold for each model, as (fold index, number of folds).
LANGUAGE_FOLD = (2, 4)
LIKELIHOOD_FOLD = (1, 5)
QUALITY_FOLD = (0, 5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, its probability and whether it is accepted."""
    docs = read_documents(spark, folder)
    is_held_out = in_fold(*LANGUAGE_FOLD)
    model = language_id.train_identifier(docs.filter(~is_held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under recurrent and count-based language models."""
    return lm_scoring.score_documents(
        read_documents(spark, folder), in_fold(*LIKELIHOOD_FOLD)
    )


def quality_model(spark: SparkSession, folder: str) -> quality.Classifier:
    """Train the quality classifier on the folder's labelled documents outside the held-out fold."""
    train_labels = read_labels(spark, folder).filter(~in_fold(*QUALITY_FOLD))
    return quality.train_classifier(read_documents(spark, folder), train_labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, based on its fraction of good text, and prediction."""
    scored = quality.score_quality(
        read_documents(spark, folder), quality_model(spark, folder)
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts of words removed by substring dedup and a hash of what remains."""
    return substring_dedup.remove_duplicate_substrings(
        read_documents(spark, folder)
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group; the largest id in each group is retained."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, folder)).drop(
        "row_key"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return near_dedup.find_near_duplicates(read_documents(spark, folder)).drop(
        "kept", "row_key"
    )


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, and the spans of PII and of terms disclosing it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return sanitising.sanitise(read_documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ),
        sha2(serialize_spans(filter_spans(*PII_DETECTORS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's packed position, with its token ids replaced by a CRC32 checksum."""
    chunks = packing.tokenize_into_chunks(docs)
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence id and offset of every document chunk."""
    return packing_layout(read_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default source mix samples per document, including repeats."""
    return mixing.plan_mix(read_documents(spark, folder)).drop("row_key")


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams for each language."""
    return collocations.mine_collocations(read_documents(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group by Hamming distance."""
    groups = simhash.find_near_copies(read_documents(spark, folder))
    return groups.withColumn("fingerprint", simhash.to_hex())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's whitened projection onto the top four principal components."""
    return whitening.whiten_on_grid(read_embeddings(spark, folder))
