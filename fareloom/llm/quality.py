"""Score document quality from the fraction of text in good lines, using a conditional random field.

Labels are per document, so each line initially inherits its document's label. An independent
per-line model then relabels benign lines in bad documents, such as a header above junk. The CRF is
fitted on the corrected labels, which lets it learn how often quality changes between lines.
Finally, a logistic calibration curve maps the good fraction to the probability of a good document.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    regexp_count,
    xxhash64,
)

from fareloom.llm.batches import (
    BATCH_BYTES,
    BatchColumns,
    counts_to_offsets,
    to_list_column,
    map_text_batches,
    segment_sums,
    split_batches_by_size,
)
from fareloom.llm.corpus import (
    bounded_sample,
    doc_id,
    repartition_if_small,
    settle,
    text_or_empty,
    texts,
)
from fareloom.llm.crf import CrfParams, fit_crf
from fareloom.llm.line_features import LineFeatures, extract_line_features
from fareloom.sources.folders import temporary_folder

# Minimum score for a document to be accepted.
THRESHOLD = 0.3
# Size limits for the training sample. The byte limit includes the per-line features.
MAX_TRAINING_DOCS = 5_000
MAX_TRAINING_BYTES = 96 * 2**20
BYTES_PER_LINE = 1024
RIDGE = 0.1
# Benign lines in a bad document are relabelled only if they are less than this fraction of its text.
MAX_BENIGN_FRACTION = 0.5


class Classifier(NamedTuple):
    """The line-level CRF (``field``) and the document-level score calibration (``curve``)."""

    field: CrfParams
    curve: CrfParams


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> Classifier:
    """Train the classifier on a bounded sample of documents whose ``quality`` is 1 (good) or 0.

    Other labels and null ids are excluded. If an id has multiple labels, the lowest is used.
    With no training examples, every line is predicted to be good or bad with equal probability.
    """
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg((F.min("quality") == 1).alias("good"))
        .join(docs.select(doc_id()), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    estimated_bytes = (
        octet_length("text") + (regexp_count("text", lit("\n")) + 1.0) * BYTES_PER_LINE
    )
    with temporary_folder(docs.sparkSession) as folder:
        examples = settle(texts(docs).join(broadcast(sampled_labels), "doc_id"), folder)
        sample = (
            bounded_sample(examples, estimated_bytes, max_docs, max_bytes)
            .toArrow()
            .sort_by("draw")
        )
    return fit_classifier(sample)


def fit_classifier(sample: pa.Table) -> Classifier:
    """Fit the CRF and the calibration curve on a table with ``text`` and ``good`` columns."""
    batches = split_batches_by_size(sample.to_batches(), ["text"], BATCH_BYTES)
    text_columns = [batch["text"] for batch in batches] or [pa.array([], pa.string())]
    batch_features = [extract_line_features(column) for column in text_columns]
    line_features, context_features, lengths, _ = map(
        np.concatenate, zip(*batch_features)
    )
    n_lines = np.concatenate(
        [np.diff(batch_lines.bounds) for batch_lines in batch_features]
    )
    lines = LineFeatures(
        line_features, context_features, lengths, counts_to_offsets(n_lines)
    )
    doc_labels = sample["good"].to_numpy()

    line_labels = np.repeat(doc_labels, n_lines)
    singleton_bounds = np.arange(len(line_features) + 1)
    line_model = fit_crf(lines.alone(), line_labels, singleton_bounds, RIDGE)
    is_benign = line_model.marginals(lines.alone(), singleton_bounds) > 0.5
    # If too little text is left to explain a document's bad label, all its lines keep that label.
    is_benign &= np.repeat(
        _weighted_mean(is_benign, lines) < MAX_BENIGN_FRACTION, n_lines
    )
    features = lines.with_neighbours()
    crf = fit_crf(features, line_labels | is_benign, lines.bounds, RIDGE)

    good_fractions = _weighted_mean(crf.marginals(features, lines.bounds), lines)[
        n_lines > 0
    ]
    calibrator = fit_crf(
        _calibration_features(good_fractions),
        doc_labels[n_lines > 0],
        np.arange(len(good_fractions) + 1),
        RIDGE,
    )
    return Classifier(crf, calibrator)


def score_quality(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``line_scores``, ``good_share``, ``score`` and ``predicted`` for each row.

    ``line_scores`` holds the probability of being good for each line that contains a word, and
    ``good_share`` is their length-weighted mean. ``score`` is the calibrated probability of a good
    document and increases with ``good_share``. ``predicted`` is 1 if ``score >= threshold``. A null
    or blank text scores 0. Texts are not truncated, rows with null or duplicate ids are scored
    normally, and other columns are ignored. Empty input returns no rows.
    """

    def predict_batch(batch: pa.RecordBatch) -> BatchColumns:
        return {"doc_id": batch["doc_id"], **_score_batch(model, batch["text"])}

    schema = "doc_id long, line_scores array<float>, good_share double, score double"
    scored = map_text_batches(repartition_if_small(texts(docs)), predict_batch, schema)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` accepts, with all their columns unchanged.

    Only the text is passed to the Python UDF, so the other columns may have any name and type.
    """

    @arrow_udf("double")
    def score(text_column: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"text": text_column})], ["text"], BATCH_BYTES
        )
        scores = [_score_batch(model, batch["text"])["score"] for batch in batches]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    # Mark the UDF nondeterministic so that Spark doesn't push the filter below the repartition.
    return repartition_if_small(docs).filter(
        score.asNondeterministic()(text_or_empty()) >= threshold
    )


def _score_batch(model: Classifier, text_column: pa.Array) -> BatchColumns:
    lines = extract_line_features(text_column)
    marginals = model.field.marginals_from(
        lines.weighed(model.field.weights), lines.bounds
    )
    good_fractions = _weighted_mean(marginals, lines)
    scores = model.curve.marginals(
        _calibration_features(good_fractions), np.arange(len(good_fractions) + 1)
    )
    return {
        "line_scores": to_list_column(marginals.astype(np.float32), lines.bounds),
        "good_share": good_fractions,
        "score": scores * (np.diff(lines.bounds) > 0),
    }


def _calibration_features(good_fractions: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(good_fractions)), 4 * good_fractions - 2])


def _weighted_mean(values: np.ndarray, lines: LineFeatures) -> np.ndarray:
    doc_lengths = np.maximum(segment_sums(lines.lengths, lines.bounds), 1)
    return np.minimum(
        segment_sums(values * lines.lengths, lines.bounds) / doc_lengths, 1
    )
