"""Language identification from averaged embeddings of hashed subwords, with calibrated rejection.

Each text is represented by the mean of its subword embeddings and classified by a linear softmax
layer. Both are trained with stochastic gradient descent on excerpts of varying length. Held-out
documents are then used to calibrate a length-dependent softmax temperature and the confidence and
subword coverage thresholds below which a prediction is rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from fareloom.llm.batches import (
    BatchColumns,
    Texts,
    is_ascii_letter,
    map_text_batches,
    segment_indices,
    segment_sums,
)
from fareloom.llm.corpus import (
    bounded_sample,
    select_valid_utf8_texts,
    repartition_if_small,
)

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
# Subwords are UTF-8 byte n-grams of a word and its boundary markers, from 2 bytes up to this size.
MAX_SUBWORD_BYTES = 5
# Every Nth training document is held out for calibration.
CALIBRATION_STRIDE = 5
# Subwords are hashed in blocks of this many bytes to bound memory use on long texts.
BLOCK_BYTES = 2**18

_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_docs`` documents and about ``max_bytes``.

    ``precision`` is the target precision of accepted predictions, even for very short texts.
    """

    max_docs: int = 4_000
    max_bytes: int = 6 * 2**20
    precision: float = 0.99
    bucket_bits: int = 18
    dimensions: int = 16
    min_steps: int = 400
    excerpts_per_step: int = 64
    learning_rate: float = 2.0
    seed: int = 0


class LanguageModel(NamedTuple):
    """A trained language identifier.

    ``vectors`` has one row per hash bucket; its last column flags buckets seen in training.
    """

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    min_score: float = 1.0
    min_familiarity: float = 0.0

    def evidence(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, subword count and fraction of subwords seen in training."""
        sums = np.zeros((len(column), self.vectors.shape[1]))
        counts = np.zeros(len(column))
        for buckets, bounds in _iter_subword_buckets(
            column, len(self.vectors).bit_length() - 1
        ):
            sums += segment_sums(self.vectors.take(buckets, axis=0), bounds)
            counts += segment_sums(buckets > 0, bounds, np.int32)
        means = sums / np.maximum(counts, 1)[:, None]
        return means[:, :-1] @ self.weights, counts, means[:, -1]

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Apply a softmax whose temperature decreases with text length."""
        inverse_temperature = (
            self.sharpness * counts / np.maximum(counts + self.half_evidence, 1)
        )
        return _softmax(logits * inverse_temperature[:, None])


def train_identifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language identifier on a bounded sample, stratified evenly by ``lang``.

    Texts that exceed their sampling budget contribute excerpts spread across their full length.
    Rows with a null ``lang`` or no letters are dropped. If none remain, the model only predicts
    ``und``.
    """
    labelled_df = select_valid_utf8_texts(docs, col("lang").cast("string"))
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    text_bytes = octet_length("text")
    sample_df = bounded_sample(
        labelled_df, text_bytes, config.max_docs, config.max_bytes, per="lang"
    )
    return fit_identifier(sample_df.toArrow().sort_by("draw").sort_by("lang"), config)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (its probability) and ``accepted`` for each row.

    Null texts and texts without letters get ``und`` with score 0. All others get the most probable
    trained language, with ties broken alphabetically; ``accepted`` marks reliable predictions.
    Texts are not truncated, rows with null or duplicate IDs are processed normally, extra columns
    are ignored, and empty input produces empty output. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.vectors)
    model_without_vectors = model._replace(vectors=None)

    def predict_batch(batch: pa.RecordBatch) -> BatchColumns:
        predictions = predict(
            model_without_vectors._replace(vectors=broadcast_vectors.value),
            batch["text"],
        )
        return {"doc_id": batch["doc_id"], **predictions}

    schema = "doc_id long, lang_pred string, score double, accepted boolean"
    return map_text_batches(
        repartition_if_small(select_valid_utf8_texts(docs)), predict_batch, schema
    )


def predict(model: LanguageModel, column: pa.Array) -> BatchColumns:
    """Return the predicted language, score and acceptance flag for each text."""
    logits, counts, coverage = model.evidence(column)
    probabilities = model.probabilities(logits, counts)
    has_letter = pc.match_substring_regex(column, LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    top_languages = np.array(model.languages)[probabilities.argmax(axis=1)]
    labels = np.where(has_letter, top_languages, UNDETERMINED_LANGUAGE)
    scores = probabilities.max(axis=1) * (labels != UNDETERMINED_LANGUAGE)
    accepted = (scores >= model.min_score) & (coverage >= model.min_familiarity)
    return {"lang_pred": labels, "score": scores, "accepted": accepted}


def fit_identifier(sample: pa.Table, config: TrainingConfig) -> LanguageModel:
    """Train and calibrate on a table of ``text`` and ``lang``, which must be sorted by ``lang``."""
    if not len(sample):
        return LanguageModel(
            [UNDETERMINED_LANGUAGE], np.zeros((2, 2), np.float32), np.zeros((1, 1))
        )
    rng = np.random.default_rng(config.seed)
    languages, first_rows, targets = np.unique(sample["lang"].to_numpy(), True, True)
    is_holdout = (
        np.arange(len(sample)) - first_rows[targets] + 1
    ) % CALIBRATION_STRIDE == 0
    excerpts, rows = _split_into_excerpts(sample["text"].to_pylist(), rng)
    targets = targets[rows]
    is_holdout = is_holdout[rows]

    vectors, weights = _run_gradient_descent(
        excerpts.filter(~is_holdout), targets[~is_holdout], config, rng
    )
    is_seen = vectors.any(axis=1) if len(languages) > 1 else np.arange(len(vectors)) > 0
    if len(languages) < config.dimensions:
        # Averaging commutes with the output layer, so folding that layer into the embeddings
        # gives the same logits from a narrower table.
        vectors = vectors @ weights
        weights = np.eye(len(languages))
    model = LanguageModel(
        languages.tolist(), np.column_stack([vectors, is_seen]), weights
    )
    calibration_mask = is_holdout if is_holdout.any() else ~is_holdout
    return _calibrate_thresholds(
        model,
        excerpts.filter(calibration_mask),
        targets[calibration_mask],
        config.precision,
    )


def _iter_subword_buckets(
    column: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte's subword bucket (0 if none) and text offsets, per block and n-gram size."""
    lowercased = pc.utf8_lower(column.cast(pa.string()))
    data, bounds = Texts.of(pc.binary_join_element_wise("", lowercased, "", " "))
    data = np.append(data, np.zeros(MAX_SUBWORD_BYTES, np.uint8))
    for start in range(0, bounds[-1], BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES + MAX_SUBWORD_BYTES]
        for buckets in _hash_subwords(block, bucket_bits):
            yield buckets, np.clip(bounds - start, 0, len(buckets))


def _hash_subwords(data: np.ndarray, bucket_bits: int) -> Iterator[np.ndarray]:
    """For each n-gram size, yield the buckets of subwords starting before the block's overlap."""
    in_word = is_ascii_letter(data) | (data >= 128)
    size = len(data) - MAX_SUBWORD_BYTES
    symbols = (data * in_word).astype(np.uint32) + np.uint32(1)
    hashes = symbols[:size] * _HASH_FACTOR
    is_valid = in_word[:size] | in_word[1 : size + 1]
    for offset in range(1, MAX_SUBWORD_BYTES):
        hashes = (
            (hashes ^ (hashes >> np.uint32(15))) + symbols[offset : size + offset]
        ) * _HASH_FACTOR
        yield (hashes >> np.uint32(32 - bucket_bits)) * is_valid
        is_valid = is_valid & in_word[offset : size + offset]


def _split_into_excerpts(
    documents: list[str], rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Split documents into excerpts of 1 to 32 words and return them with their source rows."""
    excerpts, rows = [], []
    for row, document in enumerate(documents):
        words, start = document.split(), 0
        while start < len(words):
            length = round(32 ** rng.random())
            excerpts.append(" ".join(words[start : start + length]))
            rows.append(row)
            start += length
    return pa.array(excerpts), np.array(rows)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_subword_bags(
    column: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets in the texts and a row-normalised text-by-bucket count matrix."""
    buckets, bounds = zip(*_iter_subword_buckets(column, bucket_bits))
    rows = np.concatenate(
        [segment_indices(np.diff(block_bounds)) for block_bounds in bounds]
    )
    buckets = np.concatenate(buckets)
    encoded = pa.array(buckets[buckets > 0]).dictionary_encode()
    bucket_ids = encoded.dictionary.to_numpy()
    flat_idx = rows[buckets > 0] * len(bucket_ids) + encoded.indices.to_numpy()
    counts = np.bincount(flat_idx, minlength=len(column) * len(bucket_ids)).reshape(
        len(column), len(bucket_ids)
    )
    counts = counts.astype(np.float32)
    return bucket_ids, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _run_gradient_descent(
    excerpts: pa.Array,
    targets: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one SGD epoch (more for small samples), decaying the learning rate linearly to zero."""
    vectors = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    shape = (config.dimensions, targets.max() + 1)
    weights = rng.standard_normal(shape, np.float32)
    batch_size = min(config.excerpts_per_step, len(targets))
    n_steps = max(config.min_steps, len(targets) // batch_size)
    for step, rows in enumerate(
        np.resize(rng.permutation(len(targets)), (n_steps, batch_size))
    ):
        learning_rate = config.learning_rate * (1 - step / n_steps)
        bucket_ids, bags = _build_subword_bags(excerpts.take(rows), config.bucket_bits)
        means = bags @ vectors[bucket_ids]
        logit_grads = _softmax(means @ weights)
        logit_grads[np.arange(batch_size), targets[rows]] -= 1
        vectors[bucket_ids] -= bags.T @ (learning_rate * logit_grads @ weights.T)
        weights -= learning_rate / batch_size * means.T @ logit_grads
    return vectors, weights


def _calibrate_thresholds(
    model: LanguageModel, excerpts: pa.Array, targets: np.ndarray, precision: float
) -> LanguageModel:
    logits, counts, coverage = model.evidence(excerpts)

    def log_loss(candidate: LanguageModel) -> float:
        target_probs = candidate.probabilities(logits, counts)[
            np.arange(len(targets)), targets
        ]
        return -np.log(target_probs + 1e-9).mean()

    grid = product(2 ** np.arange(-2, 5, 0.5), [0, 4, 16, 64, 256])
    model = min(
        (model._replace(sharpness=a, half_evidence=b) for a, b in grid), key=log_loss
    )

    # Long excerpts are almost always classified correctly and would mask errors on short ones.
    is_short = counts <= np.quantile(counts, 0.2)
    probabilities, targets = (
        model.probabilities(logits, counts)[is_short],
        targets[is_short],
    )
    confidence_order = np.argsort(-probabilities.max(axis=1))
    n_correct = np.cumsum((probabilities.argmax(axis=1) == targets)[confidence_order])
    cutoff_rows = confidence_order[
        n_correct >= precision * np.arange(1, len(targets) + 1)
    ]
    min_score = probabilities[cutoff_rows].max(axis=1).min(initial=1)
    return model._replace(
        min_score=float(np.clip(min_score, 0.6, precision)),
        min_familiarity=float(
            min(np.quantile(coverage + (counts == 0), 1 - precision), 0.9)
        ),
    )
