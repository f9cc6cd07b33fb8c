"""Score documents with a recurrent language model trained on the corpus.

The network predicts *units*, a reduced vocabulary. The most common words each get their own unit.
All other words are bucketed by suffix, and a unit's probability is split among its words in
proportion to their corpus counts. This gives every word its own probability while keeping the
network small, and each unit reserves probability mass for out-of-vocabulary words. Word counts stay
in a distributed table; only the frequent words are broadcast.

Training uses local gradient descent with parameter averaging. After a warm-up, it makes one pass
over the training documents: each round trains one replica per shard and averages the replicas.
Sharding depends only on the documents, so the model is independent of file layout, partitioning
and core count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from fareloom.llm import gru
from fareloom.llm.batches import (
    BatchColumns,
    Texts,
    WordSpans,
    to_binary_column,
    pack_leading_bytes,
    to_list_column,
    map_groups,
    map_text_batches,
    mix64,
    concat_ranges,
    segment_indices,
    segment_sums,
    map_text_partitions,
)
from fareloom.llm.corpus import (
    MAX_TASKS,
    bounded_sample,
    repartition_if_small,
    settle,
    texts,
)
from fareloom.scale.lookup import join_lookup
from fareloom.sources.folders import temporary_folder

# Additive smoothing applied to every count, including that of out-of-vocabulary words.
SMOOTHING = 0.5
SUFFIX_BYTES = 3
# Broadcast words with relative frequency >= 1 / MAX_FREQUENT_WORDS, which also caps their number.
MAX_FREQUENT_WORDS = 2**22
COUNTING_BATCH_BYTES = 4 * 2**20
# Inference batch size, in bytes of encoded text.
NETWORK_BATCH_BYTES = 8 * 2**20
# Minimum shards per training round, so that even a small corpus uses multiple cores.
MIN_SHARDS = 8

_END_WORD_HASH = 0
_UNIT_DTYPE = np.uint16


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and learning rates for each warm-up epoch and training round.

    Each replica trains on at most roughly ``shard_tokens`` tokens.
    """

    width: int = 16
    n_classes: int = 16
    class_size: int = 16
    warm_up_tokens: int = 500_000
    warm_up_rates: tuple[float, ...] = (0.02, 0.02, 0.005)
    round_rates: tuple[float, ...] = (0.01, 0.003)
    shard_tokens: int = 1_000_000
    seed: int = 0


class Vocabulary(NamedTuple):
    """Bounded-size summary of the word counts. Unit IDs start at 1, by descending frequency."""

    n_tokens: int
    n_words: int
    frequent: pd.DataFrame
    endings: pd.Series
    other_unit: int
    unit_masses: np.ndarray


class Model(NamedTuple):
    """A trained model: the full word ``counts`` table, the vocabulary and the network."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: gru.Network


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus one end-of-text token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under the smoothed unigram counts) and
    ``score`` (log10 probability under the model). Null or blank text yields only the end-of-text
    token, and the hidden state is carried through long texts without truncation. Duplicate rows and
    null IDs are treated like any other row, extra columns are ignored, and empty input returns no
    rows. If there are no training rows, every token is out of vocabulary.
    """
    rows = repartition_if_small(
        texts(docs, held_out.eqNullSafe(True).alias("held_out"))
    )
    with temporary_folder(docs.sparkSession) as folder:
        counts = settle(count_words(rows.where(~col("held_out"))), folder)
        model, encoded_df = _fit(rows, counts, config, folder)
        return _score_encoded(encoded_df, model, folder)


def train_model(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> Model:
    """Train a model on all rows, for use with ``score_with_model``.

    The word counts stay in shared storage until Spark exits. Edge cases are handled as in
    ``score_documents``.
    """
    rows = repartition_if_small(texts(docs, lit(False).alias("held_out")))
    with temporary_folder(docs.sparkSession) as folder:
        return _fit(rows, settle(count_words(rows)), config, folder)[0]


def score_with_model(docs: DataFrame, model: Model) -> DataFrame:
    """Score a corpus with a trained model. Output is as in ``score_documents``, minus ``held_out``."""
    rows = repartition_if_small(texts(docs, lit(True).alias("held_out")))
    with temporary_folder(docs.sparkSession) as folder:
        encoded_df = settle(_encode(rows, model.vocabulary), folder)
        return _score_encoded(encoded_df, model, folder).drop("held_out")


def count_words(rows: DataFrame) -> DataFrame:
    """Return the ``count`` and suffix (``ending``) of each ``word`` hash. End-of-text is word 0."""

    def count_batch(batch: pa.RecordBatch) -> BatchColumns:
        words = Texts.of(batch["text"]).lowered().words()
        codes, hashes = pd.factorize(words.hashes().view(np.int64))
        example_indices = np.empty(len(hashes), np.int64)
        example_indices[codes] = np.arange(len(codes))
        return {
            "word": np.append(hashes, _END_WORD_HASH),
            "ending": np.append(_extract_suffixes(words, example_indices), 0),
            "count": np.append(np.bincount(codes), len(batch)),
        }

    schema = "word long, ending int, count long"
    by_word = map_text_batches(
        rows.select("text"), count_batch, schema, COUNTING_BATCH_BYTES
    ).groupBy("word")
    return by_word.agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))


def _fit(
    rows: DataFrame, counts: DataFrame, config: TrainingConfig, folder: str
) -> tuple[Model, DataFrame]:
    """Fit a model on the rows that are not held out, and return it with all rows encoded."""
    vocabulary = _build_vocabulary(counts, config.n_classes * config.class_size)
    encoded_df = settle(_encode(rows, vocabulary), folder)
    network = _train_network(encoded_df.where(~col("held_out")), vocabulary, config)
    return Model(counts, vocabulary, network), encoded_df


def _score_encoded(encoded_df: DataFrame, model: Model, folder: str) -> DataFrame:
    vocabulary = model.vocabulary
    n_rare_known = zeroifnull("n_rare_known")
    log_counts = (
        col("frequent_log")
        + zeroifnull("rare_log")
        + (col("n_tokens") - col("n_frequent") - n_rare_known) * math.log10(SMOOTHING)
    )
    log_normalizer = math.log10(
        vocabulary.n_tokens + SMOOTHING * (vocabulary.n_words + 1)
    )
    rare_stats_df = settle(_look_up_rare_tokens(encoded_df, model.counts), folder)
    scores_df = (
        _run_network(encoded_df, model.network, vocabulary.unit_masses)
        .join(rare_stats_df, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_frequent") + n_rare_known).alias("n_known"),
            lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_normalizer).alias("base_score"),
            (log_counts + col("unit_log")).alias("score"),
        )
    )
    return settle(scores_df)


def _extract_suffixes(words: WordSpans, chosen: np.ndarray) -> np.ndarray:
    ends = words.ends[chosen]
    starts = np.maximum(words.starts[chosen], ends - SUFFIX_BYTES)
    return pack_leading_bytes(words.data, starts, ends - starts).astype(np.int32)


def _build_vocabulary(counts: DataFrame, n_units: int) -> Vocabulary:
    n_tokens, n_words = counts.agg(zeroifnull(F.sum("count")), F.count("*")).first()
    is_end = col("word") == _END_WORD_HASH
    frequent = counts.where(is_end | (col("count") >= n_tokens / MAX_FREQUENT_WORDS))
    frequent = frequent.toArrow().to_pandas().set_index("word").sort_index()
    end_mass = frequent["count"].get(_END_WORD_HASH, 0) + SMOOTHING
    top_words = (
        frequent["count"]
        .drop(_END_WORD_HASH, errors="ignore")
        .nlargest(n_units // 2 - 1)
        + SMOOTHING
    )

    tail_words_df = counts.where(~is_end & ~col("word").isin(top_words.index.tolist()))
    mass = zeroifnull(F.sum(col("count") + SMOOTHING)).alias("mass")
    suffix_masses_df = (
        tail_words_df.groupBy("ending").agg(mass).orderBy(desc("mass"), "ending")
    )
    top_suffixes = (
        suffix_masses_df.limit(n_units - len(top_words) - 2).toArrow().to_pandas()
    )
    other_mass = tail_words_df.agg(mass).first().mass - top_suffixes["mass"].sum()

    masses = np.concatenate(
        [top_words, top_suffixes["mass"] + SMOOTHING, [other_mass + SMOOTHING]]
    )
    units = (1 + np.argsort(np.argsort(-masses, kind="stable"))).astype(_UNIT_DTYPE)
    unit_masses = np.full(n_units, SMOOTHING / n_units)
    unit_masses[gru.END_UNIT], unit_masses[units] = end_mass, masses
    suffix_units = pd.Series(units[len(top_words) : -1], top_suffixes["ending"])
    frequent["unit"] = _suffixes_to_units(
        frequent.pop("ending"), suffix_units, units[-1]
    )
    frequent.loc[top_words.index, "unit"] = units[: len(top_words)]
    frequent.loc[frequent.index == _END_WORD_HASH, "unit"] = gru.END_UNIT
    return Vocabulary(n_tokens, n_words, frequent, suffix_units, units[-1], unit_masses)


def _suffixes_to_units(
    suffixes: np.ndarray, suffix_units: pd.Series, other_unit: int
) -> np.ndarray:
    return np.append(suffix_units, other_unit)[suffix_units.index.get_indexer(suffixes)]


def _encode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each text as unit IDs, sum its frequent tokens' log counts and list its rare tokens.

    The generated ``row`` ID is stable only after the result is materialized.
    """
    frequent_broadcast = rows.sparkSession.sparkContext.broadcast(vocabulary.frequent)
    suffix_units = vocabulary.endings
    other_unit = vocabulary.other_unit

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        frequent = frequent_broadcast.value
        # Append defaults for index -1, which get_indexer returns for rare tokens.
        log_counts = np.append(np.log10(frequent["count"] + SMOOTHING), 0)
        frequent_units = np.append(frequent["unit"], gru.END_UNIT).astype(_UNIT_DTYPE)
        (end_index,) = frequent.index.get_indexer([_END_WORD_HASH])
        for batch in batches:
            words = Texts.of(batch["text"]).lowered().words()
            hashes = words.hashes().view(np.int64)
            vocab_indices = frequent.index.get_indexer(hashes)
            units = frequent_units[vocab_indices]
            rare_indices = np.flatnonzero(vocab_indices < 0)
            units[rare_indices] = _suffixes_to_units(
                _extract_suffixes(words, rare_indices), suffix_units, other_unit
            )
            rare_offsets = np.searchsorted(rare_indices, words.bounds)
            offsets = words.bounds + np.arange(len(words.bounds))
            log_count_sums = segment_sums(log_counts[vocab_indices], words.bounds)
            yield {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(offsets),
                "n_frequent": words.counts() - np.diff(rare_offsets) + (end_index >= 0),
                "frequent_log": log_count_sums + log_counts[end_index],
                "units": to_binary_column(
                    np.insert(units, words.bounds[1:], gru.END_UNIT), offsets
                ),
                "rare": to_list_column(hashes[rare_indices], rare_offsets),
            }

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent_log double, "
        "units binary, rare array<long>"
    )
    return map_text_partitions(rows, encode_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _look_up_rare_tokens(encoded_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Return, per row, the number of rare tokens seen in training and the sum of their log counts."""
    rare_tokens_df = encoded_df.select("row", explode("rare").alias("word"))
    return (
        join_lookup(rare_tokens_df, counts.drop("ending"), ["word"], "inner", ["row"])
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare_known"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_log"),
        )
    )


def _unpack_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = Texts.of(column)
    return data.view(_UNIT_DTYPE), offsets // np.dtype(_UNIT_DTYPE).itemsize


def _train_network(
    encoded_df: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> gru.Network:
    frequencies = vocabulary.unit_masses.reshape(config.n_classes, config.class_size)
    trainer = gru.Trainer(gru.Network.untrained(frequencies, config.width, config.seed))
    rows = encoded_df.select("doc_id", col("units").alias("text"), "n_tokens")
    max_tokens = config.warm_up_tokens
    end_bytes = _UNIT_DTYPE(gru.END_UNIT).tobytes()
    sample = bounded_sample(
        rows, col("n_tokens"), max_tokens // 100, max_tokens, ending=end_bytes
    )
    sample = sample.toArrow().sort_by("draw")
    for rate in config.warm_up_rates if len(sample) else ():
        trainer.learn(_unpack_units(sample["text"].combine_chunks())[0], rate)

    network = trainer.network
    n_rounds = len(config.round_rates)
    for round_index, rate in enumerate(config.round_rates):
        shards_df = _assign_shards(
            encoded_df, round_index, n_rounds, vocabulary.n_tokens / config.shard_tokens
        )
        schema = "place int, weighted double, n_tokens long"
        replica_params_df = map_groups(
            shards_df, ["shard"], partial(_train_replica, network, rate), schema
        )
        weighted_mean = (
            (F.sum("weighted") / F.sum("n_tokens")).cast("float").alias("mean")
        )
        averaged_params = (
            replica_params_df.groupBy("place")
            .agg(weighted_mean)
            .toArrow()
            .sort_by("place")
        )
        if len(averaged_params):
            network = network.shaped(averaged_params["mean"].to_numpy())
    return network


def _assign_shards(
    encoded_df: DataFrame, round_index: int, n_rounds: int, n_shards: float
) -> DataFrame:
    """Assign one round's texts to shards, returning ``units`` and their ``copies`` per ``shard``.

    Identical texts are grouped and counted first. Their copies are then distributed round-robin,
    with one row per text and shard.
    """
    n_shards = max(MIN_SHARDS, math.ceil(n_shards / n_rounds))
    count = col("count")
    first_shard = pmod(xxhash64("units"), lit(n_shards))
    shard_offset = col("turn")
    assignments_df = (
        encoded_df.where(
            pmod(xxhash64("doc_id", "units"), lit(n_rounds)) == round_index
        )
        .groupBy("units")
        .count()
        .withColumn("turn", explode(sequence(lit(0), least(count, lit(n_shards)) - 1)))
        .select(
            "units",
            ((first_shard + shard_offset) % n_shards).cast("int").alias("shard"),
            ceil((count - shard_offset) / n_shards).alias("copies"),
            xxhash64("units", shard_offset).alias("lot"),
        )
    )
    return assignments_df.repartitionById(min(n_shards, MAX_TASKS), "shard")


def _train_replica(network: gru.Network, rate: float, shard: pa.Table) -> BatchColumns:
    copy_counts = shard["copies"].to_numpy()
    row_indices = segment_indices(copy_counts)
    shuffle_keys = mix64(
        (shard["lot"].to_numpy()[row_indices] + concat_ranges(0, copy_counts)).view(
            np.uint64
        )
    )
    units, _ = _unpack_units(
        shard["units"].take(row_indices[np.argsort(shuffle_keys)]).combine_chunks()
    )
    trainer = gru.Trainer(network)
    trainer.learn(units, rate)
    return {
        "place": np.arange(len(trainer.vector)),
        "weighted": trainer.vector.astype(np.float64) * len(units),
        "n_tokens": np.full(len(trainer.vector), len(units)),
    }


def _run_network(
    encoded_df: DataFrame, network: gru.Network, unit_masses: np.ndarray
) -> DataFrame:
    """Replace ``units`` with ``unit_log``, the sum of log10(probability / mass) over the units."""
    log_masses = np.log10(unit_masses)

    def score_batch(batch: pa.RecordBatch) -> BatchColumns:
        units, offsets = _unpack_units(batch["units"])
        log_probs = gru.log_likelihoods(network, units, offsets) / math.log(10)
        unit_log = log_probs - segment_sums(log_masses[units], offsets)
        return {**dict(zip(batch.column_names, batch.columns)), "unit_log": unit_log}

    schema = (
        "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, "
        "frequent_log double, unit_log double"
    )
    score_partition = partial(map, score_batch)
    return map_text_partitions(
        encoded_df.drop("rare"), score_partition, schema, ["units"], NETWORK_BATCH_BYTES
    )
