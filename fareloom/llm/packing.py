"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

The number of distinct chunk lengths is at most the sequence capacity, so the whole corpus is
bin-packed at once from a histogram of lengths. This yields a list of slots for each length. Chunks
are assigned to those slots by their rank within the length, which is computed in blocks.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fareloom.llm.batches import (
    BatchColumns,
    to_binary_column,
    counts_to_offsets,
    concat_ranges,
    segment_indices,
    map_text_partitions,
)
from fareloom.llm.bin_packing import BinGroup, pack_sizes
from fareloom.llm.corpus import select_valid_utf8_texts, repartition_if_small, settle
from fareloom.llm.tokens import CachingEncoder, Encoder, supports_word_caching
from fareloom.scale.ordered import with_row_number

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into chunks.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, which holds the token ids as
    little-endian 32-bit integers. Only documents longer than ``capacity`` are split, and only their
    first chunk may be shorter than ``capacity``. A null or empty text yields just ``end_id``.
    Duplicate rows (e.g. from multiple epochs) and rows with a null id each produce their own chunks.
    Invalid UTF-8 bytes are treated as U+FFFD, and other columns are ignored. By default the
    tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encoder_cls = CachingEncoder if supports_word_caching(tokenizer_json) else Encoder
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_cls(tokenizer_broadcast.value)
            token_ids, token_counts = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                "<u4", copy=False
            )
            yield _split_into_chunks(
                batch["doc_id"], token_ids, token_counts + 1, capacity
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_partitions(
        repartition_if_small(select_valid_utf8_texts(docs)), tokenize_partition, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Existing columns with these two names are replaced; all others are preserved. The number of
    sequences depends only on the lengths. Rows of equal length are assigned in a reproducible
    pseudo-random order, which separates adjacent rows such as the epochs of one document. A null or
    out-of-range length raises ``ValueError``. Empty input returns no rows.
    """
    # The offset column temporarily holds a random sort key, materialized to survive task retries.
    sort_key = xxhash64(monotonically_increasing_id())
    chunks = settle(chunks.drop("sequence_id", "offset").withColumn("offset", sort_key))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every length must be from 1 to {capacity}")
    runs_broadcast = chunks.sparkSession.sparkContext.broadcast(
        _build_run_table(pack_sizes(length_counts, capacity))
    )

    @arrow_udf("sequence_id long, offset long")
    def lookup_position(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return _assign_positions(
            runs_broadcast.value, lengths.to_numpy(), ranks.to_numpy() - 1
        )

    row_struct = struct("*").dropFields("offset").alias("row")
    ranked = with_row_number(
        chunks.select("length", "offset", row_struct), "rank", ["length"], "offset"
    )
    positioned = ranked.select("row", lookup_position("length", "rank").alias("place"))
    return positioned.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``.

    Null document ids and duplicate chunks are preserved, and other columns are ignored. Empty input
    returns no rows.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> BatchColumns:
    n_chunks = -(-token_counts // capacity)
    row_indices = segment_indices(n_chunks)
    chunk_indices = concat_ranges(0, n_chunks)
    lengths = np.where(
        chunk_indices == 0, (token_counts[row_indices] - 1) % capacity + 1, capacity
    )
    offsets = counts_to_offsets(lengths)
    return {
        "doc_id": doc_ids.take(row_indices),
        "piece": chunk_indices,
        "start": offsets[:-1] - counts_to_offsets(token_counts)[row_indices],
        "length": lengths,
        "ids": to_binary_column(token_ids, offsets),
    }


def _build_run_table(bin_groups: list[BinGroup]) -> np.ndarray:
    """Build a lookup table of runs, sorted by chunk length.

    A run is the set of slots for one chunk length in a group of identical bins. Its fields are the
    length, the number of slots in all preceding runs, the first sequence id, the number of slots per
    bin and the offset of the first slot.
    """
    runs, sequence_id = [], 0
    for n_bins, length_counts in bin_groups:
        offset = 0
        for length, slots_per_bin in length_counts.items():
            runs.append(
                (length, n_bins * slots_per_bin, sequence_id, slots_per_bin, offset)
            )
            offset += length * slots_per_bin
        sequence_id += n_bins
    run_table = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
    run_table[1] = counts_to_offsets(run_table[1])[:-1]
    return run_table


def _assign_positions(
    run_table: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> pa.Array:
    """Return each chunk's sequence id and offset, given its zero-based rank within its length."""
    run_lengths, first_slots, first_sequence_ids, slots_per_bin, offsets = run_table
    slots = first_slots[np.searchsorted(run_lengths, lengths)] + ranks
    run_indices = np.searchsorted(first_slots, slots, side="right") - 1
    bin_indices, slot_in_bin = np.divmod(
        slots - first_slots[run_indices], slots_per_bin[run_indices]
    )
    fields = [
        first_sequence_ids[run_indices] + bin_indices,
        offsets[run_indices] + slot_in_bin * lengths,
    ]
    return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])
