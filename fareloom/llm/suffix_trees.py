"""Phrase counting with a depth-truncated, word-level suffix tree built in independent partitions.

The tree is partitioned vertically, as in ERA (Mansour et al., 2011). Suffix costs are aggregated by
first word. A prefix whose subtree would exceed the memory budget is extended by one word and
aggregated again, and the prefixes that fit are bin-packed into groups. Each task then builds the
subtrees of one group. A phrase is a node, and its count is the sum of the leaf counts below it.

Hashes are only used for routing. Words are shuffled and compared as bytes, so counts are exact.

A very large corpus has so many groups that a batch of text would send only a few suffixes to each.
In that case the shuffle runs in two stages over ranges of consecutive groups. A batch sends one
bundle per range to a relay, which coalesces the bundles of many batches and splits them by group.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id

from fareloom.llm.batches import (
    GOLDEN_RATIO_64,
    SPACE_BYTE,
    BatchColumns,
    PortableBroadcast,
    Texts,
    arrow_schema,
    to_binary_column,
    counts_to_offsets,
    is_whitespace,
    map_text_batches,
    mix64,
    run_starts,
    segment_indices,
    segment_sums,
    map_text_partitions,
)
from fareloom.llm.corpus import repartition_for_tasks

# Bytes that split a text into segments. Phrases never cross a segment boundary.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# Fixed memory overhead per suffix while building its subtree, on top of twice its text size.
SUFFIX_BYTES = 128
# Prefix costs are aggregated in hash slots: this many per group, with the total clamped to these
# bounds. The maximum also caps the broadcast partitioning, at eight bytes per slot per level.
SLOTS_PER_GROUP = 64
MIN_SLOTS = 2**14
MAX_SLOTS = 2**24
# Batch size in bytes of text. Identical suffixes in a batch are combined before the shuffle.
SENDING_BYTES = 4 * 2**20
# With up to this many groups, suffixes are shuffled directly; with more, they go through a relay.
MAX_DIRECT_GROUPS = 2**15

_IS_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_BUNDLE_SCHEMA = "group long, lang string, words binary, counts binary, cuts binary"
# A bundle for a range of groups also stores the offset of each suffix's group within that range.
_RELAY_BUNDLE_SCHEMA = f"{_BUNDLE_SCHEMA}, places binary"
_NODE_SCHEMA = "lang string, phrase binary, n_words int, count long, is_whole boolean"
_TYPICAL_WORD_BYTES = 6


class Suffixes:
    """The suffixes of a batch's segments, one starting at each word, truncated to ``depth`` words."""

    def __init__(self, batch: pa.RecordBatch, depth: int) -> None:
        texts = Texts.of(batch["text"]).lowered()
        is_delimiter = _IS_DELIMITER[texts.data]
        self.words = texts.words(~(is_delimiter | is_whitespace(texts.data)))
        self.rows = segment_indices(self.words.counts())
        split_points = np.searchsorted(self.words.starts, np.flatnonzero(is_delimiter))
        segment_bounds = np.sort(np.concatenate([self.words.bounds, split_points]))
        self.places = np.arange(len(self.rows))
        self.lengths = np.minimum(
            np.repeat(segment_bounds[1:], np.diff(segment_bounds)) - self.places, depth
        )
        self.roots = batch["lang_hash"].to_numpy().view(np.uint64)[self.rows]

    def word_at(self, offset: int, chosen: np.ndarray) -> np.ndarray:
        """Return the index of the word at ``offset`` in each chosen suffix, or -1 past its end."""
        return np.where(self.lengths[chosen] > offset, chosen + offset, -1)

    def costs(self, chosen: np.ndarray) -> np.ndarray:
        """Estimate the memory cost of each chosen suffix in bytes."""
        byte_offsets = counts_to_offsets(self.words.ends - self.words.starts)
        return SUFFIX_BYTES + 2 * (
            byte_offsets[chosen + self.lengths[chosen]] - byte_offsets[chosen]
        )


class PrefixLevel(NamedTuple):
    """The first group and the number of groups for each hash slot at one prefix length.

    A slot with zero groups exceeds the budget, so its prefixes are extended at the next level.
    """

    first_groups: np.ndarray
    n_groups: np.ndarray


@dataclass(frozen=True)
class Partitioning:
    """Maps prefixes to groups. ``levels[0]`` covers unigrams, ``levels[1]`` bigrams, and so on."""

    depth: int
    n_slots: int
    levels: tuple[PrefixLevel, ...] = ()
    n_groups: int = 0

    def is_complete(self) -> bool:
        """Return whether every suffix maps to a group."""
        return bool(self.levels) and bool(self.levels[-1].n_groups.all())

    def line_width(self) -> int:
        """Return the number of groups (and of relays) per range, or 1 if relays are not used."""
        return math.isqrt(self.n_groups) if self.n_groups > MAX_DIRECT_GROUPS else 1

    def descend(
        self, suffixes: Suffixes
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the suffixes that reach each prefix length, with their slots and hash quotients."""
        word_hashes = np.append(suffixes.words.hashes(), np.uint64(0))
        indices, hashes = suffixes.places, suffixes.roots
        for offset in range(self.depth):
            hashes = mix64(
                hashes * GOLDEN_RATIO_64
                + word_hashes[suffixes.word_at(offset, indices)]
            )
            quotients, slots = np.divmod(
                (hashes >> np.uint64(1)).view(np.int64), self.n_slots
            )
            yield indices, slots, quotients
            if offset == len(self.levels):
                return
            needs_extension = self.levels[offset].n_groups[slots] == 0
            indices = indices[needs_extension]
            hashes = hashes[needs_extension]

    def assign(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and cut depth (the length of the prefix used to route it)."""
        groups = np.empty_like(suffixes.places)
        cut_depths = np.empty(len(suffixes.places), np.uint8)
        steps = zip(self.levels, self.descend(suffixes))
        for prefix_length, (level, (indices, slots, quotients)) in enumerate(steps, 1):
            groups[indices] = level.first_groups[slots] + quotients % np.maximum(
                level.n_groups[slots], 1
            )
            cut_depths[indices] = prefix_length
        return groups, cut_depths

    def deepened(self, costs: np.ndarray, budget: int) -> "Partitioning":
        """Return a copy with one more level, built from the given per-slot costs.

        A full-depth prefix is a single leaf and cannot be extended, so an oversized slot at the
        last level is split across several groups instead.
        """
        within_budget = costs <= budget
        is_last_level = len(self.levels) + 1 == self.depth
        n_groups = np.where(within_budget, 1, -(-costs // budget) * is_last_level)
        first_groups = np.empty(self.n_slots, np.int64)
        first_groups[within_budget], n_packed = pack_by_budget(
            costs[within_budget], budget
        )
        split_offsets = n_packed + counts_to_offsets(n_groups[~within_budget])
        first_groups[~within_budget] = split_offsets[:-1]
        level = PrefixLevel(
            (self.n_groups + first_groups).astype(np.int32), n_groups.astype(np.int32)
        )
        return replace(
            self,
            levels=(*self.levels, level),
            n_groups=self.n_groups + int(split_offsets[-1]),
        )


def pack_by_budget(costs: np.ndarray, budget: int) -> tuple[np.ndarray, int]:
    """Bin-pack costs into groups, returning the group of each cost and the number of groups.

    Each group takes the largest remaining costs that fit, then fills up with the smallest.
    """
    order = np.argsort(costs, kind="stable")
    prefix_sums = counts_to_offsets(costs[order])
    groups = np.empty(len(costs), np.int64)
    low, high, n_groups = 0, len(costs), 0
    while low < high:
        large_start = max(low, np.searchsorted(prefix_sums, prefix_sums[high] - budget))
        remaining_budget = budget - (prefix_sums[high] - prefix_sums[large_start])
        small_end = min(
            large_start,
            np.searchsorted(prefix_sums, prefix_sums[low] + remaining_budget, "right")
            - 1,
        )
        groups[order[low:small_end]] = groups[order[large_start:high]] = n_groups
        low = small_end
        high = large_start
        n_groups = n_groups + 1
    return groups, n_groups


def partition_vertically(rows: DataFrame, depth: int, budget: int) -> Partitioning:
    """Partition the prefixes of ``text`` per ``lang_hash``, in one pass per prefix length needed."""
    n_words = (
        rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _TYPICAL_WORD_BYTES
    n_slots = SLOTS_PER_GROUP * n_words * SUFFIX_BYTES // budget
    partitioning = Partitioning(depth, min(max(n_slots, MIN_SLOTS), MAX_SLOTS))
    while not partitioning.is_complete():
        partitioning = partitioning.deepened(
            _compute_next_level_costs(rows, partitioning), budget
        )
    return partitioning


def build_subtree_nodes(
    rows: DataFrame, partitioning: Partitioning, budget: int, min_count: int
) -> DataFrame:
    """Return the nodes of every group's subtrees: ``lang``, ``phrase``, ``n_words`` and ``count``.

    A node at or below its cut depth has a complete count (``is_whole``) and is dropped if that is
    under ``min_count``. A node above it, such as the empty phrase at the root, also has leaves in
    other groups, so the caller must sum its partial counts.
    """
    depth = partitioning.depth
    schema = arrow_schema(_NODE_SCHEMA)

    def build_group_nodes(
        bundles: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes in Subtrees.grown_from(bundles, depth, budget).nodes(min_count):
            yield pa.RecordBatch.from_pydict(nodes, schema)

    bundles_df = repartition_for_tasks(
        route_suffix_bundles(rows, partitioning, budget), partitioning.n_groups, "group"
    )
    nodes_df = bundles_df.groupBy("group").applyInArrow(build_group_nodes, _NODE_SCHEMA)
    return nodes_df.withColumn("phrase", col("phrase").cast("string"))


def route_suffix_bundles(
    rows: DataFrame, partitioning: Partitioning, budget: int
) -> DataFrame:
    """Pack all suffixes into bundles, each for a single ``group`` and language.

    Relays are chosen by source partition ID, so a retried task uses the same ones.
    """
    broadcast = PortableBroadcast(rows.sparkSession.sparkContext, partitioning)
    width = partitioning.line_width()
    depth = partitioning.depth
    schema = arrow_schema(_BUNDLE_SCHEMA)

    def bundle_batch(batch: pa.RecordBatch) -> BatchColumns:
        return _build_bundles(batch, broadcast.value, width)

    def relay_bundles(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for coalesced in _coalesce_bundles(bundles, budget):
            yield pa.RecordBatch.from_pydict(
                _split_bundles_by_group(coalesced, width, depth), schema
            )

    if width == 1:
        return map_text_batches(rows, bundle_batch, _BUNDLE_SCHEMA, SENDING_BYTES)
    bundles_df = map_text_batches(
        rows, bundle_batch, _RELAY_BUNDLE_SCHEMA, SENDING_BYTES
    )
    bundles_df = bundles_df.withColumn(
        "relay", col("group") * width + spark_partition_id() % width
    )
    bundles_df = repartition_for_tasks(bundles_df, partitioning.n_groups, "relay")
    return bundles_df.groupBy("relay").applyInArrow(relay_bundles, _BUNDLE_SCHEMA)


class Leaves(NamedTuple):
    """Suffixes with their counts and cut depths. Each has one entry in ``words`` per tree level.

    Every word has a trailing space, and a lone space is padding past the end of the segment.
    """

    langs: pa.Array
    words: pa.Array
    counts: np.ndarray
    cuts: np.ndarray

    @classmethod
    def unpacked(cls, bundles: pa.RecordBatch) -> "Leaves":
        """Deserialize a batch of bundles into leaves."""
        data, (cut_depths, bounds) = Texts.of(bundles["words"]).data, Texts.of(
            bundles["cuts"]
        )
        words = to_binary_column(
            data, np.append(0, np.flatnonzero(data == SPACE_BYTE) + 1)
        )
        counts = Texts.of(bundles["counts"]).data.view(np.uint32)
        return cls(
            bundles["lang"].take(segment_indices(np.diff(bounds))),
            words,
            counts,
            cut_depths,
        )


class Subtrees:
    """The subtrees of one group, stored as their leaves in depth-first order.

    ``shared`` is the LCP array: the depth of each leaf's lowest common ancestor with the previous
    leaf, or -1 for the first leaf of a language. The leaves of a node at depth d therefore start
    wherever ``shared`` is less than d.
    """

    def __init__(self, parts: Sequence[Leaves], depth: int) -> None:
        langs, words, counts, cut_depths = zip(*parts)
        self.languages, langs = _dictionary_encode(langs)
        self.vocabulary, words = _dictionary_encode(words)
        paths = words.reshape(-1, depth)
        order, bounds = _group_equal_rows([langs, *paths.T])
        leaf_indices = order[bounds[:-1]]
        self.langs = langs[leaf_indices]
        self.paths = paths.take(leaf_indices, axis=0)
        self.cuts = np.concatenate(cut_depths)[leaf_indices]
        self.counts = segment_sums(np.concatenate(counts)[order], bounds, np.int64)
        self.shared = np.full(len(leaf_indices), -1, np.int16)
        prefix_matches = True
        for labels in (self.langs, *self.paths.T):
            prefix_matches = prefix_matches & (labels[1:] == labels[:-1])
            self.shared[1:] += prefix_matches

    @classmethod
    def grown_from(
        cls, bundles: Iterator[pa.RecordBatch], depth: int, budget: int
    ) -> "Subtrees":
        """Build subtrees from a stream of bundles.

        Buffered leaves are merged whenever they exceed the budget, so a suffix that appears in
        every input batch does not accumulate in memory.
        """
        parts, n_buffered = [], 0
        for batch in bundles:
            if n_buffered * SUFFIX_BYTES > budget:
                parts = [cls(parts, depth).leaves()]
                n_buffered = 0
            parts.append(Leaves.unpacked(batch))
            n_buffered += len(parts[-1].cuts)
        return cls(parts, depth)

    def leaves(self) -> Leaves:
        """Return the distinct suffixes."""
        words = self.vocabulary.take(self.paths.reshape(-1))
        return Leaves(self.languages.take(self.langs), words, self.counts, self.cuts)

    def nodes(self, min_count: int) -> Iterator[BatchColumns]:
        """Yield, per depth, the nodes that may reach ``min_count``, with their summed leaf counts."""
        prefix_sums = counts_to_offsets(self.counts)
        is_word = np.diff(Texts.of(self.vocabulary).bounds) > 1
        for n_words in range(self.paths.shape[1] + 1):
            first_leaves = np.flatnonzero(self.shared < n_words)
            totals = np.diff(prefix_sums[first_leaves], append=prefix_sums[-1])
            is_complete = self.cuts[first_leaves] <= n_words
            keep_mask = ~is_complete | (totals >= min_count)
            if n_words:
                keep_mask &= is_word[self.paths[first_leaves, n_words - 1]]
            yield {
                "lang": self.languages.take(self.langs[first_leaves[keep_mask]]),
                "phrase": self._spelled(self.paths[first_leaves[keep_mask], :n_words]),
                "n_words": np.full(keep_mask.sum(), n_words),
                "count": totals[keep_mask],
                "is_whole": is_complete[keep_mask],
            }

    def _spelled(self, paths: np.ndarray) -> pa.Array:
        data, bounds = Texts.of(self.vocabulary.take(paths.reshape(-1)))
        phrases = to_binary_column(
            data, bounds[np.arange(len(paths) + 1) * paths.shape[1]]
        )
        return pc.binary_slice(phrases, 0, -1)


def _compute_next_level_costs(
    rows: DataFrame, partitioning: Partitioning
) -> np.ndarray:
    """Sum the cost of unassigned suffixes per slot, using prefixes that are one word longer."""
    broadcast = PortableBroadcast(rows.sparkSession.sparkContext, partitioning)

    def sum_partition_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[BatchColumns]:
        costs = np.zeros(broadcast.value.n_slots, np.int64)
        for batch in batches:
            suffixes = Suffixes(batch, broadcast.value.depth)
            *_, (indices, slots, _) = broadcast.value.descend(suffixes)
            np.add.at(costs, slots, suffixes.costs(indices))
        yield {"slot": np.flatnonzero(costs), "cost": costs[costs > 0]}

    partial_costs_df = map_text_partitions(
        rows.drop("lang"), sum_partition_costs, "slot long, cost long"
    )
    slot_totals = (
        partial_costs_df.groupBy("slot").agg(F.sum("cost").alias("cost")).toArrow()
    )
    costs = np.zeros(partitioning.n_slots, np.int64)
    costs[slot_totals["slot"].to_numpy()] = slot_totals["cost"].to_numpy()
    return costs


def _build_bundles(
    batch: pa.RecordBatch, partitioning: Partitioning, width: int
) -> BatchColumns:
    """Pack a batch's distinct suffixes into one row per language and range of ``width`` groups."""
    suffixes = Suffixes(batch, partitioning.depth)
    groups, cut_depths = partitioning.assign(suffixes)
    group_offsets = (groups % width).astype(np.uint16)
    groups //= width
    langs = _dictionary_encode([batch["lang"]])[1][suffixes.rows]
    spaced_words = to_binary_column(*suffixes.words.spaced())
    vocabulary, word_ids = _dictionary_encode([spaced_words, pa.array([b" "])])
    path_columns = [
        word_ids[suffixes.word_at(offset, suffixes.places)]
        for offset in range(partitioning.depth)
    ]
    order, bounds = _group_equal_rows([groups, langs, *path_columns])
    unique_indices = order[bounds[:-1]]
    starts = run_starts(groups[unique_indices], langs[unique_indices])
    bundle_bounds = np.append(starts, len(unique_indices))
    text = Texts.of(
        vocabulary.take(
            np.column_stack(
                [column[unique_indices] for column in path_columns]
            ).reshape(-1)
        )
    )
    return {
        "group": groups[unique_indices[starts]],
        "lang": batch["lang"].take(suffixes.rows[unique_indices[starts]]),
        "words": to_binary_column(
            text.data, text.bounds[bundle_bounds * len(path_columns)]
        ),
        "counts": to_binary_column(np.diff(bounds).astype(np.uint32), bundle_bounds),
        "cuts": to_binary_column(cut_depths[unique_indices], bundle_bounds),
        "places": to_binary_column(group_offsets[unique_indices], bundle_bounds),
    }


def _coalesce_bundles(
    bundles: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate bundles into batches that roughly fill the memory budget."""
    buffer, n_suffixes = [], 0
    for batch in bundles:
        if n_suffixes * SUFFIX_BYTES > budget:
            yield pa.concat_batches(buffer)
            buffer, n_suffixes = [], 0
        buffer.append(batch)
        n_suffixes += len(Texts.of(batch["cuts"]).data)
    yield pa.concat_batches(buffer)


def _split_bundles_by_group(
    bundles: pa.RecordBatch, width: int, depth: int
) -> BatchColumns:
    """Repack the bundles for one range of groups into one bundle per group and language."""
    leaves = Leaves.unpacked(bundles)
    group_offsets = Texts.of(bundles["places"]).data.view(np.uint16)
    order, bounds = _group_equal_rows(
        [group_offsets, _dictionary_encode([leaves.langs])[1]]
    )
    first_leaves = order[bounds[:-1]]
    word_indices = order[:, None] * depth + np.arange(depth)
    text = Texts.of(leaves.words.take(word_indices.reshape(-1)))
    return {
        "group": bundles["group"][0].as_py() * width
        + group_offsets[first_leaves].astype(np.int64),
        "lang": leaves.langs.take(first_leaves),
        "words": to_binary_column(text.data, text.bounds[bounds * depth]),
        "counts": to_binary_column(leaves.counts[order], bounds),
        "cuts": to_binary_column(leaves.cuts[order], bounds),
    }


def _dictionary_encode(chunks: Sequence[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each input value's index into it."""
    encoded = pa.chunked_array(chunks).dictionary_encode().chunks
    return encoded[-1].dictionary, np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded]
    )


def _group_equal_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the rows and the boundaries of each run of equal rows.

    The columns must contain small non-negative integers.
    """
    keys = np.zeros(len(columns[0]), np.int64)
    n_keys = 1
    for column in columns:
        n_values = int(column.max(initial=0)) + 1
        if n_keys * n_values >= 2**63:
            keys, n_keys = np.unique(keys, return_inverse=True)[1], len(keys)
        keys = keys * n_values + column
        n_keys = n_keys * n_values
    order = np.argsort(keys)
    return order, np.append(run_starts(keys[order]), len(keys))
