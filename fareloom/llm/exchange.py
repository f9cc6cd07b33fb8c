"""Find duplicate hashed passages in a corpus that has roughly one passage per word.

Entries are shuffled as packed bytes, one row per batch and bucket, since a row per entry would be
several times the size of the corpus. They are first partitioned by key, and the duplicates found are
then repartitioned by owner. Once a task has seen a key repeat, its entries need no further matching:
a single marker goes to the key's bucket and the entries go to arbitrary buckets, which prevents skew
from hot keys.

A very large corpus has more buckets than a batch has entries. To keep rows densely packed, the
shuffle then takes an extra hop through relays, each of which combines the entries of many batches
for a subset of the buckets.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fareloom.llm.batches import (
    BatchColumns,
    Texts,
    to_binary_column,
    map_groups,
    mix64,
    run_starts,
    segment_sums,
    map_text_partitions,
)

# Target number of entries per bucket. A task holds a whole bucket in memory.
BUCKET_ENTRIES = 750_000
# Up to this many buckets, entries are shuffled directly; beyond it, they go through a relay.
MAX_DIRECT_BUCKETS = 2**15
# Size of each task's cache of known duplicate keys.
MEMORY_SLOTS = 2**18

_KNOWN_DUPLICATE = 0
_WITNESS_MARKER = -1


class PassageEntries(NamedTuple):
    """The passages of a batch. Equal passages share a key and a route, which is a second hash.

    Each record is a row of 64-bit integers that locates the passage. Its first is the owner id.
    """

    keys: np.ndarray
    routes: np.ndarray
    records: np.ndarray


@dataclass(frozen=True)
class _RoutingGrid:
    """A grid of buckets with ``width`` columns. If ``width`` exceeds 1, there is one relay per bucket.

    A sender emits one message per grid row, addressed to the relay in the sender's own column. The
    relay then emits one message per bucket in its row. Relays thus hold as many entries as buckets.
    """

    n_buckets: int
    width: int

    def columns(self, *payload_cols: str) -> str:
        """Return the schema of the messages that ``parcels`` builds for these payload columns."""
        return _message_schema(
            [*payload_cols, "places"] if self.width > 1 else payload_cols
        )

    def parcels(
        self, routes: np.ndarray, sender_id: int, **payload: np.ndarray
    ) -> BatchColumns:
        """Pack entries into message rows addressed to the buckets given by their routes."""
        buckets = routes % self.n_buckets
        if self.width == 1:
            return _pack_messages(buckets, **payload)
        target_columns = buckets % self.width
        sender_column = mix64(np.array([sender_id], np.uint64)) % self.width
        return _pack_messages(
            buckets - target_columns + sender_column,
            **payload,
            places=target_columns.astype(np.uint16),
        )

    def received(
        self,
        messages: DataFrame,
        kernel: Callable[[pa.Table], BatchColumns],
        columns: str,
    ) -> DataFrame:
        """Shuffle messages to their buckets, via relays if needed, and apply ``kernel`` to each."""
        if self.width > 1:
            payload_cols = messages.drop("bucket", "places").columns
            forward = partial(self._forward, payload_cols)
            messages = map_groups(
                messages, ["bucket"], forward, _message_schema(payload_cols)
            )
        return map_groups(messages, ["bucket"], kernel, columns)

    def _forward(self, payload_cols: list[str], relay: pa.Table) -> BatchColumns:
        target_columns = _unpack_messages(relay, "places", np.uint16).astype(np.int64)
        payload = {
            name: _unpack_messages(relay, name, np.uint8).reshape(
                len(target_columns), -1
            )
            for name in payload_cols
        }
        return _pack_messages(
            relay["bucket"][0].as_py() // self.width * self.width + target_columns,
            **payload,
        )


@dataclass(frozen=True)
class Exchange:
    """A distributed search for entries with duplicate keys.

    ``summarise`` receives all duplicate entries for a subset of owners, as sorted distinct records
    and their counts, and returns the schema ``columns``. A narrower ``key_type`` saves bytes at the
    cost of a few false positives. With ``across_owners``, an entry is a duplicate only if another
    owner has its key. A row's identity is then its owner, and each task deduplicates its rows
    before sending them.
    """

    entries_of: Callable[[pa.RecordBatch], PassageEntries]
    summarise: Callable[[np.ndarray, np.ndarray], BatchColumns]
    columns: str
    record_width: int
    key_type: type = np.uint64
    across_owners: bool = False

    def run(self, rows: DataFrame, id_cols: list[str], n_entries: int) -> DataFrame:
        """Search rows that have a ``text`` column and about ``n_entries`` entries in total.

        An entry's routing depends on the preceding rows, so each partition is sorted by ``id_cols``
        to keep routing deterministic across task retries.
        """
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(cores, math.ceil(n_entries / BUCKET_ENTRIES))
        grid = _RoutingGrid(
            n_buckets, math.isqrt(n_buckets) if n_buckets > MAX_DIRECT_BUCKETS else 1
        )
        messages = map_text_partitions(
            rows.sortWithinPartitions(id_cols),
            partial(self._send_rows, id_cols, grid),
            grid.columns("keys", "records"),
        )
        duplicates = grid.received(
            messages, partial(self._meet, grid), grid.columns("records", "counts")
        )
        return grid.received(duplicates, self._deliver, self.columns)

    def _send_rows(
        self, id_cols: list[str], grid: _RoutingGrid, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[BatchColumns]:
        if self.across_owners:
            batches = _deduplicate_sorted_batches(batches, id_cols)
        return self._send(grid, batches)

    def _send(
        self, grid: _RoutingGrid, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[BatchColumns]:
        key_cache = np.ones(MEMORY_SLOTS, np.uint64)
        for batch_id, batch in enumerate(
            batches, TaskContext.get().partitionId() * 2**20
        ):
            keys, routes, records = self.entries_of(batch)
            slots = (keys % np.uint64(MEMORY_SLOTS)).view(np.int64)
            is_cached = key_cache[slots] == keys
            is_duplicate = self._in_company(keys, records[:, 0])
            new_duplicate_idx = np.flatnonzero(is_duplicate & ~is_cached)
            marker_idx = new_duplicate_idx[
                np.unique(keys[new_duplicate_idx], return_index=True)[1]
            ]
            key_cache[slots[marker_idx]] = keys[marker_idx]

            out_keys = np.maximum(
                np.append(keys, keys[marker_idx]).astype(self.key_type), 1
            )
            out_routes = np.append(routes, routes[marker_idx])
            known_duplicate_idx = np.flatnonzero(is_duplicate | is_cached)
            out_keys[known_duplicate_idx], out_routes[known_duplicate_idx] = (
                _KNOWN_DUPLICATE,
                mix64(np.array([batch_id], np.uint64)),
            )
            records = np.vstack(
                [records, np.full_like(records[marker_idx], _WITNESS_MARKER)]
            )
            yield grid.parcels(out_routes, batch_id, keys=out_keys, records=records)

    def _meet(self, grid: _RoutingGrid, bucket: pa.Table) -> BatchColumns:
        keys = _unpack_messages(bucket, "keys", self.key_type)
        records = self._records(bucket)
        is_duplicate = self._in_company(keys, records[:, 0]) | (
            keys == _KNOWN_DUPLICATE
        )
        records = records[is_duplicate & (records[:, -1] != _WITNESS_MARKER)]
        records, counts = _sum_counts_by_record(
            records, np.ones(len(records), np.int64)
        )
        owner_routes = mix64(records[:, 0].view(np.uint64))
        return grid.parcels(
            owner_routes, bucket["bucket"][0].as_py(), records=records, counts=counts
        )

    def _deliver(self, bucket: pa.Table) -> BatchColumns:
        return self.summarise(
            *_sum_counts_by_record(
                self._records(bucket), _unpack_messages(bucket, "counts", np.int64)
            )
        )

    def _records(self, bucket: pa.Table) -> np.ndarray:
        return _unpack_messages(bucket, "records", np.int64).reshape(
            -1, self.record_width
        )

    def _in_company(self, keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Return a mask of entries sharing a key with another entry (or owner, if ``across_owners``)."""
        key_codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        source_ids = owners if self.across_owners else np.arange(len(keys))
        source_by_key = np.empty(len(keys), np.int64)
        source_by_key[key_codes] = source_ids
        has_duplicates = np.zeros(len(keys), bool)
        has_duplicates[key_codes[source_by_key[key_codes] != source_ids]] = True
        return has_duplicates[key_codes]


def _deduplicate_sorted_batches(
    batches: Iterator[pa.RecordBatch], id_cols: list[str]
) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each value of the numeric ``id_cols``. Input must be sorted by them."""
    last_key = None
    for batch in batches:
        columns = [batch[name].to_numpy() for name in id_cols]
        first_idx = run_starts(*columns)
        if [column[0] for column in columns] == last_key:
            first_idx = first_idx[1:]
        last_key = [column[-1] for column in columns]
        if len(first_idx):
            yield batch.take(first_idx)


def _sum_counts_by_record(
    records: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort(records.T[::-1])
    records = records.take(order, axis=0)
    starts = run_starts(*records.T)
    return records[starts], segment_sums(counts[order], np.append(starts, len(order)))


def _message_schema(payload_cols: Sequence[str]) -> str:
    return ", ".join(["bucket long", *(f"{name} binary" for name in payload_cols)])


def _pack_messages(buckets: np.ndarray, **columns: np.ndarray) -> BatchColumns:
    downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast_buckets, kind="stable")
    starts = run_starts(downcast_buckets[order])
    bounds = np.append(starts, len(order))
    packed = {
        name: to_binary_column(columns[name].take(order, axis=0), bounds)
        for name in columns
    }
    return {"bucket": buckets[order[starts]].astype(np.int64), **packed}


def _unpack_messages(bucket: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.concatenate([Texts.of(chunk).data for chunk in bucket[name].chunks]).view(
        dtype
    )
