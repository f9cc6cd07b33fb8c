"""SimHash near-duplicate detection: texts whose 64-bit fingerprints differ in only a few bits.

Distinct fingerprints are compared exactly, tile by tile (see ``tiles``). To avoid quadratic cost,
they are first hashed into buckets (the ``cell`` column). If the 64 bits are split into b blocks,
two fingerprints within Hamming distance r agree on at least b - r of them. Bucketing once for each
such combination of blocks therefore puts every matching pair together in some bucket.

A cluster of similar fingerprints can skew a bucket. A skewed bucket is split by popcount into
sub-buckets (*slabs*), and comparing within each slab already connects most of the cluster. Only
fingerprints still outside the bucket's largest component then probe the slabs whose popcounts are
within the radius.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from fareloom.llm.batches import (
    BatchColumns,
    Texts,
    map_groups,
    map_text_batches,
    concat_ranges,
    segment_indices,
)
from fareloom.llm.components import find_connected_components
from fareloom.llm.corpus import (
    repartition_for_tasks,
    repartition_if_small,
    row_key,
    settle,
    text_or_empty,
    texts,
    join_decisions,
)
from fareloom.llm.tiles import find_spanning_edges
from fareloom.scale.lookup import join_lookup
from fareloom.sources.folders import temporary_folder

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
# Target number of fingerprints per bucket, and the size above which a bucket is split into slabs.
CELL_SIZE = 8192
SLAB_SIZE = 32_768
BUCKETS_PER_TASK = 64
SLABS_PER_TASK = 16
# A large radius would need too many masks, so cap them and accept fewer, larger buckets.
MAX_BLOCK_MASKS = 128

_COMPARISON_KEY = ["cell", "slab", "block"]
_HASH_CHUNK_SIZE = 2**16
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``doc_id`` and its SimHash ``fingerprint`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates, so a tie leaves it unset. ASCII letters are lowercased. A text shorter
    than ``shingle_words`` forms a single shingle, and a null or blank text has fingerprint 0.
    """
    return _with_fingerprint(texts(docs), shingle_words)


def find_near_copies(
    docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``compute_simhashes`` output with ``component_id`` and ``component_size`` added.

    Rows are connected if their fingerprints differ in at most ``radius`` bits. This includes
    fingerprint 0, so all null and blank texts share a component. The component ID is the smallest
    ``doc_id`` in the component, or null if all are null. Duplicate rows each get a result, and
    sharing an ID does not connect rows. Long texts are not truncated, other columns are ignored,
    and empty input returns no rows.
    """
    _validate_radius(radius)
    with temporary_folder(docs.sparkSession) as folder:
        rows = compute_simhashes(docs, shingle_words).withColumn(
            "row", monotonically_increasing_id()
        )
        rows = settle(rows, folder)
        agg_exprs = (
            F.min("doc_id").alias("component_id"),
            count("*").alias("component_size"),
        )
        distinct_df = settle(rows.groupBy("fingerprint").agg(*agg_exprs), folder)
        roots_df = cluster_fingerprints(distinct_df, radius, folder)
        components_df = _label_components(distinct_df, roots_df, folder)
        return settle(
            join_lookup(rows, components_df, ["fingerprint"], "left", ["row"]).select(
                "doc_id",
                "fingerprint",
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("component_size", lit(1)).alias("component_size"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    known: DataFrame | None = None,
    radius: int = RADIUS,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each component, with all its columns.

    ``known`` holds the ``compute_simhashes`` output for previously seen documents, such as earlier
    crawls, so their texts are not needed. These fingerprints are clustered with the rest, and a
    component containing one keeps no new row. Null fingerprints in ``known`` are ignored. Ties on
    ID are broken by text hash, a duplicate row is kept at most once, and other edge cases are
    clustered as in ``find_near_copies``.
    """
    _validate_radius(radius)
    with temporary_folder(docs.sparkSession) as folder:
        rows = _with_fingerprint(
            texts(docs).withColumn("content", xxhash64("text")), shingle_words
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "content").alias(
            "leader"
        )
        rows = rows.select("fingerprint", sort_key, lit(False).alias("is_known"))
        if known is not None:
            known = known.select("fingerprint", lit(True).alias("is_known")).dropna()
            rows = rows.unionByName(known, allowMissingColumns=True)
        agg_exprs = F.min("leader").alias("leader"), bool_or("is_known").alias(
            "is_known"
        )
        distinct_df = settle(rows.groupBy("fingerprint").agg(*agg_exprs), folder)
        roots_df = cluster_fingerprints(distinct_df, radius, folder).toDF(
            "fingerprint", "root"
        )
        retained_keys_df = (
            distinct_df.join(roots_df, "fingerprint", "left")
            .groupBy(coalesce("root", "fingerprint"))
            .agg(*agg_exprs)
            .filter(~col("is_known"))
            .select(struct("leader.doc_id", "leader.content").alias("row_key"))
        )
        return join_decisions(
            docs, row_key(text_or_empty()), settle(retained_keys_df)
        ).select("row.*")


def to_hex(fingerprint: str = "fingerprint") -> Column:
    """Format a fingerprint column as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), BITS // 4, "0")


def cluster_fingerprints(distinct_df: DataFrame, radius: int, folder: str) -> DataFrame:
    """Return the ``find_connected_components`` roots of fingerprints with at least one match.

    ``distinct_df`` must be materialized and contain distinct ``fingerprint`` values.
    """
    n_distinct = distinct_df.count()
    masks = build_block_masks(n_distinct, radius)
    n_buckets = math.ceil(n_distinct / CELL_SIZE)
    bucketed_df = _assign_buckets(distinct_df, masks, n_buckets)
    skew_stats_df = settle(_compute_skewed_bucket_stats(bucketed_df, radius), folder)
    slabs_df = _assign_slabs(bucketed_df, skew_stats_df)
    within_slab_df = slabs_df.select(
        "cell", "slab", "fingerprint", lit(0).alias("block")
    )
    edges_df = _compared(
        within_slab_df, n_buckets * len(masks) // BUCKETS_PER_TASK, radius
    )
    roots_df = find_connected_components(edges_df, folder)
    if skew_stats_df.isEmpty():
        return roots_df
    cross_slab_df = settle(
        _visits(slabs_df.filter(isnotnull("first")), roots_df, folder), folder
    )
    cross_edges_df = _compared(
        cross_slab_df, cross_slab_df.count() // (SLABS_PER_TASK * SLAB_SIZE), radius
    )
    return find_connected_components(roots_df.union(cross_edges_df), folder)


def build_block_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` agree under at least one.

    Uses the fewest masks that still distinguish enough buckets. A single bucket needs only the
    zero mask.
    """
    n_blocks = max(radius, 1)
    while n_fingerprints > CELL_SIZE << (BITS // n_blocks * (n_blocks - radius)):
        if n_blocks == BITS or math.comb(n_blocks + 1, radius) > MAX_BLOCK_MASKS:
            break
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, n_blocks - radius)]


def _validate_radius(radius: int) -> None:
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}, not {radius}")


def _with_fingerprint(rows: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``. All other columns must be 64-bit integers."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    passthrough_cols = rows.drop("text").columns

    def fingerprint_batch(batch: pa.RecordBatch) -> BatchColumns:
        fingerprints = _compute_majority_bits(
            *_hash_shingles(Texts.of(batch["text"]), shingle_words)
        )
        return {
            **{name: batch[name] for name in passthrough_cols},
            "fingerprint": fingerprints,
        }

    schema = ", ".join(f"{name} long" for name in [*passthrough_cols, "fingerprint"])
    return map_text_batches(repartition_if_small(rows), fingerprint_batch, schema)


def _assign_buckets(
    distinct_df: DataFrame, masks: list[int], n_buckets: int
) -> DataFrame:
    """Emit each fingerprint once per mask, bucketed by the hash of its masked bits.

    ``cell`` is the bucket ID and ``weight`` is the fingerprint's popcount.
    """
    signed_masks = lit(np.array(masks, np.uint64).view(np.int64).tolist())
    exploded_df = distinct_df.select(
        "fingerprint", posexplode(signed_masks).alias("dealing", "mask")
    )
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    popcount = bit_count("fingerprint")
    bucket = pmod(xxhash64(masked_bits), lit(max(n_buckets, 1))) * len(masks) + col(
        "dealing"
    )
    return exploded_df.select(
        "fingerprint", bucket.alias("cell"), popcount.alias("weight")
    )


def _compute_skewed_bucket_stats(bucketed_df: DataFrame, radius: int) -> DataFrame:
    """Compute statistics for each popcount in each skewed bucket.

    ``count`` is the number of fingerprints with that popcount, ``before`` is the number with a
    lower one, and ``first`` to ``last`` is the range of slabs within ``radius``.
    """
    popcount_window = Window.partitionBy("cell").orderBy("weight")

    def cumulative_count(offset: int) -> Column:
        frame = popcount_window.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("count").over(frame))

    first, last = (
        floor(rank / SLAB_SIZE)
        for rank in (cumulative_count(-radius - 1), cumulative_count(radius) - 1)
    )
    return (
        bucketed_df.groupBy("cell", "weight")
        .count()
        .withColumns(
            {
                "before": cumulative_count(-1),
                "first": first,
                "last": last,
                "size": cumulative_count(BITS),
            }
        )
        .filter(col("size") > SLAB_SIZE)
    )


def _assign_slabs(bucketed_df: DataFrame, skew_stats_df: DataFrame) -> DataFrame:
    """Add each fingerprint's ``slab``. Equal popcounts are ranked by hash to avoid a sort."""
    rank = col("before") + pmod(xxhash64("fingerprint", "cell"), col("count"))
    slab = zeroifnull(floor(rank / SLAB_SIZE)).alias("slab")
    joined_df = join_lookup(
        bucketed_df, skew_stats_df, ["cell", "weight"], "left", ["fingerprint"]
    )
    return joined_df.select("cell", "fingerprint", slab, "first", "last")


def _visits(slabs_df: DataFrame, roots_df: DataFrame, folder: str) -> DataFrame:
    """Build the cross-slab comparison groups for skewed buckets.

    Each slab is replicated once per ``block`` of probe rows, which are flagged as ``visiting``.
    Only fingerprints outside the bucket's largest component need to probe, because at most one
    side of a matching pair that is not yet connected can be in that component.
    """
    members_df = slabs_df.join(
        roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members_df = settle(
        members_df.withColumn("root", coalesce("root", "fingerprint")), folder
    )
    largest_root = F.max(struct("count", "root"))["root"].alias("largest")
    n_blocks = ceil((F.sum("count") - F.max("count")) / SLAB_SIZE).alias("n_blocks")
    buckets_df = (
        members_df.groupBy("cell", "root")
        .count()
        .groupBy("cell")
        .agg(largest_root, n_blocks)
    )
    buckets_df = settle(buckets_df.filter(col("n_blocks") > 0), folder)
    members_df = join_lookup(members_df, buckets_df, ["cell"], "inner", ["fingerprint"])
    all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
    targets_df = members_df.select(
        "cell", "slab", all_blocks, "fingerprint", lit(False)
    )
    probe_block = pmod(xxhash64("fingerprint"), "n_blocks")
    probes_df = members_df.filter(col("root") != col("largest")).select(
        "cell",
        explode(sequence("first", "last")),
        probe_block,
        "fingerprint",
        lit(True),
    )
    return targets_df.union(probes_df).toDF(*_COMPARISON_KEY, "fingerprint", "visiting")


def _compared(meetings: DataFrame, n_tasks: int, radius: int) -> DataFrame:
    """Find spanning edges within each comparison group in ``meetings``.

    If there is a ``visiting`` column, only compare the probe rows it flags against the other rows.
    """

    def compare_group(group: pa.Table) -> BatchColumns:
        targets = group["fingerprint"].to_numpy().view(np.uint64)
        probes = None
        if "visiting" in group.column_names:
            is_probe = group["visiting"].to_numpy()
            targets, probes = targets[~is_probe], targets[is_probe]
        members, roots = find_spanning_edges(targets, probes, radius)
        return {"member": members.view(np.int64), "root": roots.view(np.int64)}

    meetings = repartition_for_tasks(meetings, n_tasks, *_COMPARISON_KEY)
    return map_groups(
        meetings, _COMPARISON_KEY, compare_group, "member long, root long"
    )


def _label_components(
    distinct_df: DataFrame, roots_df: DataFrame, folder: str
) -> DataFrame:
    """Return the component ID and size for each fingerprint in a component with multiple rows."""
    members_df = (
        distinct_df.join(
            roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(isnotnull("root") | (col("component_size") > 1))
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    members_df = settle(members_df, folder)
    totals_df = members_df.groupBy("root").agg(
        F.min("component_id").alias("component_id"),
        F.sum("component_size").alias("component_size"),
    )
    member_roots_df = members_df.select("fingerprint", "root")
    labeled_df = join_lookup(
        member_roots_df, settle(totals_df, folder), ["root"], "inner", ["fingerprint"]
    )
    return settle(labeled_df.drop("root"), folder)


def _hash_shingles(batch: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the number of shingles per text."""
    from xxhash import xxh64_intdigest

    words = batch.lowered().words()
    spaced_words = words.spaced()
    n_words = words.counts()
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    starts = spaced_words.bounds[first_words]
    ends = (
        spaced_words.bounds[
            first_words + np.repeat(np.minimum(n_words, shingle_words), counts)
        ]
        - 1
    )
    data = spaced_words.data.tobytes()
    hashes = np.empty(len(first_words), np.uint64)
    for offset in range(0, len(first_words), _HASH_CHUNK_SIZE):
        chunk = slice(offset, offset + _HASH_CHUNK_SIZE)
        shingles = [
            data[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes[chunk] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
    return hashes, counts


def _compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, counting one byte at a time."""
    bin_offsets = 256 * segment_indices(counts)
    majority = np.empty((len(counts), BITS // 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, BITS // 8).T):
        histogram = np.bincount(
            bin_offsets + values, minlength=256 * len(counts)
        ).reshape(-1, 256)
        majority[:, byte_index] = np.packbits(
            2 * (histogram @ _BYTE_TO_BITS) > counts[:, None]
        )
    return majority.view(np.int64).reshape(-1)
