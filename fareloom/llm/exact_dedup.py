"""Exact deduplication in pure Spark SQL, using an extendible hash index on shared storage.

Each text is keyed by its hash, and a bucket holds the keys that share a bit prefix. An overfull
bucket splits on its next bit, and the directory doubles whenever a bucket's depth exceeds the global
depth. Each bucket is processed by one task, which sorts it by key and then by text bytes. Distinct
texts with the same key are chained, so a hash collision never merges them.

Splitting cannot separate duplicates of one text. A bucket skewed by duplicates is instead salted
into overflow pages that are processed independently. A second pass then compares only one text per
page and chain link.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    concat,
    count,
    dense_rank,
    desc_nulls_last,
    explode,
    left,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fareloom.llm.corpus import row_key, row_salt, settle, texts
from fareloom.sources.folders import temporary_folder

# Bucket capacity, in bytes of distinct texts.
BUCKET_BYTES = 128 * 2**10
# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots; beyond that, buckets grow.
MAX_DEPTH = 20
KEY_BITS = 63
# Fixed overhead per entry, so that empty texts also count towards bucket capacity.
ENTRY_BYTES = 64

_PAGE_KEY = ["bucket", "page"]
_CHAIN_LINK_KEY = [*_PAGE_KEY, "key", "link"]


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Group rows with identical text and flag the one to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for
    every input row. Texts are compared byte for byte, with null treated as empty. Exactly one row
    per group is kept: the one with the largest id. Null ids rank lowest, and a repeated row counts
    as another duplicate. Other columns are ignored, and an empty input produces no rows.
    """
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "row_key"]
    return _deduplicate_across_pages(build_index(docs, bucket_bytes, key_bits), columns)


def drop_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged and with all their columns."""
    index = build_index(docs, bucket_bytes, KEY_BITS, with_rows=True).filter("kept")
    return (
        _deduplicate_across_pages(index, ["kept", "row"]).filter("kept").select("row.*")
    )


def build_index(
    docs: DataFrame, bucket_bytes: int, key_bits: int, with_rows: bool = False
) -> DataFrame:
    """Write the index to shared storage: one entry per row, with duplicates flagged within each page.

    If ``with_rows`` is set, each kept entry includes its full ``row``. The text has to be shuffled
    anyway, so carrying the other columns with it avoids a second shuffle to join them back.
    """
    rows = texts(docs, _row_without_text(docs)) if with_rows else texts(docs)
    keyed = rows.withColumn("key", shiftrightunsigned(xxhash64("text"), 64 - key_bits))
    with temporary_folder(docs.sparkSession) as folder:
        directory, global_depth = build_directory(keyed, bucket_bytes, key_bits, folder)
        bucketed = (
            keyed.withColumn("slot", shiftright("key", key_bits - global_depth))
            .join(broadcast(directory), "slot")
            .withColumn("page", pmod(xxhash64("doc_id", row_salt(docs)), "n_pages"))
            .select(
                *_PAGE_KEY,
                "key",
                *rows.columns,
                (col("n_pages") > 1).alias("overflows")
            )
        )
        return settle(_deduplicate_within_pages(bucketed.repartition(*_PAGE_KEY)))


def build_directory(
    keyed: DataFrame, bucket_bytes: int, key_bits: int, folder: str
) -> tuple[DataFrame, int]:
    """Return each used ``slot`` with its ``bucket``, ``depth`` and ``n_pages``, and the global depth.

    An extendible hash's structure is independent of insertion order, so all bucket splits and
    directory doublings can be derived at once from the load under each key prefix.
    """
    entry_size = octet_length("text").cast("long") + ENTRY_BYTES
    loads = keyed.groupBy("key").agg(
        F.max(entry_size).alias("load"), F.sum(entry_size).alias("bytes")
    )
    loads = settle(loads, folder)
    total_load = loads.agg(F.sum("load")).first()[0] or 0
    capacity = max(bucket_bytes, 2 * total_load >> MAX_DEPTH)
    max_depth = min(
        MAX_DEPTH, key_bits, math.ceil(total_load / capacity).bit_length() + 2
    )

    buckets = settle(_find_leaf_buckets(loads, capacity, key_bits, max_depth), folder)
    global_depth = buckets.agg(F.max("depth")).first()[0] or 0
    n_slots = _shift_bits("shiftleft", lit(1), global_depth - col("depth"))
    first_slot = col("prefix") * n_slots
    directory = buckets.select(
        explode(sequence(first_slot, first_slot + n_slots - 1)).alias("slot"),
        first_slot.alias("bucket"),
        "depth",
        ceil(col("bytes") / (2 * capacity)).alias("n_pages"),
    )
    return directory, global_depth


def _find_leaf_buckets(
    loads: DataFrame, capacity: int, key_bits: int, max_depth: int
) -> DataFrame:
    """Return the key prefixes that need no further split and are the root or have a split parent."""
    depth = col("depth")
    prefixes = (
        loads.withColumn("depth", explode(sequence(lit(0), lit(max_depth))))
        .groupBy(
            "depth",
            _shift_bits("shiftright", col("key"), key_bits - depth).alias("prefix"),
        )
        .agg(
            F.sum("load").alias("load"),
            F.sum("bytes").alias("bytes"),
            count("*").alias("keys"),
        )
    )
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_split = (F.sum("load").over(sibling_window) > capacity) & (
        F.sum("keys").over(sibling_window) > 1
    )
    needs_split = (col("load") > capacity) & (col("keys") > 1) & (depth < max_depth)
    return prefixes.withColumn("made", parent_split | (depth == 0)).filter(
        col("made") & ~needs_split
    )


def _row_without_text(docs: DataFrame) -> Column:
    """Pack the full row into a struct with ``text`` emptied, preserving whether it was null."""
    return struct("*").withField("text", left(docs["text"], lit(0))).alias("row")


def _shift_bits(function_name: str, value: Column, bits: Column) -> Column:
    return call_function(function_name, value.cast("long"), bits)


def _deduplicate_within_pages(pages: DataFrame) -> DataFrame:
    """Within each page, number the distinct texts of each key and flag one row to keep per text."""
    chain_window = Window.partitionBy(*_PAGE_KEY, "key").orderBy("text")
    text_window = Window.partitionBy(*_PAGE_KEY, "key", "text").orderBy(
        desc_nulls_last("doc_id")
    )
    full_text_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = pages.withColumns(
        {
            "keep_id": F.max("doc_id").over(full_text_window),
            "group_size": count("*").over(full_text_window),
            "kept": row_number().over(text_window) == 1,
        }
    ).withColumn("link", dense_rank().over(chain_window))
    if "row" in pages.columns:
        full_row = col("row").withField("text", concat("row.text", "text"))
        flagged = flagged.withColumn("row", when(col("kept"), full_row))
    return flagged.select(
        "*",
        row_key(col("text")),
        sha2("text", 256).alias("text_sha256"),
        when(col("overflows") & col("kept"), col("text")).alias("overflow_text"),
    ).drop("text")


def _deduplicate_across_pages(index: DataFrame, columns: list[str]) -> DataFrame:
    """Merge duplicate groups across each bucket's overflow pages and select ``columns``."""
    representatives = index.filter(col("overflow_text").isNotNull())
    join_keys = ["key", "overflow_text"]
    merged = representatives.groupBy(join_keys).agg(
        F.max(struct("keep_id", "page")).alias("best"),
        F.sum("group_size").alias("total"),
    )
    group_results = representatives.join(merged, join_keys).select(
        *_CHAIN_LINK_KEY, "best", "total"
    )
    overflow_entries = (
        index.filter("overflows")
        .join(group_results, _CHAIN_LINK_KEY)
        .withColumns(
            {
                "keep_id": col("best.keep_id"),
                "group_size": col("total"),
                "kept": col("kept") & (col("page") == col("best.page")),
            }
        )
    )
    return (
        index.filter(~col("overflows"))
        .select(columns)
        .union(overflow_entries.select(columns))
    )
