"""Find candidate duplicate rows by shuffling only their key hashes.

Duplicate hashes are added to a Bloom filter, stored as a table of 64-bit words. It has no false
negatives. A saturated filter yields more false positives, which is slower but still correct.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnotnull, lit, pmod

from fareloom.functions import optimizer_barrier
from fareloom.sources.folders import stage

# Limits the size of the broadcast Bloom filter. Words with no bits set are omitted.
MAX_WORDS = 2**20
# Offsets of the six-bit fields in a hash. Each field selects one bit to set in the hash's word.
_HASH_BIT_OFFSETS = (46, 52, 58)
# Column that flags rows matching the Bloom filter.
MAYBE_DUPLICATE = "may_repeat"

# Callback that writes flagged rows partitioned by ``MAYBE_DUPLICATE``, optionally after further
# processing, and reads them back.
StageAll = Callable[[DataFrame], DataFrame]


def split_duplicates_by_hash(
    rows: DataFrame,
    key_hash: Column,
    scratch_folder: str,
    stage_all: StageAll | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique 64-bit hash and candidate duplicates.

    The candidates may include a few false positives, and the unique rows are not shuffled. Both
    results are readable as long as ``scratch_folder`` exists. A caller that stages all rows anyway
    should pass ``stage_all`` to split them in the same pass.
    """
    word_index = pmod("_hash", lit(MAX_WORDS))
    bit_masks = (
        expr(f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))")
        for n in _HASH_BIT_OFFSETS
    )
    mask = reduce(lambda acc, x: acc.bitwiseOR(x), bit_masks)

    hashed = rows.withColumn("_hash", optimizer_barrier(key_hash))
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    words = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    bloom_filter = broadcast(stage(words, scratch_folder))

    is_candidate = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    if stage_all is not None:
        flagged = hashed.join(bloom_filter, is_candidate, "left").withColumn(
            MAYBE_DUPLICATE, isnotnull("_word")
        )
        staged = stage_all(flagged.drop("_hash", "_word", "_bits"))
        return staged.filter(~col(MAYBE_DUPLICATE)), staged.filter(MAYBE_DUPLICATE)
    unique_df, candidates_df = (
        hashed.join(bloom_filter, is_candidate, how).drop("_hash")
        for how in ("anti", "semi")
    )
    return unique_df, stage(candidates_df, scratch_folder)
