"""Mitigate data skew by spreading the duplicates of a row across tasks.

Duplicates have the same id and text, so no key derived from either can separate them. They are
instead distributed by a salt based on their position in the input, or by a generated number.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from fareloom.llm.corpus import repartition_for_tasks, row_salt, settle

# Target size of each salt bucket of a hot key.
PART_BYTES = 32 * 2**20
# Caps the size of the broadcast hot-key table. Larger corpora use larger buckets instead.
MAX_PARTED_KEYS = 500_000
# Per-row overhead added to the text size, so that empty texts also count towards bucket size.
ROW_BYTES = 64
# Maximum number of copies of a row generated in one chunk.
RUN_COPIES = 100_000


class PartedTexts(NamedTuple):
    """Rows with a ``text`` column, prepared for salted joins on arbitrarily skewed keys."""

    rows: DataFrame
    keys: Sequence[str]
    n_bytes: int
    hot_keys: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], folder: str) -> "PartedTexts":
        """Detect hot keys from the total text size per key, in one pass that shuffles no text."""
        key_stats = rows.groupBy(*keys).agg(
            F.count("*").alias("n_rows"), F.sum(octet_length("text")).alias("n_bytes")
        )
        key_stats = settle(key_stats, folder)
        key_size = col("n_bytes") + ROW_BYTES * col("n_rows")
        max_duplicate_size = F.max(when(col("n_rows") > 1, key_size))
        aggregates = map(
            zeroifnull, (F.sum("n_bytes"), F.sum(key_size), max_duplicate_size)
        )
        n_bytes, total_size, max_size = key_stats.agg(*aggregates).first()
        bucket_size = max(PART_BYTES, total_size / MAX_PARTED_KEYS)
        if max_size <= bucket_size:
            return cls(rows, keys, n_bytes, None)
        n_buckets = least(ceil(key_size / bucket_size), "n_rows").alias("n_parts")
        return cls(
            rows,
            keys,
            n_bytes,
            settle(key_stats.select(*keys, n_buckets).filter("n_parts > 1")),
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted inner or left join, replicating lookup rows to each bucket of a hot key."""
        if self.hot_keys is None:
            return self.rows.join(lookup, list(self.keys), how)
        all_buckets = explode(sequence(lit(0), col("n_parts") - 1))
        lookup = (
            self._with_part_count(lookup)
            .withColumn("part", all_buckets)
            .drop("n_parts")
        )
        return self.in_parts().join(lookup, [*self.keys, "part"], how).drop("part")

    def in_parts(self) -> DataFrame:
        """Return the rows with their salt bucket in ``part``, which is 0 unless the key is hot."""
        if self.hot_keys is None:
            return self.rows.withColumn("part", lit(0))
        salted = self._with_part_count(
            self.rows.withColumn("part", row_salt(self.rows))
        )
        return salted.withColumn("part", pmod(xxhash64("part"), "n_parts")).drop(
            "n_parts"
        )

    def _with_part_count(self, side: DataFrame) -> DataFrame:
        joined = side.join(broadcast(self.hot_keys), list(self.keys), "left")
        return joined.fillna({"n_parts": 1})


def replicate_rows(rows: DataFrame, count: str) -> DataFrame:
    """Repeat each row the number of times given in the column named by ``count``, then drop it.

    Rows with very large counts are expanded across multiple tasks. A null count yields no rows.
    """
    n_copies = col(count).cast("long")
    rows = settle(rows.filter(n_copies > 0))
    n_chunks = (rows.agg(F.sum(n_copies)).first()[0] or 0) // RUN_COPIES
    remaining_copies = explode(
        sequence(n_copies, lit(1).cast("long"), lit(-RUN_COPIES).cast("long"))
    )
    repartitioned = repartition_for_tasks(
        rows.withColumn(count, remaining_copies), n_chunks, *rows.columns
    )
    copy_index = explode(sequence(lit(1), least(n_copies, lit(RUN_COPIES))))
    return repartitioned.withColumn(count, copy_index).drop(count)
