"""Join a large, skewed fact table to a lookup table of unknown size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fareloom.scale.sizing import is_broadcastable, is_file_scan, stage_for_reuse

# Target number of rows per salt bucket, subject to a limit of MAX_SALTS buckets per key.
ROWS_PER_SALT = 100_000
MAX_SALTS = 500_000
# Hot keys are detected from a sample of one in this many rows.
SAMPLE_STRIDE = 500
# Limits the broadcast list of hot keys, at 16 bytes each. The largest keys take priority, so an
# unsalted key holds at most about 1 / MAX_HOT_KEYS of the rows: 200 MB out of 100 TB.
MAX_HOT_KEYS = 500_000
# A stream's hot keys are not known in advance, so every key gets this many salts, or more on a
# large cluster.
STREAM_SALTS = 32


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_key: Sequence[str] = ("id",),
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending a hot key to a single task.

    If the lookup is small, by estimate or after staging, it is broadcast and the facts are not
    shuffled. Otherwise hot keys are salted in proportion to their size, and only their lookup rows
    are replicated. ``row_key`` names columns that distinguish fact rows with the same join key.
    Salts are hashed from them, so a retried task sends every row to the same partition.
    """
    return FactTable(facts, keys, row_key).join(lookup, how)


@dataclass(frozen=True)
class FactTable:
    """The large side of ``join_lookup``. Hot keys are detected once and reused across joins."""

    rows: DataFrame
    keys: Sequence[str]
    row_key: Sequence[str]

    def join(self, lookup: DataFrame, how: str) -> DataFrame:
        """See ``join_lookup``."""
        lookup = lookup if is_file_scan(lookup) else stage_for_reuse(lookup)
        if is_broadcastable(lookup):
            return self.rows.join(broadcast(lookup), list(self.keys), how)

        facts, lookup = map(self._with_salt_count, (self.rows, lookup))
        n_salts = col("_n_salts")
        all_salts = sequence(lit(0), n_salts - 1)
        facts = facts.withColumn("_salt", pmod(F.hash(*self.row_key), n_salts)).drop(
            n_salts
        )
        lookup = lookup.withColumn("_salt", explode(all_salts)).drop(n_salts)
        return facts.join(lookup, [*self.keys, "_salt"], how).drop("_salt")

    @cached_property
    def _key_hash(self) -> Column:
        return xxhash64(
            *[col(key).cast(self.rows.schema[key].dataType) for key in self.keys]
        )

    @cached_property
    def _hot(self) -> DataFrame:
        return _find_hot_keys(self.rows, self._key_hash, self.row_key)

    def _with_salt_count(self, side: DataFrame) -> DataFrame:
        if self.rows.isStreaming:
            n_partitions = int(
                side.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            return side.withColumn(
                "_n_salts", lit(max(STREAM_SALTS, n_partitions // 8))
            )
        return (
            side.withColumn("_key_hash", self._key_hash)
            .join(broadcast(self._hot), "_key_hash", "left")
            .fillna({"_n_salts": 1})
            .drop("_key_hash")
        )


def _find_hot_keys(
    facts: DataFrame, key_hash: Column, row_key: Sequence[str]
) -> DataFrame:
    """Return the hash and salt count of each key that needs salting.

    The small result is collected eagerly, so both sides of the join see the same hot keys and
    chained lookups do not duplicate the fact table's lineage in the query plan.
    """
    sampled = facts.filter(pmod(xxhash64(*row_key), lit(SAMPLE_STRIDE)) == 0)
    n_salts = least(ceil(count("*") * SAMPLE_STRIDE / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys = (
        sampled.groupBy(key_hash.alias("_key_hash"))
        .agg(n_salts.alias("_n_salts"))
        .filter(col("_n_salts") > 1)
        .orderBy(desc("_n_salts"))
        .limit(MAX_HOT_KEYS)
    )
    return facts.sparkSession.createDataFrame(hot_keys.toArrow())
