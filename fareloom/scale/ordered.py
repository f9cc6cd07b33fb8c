"""Ordered window functions that scale to groups of any size.

A standard window sorts each group in one task. This module splits a large group into blocks of
consecutive rows, evaluates the window per block, and carries over a small amount of state from
preceding blocks. The results match the standard window, which is used directly for small inputs.

Keys must not be null. The input is read more than once, so pass a stored table or the result of
``stage_for_reuse``.
"""

from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from fareloom.functions import optimizer_barrier
from fareloom.scale.sizing import is_broadcastable
from fareloom.sources.folders import stage

# Target number of rows per block.
BLOCK_ROWS = 50_000
# Block size grows to keep the boundary count near this limit. At most twice as many are broadcast.
MAX_CUTS = 50_000

_BLOCK_COLUMN = "_block"


def _cumulative_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame | None:
    """Add a block number that increases with ``order_by`` and is null for unsplit groups.

    Returns None if the input is too small to need splitting. Boundaries are sampled by hash, so
    they are deterministic and each group gets a number of them proportional to its size.
    """
    n_rows = 0 if is_broadcastable(rows) else rows.count()
    if n_rows <= 2 * BLOCK_ROWS:
        return None
    stride = max(BLOCK_ROWS, n_rows // MAX_CUTS)
    max_boundaries = 2 * n_rows // stride
    boundaries = (
        rows.select(*keys, order_by)
        .filter(pmod(xxhash64(*keys, order_by), lit(stride)) == 0)
        .orderBy(*keys, order_by)
        .limit(max_boundaries)
        .groupBy(*keys)
        .agg(sort_array(collect_set(order_by)).alias("_cuts"))
    )
    if keys:
        rows = rows.join(broadcast(boundaries), list(keys), "left")
    else:
        rows = rows.withColumn("_cuts", boundaries.scalar())

    # Binary search for the number of boundaries at or before each row. The loop is unrolled to stay
    # in generated code, where the boundary array is shared by all rows instead of copied into each.
    block = col(_BLOCK_COLUMN)
    rows = rows.withColumn(_BLOCK_COLUMN, when(col("_cuts").isNotNull(), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        boundary_reached = get("_cuts", block + (2**bit - 1)) <= col(order_by)
        rows = rows.withColumn(
            _BLOCK_COLUMN, when(boundary_reached, block + 2**bit).otherwise(block)
        )
    return rows.drop("_cuts").withColumn(_BLOCK_COLUMN, optimizer_barrier(block))


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace column ``name`` with its running aggregate within each group."""
    blocked_df = _with_blocks(rows, keys, order_by)
    if blocked_df is None:
        return rows.withColumn(
            name, aggregate(name).over(_cumulative_window(keys, order_by))
        )

    block_key = [*keys, _BLOCK_COLUMN]
    preceding_blocks = _cumulative_window(keys, _BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # At most two rows per boundary, so MAX_CUTS also bounds this broadcast.
    prefix_aggregates = (
        blocked_df.filter(col(_BLOCK_COLUMN).isNotNull())
        .groupBy(block_key)
        .agg(aggregate(name).alias(name))
        .select(*block_key, aggregate(name).over(preceding_blocks).alias("_carried"))
    )
    return (
        blocked_df.withColumn(
            name, aggregate(name).over(_cumulative_window(block_key, order_by))
        )
        .join(broadcast(prefix_aggregates), block_key, "left")
        .withColumn(name, combine(col("_carried"), col(name)))
        .select(rows.columns)
    )


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add a 64-bit, 1-based row number within each group, in ascending ``order_by`` order."""
    ones_df = rows.withColumn(name, lit(1))
    return _with_running_aggregate(
        ones_df, keys, order_by, name, F.sum, lambda acc, x: zeroifnull(acc) + x
    )


def stage_with_row_numbers(
    rows: DataFrame, name: str, folder: str
) -> tuple[DataFrame, int]:
    """Stage rows and number them from 1 in their current order. Also returns the row count.

    Each number is the row's position in its file plus the row count of preceding files, so rows are
    not shuffled and retried tasks produce the same numbers. Only one offset per file is broadcast.
    """
    file_name = col("_metadata.file_name").alias("_file")
    row_index = col("_metadata.row_index")
    staged = stage(rows, folder).select("*", file_name, (row_index + 1).alias(name))
    counts = staged.groupBy("_file").count().toArrow().sort_by("_file")
    preceding_counts = pc.subtract(pc.cumulative_sum(counts["count"]), counts["count"])
    offsets = rows.sparkSession.createDataFrame(
        counts.set_column(1, "_before", preceding_counts)
    )
    numbered = staged.join(broadcast(offsets), "_file")
    numbered = numbered.withColumn(name, col(name) + col("_before"))
    return (
        numbered.drop("_file", "_before"),
        pc.sum(counts["count"], min_count=0).as_py(),
    )


def with_cumulative_sum(
    rows: DataFrame, amount: str, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add the running sum (``so_far``) and total (``in_all``) of ``amount`` within each group."""

    def with_window_sums(
        df: DataFrame, partition_by: Sequence[str], sort_column: str
    ) -> DataFrame:
        running_window = _cumulative_window(partition_by, sort_column)
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "so_far": F.sum(amount).over(running_window),
                "in_all": F.sum(amount).over(full_window),
            }
        )

    blocked_df = _with_blocks(rows, keys, order_by)
    if blocked_df is None:
        return with_window_sums(rows, keys, order_by)

    block_key = [*keys, _BLOCK_COLUMN]
    block_sums = (
        blocked_df.dropna(subset=_BLOCK_COLUMN)
        .groupBy(block_key)
        .agg(F.sum(amount).alias(amount))
    )
    preceding_sum = col("so_far") - col(amount)
    group_total = col("in_all")
    # At most two rows per boundary, so MAX_CUTS also bounds this broadcast.
    prefix_sums = with_window_sums(block_sums, keys, _BLOCK_COLUMN).select(
        *block_key, preceding_sum.alias("_before"), group_total.alias("_whole")
    )
    return (
        with_window_sums(blocked_df, block_key, order_by)
        .join(broadcast(prefix_sums), block_key, "left")
        .select(
            *rows.columns,
            (zeroifnull("_before") + col("so_far")).alias("so_far"),
            coalesce("_whole", "in_all").alias("in_all"),
        )
    )


def with_running_max(
    rows: DataFrame, name: str, value: Column, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add the running maximum of ``value`` within each group, including the current row."""
    return _with_running_aggregate(
        rows.withColumn(name, value), keys, order_by, name, F.max, greatest
    )


def get_last_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the last ``n`` rows of each group. Spark applies the limit before the shuffle."""
    return get_top_n_per_group(rows, keys, [desc(order_by)], n).drop("place")


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a large group
    is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def with_trailing_aggregates(
    rows: DataFrame,
    aggregates: dict[str, Column],
    keys: Sequence[str],
    order_by: str,
    n: int,
) -> DataFrame:
    """Add aggregates over the ``n`` preceding rows in each group. ``order_by`` must be unique."""

    def with_window_aggregates(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(order_by).rowsBetween(-n, -1)
        return df.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    blocked_df = _with_blocks(rows, keys, order_by)
    if blocked_df is None:
        return with_window_aggregates(rows, keys)

    block = col(_BLOCK_COLUMN)
    block_key = [*keys, _BLOCK_COLUMN]
    # Every block after the first is non-empty, so a row is needed at most n blocks later.
    overlap_df = get_last_n_per_group(
        blocked_df.filter(block.isNotNull()), block_key, order_by, n
    ).withColumn(_BLOCK_COLUMN, explode(sequence(block + 1, block + n)))
    extended_df = blocked_df.withColumn("_own", lit(True)).unionByName(
        overlap_df.withColumn("_own", lit(False))
    )
    return (
        with_window_aggregates(extended_df, block_key)
        .filter("_own")
        .select(*rows.columns, *aggregates)
    )
