"""The shared size check and helpers for choosing between small-data and large-data plans."""

from pyspark.sql import DataFrame

from fareloom.sources.folders import stage


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows fit under ``spark.sql.autoBroadcastJoinThreshold``.

    The size is the one Spark derives from the input files, so asking runs no job. A threshold of
    -1 makes nothing small and sends every operator down its large-data path.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_file_scan(df: DataFrame) -> bool:
    """Return whether the plan is a file scan with at most filters and projections on top."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def stage_for_reuse(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that several steps will read, unless it is cheap to recompute."""
    return df if is_broadcastable(df) else stage(df)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has many splits and is not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if is_broadcastable(df) else df


def sort_with_parallelism(df: DataFrame, column: str) -> DataFrame:
    """Sort by a column, keeping a small input spread over all cores for expensive later steps."""
    if not is_broadcastable(df):
        return df.orderBy(column)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(n_cores, column).sortWithinPartitions(column)


def clustered_by(df: DataFrame, column: str) -> DataFrame:
    """Repartition so that a write partitioned by ``column`` produces few, evenly sized files.

    A small write produces one file per value. A large one is rebalanced, which splits skewed
    values across many tasks.
    """
    return (
        repartition_if_small(df, column)
        if is_broadcastable(df)
        else df.hint("rebalance", column)
    )
