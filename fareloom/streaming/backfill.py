"""Backfill a recurring job by replaying stored rows in order."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from fareloom.scale.parallel import run_concurrently
from fareloom.sources import folders
from fareloom.sources.commits import AppendTable
from fareloom.sources.schemas import ROUTES
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables, table_path
from fareloom.streaming.base import StreamJob, read_landing

N_DELIVERIES = 3


def assign_delivery_number(
    df: DataFrame, order_col: str, n_deliveries: int = N_DELIVERIES
) -> Column:
    """Assign rows to zero-based buckets of roughly equal size by ascending id or timestamp."""
    sort_key = col(order_col).cast("long")
    quantiles = [index / n_deliveries for index in range(1, n_deliveries)]
    boundaries = (
        df.agg(percentile_approx(sort_key, quantiles)).first()[0] if quantiles else None
    )
    delivery_number = lit(0)
    for index, boundary in enumerate(boundaries or (), 1):
        delivery_number = when(sort_key > boundary, index).otherwise(delivery_number)
    return delivery_number


def backfill(
    job: StreamJob,
    tables: Sequence[DataFrame],
    order_col: str,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Run a new job over stored tables, one per input stream, and return its results.

    The rows are split into deliveries by ascending ``order_col``, and the job is started and
    stopped for each, as in a scheduled run. Table n lands in ``_landing/n`` inside the job's
    folder, where more input can be added later.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/_waiting"
    landing_dir = f"{job.folder}/_landing"
    streams = []
    for index, df in enumerate(tables):
        numbered_df = df.withColumn(
            "delivery", assign_delivery_number(df, order_col, n_deliveries)
        )
        numbered_df.write.partitionBy("delivery").parquet(f"{staging_dir}/{index}")
        folders.make_folder(spark, f"{landing_dir}/{index}")
        streams.append(read_landing(spark, f"{landing_dir}/{index}", df.schema))

    for delivery in range(n_deliveries):
        for index in range(len(tables)):
            partition_dir = f"{staging_dir}/{index}/delivery={delivery}"
            if folders.exists(spark, partition_dir):
                folders.rename(
                    spark, partition_dir, f"{landing_dir}/{index}/{delivery}"
                )
        job.catch_up(*streams)
    return job.read()


def land_in_parts(df: DataFrame, order_col: str, folder: str) -> Iterator[str]:
    """Land rows in a new folder by ascending ``order_col``, yielding the landing path per part.

    Each part is a separate delivery, except the last, which is added to the first as late files.
    """
    spark = df.sparkSession
    staging_dir = f"{folder}/waiting"
    landing_dir = f"{folder}/landing"
    numbered_df = df.withColumn("delivery", assign_delivery_number(df, order_col))
    numbered_df.write.partitionBy("delivery").parquet(staging_dir)
    for part in range(N_DELIVERIES):
        partition_dir = f"{staging_dir}/delivery={part}"
        delivery_dir = f"{landing_dir}/{part % (N_DELIVERIES - 1)}"
        folders.make_folder(spark, delivery_dir)
        for name in folders.list_child_names(spark, partition_dir):
            folders.rename(
                spark, f"{partition_dir}/{name}", f"{delivery_dir}/{part}-{name}"
            )
        yield landing_dir


class IncrementalStore(FareStore):
    """A new store that loads selected tables of a data folder incrementally, by ascending id."""

    def __init__(
        self,
        source: Tables,
        folder: str,
        names: Sequence[str],
        n_increments: int = N_DELIVERIES,
    ) -> None:
        super().__init__(source.spark, folder)
        self.tables = Tables(source.spark, folder)
        routes_table = AppendTable(source.spark, table_path(folder, "routes"), ROUTES)
        sinks = {
            "fares": (self.append_fares, "id"),
            "fetch_log": (self.append_fetch_log, "id"),
            "routes": (routes_table.append, "route_ord"),
        }
        self._feeds = []
        for name in names:
            (append, order_col), df = sinks[name], getattr(source, name)
            self._feeds.append(
                (append, df, assign_delivery_number(df, order_col, n_increments))
            )

    def grow(self, increment: int) -> None:
        """Append the given zero-based increment of every table."""
        tasks = [
            partial(append, df.filter(bucket == increment))
            for append, df, bucket in self._feeds
        ]
        run_concurrently(self.tables.spark, tasks)
