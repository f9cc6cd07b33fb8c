"""Base classes and helpers for streaming jobs that read a landing folder and write a table."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fareloom.sources.changes import Retraction
from fareloom.sources.commits import MergedTable
from fareloom.sources.folders import temporary_folder

# Spark commits one state store per shuffle partition in every micro-batch. State that does not
# grow with the input volume needs only a few partitions.
STATE_PARTITION_CONF = {"spark.sql.shuffle.partitions": "4"}


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
    in_order: bool = False,
    names: str = "*",
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using a declared schema.

    Only files matching the ``names`` glob are read. The stream tracks seen files indefinitely,
    unless ``in_order`` guarantees that they arrive in modification time order.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter=names
    )
    if not in_order:
        # By default Spark silently skips files that are over a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


class StreamJob(ABC):
    """A streaming job that stores its results and checkpoint in one folder."""

    # The source columns that the job requires.
    inputs: ClassVar[tuple[str, ...]]
    # Whether results are immutable, even if their source rows are later corrected.
    is_final: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/_checkpoint"

    @abstractmethod
    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return the configured stream writer."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current results."""

    def _input(self, *streams: DataFrame) -> DataFrame:
        """Return the input as one stream. Jobs with several sources override this to join them."""
        (stream,) = streams
        return stream

    def _settings(self) -> dict[str, str]:
        """Return session config overrides that apply to this job only."""
        return {}

    def start(
        self, *streams: DataFrame, checkpoint: str | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="1 hour"``."""
        writer = self._sink(self._input(*streams)).trigger(**trigger)
        # A query copies the session config at startup, so it can be restored immediately.
        with _override_conf(self.spark, self._settings()):
            return writer.start(checkpointLocation=checkpoint or self.checkpoint)

    def catch_up(self, *streams: DataFrame, checkpoint: str | None = None) -> None:
        """Process all available data and stop, as in a scheduled run."""
        self.start(
            *streams, checkpoint=checkpoint, availableNow=True
        ).awaitTermination()

    def revise(
        self, batch_id: int, retraction: Retraction, *streams: DataFrame
    ) -> None:
        """Process one batch that restates the retracted data. Final results are not changed."""
        self.catch_up(*streams)


class MergingJob(StreamJob):
    """A job that merges each micro-batch into a result table, which also serves as its state.

    Accepting arbitrarily late data means that state can never be evicted. Keeping it in a table
    rather than in Spark's state store lets a batch read and rewrite only the affected partitions.
    Commits record the batch id, so replays are idempotent. Retractions are applied atomically in
    the same commit, so readers see either the old results or the new ones.
    """

    is_final = False
    schema: ClassVar[StructType]
    partition_by: ClassVar[str | None] = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = MergedTable(
            spark, f"{folder}/table", self.schema, self.partition_by
        )
        self.first_number = 0
        self.retraction = Retraction()

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into rows of the result table."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce the union of existing and new rows to the merged result."""

    def observation_day(self) -> Column:
        """Return the date of the fares a result row is derived from, or null if there are none."""
        return col("fetch_date")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table, unless it has already been committed."""
        is_retracted = self.retraction.covers(self.observation_day())
        self.table.merge(self.summarize(batch_df), self.combine, batch_id, is_retracted)

    def revise(
        self, batch_id: int, retraction: Retraction, *streams: DataFrame
    ) -> None:
        """Process one batch with a temporary checkpoint; the batch id makes replays idempotent."""
        batch_job = copy(self)
        batch_job.first_number, batch_job.retraction = batch_id, retraction
        with temporary_folder(self.spark) as checkpoint:
            batch_job.catch_up(*streams, checkpoint=checkpoint)

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        # Spark cannot prune columns through foreachBatch, so select them beforehand.
        writer = stream.select(*self.inputs).writeStream
        return writer.foreachBatch(
            lambda df, batch_id: self.apply(df, self.first_number + batch_id)
        )
