"""Parquet outputs with atomic commits, so a job can be interrupted at any point and rerun.

A job writes to a hidden staging folder and commits it with a rename. Readers never see a partial
write, and a retry never sees files from a failed attempt. Superseded data is then retired (see
``folders.retire``). This requires a single writer per output and a file system with atomic folder
renames, as Spark's own streaming checkpoints do.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from fareloom.scale.parallel import run_concurrently
from fareloom.scale.sizing import clustered_by
from fareloom.sources import folders
from fareloom.sources.schemas import (
    COMMIT,
    FIRST_COMMIT,
    COMMIT_SCHEMA,
    LINEAGE,
    build_schema,
)
from fareloom.sources.tables import (
    TABLE_ID_PREFIX,
    Position,
    empty_table,
    get_head_position,
    read_parquet,
    read_since,
    read_table,
    table_path,
)

# Codec for frequently rewritten partitions. Spark's default, Snappy, produces much larger files.
COMPRESSION = "zstd"


def added_after(commit_number: int) -> Column:
    """Return a predicate for ``AppendTable`` rows added after a commit, ignoring compaction."""
    first_commit = col(FIRST_COMMIT)
    return (col(COMMIT) > commit_number) & (
        first_commit.isNull() | (first_commit > commit_number)
    )


def make_write_actions(
    tables: Mapping[str, DataFrame], folder: str
) -> list[Callable[[], None]]:
    """Return one ``run_concurrently`` action per table that writes it to a new data folder."""
    return [
        partial(df.write.parquet, table_path(folder, name))
        for name, df in tables.items()
    ]


@dataclass(frozen=True)
class PublishedTableSet:
    """A set of tables replaced atomically. The ``current`` folder holds the published version."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether a version has been published."""
        return folders.exists(self.spark, self.current_folder())

    def current_folder(self) -> str:
        """Return the data folder of the current version, even after a crash during a swap."""
        current = f"{self.path}/current"
        outgoing = f"{self.path}/_outgoing"
        is_swap_incomplete = folders.exists(self.spark, outgoing) > folders.exists(
            self.spark, current
        )
        return outgoing if is_swap_incomplete else current

    def note(self) -> Any:
        """Return the metadata stored with the current version, if any."""
        return folders.read_metadata(self.spark, self.current_folder())

    @contextmanager
    def edition(self, note: object = None) -> Iterator[str]:
        """Yield a hidden staging path and make it the current version if the block succeeds."""
        current = f"{self.path}/current"
        outgoing = f"{self.path}/_outgoing"
        self._finish_swap(current, outgoing)
        try:
            with folders.draft(self.spark, current, note) as staging_path:
                yield staging_path
                if folders.exists(self.spark, current):
                    folders.rename(self.spark, current, outgoing)
        finally:
            self._finish_swap(current, outgoing)

    def publish(
        self, tables: Mapping[str, DataFrame], note: object = None
    ) -> dict[str, DataFrame]:
        """Publish the tables as a new version and return them read back from storage."""
        with self.edition(note) as staging_path:
            run_concurrently(self.spark, make_write_actions(tables, staging_path))
        return {name: self.read(name, df.schema) for name, df in tables.items()}

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read one table of the current version. Pass ``schema`` to skip schema inference."""
        path = table_path(self.current_folder(), name)
        return (
            read_parquet(self.spark, path, schema)
            if schema
            else self.spark.read.parquet(path)
        )

    def _finish_swap(self, current: str, outgoing: str) -> None:
        """Retire the outgoing version if it was replaced, otherwise restore it."""
        if self.current_folder() == outgoing:
            folders.rename(self.spark, outgoing, current)
        elif folders.exists(self.spark, outgoing):
            folders.retire(self.spark, outgoing)


@dataclass(frozen=True)
class CommitDirectory:
    """A folder of numbered commits."""

    spark: SparkSession
    path: str

    def commits(self) -> list[int]:
        """Return all commit numbers in ascending order."""
        return sorted(
            map(int, folders.list_partition_values(self.spark, self.path, COMMIT))
        )

    def last_commit(self) -> int | None:
        """Return the highest commit number, or None if there are no commits."""
        return max(self.commits(), default=None)

    def last_note(self) -> Any:
        """Return the metadata stored with the latest commit, if any."""
        latest = self.last_commit()
        return (
            None
            if latest is None
            else folders.read_metadata(self.spark, self.commit_folder(latest))
        )

    def has_reached(self, commit_number: int) -> bool:
        """Return whether this commit or a later one exists, e.g. to detect a replayed batch."""
        return any(n >= commit_number for n in self.commits())

    def commit_folder(self, commit_number: int) -> str:
        """Return the path of a commit's folder."""
        return f"{self.path}/{COMMIT}={commit_number}"

    @contextmanager
    def commit(
        self, commit_number: int | None = None, note: object = None
    ) -> Iterator[str]:
        """Yield a hidden staging path and commit it if the block succeeds."""
        latest = self.last_commit()
        if commit_number is None:
            commit_number = (latest or 0) + 1
        elif latest is not None and commit_number <= latest:
            raise ValueError(
                f"{self.path} is at commit {latest}, which is not before {commit_number}"
            )
        with folders.draft(
            self.spark, self.commit_folder(commit_number), note
        ) as staging_path:
            yield staging_path
            if self.last_commit() != latest:
                raise RuntimeError(f"another job wrote to {self.path} in the meantime")

    def retire_before(
        self, commit_number: int, partition_by: str | None = None
    ) -> None:
        """Retire earlier commits or, if partitioned, only the partitions this commit supersedes."""

        def list_partitions(folder: str) -> set[str]:
            return (
                set(folders.list_child_names(self.spark, folder))
                if partition_by
                else set()
            )

        superseded = list_partitions(self.commit_folder(commit_number))
        for folder in (
            self.commit_folder(n) for n in self.commits() if n < commit_number
        ):
            partitions = list_partitions(folder)
            if partitions <= superseded:
                folders.retire(self.spark, folder)
            elif partitions & superseded:
                folders.retire(self.spark, folder, partitions & superseded)


@dataclass(frozen=True)
class AppendTable(CommitDirectory):
    """An append-only table: the union of its commits. Any Parquet reader can read its folder."""

    schema: StructType
    partition_by: str | None = None

    def create(self) -> None:
        """Create the table's folder if it does not exist."""
        folders.make_folder(self.spark, self.path)

    def head(self) -> Position | None:
        """Return the table's id and latest commit, or None if it has no commits."""
        return get_head_position(self.spark, self.path)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only the given days, with the columns that ``added_after`` needs."""
        partition_paths = None if self.commits() else []
        if days is not None and self.partition_by:
            partition_glob = f"{self.partition_by}={{{','.join(map(str, days))}}}"
            partition_paths = folders.glob_paths(
                self.spark, f"{self.path}/{COMMIT}=*/{partition_glob}"
            )
        df = read_table(
            self.spark, self.path, self.schema, COMMIT_SCHEMA, partition_paths
        )
        if days is not None:
            df = df.filter(col("fetch_date").isin(*days))
        return df.select(*self.schema.names, COMMIT, *LINEAGE.names)

    def read_since(self, position: Position | None) -> DataFrame:
        """Read the rows that a consumer at ``position`` needs to catch up."""
        if not self.commits():
            return self.read()
        return read_since(self.spark, self.path, position, self.schema)

    def append(self, df: DataFrame, commit_number: int | None = None) -> None:
        """Append rows in a single commit. Missing columns are stored as null.

        Each task writes one file per partition value it sees, so apply ``clustered_by`` on the
        partition column first.
        """
        df = df.to(self.schema)
        if self.partition_by:
            # Rewrites populate these columns, and some readers require one schema across all files.
            df = df.to(build_schema(self.schema, LINEAGE))
        is_first_commit = not self.commits()
        with self.commit(commit_number) as staging_path:
            df.write.parquet(staging_path, partitionBy=self.partition_by)
            if is_first_commit:
                folders.make_file(
                    self.spark, f"{self.path}/{TABLE_ID_PREFIX}{uuid4().hex}"
                )

    def lacking(self, df: DataFrame, key: Column, range_column: str) -> DataFrame:
        """Return the rows whose key is not already in the table (an anti join).

        Rows with the same key must have the same value in ``range_column``. Stored rows outside
        the input's range for that column are pruned during the scan.
        """
        if not self.commits():
            return df
        min_value, max_value = df.agg(F.min(range_column), F.max(range_column)).first()
        existing_df = self.read().filter(
            col(range_column).between(min_value, max_value) | isnull(range_column)
        )
        keyed_df = df.withColumn("_key", key)
        return keyed_df.join(
            existing_df.select(key.alias("_key")), "_key", "anti"
        ).drop("_key")


@dataclass(frozen=True)
class MergedTable(CommitDirectory):
    """A copy-on-write table. Each commit holds new versions of the partitions it modified.

    ``partition_by`` names a column with bounded cardinality, such as a date or a hash bucket.
    Without one, each commit holds the whole table.
    """

    schema: StructType
    partition_by: str | None = None

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to the folder holding its current version."""
        return {
            value: f"{folder}/{self.partition_by}={value}"
            for folder in map(self.commit_folder, self.commits())
            for value in folders.list_partition_values(
                self.spark, folder, self.partition_by
            )
        }

    def partitions_of(self, df: DataFrame, sources: Collection[str] = ()) -> set[str]:
        """Return the distinct partition values in ``df``.

        If ``df`` represents the full contents of some folders that are partitioned like this
        table, pass them as ``sources``. The values then come from folder listings, without a scan.
        """
        if sources:
            return {
                value
                for folder in sources
                for value in folders.list_partition_values(
                    self.spark, folder, self.partition_by
                )
            }
        values_df = df.select(self.partition_by).distinct()
        return {
            row[0]
            for row in values_df.select(col(self.partition_by).cast("string")).collect()
        }

    def read(self, partition_values: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of all partitions, or only of the given ones."""
        if self.partition_by is None:
            paths = [self.commit_folder(n) for n in self.commits()[-1:]]
        else:
            partitions = self.partitions().items()
            paths = [
                path
                for value, path in partitions
                if partition_values is None or value in partition_values
            ]
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def replace(
        self,
        df: DataFrame,
        commit_number: int | None = None,
        partitions: Collection[str] = (),
        note: object = None,
    ) -> None:
        """Overwrite the partitions in ``df``, plus any in ``partitions`` even if left empty."""
        df = df.to(self.schema)
        if self.partition_by is not None:
            df = clustered_by(df, self.partition_by)
        with self.commit(commit_number, note) as staging_path:
            df.write.parquet(
                staging_path, partitionBy=self.partition_by, compression=COMPRESSION
            )
            for value in partitions:
                folders.make_folder(
                    self.spark, f"{staging_path}/{self.partition_by}={value}"
                )
        self.retire_before(self.last_commit(), self.partition_by)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        commit_number: int | None = None,
        outdated: Column | bool = False,
        note: object = None,
        sources: Collection[str] = (),
    ) -> None:
        """Merge changes into the affected partitions, unless ``commit_number`` was already reached.

        ``combine`` receives the union of the changes and those partitions' existing rows that are
        not ``outdated``, and returns the rows to keep. If ``outdated`` is True, every partition is
        replaced. With ``sources`` (see ``partitions_of``), changes are read once and not staged.
        """
        if commit_number is not None and self.has_reached(commit_number):
            return
        if self.partition_by is None:
            existing_df = self.read().filter(~lit(outdated))
            self.replace(
                combine(existing_df.unionByName(changes_df)), commit_number, note=note
            )
            return
        with folders.temporary_folder(self.spark) as folder:
            if not sources:
                changes_df = folders.stage(changes_df, folder)
            if outdated is True or not self.commits():
                self.replace(
                    combine(changes_df), commit_number, self.partitions(), note
                )
            else:
                existing_df = self.read(self.partitions_of(changes_df, sources)).filter(
                    ~lit(outdated)
                )
                self.replace(
                    combine(existing_df.unionByName(changes_df)),
                    commit_number,
                    note=note,
                )
