"""Compact the small files left by daily appends into a few files per day partition.

Compacted partitions go into one new commit, marked as replacing those partitions in all earlier
commits. The library's readers honour the marker, so no row is read twice while the old files are
waiting to be retired.
"""

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, pmod, xxhash64

from fareloom.scale.writing import unsorted_writes
from fareloom.sources import folders
from fareloom.sources.changes import REPLACED
from fareloom.sources.commits import AppendTable
from fareloom.sources.schemas import COMMIT, FIRST_COMMIT
from fareloom.sources.tables import (
    REPLACING_MARKER,
    compute_checksum,
    read_parquet,
    list_replacing_commits,
)

TARGET_FILE_BYTES = 128 * 2**20
# Small partitions share a task, up to roughly this size on disk.
BYTES_PER_TASK = 32 * 2**20


class PartitionFiles(NamedTuple):
    """The number and total size in bytes of the data files in one day partition."""

    count: int = 0
    size: int = 0

    def is_compact(self, target_bytes: int) -> bool:
        """Check whether files average at least half the target size, allowing one extra file."""
        return self.count <= 1 + 2 * self.size / target_bytes


def list_files_by_day(
    table: AppendTable, folder: str | None = None
) -> dict[str, PartitionFiles]:
    """Return file statistics keyed by ISO date, for the whole table or a single commit folder."""
    days = defaultdict(PartitionFiles)
    for commit_folder in (
        [folder] if folder else map(table.commit_folder, table.commits())
    ):
        for day in folders.list_partition_values(
            table.spark, commit_folder, table.partition_by
        ):
            sizes = folders.get_file_sizes(
                table.spark, f"{commit_folder}/{table.partition_by}={day}"
            )
            days[day] = PartitionFiles(
                days[day].count + len(sizes), days[day].size + sum(sizes)
            )
    return dict(days)


def compact(table: AppendTable, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite the day partitions of a table that have too many files, and return their dates.

    Nothing is replaced unless the checksums of the old and new rows match. Rerunning is a no-op.
    """
    if target_bytes < 1:
        raise ValueError(f"the target size must be positive, not {target_bytes}")
    rewritten = set()
    while True:
        retire_replaced_files(table)
        # Compaction shrinks a partition, so another pass may reduce its file count further.
        to_compact = {
            day: files
            for day, files in list_files_by_day(table).items()
            if not files.is_compact(target_bytes)
        }
        if not to_compact:
            return sorted(rewritten)
        _rewrite_partitions(table, to_compact, target_bytes)
        rewritten |= to_compact.keys()


def _rewrite_partitions(
    table: AppendTable, days: dict[str, PartitionFiles], target_bytes: int
) -> None:
    n_files = {
        name: math.ceil(files.size / target_bytes) for name, files in days.items()
    }
    n_tasks_by_size = math.ceil(
        sum(files.size for files in days.values()) / BYTES_PER_TASK
    )
    day = col(table.partition_by)
    with table.commit() as staging_folder, unsorted_writes(table.spark):
        rows = with_first_commit(table.read().filter(day.isin(*n_files)))
        parallelism = table.spark.sparkContext.defaultParallelism
        # Partitions that need more than one file add tasks; small partitions share tasks.
        n_tasks = max(
            parallelism, n_tasks_by_size, 2 * (sum(n_files.values()) - len(n_files))
        )
        file_bucket = pmod(xxhash64("id"), _map_lookup(n_files, day.cast("string")))
        rows.repartition(n_tasks, day, file_bucket).write.parquet(
            staging_folder, partitionBy=table.partition_by
        )
        written = read_parquet(table.spark, staging_folder, rows.schema).select(
            rows.columns
        )
        if compute_checksum(written) != compute_checksum(rows):
            raise RuntimeError(
                f"the merged files of {table.path} differ from the stored rows"
            )
        folders.make_file(table.spark, f"{staging_folder}/{REPLACING_MARKER}")


def _map_lookup(mapping: dict[str, int], key: Column) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def with_first_commit(rows: DataFrame) -> DataFrame:
    """Record each row's original commit, so it is not treated as new after being rewritten."""
    return rows.withColumn(FIRST_COMMIT, coalesce(FIRST_COMMIT, COMMIT)).drop(COMMIT)


def retire_replaced_files(table: AppendTable) -> None:
    """Retire the old files of partitions that a later commit has replaced."""
    for commit_number in list_replacing_commits(table.spark, table.path):
        folder = table.commit_folder(commit_number)
        table.retire_before(commit_number, table.partition_by)
        folders.rename(
            table.spark, f"{folder}/{REPLACING_MARKER}", f"{folder}/{REPLACED}"
        )
