"""Keep a streaming job up to date with the tables of a store.

Streaming directly from a table's folder would treat compacted or corrected files as new rows.
Instead, changes are staged in an inbox, one commit and thus one batch at a time. The metadata of
each inbox commit records the position reached in each table and the data to retract first.
"""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from fareloom.sources import folders
from fareloom.sources.changes import (
    ChangeSet,
    Retraction,
    read_changes_since,
    is_table_replaced,
)
from fareloom.sources.commits import AppendTable, CommitDirectory
from fareloom.sources.schemas import COMMIT
from fareloom.sources.tables import Position
from fareloom.streaming.base import StreamJob, read_landing

# Maximum number of commits per table in each batch when processing a backlog.
COMMITS_PER_BATCH = 32


class SourceReplacedError(RuntimeError):
    """Raised when a job's source has been replaced and its results cannot be recomputed."""


def follow(
    job: StreamJob,
    tables: Sequence[AppendTable],
    commits_per_batch: int = COMMITS_PER_BATCH,
) -> None:
    """Process all pending changes from the tables, one table per input stream, and stop.

    Corrected days are recomputed, and a replaced table triggers a full recompute. A job with final
    results ignores corrections and raises ``SourceReplacedError`` for a replaced table. A deleted
    table raises ``FileNotFoundError``. If nothing has changed, nothing is written.
    """
    inbox = CommitDirectory(job.spark, f"{job.folder}/_inbox")
    if not inbox.commits() and folders.exists(job.spark, job.checkpoint):
        raise SourceReplacedError(
            f"{job.folder} was fed from elsewhere; use a new folder"
        )
    while _list_pending_folders(inbox) or _stage_next_changes(
        job, tables, inbox, commits_per_batch
    ):
        batch_id, commit_glob = inbox.last_commit(), f"{inbox.path}/{COMMIT}=*"
        streams = [
            read_landing(
                job.spark,
                f"{commit_glob}/{index}",
                _get_input_schema(job, table),
                in_order=True,
            )
            for index, table in enumerate(tables)
        ]
        job.revise(batch_id, Retraction(*inbox.last_note()["retraction"]), *streams)
        inbox.retire_before(batch_id)
        folders.retire(
            job.spark, inbox.commit_folder(batch_id), _list_pending_folders(inbox)
        )


def _get_input_schema(job: StreamJob, table: AppendTable) -> StructType:
    return StructType([field for field in table.schema if field.name in job.inputs])


def _list_pending_folders(inbox: CommitDirectory) -> list[str]:
    """List the data folders of the latest inbox commit. They are removed once processed."""
    commit = inbox.last_commit()
    return (
        []
        if commit is None
        else folders.list_child_names(inbox.spark, inbox.commit_folder(commit))
    )


def _stage_next_changes(
    job: StreamJob,
    tables: Sequence[AppendTable],
    inbox: CommitDirectory,
    max_commits: int,
) -> bool:
    """Stage the tables' next changes in the inbox, and return whether there were any."""
    metadata = inbox.last_note() or {"positions": [None] * len(tables)}
    last_positions = [
        position and Position(*position) for position in metadata["positions"]
    ]
    heads = [table.head() for table in tables]
    if heads == last_positions:
        return False
    replaced_paths = [
        table.path
        for table, *positions in zip(tables, last_positions, heads)
        if is_table_replaced(*positions)
    ]
    if missing_paths := [
        path for path in replaced_paths if not folders.exists(job.spark, path)
    ]:
        raise FileNotFoundError(missing_paths[0])
    if replaced_paths and job.is_final:
        raise SourceReplacedError(
            f"{replaced_paths[0]} is not the table that {job.folder} has followed so far, and the "
            "results there cannot be revised; start the job in a new folder"
        )

    starts = [None] * len(tables) if replaced_paths else last_positions
    change_sets = [
        _read_next_changes(table, start, max_commits)
        for table, start in zip(tables, starts)
    ]
    if any(
        start and changes.retraction.everything
        for start, changes in zip(starts, change_sets)
    ):
        # A table was replaced concurrently, so retry.
        return _stage_next_changes(job, tables, inbox, max_commits)
    retracted_days = sorted(
        {day for changes in change_sets for day in changes.retraction.days}
    )
    metadata = {
        "positions": [changes.position for changes in change_sets],
        "retraction": Retraction(everything=not any(starts), days=retracted_days),
    }
    with inbox.commit(note=metadata) as staging_dir:
        for index, (table, changes) in enumerate(zip(tables, change_sets)):
            df = changes.added if job.is_final else changes.rows
            df.select(_get_input_schema(job, table).names).write.parquet(
                f"{staging_dir}/{index}"
            )
    return True


def _read_next_changes(
    table: AppendTable, start: Position | None, max_commits: int
) -> ChangeSet:
    pending_commits = [
        commit for commit in table.commits() if start is None or commit > start.commit
    ]
    end_commit = max(pending_commits[:max_commits], default=None)
    return read_changes_since(table.read_since(start), start, end_commit, source=table)
