"""Incremental reads: the rows added to and retracted from a table since a consumer last read it.

A consumer, such as a summary or a stream, stores a ``Position`` with its results. The table can
change in three ways between reads, and none may cause a row to be counted twice:

- Rows are appended, and possibly compacted. The consumer processes only the new rows.
- Days are corrected in place. The consumer retracts those days and reprocesses all their rows.
- The table is replaced, as when a cleaned copy is republished. The consumer does a full refresh.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from fareloom.sources import folders
from fareloom.sources.commits import CommitDirectory, added_after
from fareloom.sources.schemas import COMMIT, CORRECTED_IN
from fareloom.sources.tables import REPLACING_MARKER, Position, get_read_position

# Marker file indicating that every day in a commit was corrected by that same commit.
CORRECTION_COLUMN = "_correction"
# ``REPLACING_MARKER`` is renamed to this once the old files are retired.
REPLACED = "_compacted"


class Retraction(NamedTuple):
    """The results a consumer must discard: everything, or some observation days (ISO dates)."""

    everything: bool = False
    days: Sequence[str] = ()

    def covers(self, day: Column) -> Column | bool:
        """Return a predicate for retracted days, or a bool if all or no days are retracted."""
        if self.everything or not self.days:
            return self.everything
        return day.isin(*self.days).eqNullSafe(True)


class ChangeSet(NamedTuple):
    """The changes up to a new ``position``: apply the ``retraction``, then process the ``rows``.

    A consumer whose results are final ignores the retraction and processes only the ``added`` rows.
    """

    retraction: Retraction
    rows: DataFrame
    added: DataFrame
    position: Position | None


def is_table_replaced(position: Position | None, head: Position | None) -> bool:
    """Return whether the table now at ``head`` has replaced the one read up to ``position``."""
    return position is not None and not position.leads_to(head)


def read_changes_since(
    df: DataFrame,
    position: Position | None,
    end_commit: int | None = None,
    source: CommitDirectory | None = None,
) -> ChangeSet:
    """Return a table's changes after ``position``, up to ``end_commit`` or the latest commit.

    Only commits after the position are read, so ``df`` need not include earlier ones.
    If it has no other filters, pass the ``source`` it was read from. The latest commit and the
    corrected days then come from folder listings, which avoids scanning the rows.
    """
    head = get_read_position(df)
    if head == position:
        return ChangeSet(Retraction(), df.limit(0), df.limit(0), position)
    if end_commit is not None:
        df = df.filter(~added_after(end_commit))
    if position is None or is_table_replaced(position, head):
        new_commit = (
            _find_latest_commit(df, source) if end_commit is None else end_commit
        )
        position = None if new_commit is None else Position(head.table, new_commit)
        return ChangeSet(Retraction(everything=True), df, df, position)

    incremental_df = df.filter(col(COMMIT) > position.commit)
    is_new = added_after(position.commit)
    start = position.commit + 1
    end = end_commit or head.commit
    if source is None or _has_compaction(source, start):
        latest_commit, corrected_days = _find_changes_in_rows(
            incremental_df, start, end
        )
    else:
        latest_commit, corrected_days = _find_changes_in_folders(source, start, end)
    retraction = Retraction(days=sorted(corrected_days))
    changed_df = incremental_df.filter(is_new | retraction.covers(col("fetch_date")))
    new_commit = Position(head.table, end_commit or latest_commit or position.commit)
    return ChangeSet(retraction, changed_df, incremental_df.filter(is_new), new_commit)


def get_source_commit_paths(
    changes: ChangeSet, position: Position | None, source: CommitDirectory | None
) -> list[str]:
    """Return the commit folders containing exactly the rows that ``read_changes_since`` returned.

    The list is empty without a ``source``, or if a compaction has mixed new rows with old ones.
    """
    if source is None or changes.position in (None, position):
        return []
    start = 0 if changes.retraction.everything else position.commit + 1
    if start and _has_compaction(source, start):
        return []
    commits = [
        commit
        for commit in source.commits()
        if start <= commit <= changes.position.commit
    ]
    return [source.commit_folder(commit) for commit in commits]


def _find_latest_commit(df: DataFrame, source: CommitDirectory | None) -> int | None:
    head = get_read_position(df)
    if source is None or head is None:
        return df.agg(F.max(COMMIT)).first()[0]
    return _find_last_nonempty_commit(
        source, [commit for commit in source.commits() if commit <= head.commit]
    )


def _find_changes_in_rows(
    df: DataFrame, start: int, end: int
) -> tuple[int | None, set[str]]:
    """Return the latest commit in ``df`` and the days corrected by commits ``start`` to ``end``."""
    is_corrected = col(CORRECTED_IN).between(start, end)
    latest_commit, corrected_days = df.agg(
        F.max(COMMIT), collect_set(when(is_corrected, col("fetch_date")))
    ).first()
    return latest_commit, {day.isoformat() for day in corrected_days}


def _find_changes_in_folders(
    source: CommitDirectory, start: int, end: int
) -> tuple[int | None, set[str]]:
    """Return the latest non-empty commit and the corrected days in commits ``start`` to ``end``."""
    commits = [commit for commit in source.commits() if start <= commit <= end]
    corrected_days = set()
    for folder in map(source.commit_folder, commits):
        if folders.exists(source.spark, f"{folder}/{CORRECTION_COLUMN}"):
            corrected_days.update(
                folders.list_partition_values(source.spark, folder, "fetch_date")
            )
    return _find_last_nonempty_commit(source, commits), corrected_days


def _find_last_nonempty_commit(
    source: CommitDirectory, commits: Sequence[int]
) -> int | None:
    for commit in reversed(commits):
        if folders.list_child_names(source.spark, source.commit_folder(commit)):
            return commit
    return None


def _has_compaction(source: CommitDirectory, start: int) -> bool:
    """Return whether any commit from ``start`` onward is a compaction.

    After a compaction, corrections are recorded only in the rows, not in folder markers.
    """

    def has_marker(commit: int, *markers: str) -> bool:
        folder = source.commit_folder(commit)
        return any(
            folders.exists(source.spark, f"{folder}/{marker}") for marker in markers
        )

    return any(
        has_marker(commit, REPLACING_MARKER, REPLACED)
        and not has_marker(commit, CORRECTION_COLUMN)
        for commit in source.commits()
        if commit >= start
    )
