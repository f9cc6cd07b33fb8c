"""Incremental file discovery for a landing folder, so that startup cost scales with new data only.

Every folder that contains files, at any depth, is a *delivery*. A *receipt* lists the files
processed from a delivery. Once all its files are processed, the delivery is marked as finished at
its current modification time. It is not listed again unless that time changes, as it does when a
late file arrives.

Folders on an object store have no modification time. A *marker* can be used instead: a file such as
``_SUCCESS``, which the writer recreates after every write.
"""

import hashlib
import re
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.sources import folders
from fareloom.sources.folders import FileEntry
from fareloom.streaming.base import read_landing

# File systems that update a folder's modification time when its entries change. On others, such as
# object stores, a delivery without a marker is compared with its receipts on every start.
TIMED_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs")
# Timestamp resolution in seconds: changes within this interval may not update a folder's mtime.
CLOCK_TICK = 1.0
# Maximum number of deliveries per stream, and of file names per glob pattern.
DELIVERIES_PER_STREAM = 256
NAMES_PER_PATTERN = 1000
# Maximum number of receipts for a growing delivery. The next write compacts them into one.
MAX_RECEIPTS = 16

# Suffix of a file that the Hadoop shell is still copying.
_COPYING_SUFFIX = "._COPYING_"


@dataclass(frozen=True)
class Delivery:
    """A snapshot of a folder's listing, along with the files that have no receipt yet.

    ``modified`` is a timestamp that changes when the files do, or None if none is available.
    """

    path: str
    modified: int | None
    listed_at: float
    entries: frozenset[FileEntry]
    new: tuple[FileEntry, ...]

    def can_be_finished(self) -> bool:
        """Return whether the mtime will reveal all changes. It misses subfolders and growing files."""
        has_mtime = self.modified is not None
        return has_mtime and all(
            entry.size and not entry.is_folder for entry in self.entries
        )

    def patterns(self) -> list[tuple[str, str]]:
        """Return (path, file name) glob pairs that match the new files and no processed ones."""
        path = _escape_glob(self.path)
        names = [_escape_glob(entry.name) for entry in self.new]
        if self.new and len(self.new) == len(self.entries):
            return [(path, "*")]
        offsets = range(0, len(names), NAMES_PER_PATTERN)
        name_globs = [
            "{" + ",".join(names[i : i + NAMES_PER_PATTERN]) + "}" for i in offsets
        ]
        # Spark would list all subfolders of a path before applying the file name filter.
        has_subfolders = any(entry.is_folder for entry in self.entries)
        return [
            (f"{path}/{glob}" if has_subfolders else path, glob) for glob in name_globs
        ]


@dataclass(frozen=True)
class LandingZone:
    """The deliveries under ``path``, with one job's receipts stored in ``progress_folder``.

    A file is identified by name, size and modification time, so a replaced file counts as new.

    If ``marker`` is set, files with that name signal changes in their folder and its subfolders,
    and folder modification times are ignored. A delivery without a marker is still processed, but
    is never marked as finished.
    """

    spark: SparkSession
    path: str
    progress_folder: str
    marker: str | None = None

    def __post_init__(self) -> None:
        if self.marker is not None and not re.fullmatch(r"[_.][^/.][^/]*", self.marker):
            raise ValueError(
                f"a marker needs a hidden name, like _SUCCESS, not {self.marker!r}"
            )

    def waiting(self, rescan: bool = False) -> Iterator[Delivery]:
        """Yield deliveries that have new files or still need to be marked finished, in name order.

        With ``rescan``, finished deliveries are listed too, in case a tool has reset a folder's
        modification time or a writer has not updated its marker.
        """
        finished_keys = set(
            folders.list_child_names(self.spark, f"{self.progress_folder}/finished")
        )
        root = folders.qualify_path(self.spark, self.path)
        stack = [(root, folders.entry(self.spark, root), None)]
        while stack:
            path, folder, parent_mtime = stack.pop()
            modified = self._time_of(path, folder, parent_mtime)
            is_finished = (
                modified is not None
                and _make_receipt_key(path, modified) in finished_keys
            )
            if is_finished and not rescan:
                continue
            entries = self._entries(path)
            subfolders = sorted(
                (entry for entry in entries if entry.is_folder), reverse=True
            )
            stack += [(f"{path}/{entry.name}", entry, modified) for entry in subfolders]
            files = {entry for entry in entries if entry.size and not entry.is_folder}
            new_files = tuple(sorted(files - self._taken(path))) if files else ()
            delivery = Delivery(path, modified, time.monotonic(), entries, new_files)
            if new_files or (delivery.can_be_finished() and not is_finished):
                yield delivery

    def stream(
        self,
        deliveries: Iterable[Delivery],
        schema: StructType,
        files_per_batch: int | None,
    ) -> DataFrame:
        """Read the new files of the given deliveries as one stream."""
        patterns = [
            pattern for delivery in deliveries for pattern in delivery.patterns()
        ]
        streams = [
            read_landing(self.spark, path, schema, files_per_batch, names=names)
            for path, names in _merge_glob_patterns(
                patterns, folders.qualify_path(self.spark, self.path)
            )
        ]
        return reduce(DataFrame.union, [df.select("*", "_metadata") for df in streams])

    def checkpoint_of(self, deliveries: Iterable[Delivery]) -> str:
        """Return a checkpoint path that is unique to these files and stable across restarts."""
        files = [
            (delivery.path, delivery.new, delivery.patterns())
            for delivery in deliveries
        ]
        return f"{self.progress_folder}/streams/{_hash_text(repr(files))}"

    def sign(self, delivery: Delivery) -> None:
        """Record the new files as processed, and mark the delivery finished if no more arrived."""
        if delivery.new:
            self._write_receipt(delivery)
        if not delivery.can_be_finished():
            return
        # Any file that arrives after this wait is guaranteed to change the folder's mtime.
        time.sleep(max(0, delivery.listed_at + CLOCK_TICK - time.monotonic()))
        if self._entries(delivery.path) == delivery.entries:
            finished_key = _make_receipt_key(delivery.path, delivery.modified)
            folders.make_file(
                self.spark, f"{self.progress_folder}/finished/{finished_key}"
            )

    def _write_receipt(self, delivery: Delivery) -> None:
        """Write a receipt. One that compacts earlier receipts omits files that no longer exist."""
        receipts_dir = self._receipts(delivery.path)
        files = delivery.new
        existing_receipts = folders.list_child_names(self.spark, receipts_dir)
        superseded = existing_receipts if len(existing_receipts) >= MAX_RECEIPTS else []
        if superseded:
            files = [*files, *delivery.entries & self._taken(delivery.path)]
        folders.make_own_folder(self.spark, f"{receipts_dir}/{uuid4().hex}", files)
        for name in superseded:
            folders.retire(self.spark, f"{receipts_dir}/{name}")

    def _time_of(
        self, path: str, folder: FileEntry, parent_mtime: int | None
    ) -> int | None:
        """Return the folder's mtime, or that of the newest marker in it or its ancestors."""
        if self.marker is None:
            return folder.modified if path.partition(":")[0] in TIMED_SCHEMES else None
        marker = folders.get_entry_if_exists(self.spark, f"{path}/{self.marker}")
        return (
            parent_mtime if marker is None else max(marker.modified, parent_mtime or 0)
        )

    def _entries(self, path: str) -> frozenset[FileEntry]:
        entries = folders.entries(self.spark, path)
        return frozenset(
            entry for entry in entries if not entry.name.endswith(_COPYING_SUFFIX)
        )

    def _receipts(self, path: str) -> str:
        return f"{self.progress_folder}/receipts/{_hash_text(path)}"

    def _taken(self, path: str) -> set[FileEntry]:
        return {
            FileEntry(*fields)
            for name in folders.list_child_names(self.spark, self._receipts(path))
            for fields in folders.read_metadata(
                self.spark, f"{self._receipts(path)}/{name}"
            )
        }


def batch_deliveries(
    deliveries: Iterable[Delivery], max_files: int | None
) -> Iterator[list[Delivery]]:
    """Yield one batch per stream, each with at most ``max_files`` new files or a single delivery."""
    batch, n_files = [], 0
    for delivery in deliveries:
        n_files += len(delivery.new)
        if batch and (
            len(batch) == DELIVERIES_PER_STREAM or n_files > (max_files or n_files)
        ):
            yield batch
            batch, n_files = [], len(delivery.new)
        batch.append(delivery)
    if batch:
        yield batch


def _merge_glob_patterns(
    patterns: list[tuple[str, str]], root: str
) -> list[tuple[str, str]]:
    """Merge whole-folder patterns under ``root`` into one glob, so that small files share tasks.

    Hadoop expands brace alternatives that contain slashes without listing any folders, but fails
    on escapes and colons.
    """
    alternatives, unmerged = [], []
    for path, names in patterns:
        if names != "*" or path == root or "\\" in path or ":" in urlsplit(path).path:
            unmerged.append((path, names))
        else:
            alternatives.append(path.removeprefix(f"{root}/") + "/")
    return (
        [*unmerged, (f"{root}/{{{','.join(alternatives)}}}", "*")]
        if alternatives
        else unmerged
    )


def _hash_text(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def _make_receipt_key(path: str, modified: int) -> str:
    return f"{_hash_text(path)}-{modified}"


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so that the name is matched literally."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name)
