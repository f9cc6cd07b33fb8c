"""Hadoop file system helpers, and scratch space shared by all executors.

Only folders created by the current run are ever deleted.
"""

import json
import re
import tempfile
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from typing import Any, NamedTuple
from uuid import uuid4

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from fareloom.sources.tables import read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Subfolder where an output archives superseded data written by earlier runs.
RETIRED_FOLDER = "_retired"

_MADE_BY_THIS_RUN = f"_run-{uuid4().hex}"
_METADATA_FILE = "_note.json"
_HIDDEN_PREFIXES = ("_", ".")
# Listings with more entries than this are fetched from the JVM as one string, not field by field.
_BULK_LISTING_THRESHOLD = 4
# Matches the output of Hadoop's ``FileStatus.toString()``.
_PRINTED_STATUS = re.compile(
    r".*/(.+); isDirectory=(true|false)(?:; length=(\d+))?"
    r"(?:; \w+=\d+)*; modification_time=(\d+)",
    re.DOTALL,
)


class FileEntry(NamedTuple):
    """A file or folder, with its size in bytes (0 for folders) and modification time in ms."""

    name: str
    is_folder: bool
    size: int
    modified: int


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _delete_scratch_folder(spark: SparkSession, made_here: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, made_here)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Raise ``FileExistsError`` if ``target`` already exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a folder, except those Spark treats as hidden; empty if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        child.name for child in _get_visible_entries(spark, fs.listStatus(hadoop_path))
    ]


def _status_to_entry(status: JavaObject) -> FileEntry:
    name = status.getPath().getName()
    is_folder = status.isDirectory()
    return FileEntry(
        name,
        is_folder,
        0 if is_folder else status.getLen(),
        status.getModificationTime(),
    )


def _get_visible_entries(spark: SparkSession, statuses: JavaArray) -> list[FileEntry]:
    parsed = (
        _parse_statuses_in_bulk(spark, statuses)
        if len(statuses) > _BULK_LISTING_THRESHOLD
        else None
    )
    return [
        child
        for child in parsed or map(_status_to_entry, statuses)
        if not child.name.startswith(_HIDDEN_PREFIXES)
    ]


def _parse_statuses_in_bulk(
    spark: SparkSession, statuses: JavaArray
) -> list[FileEntry] | None:
    """Parse a whole listing in a few JVM calls. Return None if the status format is unexpected."""
    serialized = spark._jvm.scala.Predef.genericWrapArray(statuses).mkString("\0")
    matches = [_PRINTED_STATUS.match(status) for status in serialized.split("\0")]
    if not all(matches):
        return None
    parsed = [
        FileEntry(name, is_folder == "true", int(size or 0), int(modified))
        for name, is_folder, size, modified in (match.groups() for match in matches)
    ]
    return parsed if parsed[0] == _status_to_entry(statuses[0]) else None


def entry(spark: SparkSession, path: str) -> FileEntry:
    """Return the ``FileEntry`` for a path, which must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return _status_to_entry(fs.getFileStatus(hadoop_path))


def get_entry_if_exists(spark: SparkSession, path: str) -> FileEntry | None:
    """Return a path's ``FileEntry``, or None if missing, e.g. while another job replaces it."""
    try:
        return entry(spark, path)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() == "java.io.FileNotFoundException":
            return None
        raise


def entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Return a ``FileEntry`` for each non-hidden child of a folder, which must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return _get_visible_entries(spark, fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each Parquet file in a folder."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/*.parquet")
    return [status.getLen() for status in fs.globStatus(pattern)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path)]


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of a folder's ``column=value`` partitions; any other visible child raises."""
    prefix = f"{column}="
    names = list_child_names(spark, folder)
    for name in names:
        if not name.startswith(prefix):
            raise ValueError(
                f"{folder} holds {name}, but should hold only {prefix}... folders"
            )
    return [name.removeprefix(prefix) for name in names]


@contextmanager
def draft(spark: SparkSession, target: str, note: object = None) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to ``target`` on success and deleted on failure.

    ``note`` is optional JSON-serializable metadata, committed atomically with the contents.
    """
    staging_path = f"{target.rpartition('/')[0]}/_pending-{uuid4().hex}"
    try:
        yield staging_path
        if note is not None:
            fs, metadata_path = _resolve_hadoop_path(
                spark, f"{staging_path}/{_METADATA_FILE}"
            )
            with closing(fs.create(metadata_path, False)) as stream:
                stream.write(json.dumps(note).encode())
        make_file(spark, f"{staging_path}/{_MADE_BY_THIS_RUN}")
        rename(spark, staging_path, target)
    except Exception:
        _delete_scratch_folder(spark, staging_path)
        raise


def make_own_folder(spark: SparkSession, path: str, note: object = None) -> None:
    """Create an empty folder owned by this run, with optional metadata, if it does not exist."""
    if not exists(spark, path):
        with draft(spark, path, note) as staging_path:
            make_folder(spark, staging_path)


def read_metadata(spark: SparkSession, folder: str) -> Any:
    """Return the metadata that ``draft`` stored in a folder, or None if there is none."""
    fs, metadata_path = _resolve_hadoop_path(spark, f"{folder}/{_METADATA_FILE}")
    if not fs.exists(metadata_path):
        return None
    with closing(fs.open(metadata_path)) as stream:
        return json.loads(stream.readAllBytes())


def retire(
    spark: SparkSession, folder: str, parts: Collection[str] | None = None
) -> None:
    """Delete or archive a folder committed by ``draft``, or only the children named in ``parts``.

    Data written by this run is deleted. Data from an earlier run is moved to a ``_retired`` folder
    next to it or, if it belongs to a table in a data folder, next to that table.
    """
    is_from_this_run = exists(spark, f"{folder}/{_MADE_BY_THIS_RUN}")
    base_path, *segments = folder.rsplit(
        "/", 2 if folder.rpartition("/")[0].endswith(".parquet") else 1
    )
    archive_path = f"{base_path}/{RETIRED_FOLDER}/{'-'.join(segments).lstrip('_').replace('=', '-')}-{uuid4().hex}"
    if not is_from_this_run:
        make_folder(spark, archive_path if parts else f"{base_path}/{RETIRED_FOLDER}")
    for suffix in [f"/{part}" for part in parts] if parts else [""]:
        if is_from_this_run:
            _delete_scratch_folder(spark, folder + suffix)
        else:
            rename(spark, folder + suffix, archive_path + suffix)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the shared checkpoint directory, deleted when Spark exits."""
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/fareloom-{uuid4().hex}"
    make_folder(spark, folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it on exit."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        _delete_scratch_folder(spark, folder)


class ScratchFolderChain:
    """Scratch folders for a sequence of steps, each reading only the previous step's output."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._current = spark, None

    @contextmanager
    def next_folder(self) -> Iterator[str]:
        """Yield a folder for the next step, and delete the previous one once the step succeeds."""
        folder = create_scratch_folder(self._spark)
        try:
            yield folder
            folder, self._current = self._current, folder
        finally:
            if folder:
                _delete_scratch_folder(self._spark, folder)


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream plans
    accurate size statistics. The files are written under ``folder``, or a new scratch folder.
    """
    spark = rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/staged-{uuid4().hex}"
    rows.write.parquet(path)
    return read_parquet(spark, path, rows.schema)
