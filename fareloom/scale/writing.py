"""Partitioned writes that avoid buffering all of a task's rows in memory."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_OPEN_FILES_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Slightly above the 32 files that Spark packs into one scan task by default.
MAX_OPEN_FILES = 40

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_before: dict[SparkSession, str] = {}


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers, so tasks write rows directly to one file per partition.

    By default, Spark first sorts all of a task's rows, uncompressed. It still sorts the remaining
    rows once a task has ``MAX_OPEN_FILES`` files open. The session's original setting is restored
    when the last active context exits.
    """
    with _lock:
        if not _active_writes[spark]:
            _before[spark] = spark.conf.get(MAX_OPEN_FILES_CONFIG_KEY)
            spark.conf.set(
                MAX_OPEN_FILES_CONFIG_KEY, max(MAX_OPEN_FILES, int(_before[spark]))
            )
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(MAX_OPEN_FILES_CONFIG_KEY, _before.pop(spark))
