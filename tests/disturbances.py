"""Helpers for injecting faults into jobs and checking what they read and write."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame


@contextmanager
def stopped_at(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to fail after ``after_calls`` calls, and assert that the block raises."""
    original = getattr(owner, name)
    allowed_calls = iter(range(after_calls))

    def call_or_fail(*args: object, **kwargs: object) -> object:
        if next(allowed_calls, None) is None:
            raise OSError("made-up stop")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(owner, name, call_or_fail)
        yield


@contextmanager
def rows_given_to(owner: object, name: str) -> Iterator[list[int]]:
    """Spy on a function, recording the row count of its first argument on each call."""
    original, row_counts = getattr(owner, name), []

    def record_row_count(df: DataFrame, *args: object) -> object:
        row_counts.append(df.count())
        return original(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, record_row_count)
        yield row_counts


@contextmanager
def writing_nothing(folder: Path) -> Iterator[None]:
    """Assert that the block does not create, modify or delete anything under ``folder``."""

    def get_mtimes() -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}

    mtimes_before = get_mtimes()
    yield
    assert get_mtimes() == mtimes_before


def damage(files: Iterable[Path]) -> None:
    for file in files:
        file.write_text("damaged on purpose, so that reading it again would fail")
