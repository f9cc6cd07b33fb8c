"""Test the helpers shared by the corpus operators."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from fareloom.llm import corpus

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_writes_keep_shuffle_cleanup_enabled_then_restore_setting(
    spark, monkeypatch
):
    setting_before = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    started, released = (
        {name: Event() for name in ("first", "second")} for _ in range(2)
    )

    def blocking_write(df, folder):
        started[folder].set()
        assert released[folder].wait(30)
        if folder == "second":
            raise OSError("the disk is full")

    monkeypatch.setattr(corpus, "stage", blocking_write)
    with ThreadPoolExecutor(2) as executor:
        first = executor.submit(corpus.settle, spark.range(1), "first")
        assert started["first"].wait(30)
        second = executor.submit(corpus.settle, spark.range(1), "second")
        assert started["second"].wait(30)
        released["first"].set()
        first.result()
        setting_during = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        released["second"].set()
        with pytest.raises(OSError):
            second.result()
    assert (
        setting_before,
        setting_during,
        spark.conf.get(SHUFFLE_CLEANUP_SETTING),
    ) == ("false", "true", "false")
