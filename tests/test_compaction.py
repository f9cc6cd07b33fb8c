"""Tests for compaction: partition selection, failure recovery and downstream consumers."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from fareloom.jobs import compact, maintain
from fareloom.plans import upkeep
from fareloom.sources import folders
from fareloom.sources.store import STORED_FARES, FareStore
from fareloom.sources.tables import Tables
from fareloom.streaming.averages import DailyAverages
from fareloom.streaming.follow import follow
from tests.builders import day, fare, values
from tests.comparison import assert_matches_sql, run_sql

FARES_PER_DAY = """
SELECT timezone('UTC', fetched_at)::DATE AS fetch_date, count(*) AS n_rows, min(id) AS min_id,
       max(id) AS max_id, count(price_total) AS n_prices, coalesce(sum(price_total), 0) AS sum_price
FROM fares GROUP BY ALL
"""


@pytest.fixture
def store(spark, frames, tmp_path):
    """Return a store with three files for day 0, two for day 1 and one for day 2."""
    store = FareStore(spark, str(tmp_path / "store"))
    for day_offsets in ([0, 1, 2], [0, 1], [0]):
        store.append_fares(
            frames("fares", [fare(10, on=offset) for offset in day_offsets]).drop("id")
        )
    return store


def read_stored_fares(store):
    return values(store.fares.read(), *STORED_FARES.names)


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(spark, store):
    rows_before = read_stored_fares(store)
    assert compact.compact(store.fares, target_bytes=1000) == []
    assert compact.compact(store.fares) == ["2024-01-01", "2024-01-02"]
    assert compact.compact(store.fares) == []
    assert {
        files.count for files in compact.list_files_by_day(store.fares).values()
    } == {1}
    assert (
        values(spark.read.parquet(store.fares.path), *STORED_FARES.names) == rows_before
    )
    assert len(store.fares.commits()) == 2


def test_task_count_scales_with_data_size_and_write_avoids_sort(
    spark, store, monkeypatch
):
    rows_before = read_stored_fares(store)
    write_calls = []
    original_write = DataFrameWriter.parquet
    partition_files = compact.list_files_by_day(store.fares).values()
    n_bytes = sum(files.size for files in partition_files if files.count > 1)

    def record_and_write(writer, *args, **kwargs):
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        write_calls.append((writer._df.rdd.getNumPartitions(), max_writers > 0))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(compact, "BYTES_PER_TASK", n_bytes // 20 + 1)
    compact.compact(store.fares)
    assert write_calls == [(20, True)]
    assert read_stored_fares(store) == rows_before
    assert {
        files.count for files in compact.list_files_by_day(store.fares).values()
    } == {1}


def test_files_from_earlier_run_are_retired_but_not_deleted(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_MADE_BY_THIS_RUN", "_run-later")
    compact.compact(store.fares)
    assert run_sql("FROM fares", str(tmp_path / "store")).num_rows == 6
    assert (
        len(list((tmp_path / "store" / folders.RETIRED_FOLDER).rglob("part-*.parquet")))
        == 5
    )


def test_compaction_aborts_when_rewritten_rows_differ(store, monkeypatch):
    commits_before = store.fares.commits()
    original_read = compact.read_parquet
    monkeypatch.setattr(
        compact,
        "read_parquet",
        lambda *args: original_read(*args).withColumn("stops", lit(9)),
    )
    with pytest.raises(RuntimeError, match="differ"):
        compact.compact(store.fares)
    assert store.fares.commits() == commits_before


def test_failure_while_retiring_files_creates_no_duplicates(
    spark, store, tmp_path, monkeypatch
):
    rows_before = read_stored_fares(store)
    original_retire = folders.retire

    def retire_then_fail(*args):
        original_retire(*args)
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(folders, "retire", retire_then_fail)
        compact.compact(store.fares)
    assert read_stored_fares(store) == rows_before
    assert Tables(spark, str(tmp_path / "store")).fares.count() == len(rows_before)

    assert compact.compact(store.fares) == []
    assert spark.read.parquet(store.fares.path).count() == len(rows_before)


def test_consumers_process_each_fare_exactly_once_across_compaction(
    spark, frames, store, tmp_path
):
    job = DailyAverages(spark, str(tmp_path / "job"), frames("routes", []))
    summary = maintain.daily_summary_table(spark, str(tmp_path / "summary"))

    def refresh_consumers():
        follow(job, [store.fares], commits_per_batch=2)
        maintain.refresh_daily_summary(store.fares.read(), summary.path)

    refresh_consumers()
    store.append_fares(frames("fares", [fare(10)]).drop("id"))
    compact.compact(store.fares)
    store.append_fares(frames("fares", [fare(10, on=1)]).drop("id"))
    refresh_consumers()
    for df in (job.read(), summary.read()):
        assert values(df, "fetch_date", "n_prices") == [
            (day(0), 4),
            (day(1), 3),
            (day(2), 1),
        ]
    assert len(set(values(store.fares.read(), "id"))) == 8


def test_compacting_sample_history_preserves_daily_totals_in_fewer_files(
    spark, sample_folder
):
    daily_stats_df = upkeep.compact_history(spark, sample_folder)
    assert_matches_sql(
        daily_stats_df.select(daily_stats_df.columns[:6]), FARES_PER_DAY, sample_folder
    )
    assert (
        max(values(daily_stats_df, "files_before"))
        > max(values(daily_stats_df, "files_after"))
        == 1
    )
