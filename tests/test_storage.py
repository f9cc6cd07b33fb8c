"""Tests for commits, the fare store, scratch directories and CSV I/O."""

from datetime import UTC, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fareloom.sources import folders, spreadsheet
from fareloom.sources.commits import CommitDirectory, PublishedTableSet
from fareloom.sources.schemas import FARES
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables
from tests.builders import day, fare, values, write_file


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    published = PublishedTableSet(spark, str(tmp_path))
    published.publish({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(2).filter(raise_error("made-up failure").isNull())
    with pytest.raises(PySparkException):
        published.publish({"a": spark.range(5), "b": failing_df})
    assert values(published.read("a")) == [0]

    published.publish({"a": spark.range(3), "b": spark.range(0)})
    assert (values(published.read("a")), values(published.read("b"))) == ([0, 1, 2], [])


def test_commit_detects_concurrent_writer(spark, tmp_path):
    output = CommitDirectory(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="another job"
    ), output.commit() as slow_writer_dir:
        folders.make_folder(spark, slow_writer_dir)
        with output.commit() as fast_writer_dir:
            folders.make_folder(spark, fast_writer_dir)
    assert output.commits() == [1]


def test_appended_fares_are_readable_as_plain_parquet(spark, frames, tmp_path):
    store = FareStore(spark, str(tmp_path))
    assert store.append_fares(frames("fares", [])) == 0
    assert Tables(spark, str(tmp_path)).fares.count() == 0

    store.append_fares(frames("fares", [fare(5, id=70), fare(5, id=71)]))
    store.append_fares(frames("fares", [fare(6, on=1, id=3)]))
    expected = [(3, day(1)), (70, day(0)), (71, day(0))]
    assert values(Tables(spark, str(tmp_path)).fares, "id", "fetch_date") == expected
    assert values(spark.read.parquet(store.fares.path), "id", "fetch_date") == expected
    assert store.fares.id_ceiling() >= 71


def test_store_rejects_externally_written_table(spark, frames, tmp_path):
    write_file(tmp_path / "fares.parquet" / "part-0.parquet", [fare(5)], FARES)
    with pytest.raises(ValueError, match="part-0"):
        FareStore(spark, str(tmp_path)).append_fares(frames("fares", [fare(6)]))


def test_append_fetch_log_fills_default_values(spark, tmp_path):
    store = FareStore(spark, str(tmp_path))
    start_time = datetime.now(UTC)
    schema = "id long, route string, days_ahead int, status string"
    store.append_fetch_log(spark.createDataFrame([(1, "HUB-AAA", 7, "error")], schema))
    assert values(store.log.read(), "n_records", "message") == [(0, "")]
    assert start_time <= values(store.log.read(), "fetched_at")[0] <= datetime.now(UTC)


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dir = Path(folders.create_scratch_folder(spark))
    with folders.temporary_folder(spark) as temp_dir:
        assert values(folders.stage(spark.range(2), temp_dir)) == [0, 1]
    assert scratch_dir.parent == Path(temp_dir).parent == checkpoint_dir
    assert scratch_dir.exists() and not Path(temp_dir).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    tokens = [
        "",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "\0",
        "\ufeff",
        "航",
        "𝔸",
    ]
    texts = [
        None,
        "null",
        "x" * 100_000,
        *sorted(set(map("".join, product(tokens, repeat=3)))),
    ]
    rows = [(row_id, text, text) for row_id, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, inner string, last string")
    spreadsheet.write_csv(df, str(tmp_path / "csv"))
    assert values(spreadsheet.read_csv(spark, str(tmp_path / "csv"), df.schema)) == rows


def test_publish_retires_prior_run_version_and_deletes_same_run_version(
    spark, tmp_path, monkeypatch
):
    published = PublishedTableSet(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(folders, "_MADE_BY_THIS_RUN", "_run-earlier")
        published.publish({"a": spark.range(1)})
    for size in (2, 3):
        published.publish({"a": spark.range(size)})
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 3
    (retired_dir,) = (tmp_path / folders.RETIRED_FOLDER).iterdir()
    assert pq.read_table(retired_dir / "a.parquet").num_rows == 1


def test_published_version_survives_crash_during_swap(spark, tmp_path):
    published = PublishedTableSet(spark, str(tmp_path))
    published.publish({"a": spark.range(1)})
    (tmp_path / "current").rename(tmp_path / "_outgoing")
    assert values(published.read("a")) == [0]
    published.publish({"a": spark.range(2)})
    assert [path.name for path in tmp_path.iterdir()] == ["current"]


@pytest.mark.usefixtures("either_size")
def test_append_assigns_sequential_ids_when_missing(spark, frames, tmp_path):
    store = FareStore(spark, str(tmp_path))
    store.append_fares(frames("fares", [fare(1, id=40)]))
    without_ids = frames("fares", [fare(2, on=n % 3) for n in range(5)]).drop("id")
    assert [store.append_fares(without_ids) for _ in range(2)] == [5, 5]
    assert values(store.fares.read(), "id") == list(range(40, 51))


@pytest.mark.parametrize(
    "rows, dropped, reason",
    [
        ([fare(2, id=7), fare(2, id=9)], "", "already holds id 7"),
        ([fare(2, id=9)] * 2, "", "repeated ids"),
        ([fare(2, id=None)], "", "null or repeated"),
        ([fare(2), fare(2, on=1, origin=None)], "", "no value for origin"),
        ([fare(2, fetched_at=None)], "id", "no value for fetched_at"),
        ([fare(2)], "days_ahead", "no value for days_ahead"),
    ],
)
def test_invalid_append_writes_no_rows(spark, frames, tmp_path, rows, dropped, reason):
    store = FareStore(spark, str(tmp_path))
    store.append_fares(frames("fares", [fare(1, id=7)]))
    with pytest.raises(ValueError, match=reason):
        store.append_fares(frames("fares", rows).drop(dropped))
    assert values(store.fares.read(), "price_total") == [1]
