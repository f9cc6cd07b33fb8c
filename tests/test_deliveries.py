"""Incremental ingest: file discovery, late and invalid files, and recovery after failures."""

import os
import re
from pathlib import Path

import pytest

from fareloom.sources import folders, footers
from fareloom.sources.schemas import (
    REQUESTS,
    RESPONSES,
    STRING,
    build_attempts_type,
    build_schema,
)
from fareloom.sources.store import FareStore
from fareloom.sources.tables import LANDING_SCHEMAS, Tables
from fareloom.streaming import deliveries
from fareloom.streaming.deliveries import LandingZone
from fareloom.streaming.ingest import IncrementalIngest
from tests.builders import attempt, response, values, write_file, write_tables
from tests.disturbances import damage, stopped_at, writing_nothing


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def land(landing):
    def write(name, request_id, on=0, schema=RESPONSES):
        write_file(
            landing / name,
            [response(request_id, attempt("local", "$5"), on=on)],
            schema,
        )

    return write


@pytest.fixture
def job(spark, tmp_path):
    return IncrementalIngest(
        spark, str(tmp_path / "store"), write_tables(tmp_path / "rates")
    )


@pytest.fixture
def batches(monkeypatch):
    """Record the request IDs of each batch the job ingests."""
    recorded_batches = []
    original_ingest = IncrementalIngest._ingest

    def spy_ingest(job, responses_df, batch_id):
        recorded_batches.append(values(responses_df, "request_id"))
        original_ingest(job, responses_df, batch_id)

    monkeypatch.setattr(IncrementalIngest, "_ingest", spy_ingest)
    return recorded_batches


@pytest.fixture
def listed(monkeypatch):
    """Record the names of the folders that get listed."""
    folder_names = set()
    original_entries = folders.entries

    def spy_entries(spark, folder):
        folder_names.add(folder.rpartition("/")[2])
        return original_entries(spark, folder)

    monkeypatch.setattr(folders, "entries", spy_entries)
    return folder_names


def read_request_ids(job):
    assert set(values(job.read(), "n_records", "n_stored")) <= {(1, 1)}
    return values(job.read(), "request_id")


def test_run_reads_only_new_deliveries(job, landing, land, batches, listed, tmp_path):
    for request_id in range(20):
        land(
            f"old-{request_id % 10}/{request_id}.parquet", request_id, on=request_id % 2
        )
    assert job.take_landed(str(landing)) == 20
    damage(
        [
            *landing.rglob("*.parquet"),
            *tmp_path.rglob("fetch_date=2024-01-02/*.parquet"),
        ]
    )

    land("new/a.parquet", 20)
    listed.clear()
    assert job.take_landed(str(landing)) == 1
    assert listed == {"landing", "new"}
    assert batches == [list(range(20)), [20]]
    assert not list(Path(job.folder).rglob("sources"))

    listed.clear()
    with writing_nothing(tmp_path):
        assert job.take_landed(f"{landing}/") == 0
    assert listed == {"landing"}


def test_ingests_late_files_regardless_of_path_or_mtime(job, landing, land, batches):
    prefixes = ["", "day/", "2024/04/22/", "2024/04/"]
    for request_id, prefix in enumerate(prefixes):
        land(f"{prefix}first.parquet", request_id)
    job.take_landed(str(landing))

    for request_id, prefix in enumerate([*prefixes, "day/retry/"], 10):
        land(f"{prefix}late.parquet", request_id)
        os.utime(landing / f"{prefix}late.parquet", (0, 0))
    land("again/first.parquet", 1)
    assert job.take_landed(str(landing)) == 6
    assert batches == [[0, 1, 2, 3], [1, 10, 11, 12, 13, 14]]
    assert read_request_ids(job) == [0, 1, 2, 3, 10, 11, 12, 13, 14]
    assert job.take_landed(str(landing)) == 0


def test_handles_glob_characters_in_paths(job, landing, land, batches, monkeypatch):
    monkeypatch.setattr(deliveries, "NAMES_PER_PATTERN", 2)
    folder = "run [1] {a,b} 100%"
    land(f"{folder}/x.parquet", 1)
    land("2024-04-22T08:00/x.parquet", 2)
    land("_temporary/x.parquet", 99)
    land(f"{folder}/y.parquet._COPYING_", 99)
    job.take_landed(str(landing))
    for request_id, name in enumerate(["*", "{x,y}", "[x] é"], 3):
        land(f"{folder}/{name}.parquet", request_id)
    land("2024-04-22T08:00/y.parquet", 6)
    job.take_landed(str(landing))
    assert batches == [[1, 2], [3, 4, 5, 6]]


def test_ingests_backlog_in_bounded_batches(job, landing, land, batches):
    for request_id, folder in enumerate("abccc"):
        land(f"{folder}/{request_id}.parquet", request_id)
    assert job.take_landed(str(landing), files_per_batch=2) == 5
    assert [len(batch) for batch in batches] == [2, 2, 1]
    assert read_request_ids(job) == list(range(5))


@pytest.mark.parametrize(
    "owner, step, after_calls, n_batches",
    [
        (FareStore, "append_fetch_log", 0, 3),
        (FareStore, "append_fares", 1, 3),
        (LandingZone, "sign", 0, 2),
        (LandingZone, "_entries", 2, 2),
    ],
)
def test_restart_resumes_after_failure(
    job, landing, land, batches, listed, owner, step, after_calls, n_batches
):
    land("day/a.parquet", 1)
    land("day/b.parquet", 2)
    with stopped_at(owner, step, after_calls):
        job.take_landed(str(landing), files_per_batch=1)
    job.take_landed(str(landing), files_per_batch=1)
    assert read_request_ids(job) == [1, 2] and len(batches) == n_batches
    listed.clear()
    assert job.take_landed(str(landing)) == 0 and listed == {"landing"}


@pytest.fixture
def take(spark, landing, tmp_path, monkeypatch):
    """Provide a function that commits pending deliveries and returns their new file names.

    The optional `before_commit` hook runs between discovery and commit.
    """
    monkeypatch.setattr(deliveries, "CLOCK_TICK", 0.02)

    def commit_pending(before_commit=lambda: None, rescan=False, marker=None):
        landing_zone = LandingZone(
            spark, str(landing), str(tmp_path / "progress"), marker
        )
        pending = list(landing_zone.waiting(rescan))
        before_commit()
        for delivery in pending:
            landing_zone.sign(delivery)
        return [file.name for delivery in pending for file in delivery.new]

    return commit_pending


@pytest.fixture
def jvm_calls(spark, monkeypatch):
    """Provide a function that counts the Py4J method calls a callable makes to the JVM."""
    client = spark.sparkContext._gateway._gateway_client
    call_flags = []
    original_send = client.send_command

    def spy_send_command(command, *args, **kwargs):
        call_flags.append(command.startswith("c\n"))
        return original_send(command, *args, **kwargs)

    def count_calls(func):
        call_flags.clear()
        func()
        return sum(call_flags)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    return count_calls


@pytest.mark.parametrize("layout", ["{}.parquet", "run-{}/a.parquet"])
def test_jvm_calls_do_not_grow_with_processed_files(land, take, jvm_calls, layout):
    call_counts = []
    for request_ids in (range(10), range(10, 80)):
        for request_id in request_ids:
            land(layout.format(request_id), request_id)
        assert len(take()) == len(request_ids)
        land(layout.format(f"after-{request_id}"), 0)
        call_counts.append((jvm_calls(take), jvm_calls(take)))
    (busy_early, idle_early), (busy_late, idle_late) = call_counts
    assert 0 < idle_late <= idle_early + 20 and busy_late <= busy_early + 60


def test_compaction_bounds_receipt_count_and_drops_deleted_files(
    landing, land, take, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "MAX_RECEIPTS", 3)
    land("cleared.parquet", 0)
    take()
    (landing / "cleared.parquet").unlink()
    for request_id in range(10):
        land(f"{request_id}.parquet", request_id)
        assert [take(), take(rescan=True)] == [[f"{request_id}.parquet"], []]
        receipts = list(tmp_path.glob("progress/receipts/*/*/_note.json"))
        assert len(receipts) <= 3
    assert not any("cleared" in receipt.read_text() for receipt in receipts)


@pytest.mark.parametrize("step, n_again", [("make_own_folder", 1), ("retire", 0)])
def test_failure_during_compaction_loses_no_receipts(
    land, take, monkeypatch, step, n_again
):
    monkeypatch.setattr(deliveries, "MAX_RECEIPTS", 2)
    for name in "ab":
        land(f"{name}.parquet", 1)
        take()
    land("c.parquet", 1)
    monkeypatch.setattr(folders, "_MADE_BY_THIS_RUN", "_run-later")
    with stopped_at(folders, step):
        take()
    assert [take(rescan=True), take(rescan=True)] == [["c.parquet"] * n_again, []]


def test_bulk_listing_matches_file_system_for_unusual_names(
    spark, landing, monkeypatch
):
    names = [
        "plain",
        "ü %20 [x]",
        "a\nb",
        "x; isDirectory=true; modification_time=1",
        " ",
    ]
    for size, name in enumerate(names):
        (landing / name).write_bytes(b"x" * size)
        (landing / f"{name}=folder").mkdir()
    expected = {
        (
            path.name,
            path.is_dir(),
            path.is_file() * stat.st_size,
            stat.st_mtime_ns // 10**6,
        )
        for path, stat in ((path, path.stat()) for path in landing.iterdir())
    }
    file_system, hadoop_path = folders._resolve_hadoop_path(spark, str(landing))
    assert (
        set(folders._parse_statuses_in_bulk(spark, file_system.listStatus(hadoop_path)))
        == expected
    )
    (landing / "_hidden").touch()
    assert set(folders.entries(spark, str(landing))) == expected
    monkeypatch.setattr(folders, "_PRINTED_STATUS", re.compile("printed another way"))
    assert set(folders.entries(spark, str(landing))) == expected


def test_detects_file_written_within_same_mtime_tick(landing, land, take):
    land("day/a.parquet", 1)
    original_stat = (landing / "day").stat()

    def write_preserving_folder_mtime():
        land("day/b.parquet", 2)
        os.utime(
            landing / "day", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
        )

    assert [take(write_preserving_folder_mtime), take(), take()] == [
        ["a.parquet"],
        ["b.parquet"],
        [],
    ]


def test_empty_file_keeps_delivery_pending(landing, land, take):
    land("day/a.parquet", 1)
    (landing / "day" / "b.parquet").touch()
    assert take() == ["a.parquet"]
    land("day/b.parquet", 2)
    assert take() == ["b.parquet"]


def test_rescan_finds_new_file_when_folder_mtime_is_unchanged(landing, land, take):
    for name in ("a.parquet", "b.parquet"):
        land(f"day/{name}", 1)
        os.utime(landing / "day", (0, 0))
        assert take(rescan=True) == [name]


def test_checks_every_delivery_without_folder_mtimes(landing, land, take, monkeypatch):
    monkeypatch.setattr(deliveries, "TIMED_SCHEMES", ())
    for name in ("a.parquet", "b.parquet"):
        land(f"day/{name}", 1)
        os.utime(landing / "day", (0, 0))
        assert [take(), take()] == [[name], []]


def test_markers_skip_processed_deliveries_without_folder_mtimes(
    job, landing, land, batches, listed, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "TIMED_SCHEMES", ())
    for request_id, folder in enumerate(["old", "old", "late", "unmarked"]):
        land(f"{folder}/{request_id}.parquet", request_id)
    for folder in ("old", "late"):
        (landing / folder / "_SUCCESS").touch()
    assert job.take_landed(str(landing), marker="_SUCCESS") == 4

    listed.clear()
    with writing_nothing(tmp_path):
        assert job.take_landed(str(landing), marker="_SUCCESS") == 0
    assert listed == {"landing", "unmarked"}

    land("late/4.parquet", 4)
    (landing / "late" / "_SUCCESS").touch()
    land("unmarked/5.parquet", 5)
    assert job.take_landed(str(landing), marker="_SUCCESS") == 2
    assert listed == {"landing", "unmarked", "late"}
    assert batches == [[0, 1, 2, 3], [4, 5]] and read_request_ids(job) == list(range(6))


def test_marker_applies_to_subfolders(landing, land, take, listed):
    for name in ("a.parquet", "b.parquet"):
        land(f"run/day=1/{name}", 1)
        (landing / "run" / "_SUCCESS").touch()
        assert take(marker="_SUCCESS") == [name]
        listed.clear()
        assert take(marker="_SUCCESS") == [] and listed == {"landing", "run"}


def test_file_added_after_marker_requires_rescan_or_marker_removal(landing, land, take):
    land("day/a.parquet", 1)
    (landing / "day" / "_SUCCESS").touch()
    assert take(marker="_SUCCESS") == ["a.parquet"]
    land("day/b.parquet", 2)
    assert take(marker="_SUCCESS") == []
    assert take(marker="_SUCCESS", rescan=True) == ["b.parquet"]
    land("day/c.parquet", 3)
    (landing / "day" / "_SUCCESS").unlink()
    assert take(marker="_SUCCESS") == ["c.parquet"]


@pytest.mark.parametrize("marker", ["", "..", "DONE", "_meta/_SUCCESS"])
def test_marker_must_be_file_name_ignored_by_spark(take, marker):
    with pytest.raises(ValueError, match="a marker"):
        take(marker=marker)


def test_invalid_file_blocks_only_its_delivery_until_replaced(job, landing, land):
    land("1/a.parquet", 1)
    land("2/a.parquet", 2)
    land("2/b.parquet", 3, schema=REQUESTS)
    land("3/a.parquet", 4)
    land("4/a.parquet", 5)
    damage([landing / "3" / "a.parquet"])
    with pytest.raises(Exception, match="b.parquet lacks the columns attempts"):
        job.take_landed(str(landing))
    assert read_request_ids(job) == [1, 5]
    land("2/b.parquet", 3)
    land("3/a.parquet", 4)
    assert job.take_landed(str(landing)) == 3 and read_request_ids(job) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_executors_validate_footers_and_report_only_invalid_files(
    spark, landing, land, monkeypatch
):
    reported_files = []
    original_check = footers.require_columns_of_few

    def spy_check(session, files, schema):
        reported_files.extend(file.rpartition("/")[2] for file in files)
        original_check(session, files, schema)

    monkeypatch.setattr(footers, "require_columns_of_few", spy_check)
    for request_id in range(footers.MAX_DRIVER_FILES + 1):
        land(f"responses.parquet/ü {request_id}.parquet", request_id)
    tables = Tables(spark, str(landing), strict=True)
    assert (
        tables.responses.count() == footers.MAX_DRIVER_FILES + 1 and not reported_files
    )

    schema_without_price = build_schema(
        REQUESTS, attempts=build_attempts_type(build_schema(name=STRING))
    )
    land("responses.parquet/faulty.parquet", 99, schema=schema_without_price)
    with pytest.raises(
        ValueError, match="faulty.parquet lacks the columns attempts.flights.price"
    ):
        tables.responses.count()
    assert reported_files == ["faulty.parquet"]


def test_files_unreadable_on_executors_are_reported_as_suspect():
    files = ["made-up://host/a.parquet", "made-up://host/b.parquet"]
    assert (
        footers._find_suspect_files(iter(files), LANDING_SCHEMAS["responses"]) == files
    )
