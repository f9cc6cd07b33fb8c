"""Tests for streaming jobs with late data, restarts and replayed micro-batches."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fareloom.plans import get_sql_definitions
from fareloom.sources.schemas import FARES, FETCH_LOG
from fareloom.sources.tables import Tables
from fareloom.streaming import averages, health, prices
from fareloom.streaming.backfill import backfill
from fareloom.streaming.base import read_landing
from tests.builders import day, fare, log_row, moment, values, write_file
from tests.comparison import assert_matches_sql


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to the landing folder and runs a job to completion."""
    file_ids = count()

    def write_and_run(job, rows, schema=FARES):
        write_file(tmp_path / "landing" / f"{next(file_ids)}.parquet", rows, schema)
        job.catch_up(read_landing(spark, str(tmp_path / "landing"), schema))

    return write_and_run


def uncommit_last_batch(job):
    """Delete the last checkpoint commit to simulate a crash between writing and committing."""
    commits_dir = Path(job.folder, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


JOBS = {
    "stream_daily_avg": (averages.DailyAverages, ["fares"]),
    "stream_route_demand": (averages.RouteDemand, ["fares"]),
    "stream_latest_fares": (prices.LatestFares, ["fares"]),
    "stream_fetch_health": (health.FetchHealth, ["fetch_log"]),
    "stream_route_outages": (health.RouteOutages, ["fetch_log"]),
    "stream_confirmed_requests": (health.ConfirmedRequests, ["fares", "fetch_log"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_arrival_order_and_replay(
    spark, awkward_folder, tmp_path, name
):
    data, (job_cls, inputs) = Tables(spark, awkward_folder), JOBS[name]
    job = job_cls(
        spark,
        str(tmp_path),
        *([data.routes] if job_cls is averages.DailyAverages else []),
    )
    shuffled = [
        getattr(data, table).withColumn("luck", F.hash("id")) for table in inputs
    ]
    backfill(job, shuffled, "luck")

    uncommit_last_batch(job)
    landing_dirs = [f"{job.folder}/_landing/{index}" for index in range(len(inputs))]
    job.catch_up(
        *[
            read_landing(spark, path, df.schema)
            for path, df in zip(landing_dirs, shuffled)
        ]
    )
    assert_matches_sql(job.read(), get_sql_definitions()[name], awkward_folder)


def test_finalized_day_is_emitted_once_and_drops_late_fares(
    spark, frames, tmp_path, deliver
):
    job = averages.ClosedDays(spark, str(tmp_path / "job"), frames("routes", []))
    deliver(job, [fare(10), fare(1, fetched_at=moment(3, microseconds=-1))])
    assert values(job.read()) == []

    deliver(job, [fare(20), fare(1, fetched_at=moment(3))])
    assert values(job.read()) == [(day(0), "Unknown", 30, 2, 15)]

    uncommit_last_batch(job)
    deliver(job, [fare(999), fare(3, on=2), fare(1, on=5)])
    assert values(job.read(), "fetch_date", "avg_price") == [(day(0), 15), (day(2), 2)]


def test_price_state_survives_restarts_and_alerts_are_emitted_once(
    spark, tmp_path, deliver
):
    def make_job():
        return prices.PriceDropAlerts(spark, str(tmp_path / "job"), n_recent=2)

    deliver(make_job(), [fare(200, id=1), fare(100, id=2), fare(0, id=3)])
    deliver(make_job(), [fare(80, id=4), fare(64.01, id=5)])
    uncommit_last_batch(make_job())
    deliver(make_job(), [fare(50, id=6)])
    assert values(make_job().read(), "id", "recent_low") == [(4, 100), (6, 64.01)]


def test_long_running_query_does_not_change_session_config(spark, tmp_path):
    job = health.FetchHealth(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    query = job.start(
        read_landing(spark, str(landing_dir), FETCH_LOG), processingTime="0 seconds"
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
        for n_errors in (1, 2):
            write_file(tmp_path / "next.parquet", [log_row("error")], FETCH_LOG)
            (tmp_path / "next.parquet").rename(landing_dir / f"{n_errors}.parquet")
            # The first call may return based on a file listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(job.read(), "n_error") == [n_errors]
    finally:
        query.stop()


def test_late_error_merges_two_incidents(spark, tmp_path, deliver):
    job = health.RouteOutages(spark, str(tmp_path / "job"))
    saturday = moment(5)
    midpoint = moment(5, hours=36)
    tuesday = moment(8)
    deliver(
        job, [log_row("error", fetched_at=ts) for ts in (saturday, tuesday)], FETCH_LOG
    )
    deliver(job, [log_row("success", fetched_at=midpoint)], FETCH_LOG)
    assert job.read().count() == 2

    deliver(job, [log_row("error", fetched_at=midpoint)], FETCH_LOG)
    assert values(job.read()) == [("HUB-AAA", saturday, tuesday, 3)]


@pytest.mark.parametrize(
    "kind",
    [
        averages.DailyAverages,
        averages.RouteDemand,
        prices.LatestFares,
        prices.PriceDropAlerts,
    ],
)
def test_late_fare_rewrites_only_one_partition(spark, frames, tmp_path, kind):
    job = kind(
        spark, str(tmp_path), *[frames("routes", [])][: kind is averages.DailyAverages]
    )
    job.apply(
        frames("fares", [fare(5, f"HUB-{n % 12}", on=n % 7) for n in range(35)]), 0
    )
    before = job.table.partitions()
    job.apply(frames("fares", [fare(6, "HUB-1", on=2, id=99)]), 1)
    assert (
        len(before) >= 5 and len(job.table.partitions().items() - before.items()) == 1
    )


def test_late_success_rewrites_only_its_day_partition(spark, frames, tmp_path):
    job = health.ConfirmedRequests(spark, str(tmp_path))
    batches = [
        ([fare(5, on=on) for on in range(7)], []),
        ([], [log_row("success", on=2)]),
    ]
    for batch_id, (fares, log) in enumerate(batches):
        job.apply(
            job._input(frames("fares", fares), frames("fetch_log", log)), batch_id
        )
    assert [path.name for path in tmp_path.glob("table/commit=1/day=*")] == [
        "day=2024-01-03"
    ]
    assert values(job.read(), "n_fares") == [1]


def test_superseded_partition_versions_are_removed(spark, frames, tmp_path):
    job = averages.RouteDemand(spark, str(tmp_path))
    for batch_id in range(20):
        job.apply(frames("fares", [fare(5, on=batch_id % 2)]), batch_id)
    assert (
        len(list(tmp_path.glob("table/*")))
        == len(list(tmp_path.rglob("*.parquet")))
        == 2
    )
    assert values(job.table.read(), "n_t30") == [10, 10]
