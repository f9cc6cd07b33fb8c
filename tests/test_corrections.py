"""Tests for summaries, streams and published tables when their source is corrected or replaced."""

import json
from pathlib import Path
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import lit

from fareloom.cli import main
from fareloom.jobs import clean, compact, correct, maintain, publish
from fareloom.jobs.daily_fares import DailyFares
from fareloom.operators.history import daily_totals
from fareloom.operators.monitoring import recent_fetch_log
from fareloom.sources import folders
from fareloom.sources.changes import CORRECTION_COLUMN, read_changes_since
from fareloom.sources.commits import MergedTable, CommitDirectory, PublishedTableSet
from fareloom.sources.schemas import ROUTES
from fareloom.sources.store import FareStore, RowPositions
from fareloom.sources.tables import Tables
from fareloom.streaming import averages, health, prices
from fareloom.streaming.backfill import backfill
from fareloom.streaming.follow import SourceReplacedError, follow
from tests.builders import day, entry, fare, log_row, values, write_file, write_tables
from tests.disturbances import damage, stopped_at, writing_nothing

QUOTES = [{"quote_date": day(0), "ticker": "EURUSD=X", "close": 1.5}]


def unconverted_fare(amount_eur, **overrides):
    """Build a EUR fare stored without conversion; its USD price is 1.5 times the stored amount."""
    return fare(
        amount_eur,
        raw_offer=json.dumps({"price_raw": f"EUR {amount_eur}"}),
        **overrides,
    )


@pytest.fixture
def quotes(frames):
    return frames("fx_quotes", QUOTES)


@pytest.fixture
def store(spark, tmp_path):
    store = FareStore(spark, str(tmp_path / "store"))
    store.create()
    return store


@pytest.fixture
def tables(spark, store, tmp_path):
    reference_dir = write_tables(
        tmp_path / "data", routes=[entry("HUB-AAA")], fx_quotes=QUOTES
    )
    return Tables(spark, f"{tmp_path}/store,{reference_dir}")


@pytest.fixture
def add(frames, store):
    return lambda *rows: store.append_fares(frames("fares", list(rows)).drop("id"))


@pytest.fixture
def summary(spark, tmp_path):
    return maintain.daily_summary_table(spark, str(tmp_path / "summary"))


@pytest.fixture
def stream(spark, tables, tmp_path):
    return averages.DailyAverages(
        spark, str(tmp_path / "stream"), lambda: tables.routes
    )


def set_route_region(tmp_path, region):
    routes = [entry("HUB-AAA"), entry("HUB-AAA", region)]
    write_file(tmp_path / "data" / "routes.parquet", routes, ROUTES)


def test_correction_rewrites_only_affected_partitions_and_is_idempotent(
    store, add, quotes, tmp_path
):
    add(fare(5), fare(7, on=1), fare(7, on=1), unconverted_fare(10, on=2))
    (unaffected_file,) = tmp_path.rglob("fetch_date=2024-01-01/*.parquet")
    report_df = correct.correct_history(store.fares, quotes)
    assert values(report_df) == [
        (day(0), 1, 0, 0),
        (day(1), 2, 0, 1),
        (day(2), 1, 1, 0),
    ]
    assert unaffected_file.exists()

    duckdb_result = duckdb.sql(
        f"SELECT price_base FROM '{store.fares.path}/**/*.parquet'"
    )
    assert sorted(duckdb_result.fetchall()) == [(5,), (7,), (15,)]
    with writing_nothing(tmp_path):
        correct.correct_history(store.fares, quotes)


def test_failure_before_retiring_partitions_creates_no_duplicates(
    spark, store, add, quotes
):
    add(fare(7), fare(7), unconverted_fare(10, on=1))
    with stopped_at(folders, "retire"):
        correct.correct_history(store.fares, quotes)
    assert values(store.fares.read(), "price_total") == [7, 15]
    assert values(store.fares.read([day(0)]), "price_total") == [7]
    correct.correct_history(store.fares, quotes)
    assert values(spark.read.parquet(store.fares.path), "price_total") == [7, 15]


def test_consumers_read_and_rewrite_only_corrected_partitions(
    store, tables, add, quotes, summary, stream, tmp_path
):
    def refresh_consumers():
        maintain.refresh_summary_from_tables(tables, summary.path)
        follow(stream, [store.fares])
        return summary.partitions().items() | stream.table.partitions().items()

    add(fare(5), unconverted_fare(10, on=1))
    partitions_before = refresh_consumers()
    correct.correct_history(store.fares, quotes)
    damage(Path(store.fares.path).rglob("fetch_date=2024-01-01/*.parquet"))
    assert [name for name, _ in refresh_consumers() - partitions_before] == [
        "2024-01-02"
    ] * 2
    assert values(stream.read(), "n_prices", "avg_price") == [(1, 5), (1, 15)]
    assert values(summary.read()) == values(stream.table.read())
    with writing_nothing(tmp_path):
        refresh_consumers()


def test_consumers_detect_changes_without_scanning_fares(
    store, tables, add, summary, stream, tmp_path
):
    add(fare(5), fare(5))
    maintain.refresh_summary_from_tables(tables, summary.path)
    follow(stream, [store.fares])
    correct.correct_history(store.fares, None)
    add(fare(7, on=1))
    damage(Path(store.fares.path).rglob("part-*.parquet"))
    for summary_dir in (summary.path, str(tmp_path / "anew")):
        with stopped_at(MergedTable, "merge"):
            maintain.refresh_summary_from_tables(tables, summary_dir)
    with stopped_at(CommitDirectory, "commit"):
        follow(stream, [store.fares])


def test_directory_listing_and_row_scan_detect_same_changes(frames, store, add):
    def detect_changes(start, up_to=None):
        df = store.fares.read_since(start)
        scanned, listed = (
            read_changes_since(df, start, up_to, table) for table in (None, store.fares)
        )
        assert (listed.retraction, listed.position) == (
            scanned.retraction,
            scanned.position,
        )
        return list(listed.retraction.days), listed.position.commit

    add(fare(None, airline=None), fare(None, airline=None), fare(5, on=1))
    start = store.fares.head()
    add(fare(6, on=2))
    correct.correct_history(store.fares, None)
    store.append_fares(frames("fares", []).drop("id"), RowPositions(lit(1), 10))
    assert (detect_changes(None), detect_changes(start, up_to=4)) == (([], 5), ([], 4))
    assert detect_changes(start) == (["2024-01-01"], 5)
    assert detect_changes(start._replace(commit=5)) == ([], 5)

    # Correction commits in older stores have no marker file.
    Path(store.fares.commit_folder(5), CORRECTION_COLUMN).unlink()
    assert detect_changes(start) == (["2024-01-01"], 5)
    add(fare(8))
    compact.compact(store.fares)
    assert detect_changes(start) == (["2024-01-01"], 17)
    assert detect_changes(start, up_to=15) == (["2024-01-01"], 15)


@pytest.mark.parametrize("commits_per_batch", [1, 32])
def test_consumers_match_full_recompute_after_mixed_changes(
    store, tables, add, quotes, summary, stream, commits_per_batch
):
    rng = Random(commits_per_batch)
    operations = {
        "a": lambda: add(
            *(unconverted_fare(rng.choice([2, 4]), on=n % 3) for n in range(7))
        ),
        "r": lambda: correct.correct_history(
            store.fares, quotes, False, first_day=day(1)
        ),
        "d": lambda: correct.correct_history(store.fares, None),
        "c": lambda: compact.compact(store.fares),
    }
    for op_sequence in ("a", "rac", "da"):
        for op_code in op_sequence:
            operations[op_code]()
        maintain.refresh_daily_summary(tables.fares, summary.path)
        follow(stream, [store.fares], commits_per_batch)
        expected = values(daily_totals(tables.fares))
        assert values(summary.read()) == values(stream.table.read()) == expected
    assert not Path(stream.checkpoint).exists()


def test_republished_snapshot_is_not_double_counted(
    spark, frames, quotes, summary, stream, tmp_path
):
    clean_dir = str(tmp_path / "clean")

    def refresh_and_get_totals():
        maintain.refresh_daily_summary(
            Tables(spark, f"{clean_dir}/current").fares, summary.path
        )
        follow(stream, [FareStore(spark, f"{clean_dir}/current").fares])
        assert values(summary.read()) == values(stream.table.read())
        return values(stream.read(), "fetch_date", "n_prices", "sum_price")

    history = [unconverted_fare(10), unconverted_fare(10), fare(3, on=1), fare(4, on=1)]
    clean.dedupe_fares(frames("fares", history[:3]), clean_dir)
    assert refresh_and_get_totals() == [(day(0), 1, 10), (day(1), 1, 3)]
    clean.dedupe_fares(frames("fares", history), clean_dir)
    assert refresh_and_get_totals() == [(day(0), 1, 10), (day(1), 2, 7)]
    clean.clean_and_report(frames("fares", history), quotes, clean_dir)
    assert refresh_and_get_totals() == [(day(0), 1, 15), (day(1), 2, 7)]
    clean.reprice_history(frames("fares", history[:2]), quotes, clean_dir)
    assert refresh_and_get_totals() == [(day(0), 2, 30)]
    clean.dedupe_fares(frames("fares", []), clean_dir)
    assert refresh_and_get_totals() == []
    with writing_nothing(tmp_path):
        refresh_and_get_totals()


@pytest.mark.parametrize("changed", [[fare(2), fare(5)], [fare(5, id=2)]])
def test_summary_rejects_plain_table_with_modified_history(frames, summary, changed):
    maintain.refresh_daily_summary(frames("fares", [fare(1), fare(5)]), summary.path)
    with pytest.raises(ValueError, match="removed or repriced"):
        maintain.refresh_daily_summary(frames("fares", changed), summary.path)


@pytest.mark.parametrize(
    "owner, step",
    [
        (averages.DailyAverages, "revise"),
        (MergedTable, "retire_before"),
        (folders, "retire"),
    ],
)
def test_stream_recovers_from_failure_during_correction(
    store, add, quotes, stream, owner, step
):
    add(unconverted_fare(10), unconverted_fare(10), fare(1, on=1))
    follow(stream, [store.fares])
    correct.correct_history(store.fares, quotes)
    with stopped_at(owner, step, after_calls=2 if owner is folders else 0):
        follow(stream, [store.fares])
    add(fare(5))
    follow(stream, [store.fares])
    assert values(stream.read(), "n_prices", "sum_price") == [(1, 1), (2, 20)]
    assert not list(Path(stream.folder, "_inbox").rglob("*.parquet"))


def test_empty_append_leaves_aggregates_unchanged(
    frames, store, tables, add, summary, stream
):
    def append_empty_batch():
        store.append_fares(frames("fares", []).drop("id"), RowPositions(lit(1), 10))

    for apply_change, n_rows in (
        (append_empty_batch, []),
        (lambda: add(fare(5)), [1]),
        (append_empty_batch, [1]),
    ):
        apply_change()
        maintain.refresh_summary_from_tables(tables, summary.path)
        follow(stream, [store.fares])
        assert (
            values(summary.read(), "n_rows")
            == values(stream.table.read(), "n_rows")
            == n_rows
        )


def test_summary_supports_store_read_as_plain_parquet(spark, store, add, summary):
    for n_rows in (1, 2):
        add(fare(5))
        maintain.refresh_daily_summary(
            spark.read.parquet(store.fares.path), summary.path
        )
        assert values(summary.read(), "n_rows") == [n_rows]


def test_missing_source_path_raises_and_preserves_stream_output(
    spark, store, add, stream, tmp_path
):
    add(fare(5))
    follow(stream, [store.fares])
    with writing_nothing(tmp_path), pytest.raises(FileNotFoundError, match="mistyped"):
        follow(stream, [FareStore(spark, str(tmp_path / "mistyped")).fares])


def test_follow_rejects_job_backfilled_from_landing_directory(frames, store, stream):
    backfill(stream, [frames("fares", [fare(5)])], "id", n_deliveries=1)
    with pytest.raises(SourceReplacedError, match="fed from elsewhere"):
        follow(stream, [store.fares])


def test_region_change_does_not_split_route_series(store, add, stream, tmp_path):
    add(fare(10), fare(30, on=1))
    follow(stream, [store.fares])
    set_route_region(tmp_path, "South")
    assert values(stream.read(), "region") == ["South", "South"]
    add(fare(20))
    follow(stream, [store.fares])
    assert values(stream.read(), "region", "avg_price") == [
        ("South", 15),
        ("South", 30),
    ]


# Job class -> (source tables, output column, values before correction, values after correction).
CORRECTION_CASES = {
    averages.RouteDemand: (["fares"], "avg_t30", {10}, {15}),
    prices.LatestFares: (["fares"], "n_offers", {1, 2}, {1}),
    health.ConfirmedRequests: (["fares", "log"], "n_fares", {2}, {1}),
}


@pytest.mark.parametrize("kind", CORRECTION_CASES)
def test_other_streaming_jobs_apply_corrections(
    spark, frames, store, add, quotes, tmp_path, kind
):
    table_names, column, expected_before, expected_after = CORRECTION_CASES[kind]
    job = kind(spark, str(tmp_path / "job"))
    sources = [getattr(store, name) for name in table_names]
    add(unconverted_fare(10), unconverted_fare(10), fare(9, ahead=7))
    store.append_fetch_log(frames("fetch_log", [log_row("success")]))
    uncorrected_store = FareStore(spark, str(tmp_path / "other"))
    uncorrected_store.append_fares(store.fares.read())

    follow(job, sources)
    assert set(values(job.read(), column)) == expected_before
    correct.correct_history(store.fares, quotes)
    follow(job, sources)
    assert set(values(job.read(), column)) == expected_after
    follow(job, [uncorrected_store.fares, *sources[1:]])
    assert set(values(job.read(), column)) == expected_before


def test_outages_are_recomputed_when_source_log_is_replaced(spark, frames, tmp_path):
    job = health.RouteOutages(spark, str(tmp_path / "job"))
    for day_offset in (0, 30):
        store = FareStore(spark, str(tmp_path / f"store-{day_offset}"))
        store.append_fetch_log(frames("fetch_log", [log_row("error", on=day_offset)]))
        follow(job, [store.log])
        assert [ts.date() for ts in values(job.read(), "first_at")] == [day(day_offset)]


def test_alerts_ignore_corrections_and_reject_replaced_source(
    spark, store, add, quotes, tmp_path
):
    job = prices.PriceDropAlerts(spark, str(tmp_path / "job"), n_recent=1)
    add(fare(100))
    add(unconverted_fare(10))
    follow(job, [store.fares])
    add(fare(1))
    correct.correct_history(store.fares, quotes)
    follow(job, [store.fares])
    assert values(job.read(), "price_total", "recent_low") == [(1, 10), (10, 100)]

    clean.dedupe_fares(store.fares.read(), str(tmp_path / "clean"))
    with writing_nothing(tmp_path), pytest.raises(
        SourceReplacedError, match="new folder"
    ):
        follow(job, [FareStore(spark, str(tmp_path / "clean" / "current")).fares])


def test_stateful_job_keeps_state_across_restarts(spark, frames, store, tmp_path):
    job = health.FetchHealth(spark, str(tmp_path / "job"))
    for n_errors in (1, 2):
        store.append_fetch_log(frames("fetch_log", [log_row("error")]).drop("id"))
        follow(job, [store.log])
        assert values(job.read(), "n_error") == [n_errors]


def test_daily_fares_refresh_writes_only_changed_data(
    spark, frames, store, tables, add, tmp_path
):
    daily_fares = DailyFares(spark, str(tmp_path / "out"))
    add(fare(10), fare(None), fare(None, on=1))
    daily_fares.refresh(tables)
    set_route_region(tmp_path, "South")
    store.append_fetch_log(frames("fetch_log", [log_row("success")] * 130))
    with stopped_at(folders, "rename", after_calls=1):
        daily_fares.refresh(tables)
    assert values(daily_fares.read(), "region") == ["North", "North"]

    with writing_nothing(tmp_path / "out" / "summary"):
        daily_fares.refresh(tables)
    assert values(daily_fares.read(), "region", "n_rows", "n_prices", "avg_price") == [
        ("South", 1, 0, None),
        ("South", 2, 1, 10),
    ]
    assert values(daily_fares.recent_log(), "id") == list(range(31, 131))
    set_route_region(tmp_path, "South")
    with writing_nothing(tmp_path):
        daily_fares.refresh(tables)


def test_dashboard_is_republished_only_when_inputs_change(
    spark, frames, store, tables, add, quotes, tmp_path, monkeypatch
):
    dashboard = PublishedTableSet(spark, str(tmp_path / "board"))
    cases = [
        (lambda: add(unconverted_fare(10)), "region", "avg_price", [10]),
        (
            lambda: correct.correct_history(store.fares, quotes),
            "region",
            "avg_price",
            [15],
        ),
        (lambda: set_route_region(tmp_path, "South"), "region", "item", ["South"]),
        (lambda: store.append_fetch_log(errors_df), "fetch_health", "n_error", [1]),
    ]
    errors_df = frames("fetch_log", [log_row("error")])
    for run_id, (apply_change, table, column, expected) in enumerate(cases):
        apply_change()
        publish.refresh_dashboard_incrementally(spark, tables.folder, dashboard.path)
        assert values(dashboard.read(table), column) == expected
        monkeypatch.setattr(folders, "_MADE_BY_THIS_RUN", f"_run-{run_id}")
        with writing_nothing(tmp_path):
            publish.refresh_dashboard_incrementally(
                spark, tables.folder, dashboard.path
            )


def test_log_tail_reads_only_required_commits(frames, store, tables):
    def append_log_rows(*ids):
        store.append_fetch_log(
            frames("fetch_log", [log_row("error", id=log_id) for log_id in ids])
        )

    def get_tail_ids(n):
        return values(recent_fetch_log(tables.log_tail(n), n), "id")

    append_log_rows(-7, 10)
    oldest_files = list(Path(store.log.path).rglob("part-*.parquet"))
    append_log_rows(500, 501)
    append_log_rows(9000)
    append_log_rows(3)
    assert get_tail_ids(5) == [3, 10, 500, 501, 9000] and len(get_tail_ids(9)) == 6
    damage(oldest_files)
    assert (get_tail_ids(1), get_tail_ids(3)) == ([9000], [500, 501, 9000])
    assert len(tables.log_tail(1).inputFiles()) == 2


def test_cli_corrects_store_and_publishes_daily_fares(spark, tables, add, tmp_path):
    add(
        unconverted_fare(10),
        unconverted_fare(10),
        unconverted_fare(20, on=1),
        unconverted_fare(20, on=1),
    )
    expected_by_options = {
        "--only prices --since 2024-01-02": [(2, 10), (2, 30)],
        "--only copies": [(1, 10), (1, 30)],
        "": [(1, 15), (1, 30)],
    }
    for options, expected in expected_by_options.items():
        main(["correct", tables.folder, *options.split()], spark)
        main(["daily-fares", tables.folder, str(tmp_path / "out")], spark)
        daily_fares = DailyFares(spark, str(tmp_path / "out"))
        assert values(daily_fares.read(), "n_rows", "avg_price") == expected
