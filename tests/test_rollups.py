"""Tests that dashboard rollups match a full recompute and only process changed months."""

import re
from pathlib import Path

import pytest

from fareloom.functions.text import route_name
from fareloom.jobs import correct, maintain, publish
from fareloom.jobs.rollups import RollUps
from fareloom.operators import dashboard
from fareloom.operators.history import count_days, daily_totals, monthly_totals
from fareloom.sources import folders
from fareloom.sources.commits import MergedTable, PublishedTableSet
from fareloom.sources.schemas import ROUTES
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables
from tests.builders import day, entry, fare, values, write_file, write_tables
from tests.disturbances import damage, stopped_at, writing_nothing

JANUARY, FEBRUARY, MARCH = 0, 31, 60


@pytest.fixture
def add(spark, frames, tmp_path):
    """Provide a function that appends fares to a store and returns the store."""

    def append(*rows, name="store"):
        store = FareStore(spark, str(tmp_path / name))
        store.create()
        store.append_fares(frames("fares", list(rows)).drop("id"))
        return store

    return append


@pytest.fixture
def refresh(spark, frames, tmp_path):
    """Provide a function that refreshes a store's summary and rollups and returns the rollups."""

    def run_refresh(store, region="North", summary_name="summary"):
        maintain.refresh_daily_summary(store.fares.read(), str(tmp_path / summary_name))
        table = maintain.daily_summary_table(spark, str(tmp_path / summary_name))
        rollups = RollUps(table, str(tmp_path))
        rollups.refresh(frames("routes", [entry("HUB-AAA", region)]), [region])
        return rollups

    return run_refresh


def read_monthly_counts(rollups):
    return values(rollups.monthly.read(), "month", "n_rows")


def test_counts_distinct_days_across_routes_horizons_and_months(frames):
    days = {"HUB-AAA": [0, 0, 30, 31, 366], "HUB-BBB": [30, 59]}
    rows = [
        fare(None, name, on, ahead)
        for name in days
        for on in days[name]
        for ahead in (7, 9)
    ]
    monthly = monthly_totals(frames("fares", rows))
    assert values(count_days(monthly, "destination")) == [("AAA", 4), ("BBB", 2)]
    assert values(count_days(monthly)) == [5] and values(
        count_days(monthly.limit(0))
    ) == [0]


def test_only_changed_months_are_read_and_written(add, refresh, tmp_path):
    refresh(add(fare(1, on=JANUARY), fare(2, on=FEBRUARY), fare(3, on=MARCH)))
    damage(tmp_path.glob("summary/*/fetch_date=2024-02-*/*.parquet"))
    feb_files = set(tmp_path.rglob("month=2024-02-01/*.parquet"))

    store = add(fare(4, on=JANUARY + 5), fare(5, on=MARCH))
    rollups = refresh(store)
    assert read_monthly_counts(rollups) == [
        (day(JANUARY), 2),
        (day(FEBRUARY), 1),
        (day(MARCH), 2),
    ]
    assert values(rollups.regional.read(), "sum_cents") == [100, 200, 400, 800]
    assert (
        len(feb_files) == 2
        and set(tmp_path.rglob("month=2024-02-01/*.parquet")) == feb_files
    )
    with writing_nothing(tmp_path):
        refresh(store)


def test_region_change_rebuilds_regional_rollup_but_not_monthly(add, refresh):
    store = add(fare(1, on=JANUARY), fare(2, on=MARCH))
    with writing_nothing(Path(refresh(store).monthly.path)):
        assert values(refresh(store, "South").regional.read(), "region") == [
            "South",
            "South",
        ]


def test_switching_source_store_drops_stale_months(add, refresh):
    refresh(add(fare(1, on=JANUARY), fare(2, on=MARCH)))
    rollups = refresh(add(*[fare(3, on=MARCH + 1)] * 3, name="other"))
    assert read_monthly_counts(rollups) == [(day(MARCH), 3)]
    assert values(rollups.regional.read(), "fetch_date") == [day(MARCH + 1)]


def test_rollups_pick_up_rebuilt_summary(add, refresh):
    refresh(add(fare(1, on=JANUARY)))
    refresh(add(fare(2, on=MARCH)))
    rollups = refresh(add(fare(3, on=JANUARY)), summary_name="anew")
    assert read_monthly_counts(rollups) == [(day(JANUARY), 2), (day(MARCH), 1)]


@pytest.mark.parametrize("step", ["replace", "retire_before"])
def test_rollups_recover_from_crash_after_summary_commit(add, refresh, step):
    refresh(add(fare(1, on=JANUARY)))
    store = add(fare(2, on=JANUARY))
    with stopped_at(MergedTable, step, after_calls=1):
        refresh(store)
    rollups = refresh(add(fare(3, on=MARCH)))
    assert read_monthly_counts(rollups) == [(day(JANUARY), 2), (day(MARCH), 1)]
    assert values(rollups.regional.read(), "n_rows") == [1, 2]


def test_incremental_refresh_matches_full_recompute(spark, frames, add, tmp_path):
    data_dirs = (
        f"{tmp_path}/store,{write_tables(tmp_path / 'data', routes=[entry('HUB-AAA')])}"
    )
    published = PublishedTableSet(spark, str(tmp_path / "board"))
    add(
        fare(10), fare(10), fare(None, on=30, ahead=7), fare(0, "HUB-BBB", FEBRUARY, 14)
    )
    publish.refresh_dashboard_incrementally(spark, data_dirs, published.path)

    store = add(
        fare(30, on=3, ahead=7), fare(2, "A→B-C", MARCH), fare(4, "A-B→C", MARCH)
    )
    correct.correct_history(store.fares, frames("fx_quotes", []))
    write_file(
        tmp_path / "data" / "routes.parquet", [entry("HUB-AAA", "South")], ROUTES
    )
    publish.refresh_dashboard_incrementally(spark, data_dirs, published.path)

    for name, df in publish.publish_dashboard(
        spark, data_dirs, str(tmp_path / "whole")
    ).items():
        assert (published.read(name).dtypes, values(published.read(name))) == (
            df.dtypes,
            values(df),
        )
    assert ("A→B→C", 2, 3) in values(
        published.read("route_day"), "item", "n_prices", "avg_price"
    )


def test_only_route_day_panel_reads_daily_totals(frames, tmp_path):
    routes = frames("routes", [entry("HUB-AAA")])
    totals = folders.stage(daily_totals(frames("fares", [fare(5)])), str(tmp_path))
    monthly = folders.stage(monthly_totals(totals))
    regional = folders.stage(dashboard.regional_days(totals, routes))
    damage(tmp_path.rglob("*.parquet"))
    panels = dashboard.build_price_panels(
        totals, routes, monthly=monthly, regional=regional
    )
    assert values(panels.filter("panel != 'route_day'"), "avg_price") == [5] * 5


@pytest.mark.parametrize("odd", [[], [fare(6, origin=None), fare(8, destination=None)]])
def test_route_name_collision_scan_uses_partition_pruning(
    spark, frames, tmp_path, capsys, odd
):
    fares = frames("fares", [fare(5), *odd])
    routes = frames("routes", [entry("HUB-AAA")])
    summary = maintain.daily_summary_table(spark, str(tmp_path))
    summary.replace(daily_totals(fares))
    panels = dashboard.build_price_panels(
        summary.read(), routes, monthly=monthly_totals(fares)
    )
    route_days = panels.filter("panel = 'route_day'")
    route_days.explain("formatted")
    assert re.search(r"PartitionFilters: .*Subquery", capsys.readouterr().out)
    expected = fares.groupBy(route_name()).avg("price_total")
    assert values(route_days, "item", "avg_price") == values(expected)


def test_refresh_reads_summary_once_and_noop_refresh_skips_it(
    spark, add, tmp_path, monkeypatch
):
    data_dirs = (
        f"{tmp_path}/store,{write_tables(tmp_path / 'data', routes=[entry('HUB-AAA')])}"
    )
    output_dir = str(tmp_path / "board")
    read_paths = []
    original_read = MergedTable.read

    def spy_read(table, *args):
        read_paths.append(table.path)
        return original_read(table, *args)

    add(fare(1, on=JANUARY), fare(None, on=FEBRUARY))
    publish.refresh_dashboard_incrementally(spark, data_dirs, output_dir)
    feb_files = set(tmp_path.rglob("month=2024-02-01/*.parquet"))
    add(fare(3, on=JANUARY + 5))
    maintain.refresh_summary_from_tables(
        Tables(spark, data_dirs), publish.get_summary_folder(output_dir)
    )

    monkeypatch.setattr(MergedTable, "read", spy_read)
    for _ in range(2):
        metrics = publish.refresh_dashboard_incrementally(spark, data_dirs, output_dir)
        assert read_paths.count(publish.get_summary_folder(output_dir)) == 1
    assert values(metrics, "n_rows", "n_days", "avg_t30") == [(3, 3, 2)] * 3
    assert (
        len(feb_files) == 2
        and set(tmp_path.rglob("month=2024-02-01/*.parquet")) == feb_files
    )


def test_null_timestamps_are_rolled_up_with_or_without_preloaded_summary(
    spark, frames, tmp_path
):
    summary = maintain.daily_summary_table(spark, str(tmp_path / "summary"))
    fares = frames("fares", [fare(1), fare(2, fetched_at=None)])
    maintain.refresh_daily_summary(fares, summary.path)
    for name, daily in (("listed", None), ("opened", summary.read())):
        rollups = RollUps(summary, str(tmp_path / name))
        rollups.refresh(frames("routes", []), [], daily)
        assert read_monthly_counts(rollups) == [(None, 1), (day(JANUARY), 1)]
