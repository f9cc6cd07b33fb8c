"""Tests for reports (against hand-computed values), dashboard filters and publishing jobs."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fareloom.jobs import publish
from fareloom.operators import dashboard, monitoring, reports, trends, yields
from fareloom.operators.history import daily_totals
from fareloom.operators.routes import filter_fares
from fareloom.sources.commits import PublishedTableSet
from fareloom.sources.schemas import ROUTES as ROUTES_SCHEMA
from fareloom.sources.tables import Tables
from tests.builders import day, entry, fare, log_row, values, write_file, write_tables

ROUTES = [
    entry("HUB-AAA", "Old"),
    entry("HUB-AAA", "North"),
    entry("HUB-BBB", "North"),
    entry("HUB-CCC", "East"),
]
FARES = [
    fare(100, ahead=7),
    fare(101, ahead=7),
    fare(96),
    fare(99, on=1),
    fare(103, "HUB-BBB", ahead=7),
    fare(100, "HUB-BBB"),
    fare(900, "HUB-CCC", ahead=7),
    fare(1200, "HUB-CCC"),
    fare(None, "HUB-CCC"),
    fare(50, "HUB-ZZZ", on=1, ahead=7),
]


@pytest.fixture
def tables(frames):
    return frames("fares", FARES), frames("routes", ROUTES)


def test_route_summary_uses_rounded_averages_and_route_detail_uses_exact(tables):
    summary = reports.route_summary(*tables).filter("destination = 'AAA'")
    assert values(summary, "avg_t7", "avg_t30", "delta_pct") == [(100, 98, 2.0)]
    assert values(dashboard.route_detail(*tables), "route", "delta_pct", "demand") == [
        ("HUB→AAA", pytest.approx(3.0769, abs=1e-4), "Strong"),
        ("HUB→BBB", 3.0, "Neutral"),
        ("HUB→CCC", -25.0, "Weak"),
        ("HUB→ZZZ", None, None),
    ]


def test_report_lists_observed_regions_and_dashboard_lists_configured_regions(tables):
    observed = values(reports.regional_prices(*tables), "region", "n_routes", "n_obs")
    assert observed == [("East", 1, 3), ("North", 2, 6), ("Unknown", 1, 1)]
    ranking = dashboard.demand_ranking(dashboard.region_summary(*tables))
    assert values(ranking, "place", "region") == [(1, "East"), (2, "Old"), (3, "North")]


@pytest.mark.parametrize(
    ("controls", "ids"),
    [
        ({}, list(range(1, 11))),
        ({"horizon": 7}, [1, 2, 5, 7, 10]),
        ({"region": "Unknown"}, [10]),
        ({"chosen": [("HUB", "BBB")] * 2}, [5, 6]),
        ({"chosen": []}, []),
        (
            {
                "horizon": 30,
                "region": "North",
                "chosen": [("HUB", "AAA"), ("HUB", "CCC")],
            },
            [3, 4],
        ),
    ],
)
def test_each_filter_is_optional(tables, controls, ids):
    assert values(filter_fares(*tables, **controls), "id") == ids


@pytest.mark.usefixtures("either_size")
def test_dashboard_panels_apply_filters(tables):
    assert dashboard.latest_snapshot(*tables, region="East").isEmpty()
    assert values(dashboard.region_daily_avg(*tables, 7, "East")) == [
        (day(0), "East", 900)
    ]
    assert values(
        dashboard.route_daily_avg(*tables, [("HUB", "ZZZ")], 7), "avg_price"
    ) == [50]
    detail = dashboard.route_detail(*tables, "East", horizons=[14], threshold=30)
    assert values(detail) == [("East", "HUB→CCC", None, None, -25, "Neutral")]


def test_yield_can_be_grouped_by_horizon(tables):
    per_horizon = yields.route_yield(*tables, by=["days_ahead"]).filter(
        "destination = 'CCC'"
    )
    assert values(per_horizon, "days_ahead", "yield_per_km") == [(7, 0.9), (30, 1.2)]


def test_extreme_price_does_not_fail_report(frames):
    fares = frames("fares", [fare(1e30), fare(5, "HUB-BBB")])
    stats = reports.route_horizon_stats(fares, frames("routes", ROUTES))
    assert values(stats, "avg_price") == [5, pytest.approx(1e30)]


def test_daily_totals_give_same_results_as_raw_fares(spark, awkward_folder):
    data = Tables(spark, awkward_folder)
    for operator, *args in [
        (reports.route_horizon_stats, data.routes),
        (dashboard.network_kpis,),
        (dashboard.route_daily_avg, data.routes, data.key_routes),
        (dashboard.route_detail, data.routes),
        (trends.top_movers, data.routes),
        (yields.rask_estimate, data.routes, data.load_factors),
        (monitoring.reconcile_log_fares, data.fetch_log),
        (monitoring.route_freshness, data.routes),
    ]:
        from_totals = operator(daily_totals(data.fares), *args)
        assert values(from_totals) == values(
            operator(data.fares, *args)
        ), operator.__name__


def test_report_includes_fetch_log_when_fares_are_empty(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", fetch_log=[log_row("error")] * 25)
    sections = publish.publish_analysis_report(
        spark, data_dir, str(tmp_path / "report")
    )
    assert values(sections["recent_fetch_log"], "id") == list(range(6, 26))
    assert values(sections["dataset_overview"]) == [(0, 0, 0)]


def test_report_raises_on_unreadable_fare_history(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    output_dir = str(tmp_path / "report")
    (tmp_path / "data" / "fares.parquet").write_text("damaged on purpose for this test")
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish.publish_analysis_report(spark, data_dir, output_dir)

    write_file(tmp_path / "data" / "fares.parquet", ROUTES, ROUTES_SCHEMA)
    with pytest.raises(ValueError, match="price_total"):
        publish.publish_analysis_report(spark, data_dir, output_dir)
    assert not PublishedTableSet(spark, output_dir).exists()


def test_dashboard_refresh_overwrites_previous_version(spark, empty_folder, tmp_path):
    log = [log_row("error")] * 30 + [log_row("success")] * 90
    data_dir = write_tables(
        tmp_path / "data", fares=FARES, routes=ROUTES, fetch_log=log
    )
    published = PublishedTableSet(spark, str(tmp_path / "dashboard"))

    publish.publish_dashboard(spark, data_dir, published.path)
    assert values(published.read("fetch_health")) == [(100, 90, 10)]
    assert values(published.read("recent_fetch_log"), "id") == list(range(21, 121))
    assert values(published.read("network_kpis"), "n_routes", "n_days") == [(4, 2)]
    assert published.read("observed_routes").count() == 7
    assert published.read("demand_ranking").count() == 3

    publish.publish_dashboard(spark, empty_folder, published.path)
    assert all(published.read(panel).isEmpty() for panel in dashboard.PANELS)
