"""Check the physical plan properties that determine whether a query scales to a large history."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrameWriter

from fareloom.jobs import collect
from fareloom.operators import dashboard
from fareloom.plans import get_all_plans
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables
from tests.builders import fare

PLANS = get_all_plans()


def explain(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def plan_of(spark, sample_folder):
    return lambda name: explain(PLANS[name](spark, sample_folder))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("region_daily_avg")
    assert "EqualTo(days_ahead,30)" in plan
    assert "raw_offer" not in plan and "airline" not in plan
    assert "flights:array<struct<price:string>>" in plan_of("build_fetch_log")


def test_latest_snapshot_prunes_store_partitions(spark, frames, tmp_path):
    FareStore(spark, str(tmp_path)).append_fares(
        frames("fares", [fare(1), fare(2, on=1)])
    )
    snapshot_df = dashboard.latest_snapshot(
        Tables(spark, str(tmp_path)).fares, frames("routes", [])
    )
    assert re.search(r"PartitionFilters: .*fetch_date#\d+ >= ", explain(snapshot_df))


EXPECTED_SHUFFLES = {
    "build_fare_records": 1,
    "booking_curve": 1,
    "rolling_fare_trend": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffle_count(plan_of, name):
    assert (
        get_plan_operators(plan_of(name)).count("Exchange") == EXPECTED_SHUFFLES[name]
    )


@pytest.mark.parametrize("name", ["cheapest_offers", "sample_fares", "top_movers"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["scan_offers", "decode_raw_offers", "currency_exposure"]
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["route_detail", "region_summary", "route_summary"])
def test_large_routes_table_is_not_broadcast(plan_of, name):
    assert "BroadcastExchange" not in get_plan_operators(plan_of(name))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize(
    "name",
    ["build_search_grid", "resolve_fx_rates", "run_health", "split_ticket_savings"],
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        get_plan_operators(plan_of(name))
    )


@pytest.mark.usefixtures("as_if_large")
def test_building_route_daily_avg_triggers_no_spark_job(spark, sample_folder):
    last_job_id = max(
        spark.sparkContext.statusTracker().getJobIdsForGroup(), default=None
    )
    PLANS["route_daily_avg"](spark, sample_folder)
    assert (
        max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=None)
        == last_job_id
    )


def test_ingest_shuffles_only_twice_and_excludes_raw_attempts(
    spark, sample_folder, tmp_path, monkeypatch
):
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        write_plans.append(explain(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    collect.ingest(
        Tables(spark, sample_folder).responses, None, FareStore(spark, str(tmp_path))
    )
    assert [get_plan_operators(plan).count("Exchange") for plan in write_plans] == [
        2,
        0,
        0,
        0,
    ]
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", write_plans[0])
    assert len(shuffle_inputs) == 2 and not any(
        "attempts" in columns for columns in shuffle_inputs
    )
