"""Jobs that publish reports. All sections of a report share one set of daily totals.

The totals come from the materialized daily summary if there is one, and otherwise from a single
scan of the history.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.jobs.maintain import daily_summary_table, refresh_summary_from_tables
from fareloom.jobs.rollups import RollUps
from fareloom.operators import dashboard, monitoring, reports
from fareloom.operators.history import daily_totals
from fareloom.operators.routes import RouteSelection
from fareloom.scale.parallel import run_concurrently
from fareloom.settings import BASE_HORIZON
from fareloom.sources import folders
from fareloom.sources.commits import PublishedTableSet, make_write_actions
from fareloom.sources.tables import Tables, read_parquet, table_path

REPORT_LOG_ROWS = 20
DASHBOARD_LOG_ROWS = 100


def get_summary_folder(dashboard_folder: str) -> str:
    """Return the folder where ``refresh_dashboard_incrementally`` stores its daily summary."""
    return f"{dashboard_folder}/summary"


@contextmanager
def _open_daily_totals(
    tables: Tables, summary_folder: str | None
) -> Iterator[DataFrame]:
    if summary_folder is None:
        with folders.temporary_folder(tables.spark) as folder:
            yield folders.stage(daily_totals(tables.fares), folder)
    else:
        refresh_summary_from_tables(tables, summary_folder)
        yield daily_summary_table(tables.spark, summary_folder).read()


def publish_analysis_report(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    summary_folder: str | None = None,
) -> dict[str, DataFrame]:
    """Publish the five sections of the analysis report and return the published tables.

    With ``summary_folder``, only new fares are read and merged into the daily summary stored there.
    """
    tables = Tables(spark, data_folder, strict=True)
    routes = tables.routes
    key_routes = tables.key_routes
    log = tables.log_tail(REPORT_LOG_ROWS)
    with _open_daily_totals(tables, summary_folder) as history:
        sections = {
            "dataset_overview": reports.dataset_overview(history),
            "route_summary": reports.route_summary(history, routes),
            "regional_prices": reports.regional_prices(history, routes),
            "key_route_trend": reports.key_route_trend(history, key_routes),
            "recent_fetch_log": monitoring.recent_fetch_log(log, REPORT_LOG_ROWS),
        }
        return PublishedTableSet(spark, output_folder).publish(sections)


def publish_dashboard(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    summary_folder: str | None = None,
) -> dict[str, DataFrame]:
    """Atomically replace all dashboard tables and return the published tables.

    With ``summary_folder``, only new fares are read and merged into the daily summary stored there.
    """
    tables = Tables(spark, data_folder, strict=True)
    publication = PublishedTableSet(spark, output_folder)
    with _open_daily_totals(
        tables, summary_folder
    ) as history, publication.edition() as staging_folder:
        panels = dashboard.build_price_panels(history, tables.routes)
        schemas = _write_dashboard(tables, history, panels, staging_folder)
    return {name: publication.read(name, schema) for name, schema in schemas.items()}


def _write_dashboard(
    tables: Tables, history: DataFrame, panels: DataFrame, folder: str
) -> dict[str, StructType]:
    """Write the dashboard tables concurrently and return their schemas."""
    routes = tables.routes
    recent = monitoring.recent_fetch_log(
        tables.log_tail(DASHBOARD_LOG_ROWS), DASHBOARD_LOG_ROWS
    )
    overview_tables = {
        "network_kpis": dashboard.network_kpis(history),
        "demand_ranking": dashboard.demand_ranking(
            dashboard.region_summary(history, routes)
        ),
        "observed_routes": dashboard.observed_routes(history, routes),
    }
    write_actions = [
        partial(_write_panels, panels, folder),
        partial(_write_log, recent, folder),
    ]
    run_concurrently(
        tables.spark, [*write_actions, *make_write_actions(overview_tables, folder)]
    )
    log_tables = {
        "fetch_health": monitoring.fetch_health(recent),
        "recent_fetch_log": recent,
    }
    outputs = (
        dict.fromkeys(dashboard.PANELS, panels.drop("panel"))
        | overview_tables
        | log_tables
    )
    return {name: df.schema for name, df in outputs.items()}


def _write_log(recent: DataFrame, folder: str) -> None:
    """Write the latest log rows and derive fetch health from that output, to scan the log once."""
    path = table_path(folder, "recent_fetch_log")
    recent.write.parquet(path)
    written_log = read_parquet(recent.sparkSession, path, recent.schema)
    health = monitoring.fetch_health(written_log, DASHBOARD_LOG_ROWS)
    health.write.parquet(table_path(folder, "fetch_health"))


def _write_panels(panels: DataFrame, folder: str) -> None:
    """Write all panels in one pass, creating a table for each, including empty ones."""
    spark = panels.sparkSession
    panels.write.parquet(folder, mode="append", partitionBy="panel")
    for name in dashboard.PANELS:
        if folders.exists(spark, partition_path := f"{folder}/panel={name}"):
            folders.rename(spark, partition_path, table_path(folder, name))
        else:
            panels.drop("panel").limit(0).write.parquet(table_path(folder, name))


def refresh_dashboard_incrementally(
    spark: SparkSession, store_folder: str, dashboard_folder: str
) -> DataFrame:
    """Apply a store's changes, republish the dashboard and return its KPIs.

    The summary has no region column, so reassigning a route to another region rereads no fares.
    Only changed months are re-aggregated. Nothing is written if the fares, routes and fetch log are
    unchanged since the last published version.
    """
    tables = Tables(spark, store_folder, strict=True)
    publication = PublishedTableSet(spark, dashboard_folder)
    position = refresh_summary_from_tables(tables, get_summary_folder(dashboard_folder))
    summary = daily_summary_table(spark, get_summary_folder(dashboard_folder))
    input_versions = {name: tables.stamp(name) for name in ("routes", "fetch_log")}
    input_versions["fares"] = list(position or ())
    routes = tables.routes
    rollups = RollUps(summary, dashboard_folder)
    is_stale = input_versions != publication.note()
    daily = summary.read() if is_stale else None
    rollups.refresh(routes, input_versions["routes"], daily)
    monthly = rollups.monthly.read()
    if is_stale:
        regional = rollups.regional.read()
        panels = dashboard.build_price_panels(
            daily, routes, monthly=monthly, regional=regional
        )
        with publication.edition(input_versions) as staging_folder:
            _write_dashboard(tables, monthly, panels, staging_folder)
    return dashboard.compute_kpis(monthly, routes)


def query_dashboard_charts(
    routes: DataFrame,
    dashboard_folder: str,
    horizon: int = BASE_HORIZON,
    region: str | None = None,
    chosen: RouteSelection | None = None,
) -> dict[str, DataFrame]:
    """Return the three chart datasets for the given filters, using only the dashboard's summary.

    ``chosen`` defaults to all routes in ``routes``.
    """
    summary = daily_summary_table(
        routes.sparkSession, get_summary_folder(dashboard_folder)
    ).read()
    chosen = routes if chosen is None else chosen
    return {
        "route_daily_avg": dashboard.route_daily_avg(
            summary, routes, chosen, horizon, region
        ),
        "region_daily_avg": dashboard.region_daily_avg(
            summary, routes, horizon, region
        ),
        "latest_snapshot": dashboard.latest_snapshot(summary, routes, region),
    }
