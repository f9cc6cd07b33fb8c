"""Plans for the analysis report, the dashboard and yields."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, rint

from fareloom.functions.text import route_name
from fareloom.jobs import publish
from fareloom.operators import dashboard, reports, routes, yields
from fareloom.operators.history import horizon_columns
from fareloom.operators.routes import RouteSelection
from fareloom.settings import BASE_HORIZON, HORIZONS
from fareloom.sources.folders import create_scratch_folder
from fareloom.sources.schemas import DOUBLE, LONG, STRING, build_schema
from fareloom.sources.tables import Tables
from fareloom.streaming.backfill import N_DELIVERIES, IncrementalStore

_AVG_COLUMNS = horizon_columns(HORIZONS, "avg")
_DIGEST_SCHEMA = build_schema(
    item=STRING,
    **dict.fromkeys(_AVG_COLUMNS, DOUBLE),
    n_rows=LONG,
    n_routes=LONG,
    n_days=LONG,
)


def _union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    labelled_dfs = (
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def analysis_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish the analysis report and summarise its five sections in one table."""
    outputs = publish.publish_analysis_report(
        spark, data_folder, create_scratch_folder(spark)
    )
    route_day = concat_ws(" ", route_name(), col("fetch_date").cast("string"))
    sections = {
        "overview": outputs["dataset_overview"].withColumns(
            {"item": lit("all"), "n_rows": col("n_records")}
        ),
        "route": outputs["route_summary"].withColumn("item", route_name()),
        "region": outputs["regional_prices"]
        .withColumnsRenamed({"region": "item", "n_obs": "n_rows"})
        .withColumns({name: rint(name) for name in _AVG_COLUMNS}),
        "trend": outputs["key_route_trend"]
        .select(route_day.alias("item"), col("avg_price").alias(f"avg_t{BASE_HORIZON}"))
        .distinct(),
        "log": outputs["recent_fetch_log"].select(
            col("id").cast("string").alias("item"), col("n_records").alias("n_rows")
        ),
    }
    return _union_with_label(
        {name: df.to(_DIGEST_SCHEMA) for name, df in sections.items()}, "section"
    )


def dashboard_refresh(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish the dashboard and return its price panels as one table."""
    outputs = publish.publish_dashboard(
        spark, data_folder, create_scratch_folder(spark)
    )
    return _union_with_label(
        {name: outputs[name] for name in dashboard.PANELS}, "panel"
    )


def keep_dashboard_current(spark: SparkSession, data_folder: str) -> DataFrame:
    """Refresh the dashboard after each incremental load and return the final KPIs."""
    store_folder = create_scratch_folder(spark)
    dashboard_folder = create_scratch_folder(spark)
    store = IncrementalStore(
        Tables(spark, data_folder), store_folder, ["fares", "fetch_log", "routes"]
    )
    # Load the lowest ids last to simulate an import of older history.
    for batch_number in (*range(1, N_DELIVERIES), 0):
        store.grow(batch_number)
        kpis = publish.refresh_dashboard_incrementally(
            spark, store_folder, dashboard_folder
        )
    return kpis


def enrich_routes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Enrich each fare with its observation day, route name and region."""
    tables = Tables(spark, data_folder)
    enriched = routes.enrich_routes(tables.fares, tables.routes)
    return enriched.select(
        "id", "fetch_date", "route", "region", "days_ahead", "price_total"
    )


def filter_fares(
    spark: SparkSession,
    data_folder: str,
    horizon: int = BASE_HORIZON,
    region: str | None = None,
    chosen: RouteSelection | None = None,
) -> DataFrame:
    """Filter fares by horizon, region and routes.

    Defaults to the 30-day horizon, the alphabetically first region and the watch list.
    """
    tables = Tables(spark, data_folder)
    region = tables.routes.agg(F.min("region")).scalar() if region is None else region
    chosen = tables.key_routes if chosen is None else chosen
    filtered = routes.filter_fares(tables.fares, tables.routes, horizon, region, chosen)
    return filtered.select(
        "id",
        "fetched_at",
        "route",
        "region",
        "departure_date",
        "airline",
        "price_total",
    )


def dataset_overview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the fares, routes and observation days in the history."""
    return reports.dataset_overview(Tables(spark, data_folder).fares)


def route_horizon_stats(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the average, minimum and maximum fare in whole dollars per route and horizon."""
    tables = Tables(spark, data_folder)
    return reports.route_horizon_stats(tables.fares, tables.routes)


def route_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each route's average fare per horizon, with the change from 30 to 7 days out."""
    tables = Tables(spark, data_folder)
    return reports.route_summary(tables.fares, tables.routes)


def regional_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the average and minimum fare per horizon for each observed region."""
    tables = Tables(spark, data_folder)
    return reports.regional_prices(tables.fares, tables.routes)


def key_route_trend(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the daily average and minimum 30-day fare for each route on the watch list."""
    tables = Tables(spark, data_folder)
    return reports.key_route_trend(tables.fares, tables.key_routes)


def network_kpis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the network KPIs: last fetch, coverage, average fares and the demand signal."""
    return dashboard.network_kpis(Tables(spark, data_folder).fares)


def route_daily_avg(
    spark: SparkSession,
    data_folder: str,
    horizon: int = BASE_HORIZON,
    region: str | None = None,
    chosen: RouteSelection | None = None,
) -> DataFrame:
    """Return the daily average fare per route, by default for all configured routes 30 days out."""
    tables = Tables(spark, data_folder)
    chosen = tables.routes if chosen is None else chosen
    return dashboard.route_daily_avg(
        tables.fares, tables.routes, chosen, horizon, region
    )


def region_daily_avg(
    spark: SparkSession,
    data_folder: str,
    horizon: int = BASE_HORIZON,
    region: str | None = None,
) -> DataFrame:
    """Return the daily average fare for one or all regions, by default 30 days out."""
    tables = Tables(spark, data_folder)
    return dashboard.region_daily_avg(tables.fares, tables.routes, horizon, region)


def latest_snapshot(
    spark: SparkSession, data_folder: str, region: str | None = None
) -> DataFrame:
    """Return the average fare per region and horizon on the latest observation day."""
    tables = Tables(spark, data_folder)
    return dashboard.latest_snapshot(tables.fares, tables.routes, region)


def region_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return fares per horizon, demand delta and observed routes for each configured region."""
    tables = Tables(spark, data_folder)
    return dashboard.region_summary(tables.fares, tables.routes)


def demand_ranking(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank the configured regions from weakest to strongest demand close to departure."""
    return dashboard.demand_ranking(region_summary(spark, data_folder))


def route_detail(
    spark: SparkSession, data_folder: str, region: str | None = None
) -> DataFrame:
    """Return each route's fares per horizon and its demand class close to departure."""
    tables = Tables(spark, data_folder)
    return dashboard.route_detail(tables.fares, tables.routes, region)


def observed_routes(spark: SparkSession, data_folder: str) -> DataFrame:
    """List the routes with data for each region filter, and the four selected by default."""
    tables = Tables(spark, data_folder)
    return dashboard.observed_routes(tables.fares, tables.routes)


def route_yield(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each route's average fare per kilometre."""
    tables = Tables(spark, data_folder)
    return yields.route_yield(tables.fares, tables.routes)


def rask_estimate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each route's monthly revenue per available seat-kilometre (RASK)."""
    tables = Tables(spark, data_folder)
    return yields.rask_estimate(tables.fares, tables.routes, tables.load_factors)


def regional_rask(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly yield and RASK for each region and for the whole network."""
    tables = Tables(spark, data_folder)
    return yields.regional_rask(tables.fares, tables.routes, tables.load_factors)


def distance_fare_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each route's fare with the fare predicted from its distance."""
    tables = Tables(spark, data_folder)
    return yields.distance_fare_curve(tables.fares, tables.routes)
