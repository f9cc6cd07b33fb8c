"""Plans that backfill a streaming job from the stored tables and return its results."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.sources.folders import create_scratch_folder
from fareloom.sources.schemas import SEARCH
from fareloom.sources.tables import Tables
from fareloom.streaming import averages, health, prices
from fareloom.streaming.backfill import backfill, land_in_parts
from fareloom.streaming.ingest import IncrementalIngest


def ingest_incremental(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest the responses over several runs and return the logged and stored data per request."""
    job = IncrementalIngest(
        spark, create_scratch_folder(spark), rates_folder=data_folder
    )
    responses = Tables(spark, data_folder).responses
    for landing in land_in_parts(responses, "request_id", create_scratch_folder(spark)):
        job.take_landed(landing)
    return job.read()


def stream_daily_avg(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the daily average fare per route and horizon, updated as fares arrive."""
    tables = Tables(spark, data_folder)
    job = averages.DailyAverages(spark, create_scratch_folder(spark), tables.routes)
    return backfill(job, [tables.fares.select(*job.inputs)], "fetched_at")


def stream_closed_days(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each region's daily average, finalised after allowing two days for late fares."""
    tables = Tables(spark, data_folder)
    job = averages.ClosedDays(spark, create_scratch_folder(spark), tables.routes)
    return backfill(job, [tables.fares.select(*job.inputs)], "fetched_at")


def stream_route_demand(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a trailing seven-day demand signal per route, updated as fares arrive."""
    job = averages.RouteDemand(spark, create_scratch_folder(spark))
    return backfill(
        job, [Tables(spark, data_folder).fares.select(*job.inputs)], "fetched_at"
    )


def stream_latest_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the latest prices for each route and horizon."""
    job = prices.LatestFares(spark, create_scratch_folder(spark))
    return backfill(job, [Tables(spark, data_folder).fares.select(*job.inputs)], "id")


def stream_price_drop_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return fares that arrived at least 20% below the recent low for their route and horizon."""
    job = prices.PriceDropAlerts(spark, create_scratch_folder(spark))
    return backfill(job, [Tables(spark, data_folder).fares.select(*job.inputs)], "id")


def stream_fetch_health(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return hourly metrics for requests, errors and fallback mode usage."""
    job = health.FetchHealth(spark, create_scratch_folder(spark))
    return backfill(
        job, [Tables(spark, data_folder).fetch_log.select("id", *job.inputs)], "id"
    )


def stream_route_outages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group each route's errors into incidents, so a multi-day outage is reported once."""
    job = health.RouteOutages(spark, create_scratch_folder(spark))
    return backfill(
        job, [Tables(spark, data_folder).fetch_log.select("id", *job.inputs)], "id"
    )


def stream_confirmed_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the searches in the fare stream that match a success entry in the log stream."""
    tables = Tables(spark, data_folder)
    job = health.ConfirmedRequests(spark, create_scratch_folder(spark))
    fares = tables.fares.select(*SEARCH)
    fetch_log = tables.fetch_log.select("route", "days_ahead", "fetched_at", "status")
    return backfill(job, [fares, fetch_log], "fetched_at")
