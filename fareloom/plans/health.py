"""Plans for monitoring collection health and the completeness of the fare history."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import monitoring
from fareloom.sources.tables import Tables


def recent_fetch_log(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the 20 most recent request outcomes."""
    return monitoring.recent_fetch_log(Tables(spark, data_folder).log_tail(20), 20)


def fetch_health(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count successes and errors among the 100 most recent requests."""
    return monitoring.fetch_health(Tables(spark, data_folder).log_tail(100), 100)


def run_health(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize each run's errors, fallback mode usage and duration."""
    tables = Tables(spark, data_folder)
    return monitoring.run_health(tables.fetch_log, tables.runs)


def failure_streaks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find routes and horizons with consecutive failures, and whether they have recovered."""
    return monitoring.failure_streaks(Tables(spark, data_folder).fetch_log)


def reconcile_log_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find mismatches between the fetch log and the fares table."""
    tables = Tables(spark, data_folder)
    return monitoring.reconcile_log_fares(tables.fares, tables.fetch_log)


def collection_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find gaps in each daily series, distinguishing failed requests from days never searched."""
    tables = Tables(spark, data_folder)
    return monitoring.collection_gaps(tables.fares, tables.fetch_log)


def route_freshness(spark: SparkSession, data_folder: str) -> DataFrame:
    """Classify each route as current, stale, never seen or not configured."""
    tables = Tables(spark, data_folder)
    return monitoring.route_freshness(tables.fares, tables.routes)
