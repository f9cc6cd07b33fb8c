"""Plans that fit models to the fare history."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.models import (
    buy_or_wait,
    clipping,
    fare_index,
    levels,
    pricing,
    segments,
    shifts,
)
from fareloom.operators.history import union_with_archive
from fareloom.sources.folders import create_scratch_folder
from fareloom.sources.tables import Tables


def clipped_route_average(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return average fares that are robust to outliers such as misparsed prices."""
    return clipping.clipped_route_average(Tables(spark, data_folder).fares)


def mix_adjusted_fare_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a daily network fare index adjusted for changes in the route mix."""
    return fare_index.mix_adjusted_fare_index(Tables(spark, data_folder).fares)


def route_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster routes into four segments by how their fares change as departure approaches."""
    return segments.cluster_routes(Tables(spark, data_folder).fares)


def fare_level_shifts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Detect the days on which a route's fares had a persistent level shift."""
    tables = Tables(spark, data_folder)
    return shifts.detect_level_shifts(
        union_with_archive(tables.fares, tables.fare_archive)
    )


def archive_level_shifts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Detect persistent level shifts in each route's fares over the archive's longer history."""
    return levels.fare_level_shifts(Tables(spark, data_folder).fare_archive)


def route_fare_forecast(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast each series' daily median one week ahead, alongside the latest week's actuals."""
    return levels.forecast_route_fares(Tables(spark, data_folder).fares)


def fare_price_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train and save a model on earlier days, then predict prices for the latest two weeks."""
    tables = Tables(spark, data_folder)
    predictions = pricing.train_and_price_latest_fares(
        tables.fares, tables.routes, create_scratch_folder(spark)
    )
    return predictions.select("id", "price_total", "predicted_price")


def buy_or_wait_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """For the latest departures, predict the probability of a fare rise from 30 to 7 days out."""
    return buy_or_wait.predict_fare_rise(Tables(spark, data_folder).fares)
