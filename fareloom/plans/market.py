"""Plans for market analysis: trends, booking horizons, competition, distributions, itineraries."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import (
    booking,
    competition,
    distribution,
    estimates,
    itineraries,
    trends,
)
from fareloom.operators.history import union_with_archive
from fareloom.sources.tables import Tables


def daily_price_change(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each series' change in average fare since its previous observation."""
    return trends.daily_price_change(Tables(spark, data_folder).fares)


def rolling_fare_trend(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a daily series with forward-filled averages and a seven-day moving average."""
    return trends.rolling_fare_trend(Tables(spark, data_folder).fares)


def top_movers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each region's top five routes by 30-day fare rise and by fall in the latest week."""
    tables = Tables(spark, data_folder)
    return trends.top_movers(tables.fares, tables.routes)


def route_trend_slope(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the slope of each series' long-term trend in dollars per day."""
    return trends.route_trend_slope(Tables(spark, data_folder).fares)


def departure_weekday_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare fares by departure weekday for each route and horizon."""
    return trends.departure_weekday_profile(Tables(spark, data_folder).fares)


def demand_spells(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the periods during which each route's demand stayed strong, weak or neutral."""
    return trends.demand_spells(Tables(spark, data_folder).fares)


def booking_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each departure's fares 90, 30 and 7 days out, with a like-for-like demand class."""
    return booking.booking_curve(Tables(spark, data_folder).fares)


def best_booking_horizon(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return how often each horizon had the lowest fare for a route's departures."""
    return booking.best_booking_horizon(Tables(spark, data_folder).fares)


def demand_signal_backtest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Backtest each route's demand signal against the subsequent change in its 30-day fares."""
    tables = Tables(spark, data_folder)
    return booking.demand_signal_backtest(
        union_with_archive(tables.fares, tables.fare_archive)
    )


def cheapest_offers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the three cheapest offers per day, route and horizon."""
    return competition.cheapest_offers(Tables(spark, data_folder).fares)


def airline_route_position(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each airline with its competitors on the same route."""
    return competition.airline_route_position(Tables(spark, data_folder).fares)


def nonstop_premium(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the premium of a nonstop flight over the cheapest connection in the same search."""
    return competition.nonstop_premium(Tables(spark, data_folder).fares)


def price_duration_frontier(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the offers on each day's Pareto frontier of price and travel time."""
    return competition.price_duration_frontier(Tables(spark, data_folder).fares)


def fare_percentiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return exact fare percentiles per route and horizon."""
    return distribution.fare_percentiles(Tables(spark, data_folder).fares)


def approx_fare_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return approximate fare quantiles per region, month and horizon."""
    tables = Tables(spark, data_folder)
    return estimates.approx_fare_quantiles(tables.fares, tables.routes)


def round_trip_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Price round trips from one-way fares observed on the same day."""
    return itineraries.round_trip_fares(Tables(spark, data_folder).fares)


def split_ticket_savings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find days when two tickets via a third airport cost less than a route's lowest fare."""
    return itineraries.split_ticket_savings(Tables(spark, data_folder).fares)


def cheapest_connections(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the typical cost of reaching every airport from each origin on the watch list."""
    tables = Tables(spark, data_folder)
    hubs = tables.key_routes.withColumnRenamed("origin", "hub")
    return itineraries.cheapest_connections(tables.fares, hubs)
