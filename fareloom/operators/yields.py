"""Distance-based metrics: yield per kilometre and revenue per available seat-kilometre (RASK)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    grouping,
    log,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from fareloom.functions.dates import month_start
from fareloom.operators.history import filter_bookable, price_pool, roll_up
from fareloom.operators.routes import with_route_attributes
from fareloom.scale.lookup import join_lookup
from fareloom.scale.sizing import stage_for_reuse
from fareloom.sources.schemas import ROUTE, SERIES


def _compute_yields(
    history: DataFrame, routes: DataFrame, *keys: Column | str
) -> DataFrame:
    distance = col("distance_km")
    return (
        with_route_attributes(roll_up(history, *ROUTE, *keys), routes)
        .withColumn("avg_price", price_pool().mean)
        .withColumn(
            "yield_per_km", when(distance > 0, try_divide("avg_price", distance))
        )
    )


def _compute_monthly_yields(history: DataFrame, routes: DataFrame) -> DataFrame:
    return _compute_yields(
        history, routes, month_start("fetch_date").alias("month_start")
    )


def _rask() -> Column:
    return (col("yield_per_km") * col("load_factor")).alias("rask")


def route_yield(
    history: DataFrame, routes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each route's average fare per kilometre; null unless its distance is positive.

    ``by`` lists additional grouping columns, such as ``days_ahead``.
    """
    return _compute_yields(history, routes, *by).select(
        *ROUTE, *by, "region", "n_prices", "avg_price", "distance_km", "yield_per_km"
    )


def rask_estimate(
    history: DataFrame, routes: DataFrame, load_factors: DataFrame
) -> DataFrame:
    """Estimate monthly RASK per route as yield times load factor; null without a load factor."""
    monthly_yields = _compute_monthly_yields(history, routes)
    return join_lookup(
        monthly_yields, load_factors, ["month_start"], row_key=ROUTE
    ).select(
        *ROUTE,
        "month_start",
        "avg_price",
        "distance_km",
        "yield_per_km",
        "load_factor",
        _rask(),
    )


def regional_rask(
    history: DataFrame, routes: DataFrame, load_factors: DataFrame
) -> DataFrame:
    """Compute monthly yield and RASK per region and network-wide, assuming one seat per route."""
    is_network = grouping("region") == 1
    yields_by_level = (
        _compute_monthly_yields(history, routes)
        .dropna(subset="yield_per_km")
        .groupingSets(
            [["month_start", "region"], ["month_start"]], "month_start", "region"
        )
        .agg(
            when(is_network, "network").otherwise("region").alias("level"),
            count("*").alias("n_routes"),
            (F.sum("avg_price") / F.sum("distance_km")).alias("yield_per_km"),
        )
        .fillna({"region": "all"})
    )
    return yields_by_level.join(load_factors, "month_start", "left").select(
        "level", "region", "month_start", "n_routes", "yield_per_km", _rask()
    )


def distance_fare_curve(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Compare each series' average fare with a power law of distance fitted per horizon."""
    distance = col("distance_km")
    series_averages = stage_for_reuse(
        _compute_yields(filter_bookable(fares), routes, "days_ahead")
        .filter(distance > 0)
        .select(*SERIES, distance, "avg_price")
    )
    log_price = log("avg_price")
    log_distance = log(distance)
    coefficients = (
        series_averages.groupBy("days_ahead")
        .agg(
            regr_slope(log_price, log_distance).alias("elasticity"),
            regr_intercept(log_price, log_distance).alias("intercept"),
            (F.min(distance) < F.max(distance)).alias("has_spread"),
        )
        .filter("has_spread")
    )
    expected_price = exp(col("intercept") + col("elasticity") * log_distance)
    return join_lookup(
        series_averages, coefficients, ["days_ahead"], row_key=ROUTE
    ).select(
        *series_averages.columns,
        "elasticity",
        expected_price.alias("expected_price"),
        (col("avg_price") / expected_price).alias("price_ratio"),
    )
