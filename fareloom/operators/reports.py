"""Analysis report sections: dataset overview, routes, regions and the watch list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, rint, try_divide, zeroifnull

from fareloom.operators.history import (
    as_totals,
    filter_horizons,
    pivot_by_horizon,
    horizon_columns,
    price_pool,
    roll_up,
)
from fareloom.operators.routes import with_route_attributes, filter_by_routes
from fareloom.scale.sizing import is_broadcastable
from fareloom.settings import BASE_HORIZON, HORIZONS, NEAR_HORIZON
from fareloom.sources.schemas import ROUTE, SERIES


def dataset_overview(history: DataFrame) -> DataFrame:
    """Return one row with exact counts of fares, distinct routes and distinct fetch dates."""
    return as_totals(history).agg(
        zeroifnull(F.sum("n_rows")).alias("n_records"),
        count_distinct(*ROUTE).alias("n_routes"),
        count_distinct("fetch_date").alias("n_days"),
    )


def route_horizon_stats(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute the average, minimum and maximum fare per route and horizon, in whole dollars."""
    return with_route_attributes(roll_up(history, *SERIES), routes).select(
        "region",
        *SERIES,
        rint(price_pool().mean).alias("avg_price"),
        rint("min_price").alias("min_price"),
        rint("max_price").alias("max_price"),
        col("n_prices").alias("n"),
    )


def route_summary(
    history: DataFrame, routes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Pivot each priced route's average fares by horizon, rounded to whole dollars.

    ``delta_pct`` is the percent change from the base horizon to the near horizon. It is computed
    from the rounded averages, so a reader can verify it from the row.
    """
    required_horizons = (*horizons, NEAR_HORIZON, BASE_HORIZON)
    rounded_averages = (
        pivot_by_horizon(
            history, ROUTE, required_horizons, F.sum("n_prices").alias("n_prices")
        )
        .filter(col("n_prices") > 0)
        .withColumns(
            {name: rint(name) for name in horizon_columns(required_horizons, "avg")}
        )
    )
    near_avg = col(f"avg_t{NEAR_HORIZON}")
    base_avg = col(f"avg_t{BASE_HORIZON}")
    change_pct = try_divide(near_avg - base_avg, base_avg) * 100
    return (
        with_route_attributes(rounded_averages, routes)
        .withColumn("delta_pct", rint(change_pct * 10) / 10)
        .select("region", *ROUTE, *horizon_columns(horizons, "avg"), "delta_pct")
        .orderBy("region", *ROUTE)
    )


def regional_prices(
    history: DataFrame, routes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the count-weighted average and the minimum fare per observed region and horizon."""
    per_region = pivot_by_horizon(
        with_route_attributes(roll_up(history, *SERIES), routes),
        ["region"],
        horizons,
        count_distinct(*ROUTE).alias("n_routes"),
        F.sum("n_rows").alias("n_obs"),
    )
    price_columns = horizon_columns(horizons, "avg", "min")
    return per_region.select("region", *price_columns, "n_routes", "n_obs").orderBy(
        "region"
    )


def key_route_trend(
    history: DataFrame, key_routes: DataFrame, horizon: int = BASE_HORIZON
) -> DataFrame:
    """Compute the daily average and minimum fare per watch list entry, in whole dollars."""
    filtered_history = filter_horizons(history, horizon)
    if is_broadcastable(key_routes):
        # Filter to the key routes at the scan so that very few rows reach the aggregation.
        filtered_history = filter_by_routes(filtered_history, key_routes)
    return (
        roll_up(filtered_history, *ROUTE, "fetch_date")
        .join(key_routes, list(ROUTE))
        .select(
            "key_ord",
            *ROUTE,
            "name",
            "fetch_date",
            rint(price_pool().mean).alias("avg_price"),
            rint("min_price").alias("min_price"),
        )
        .orderBy("key_ord", "fetch_date")
    )
