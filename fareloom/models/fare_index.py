"""A daily fare index adjusted for changes in the mix of observed routes.

Each route's daily mean log price is modelled as a route fixed effect plus a day fixed effect,
fitted by least squares: the time-product-dummy method from price statistics. Demeaning by route
eliminates the route effects, however many there are, and leaves one small linear system per
horizon with one unknown per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    exp,
    log,
    unix_date,
)

from fareloom.models import kernels
from fareloom.operators.history import filter_horizons, filter_bookable, with_fetch_date
from fareloom.scale.sizing import stage_for_reuse
from fareloom.settings import HORIZONS
from fareloom.sources.schemas import DOUBLE, INT, SERIES, build_schema

_OVERLAP_SCHEMA = build_schema(days_ahead=INT, day=INT, other_day=INT, overlap=DOUBLE)


def mix_adjusted_fare_index(
    fares: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the fare index per horizon and day, with a base of 100 on the first day.

    The index is null for days not connected to the first day through a chain of shared routes.
    """
    log_price = col("log_price")
    daily_prices_df = stage_for_reuse(
        with_fetch_date(filter_bookable(filter_horizons(fares, *horizons)))
        .groupBy(*SERIES, unix_date("fetch_date").alias("day"))
        .agg(avg(log("price_total")).alias("log_price"))
    )
    day_totals_df = (
        daily_prices_df.withColumn(
            "excess", log_price - avg(log_price).over(Window.partitionBy(*SERIES))
        )
        .groupBy("days_ahead", "day")
        .agg(count("*").alias("n_routes"), F.sum("excess").alias("excess"))
    )
    overlaps_df = (
        daily_prices_df.groupBy(*SERIES)
        .agg(collect_list("day").alias("days"))
        .select("days_ahead", "days")
        .mapInArrow(kernels.day_overlaps, _OVERLAP_SCHEMA)
        .groupBy("days_ahead", "day", "other_day")
        .agg(F.sum("overlap").alias("overlap"))
    )
    return (
        day_totals_df.groupBy("days_ahead")
        .cogroup(overlaps_df.groupBy("days_ahead"))
        .applyInArrow(
            kernels.solve_day_levels, build_schema(day_totals_df.schema, level=DOUBLE)
        )
        .select(
            "days_ahead",
            date_from_unix_date("day").alias("fetch_date"),
            "n_routes",
            (exp("level") * 100).alias("fare_index"),
        )
    )
