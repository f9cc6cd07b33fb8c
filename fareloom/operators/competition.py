"""Compare competing offers within the same day or search."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from fareloom.functions import optimizer_barrier, text
from fareloom.functions.money import PricePool, to_cents
from fareloom.operators.history import (
    filter_bookable,
    price_pool,
    roll_up,
    with_fetch_date,
)
from fareloom.scale.ordered import get_top_n_per_group
from fareloom.sources.schemas import ROUTE, SEARCH, SERIES


def cheapest_offers(fares: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` cheapest offers per series and day, deduplicated to the lowest id."""
    group_keys = (*SERIES, "fetch_date")
    offer_columns = ("airline", "price_total", "duration", "stops")
    distinct_offers = (
        with_fetch_date(filter_bookable(fares))
        .groupBy(*group_keys, *offer_columns)
        .agg(F.min("id").alias("id"))
    )
    return get_top_n_per_group(
        distinct_offers, group_keys, ["price_total", "id"], n
    ).select(*group_keys, "place", "id", *offer_columns)


def airline_route_position(fares: DataFrame) -> DataFrame:
    """Return each carrier's offer share, average fare and how often it is cheapest, per route.

    Both windows run over pre-aggregated rows, one per carrier, rather than individual offers.
    """
    search_totals = roll_up(
        filter_bookable(fares), *SEARCH, text.carrier_name("airline").alias("carrier")
    )
    is_cheapest = col("min_price") == F.min("min_price").over(
        Window.partitionBy(*SEARCH)
    )
    carrier_totals = (
        search_totals.withColumn("is_cheapest", is_cheapest)
        .groupBy(*ROUTE, "carrier")
        .agg(
            F.sum("n_prices").alias("n_prices"),
            F.sum("sum_cents").alias("sum_cents"),
            count("*").alias("n_requests"),
            count_if("is_cheapest").alias("n_cheapest"),
        )
    )
    n_offers = col("n_prices")
    return carrier_totals.select(
        *ROUTE,
        "carrier",
        n_offers.alias("n_offers"),
        (n_offers / F.sum(n_offers).over(Window.partitionBy(*ROUTE))).alias(
            "offer_share"
        ),
        price_pool().mean.alias("avg_price"),
        "n_requests",
        "n_cheapest",
    )


def nonstop_premium(fares: DataFrame) -> DataFrame:
    """Compare the cheapest nonstop and connecting fares across searches that returned both."""

    def min_cents_where(condition: Column) -> Column:
        return to_cents(F.min(when(condition, col("price_total"))))

    stops, n_searches = col("stops"), count("*")
    return (
        filter_bookable(fares)
        .groupBy(*SEARCH)
        .agg(
            min_cents_where(stops == 0).alias("nonstop"),
            min_cents_where(stops > 0).alias("connecting"),
        )
        .dropna(subset=["nonstop", "connecting"])
        .groupBy(*SERIES)
        .agg(
            n_searches.alias("n_requests"),
            PricePool(F.sum("nonstop"), n_searches).mean.alias("avg_nonstop"),
            PricePool(F.sum("connecting"), n_searches).mean.alias("avg_connecting"),
            (F.sum("nonstop") / F.sum("connecting")).alias("price_ratio"),
        )
    )


def price_duration_frontier(fares: DataFrame) -> DataFrame:
    """Return the offers on the price/duration Pareto frontier per departure and fetch date.

    Only the cheapest offer of each duration can qualify, so the window holds one row per duration.
    """
    market_keys = (*ROUTE, "departure_date", "fetch_date")
    cheapest_per_duration = (
        with_fetch_date(filter_bookable(fares))
        .withColumn(
            "duration_minutes", optimizer_barrier(text.duration_minutes("duration"))
        )
        .dropna(subset="duration_minutes")
        .groupBy(*market_keys, "duration_minutes")
        .agg(F.min(struct("price_total", "id")).alias("offer"))
        .select("offer.id", *market_keys, "offer.price_total", "duration_minutes")
    )
    faster_offers_window = (
        Window.partitionBy(*market_keys)
        .orderBy("duration_minutes")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    min_faster_price = col("to_beat")
    return (
        cheapest_per_duration.withColumn(
            "to_beat", F.min("price_total").over(faster_offers_window)
        )
        .filter(min_faster_price.isNull() | (col("price_total") < min_faster_price))
        .drop(min_faster_price)
    )
