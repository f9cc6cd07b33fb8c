"""Itineraries built from one-way fares: round trips, split tickets and multi-leg connections."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    datediff,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fareloom.functions.money import to_cents, to_dollars
from fareloom.operators.distribution import compute_median_prices
from fareloom.operators.history import filter_horizons, filter_bookable, with_fetch_date
from fareloom.scale.lookup import FactTable, join_lookup
from fareloom.scale.sizing import stage_for_reuse
from fareloom.settings import BASE_HORIZON
from fareloom.sources.folders import ScratchFolderChain, stage, temporary_folder
from fareloom.sources.schemas import ROUTE

# Target number of a route's stopovers per salt bucket when joining them to its daily lows.
VIAS_PER_SALT = 64

_DATE_COLUMNS = ("fetch_date", "departure_date")


def _compute_daily_lows(fares: DataFrame) -> DataFrame:
    """Compute the lowest fare in ``cents`` per route, fetch date and departure date."""
    return (
        with_fetch_date(filter_bookable(fares))
        .filter(col("origin") != col("destination"))
        .groupBy(*ROUTE, *_DATE_COLUMNS)
        .agg(to_cents(F.min("price_total")).alias("cents"))
    )


def round_trip_fares(fares: DataFrame) -> DataFrame:
    """Price round trips from the lowest outbound and return fares fetched on the same day.

    A route has one low per searched departure date, so the join matches only a few rows per key.
    """
    daily_lows = _compute_daily_lows(fares)
    return_legs = daily_lows.select(
        col("destination").alias("origin"),
        col("origin").alias("destination"),
        "fetch_date",
        col("departure_date").alias("return_date"),
        col("cents").alias("return_cents"),
    )
    return (
        daily_lows.join(return_legs, [*ROUTE, "fetch_date"])
        .filter(col("return_date") > col("departure_date"))
        .select(
            *ROUTE,
            *_DATE_COLUMNS,
            "return_date",
            datediff("return_date", "departure_date").alias("nights"),
            to_dollars("cents").alias("outbound_price"),
            to_dollars("return_cents").alias("return_price"),
            to_dollars(col("cents") + col("return_cents")).alias("total_price"),
        )
    )


def find_stopovers(network: DataFrame) -> DataFrame:
    """Find the airports (``via``) that connect each route's origin to its destination in two legs.

    Joining a hub's inbound and outbound routes would be quadratic in its degree. Each route is
    instead expanded from its lower-degree endpoint, which bounds the work at O(m^1.5) for m
    routes (Chiba and Nishizeki, 1985) and keeps it linear for a hub-and-spoke network.
    """

    def build_edge(is_outbound: bool, airport_col: str, neighbor_col: str) -> Column:
        endpoints = col(airport_col).alias("airport"), col(neighbor_col).alias("via")
        return struct(lit(is_outbound).alias("outward"), *endpoints)

    endpoint_key = ["outward", "airport"]
    edge_pair = array(
        build_edge(True, "origin", "destination"),
        build_edge(False, "destination", "origin"),
    )
    edges = network.select(*ROUTE, inline(edge_pair))
    degrees = edges.groupBy(endpoint_key).agg(F.count("*").alias("degree"))
    min_degree_endpoints = (
        join_lookup(edges, degrees, endpoint_key, "inner", row_key=["via"])
        .groupBy(*ROUTE)
        .agg(F.min(struct("degree", *endpoint_key)).alias("end"))
        .select(*ROUTE, "end.outward", "end.airport")
    )
    candidates = join_lookup(
        edges.select(*endpoint_key, "via"),
        min_degree_endpoints,
        endpoint_key,
        "inner",
        ["via"],
    )
    is_outbound, via = col("outward"), col("via")
    other_leg = {
        "leg_from": when(is_outbound, via).otherwise(col("origin")),
        "leg_to": when(is_outbound, col("destination")).otherwise(via),
    }
    legs = network.select(*ROUTE).toDF(*other_leg)
    return (
        candidates.withColumns(other_leg)
        .join(legs, list(other_leg), "semi")
        .select(*ROUTE, via)
    )


def with_stopovers(daily_lows: DataFrame) -> DataFrame:
    """Expand each daily low into one row per stopover (``via``) of its route.

    Hub-to-hub routes have a large join fan-out. To avoid skew, stopovers are salted into buckets
    of bounded size and spread over a fixed number of partitions that Spark cannot coalesce.
    """
    n_salts = ceil(F.count("*").over(Window.partitionBy(*ROUTE)) / VIAS_PER_SALT)
    stopovers = find_stopovers(stage_for_reuse(daily_lows.select(*ROUTE).distinct()))
    stopovers = stage_for_reuse(
        stopovers.withColumn("lane", pmod(xxhash64("via"), n_salts))
    )
    n_partitions = int(daily_lows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [*ROUTE, "lane"]
    salted_lows = daily_lows.join(
        stopovers.select(salted_key).distinct(), list(ROUTE)
    ).repartition(n_partitions, *salted_key)
    return salted_lows.join(stopovers.hint("shuffle_hash"), salted_key).drop("lane")


def split_ticket_savings(fares: DataFrame) -> DataFrame:
    """Find dates on which two tickets via a third airport cost less than the lowest direct fare."""
    daily_lows = stage_for_reuse(_compute_daily_lows(fares))
    first_legs = daily_lows.withColumnsRenamed(
        {"destination": "via", "cents": "first_cents"}
    )
    second_legs = daily_lows.withColumnsRenamed(
        {"origin": "via", "cents": "second_cents"}
    )
    direct_cents = col("cents")
    split_cents = col("first_cents") + col("second_cents")
    return (
        with_stopovers(daily_lows)
        .join(first_legs, ["origin", "via", *_DATE_COLUMNS])
        .filter(col("first_cents") < direct_cents)
        .join(second_legs, ["via", "destination", *_DATE_COLUMNS])
        .filter(split_cents < direct_cents)
        .groupBy(*ROUTE, *_DATE_COLUMNS, direct_cents)
        .agg(F.min(struct(split_cents.alias("cents"), "via")).alias("best"))
        .select(
            *ROUTE,
            *_DATE_COLUMNS,
            "best.via",
            to_dollars(direct_cents).alias("direct_price"),
            to_dollars("best.cents").alias("split_price"),
            to_dollars(direct_cents - col("best.cents")).alias("saving"),
        )
    )


def cheapest_connections(
    fares: DataFrame, hubs: DataFrame, horizon: int = BASE_HORIZON
) -> DataFrame:
    """Find the cheapest path from each ``hub`` to every reachable airport at median fares.

    Uses the Bellman-Ford algorithm. Iteration n extends only the paths improved by iteration
    n - 1, which have n - 1 legs, and the search stops when no path improves. Each iteration is
    checkpointed to shared storage, replacing the previous one, so query plans stay short and
    losing an executor does not recompute earlier iterations.
    """
    legs = compute_median_prices(filter_horizons(fares, horizon), ROUTE).select(
        col("origin").alias("airport"),
        "destination",
        to_cents("median_price").alias("leg_cents"),
    )
    initial_state = {"airport": col("hub"), "cents": lit(0.0), "n_legs": lit(0)}
    checkpoints = ScratchFolderChain(fares.sparkSession)
    with temporary_folder(fares.sparkSession) as folder:
        departures = FactTable(stage(legs, folder), ["airport"], ["destination"])
        best_paths = frontier = stage(
            hubs.select("hub").distinct().withColumns(initial_state), folder
        )
        for n_legs in count(1):
            extended_paths = departures.join(frontier, "inner").select(
                "hub",
                col("destination").alias("airport"),
                (col("cents") + col("leg_cents")).alias("cents"),
                (col("n_legs") + 1).alias("n_legs"),
            )
            cheapest_paths = (
                best_paths.unionByName(extended_paths)
                .groupBy("hub", "airport")
                .agg(F.min(struct("cents", "n_legs")).alias("chain"))
            )
            with checkpoints.next_folder() as checkpoint_folder:
                best_paths = stage(
                    cheapest_paths.select("hub", "airport", "chain.*"),
                    checkpoint_folder,
                )
            frontier = best_paths.filter(col("n_legs") == n_legs)
            if frontier.isEmpty():
                break
    return best_paths.filter(col("n_legs") > 0).select(
        "hub", "airport", to_dollars("cents").alias("total_price"), "n_legs"
    )
