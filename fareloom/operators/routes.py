"""Operators for the route dimension table and its joins to the fare history.

The route list grows with the network, so it is never assumed to be small enough to broadcast.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lit, max_by

from fareloom.functions.text import route_name
from fareloom.operators.history import (
    as_totals,
    filter_horizons,
    roll_up,
    with_fetch_date,
)
from fareloom.scale.lookup import join_lookup
from fareloom.scale.sizing import is_broadcastable
from fareloom.sources.schemas import ROUTE

UNKNOWN_REGION = "Unknown"
ATTRIBUTES = ("label", "region", "distance_km")

# A DataFrame with origin and destination columns, or a short list of (origin, destination) pairs.
RouteSelection = DataFrame | Iterable[tuple[str, str]]


def as_route_versions(entries: DataFrame) -> DataFrame:
    """Convert route entries to versions whose ``first_ord`` and ``last_ord`` are ``route_ord``."""
    position = col("route_ord")
    return entries.select(
        *ROUTE, *ATTRIBUTES, position.alias("first_ord"), position.alias("last_ord")
    )


def merge_route_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per route, last write wins. Idempotent and order-independent."""
    return versions.groupBy(*ROUTE).agg(
        *[max_by(name, "last_ord").alias(name) for name in ATTRIBUTES],
        F.min("first_ord").alias("first_ord"),
        F.max("last_ord").alias("last_ord"),
    )


def get_current_routes(routes: DataFrame) -> DataFrame:
    """Return the region and distance from each listed route's latest entry."""
    return merge_route_versions(as_route_versions(routes)).select(
        *ROUTE, "region", "distance_km"
    )


def drop_superseded_entries(routes: DataFrame) -> DataFrame:
    """Deduplicate the route list, keeping the latest entry for each route."""
    merged = merge_route_versions(as_route_versions(routes))
    return merged.select(col("last_ord").alias("route_ord"), *ROUTE, *ATTRIBUTES)


def get_listed_routes(routes: DataFrame) -> DataFrame:
    """Return the distinct listed routes with ``listed`` set to true."""
    return routes.select(*ROUTE).distinct().withColumn("listed", lit(True))


def in_configured_region(routes: DataFrame) -> Column:
    """Check that a looked-up ``region`` is in the route list. Only the default can be absent."""
    has_default_region = routes.agg(bool_or(col("region") == UNKNOWN_REGION)).scalar()
    return (col("region") != UNKNOWN_REGION) | has_default_region


def with_route_attributes(aggregated_df: DataFrame, routes: DataFrame) -> DataFrame:
    """Add region and distance. Expects pre-aggregated rows, which avoids join skew on routes."""
    return aggregated_df.join(get_current_routes(routes), list(ROUTE), "left").fillna(
        {"region": UNKNOWN_REGION}
    )


def regional_totals(
    history: DataFrame, routes: DataFrame, *extra_keys: str
) -> DataFrame:
    """Return totals with ``region``, ``route`` and ``extra_keys``, ready to be rolled up.

    A small route list is broadcast and joined directly. With a large one, rows are first
    pre-aggregated per route, which reduces shuffle size and skew from high-volume routes.
    """
    totals = (
        as_totals(history)
        if is_broadcastable(routes)
        else roll_up(history, *ROUTE, *extra_keys)
    )
    return with_route_attributes(totals, routes).withColumn("route", route_name())


def enrich_routes(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Add region, route name and fetch date to a batch or streaming DataFrame of fares."""
    regions = get_current_routes(routes).select(*ROUTE, "region")
    return (
        join_lookup(with_fetch_date(fares), regions, ROUTE)
        .fillna({"region": UNKNOWN_REGION})
        .withColumn("route", route_name())
    )


def filter_by_routes(
    df: DataFrame, chosen: RouteSelection, row_key: str | None = "id"
) -> DataFrame:
    """Filter to the ``chosen`` routes, ignoring duplicates. An empty selection matches no rows.

    Skewed routes are salted by ``row_key``. Pass ``None`` for rows that are already aggregated.
    """
    if isinstance(chosen, DataFrame) and row_key is None:
        return df.join(chosen, list(ROUTE), "semi")
    if isinstance(chosen, DataFrame):
        return join_lookup(
            df, chosen.select(*ROUTE).distinct(), ROUTE, "semi", [row_key]
        )
    pairs = [array(lit(origin), lit(destination)) for origin, destination in chosen]
    return df.filter(array(*ROUTE).isin(pairs))


def filter_by_region(df: DataFrame, region: str | Column | None) -> DataFrame:
    """Filter to one region, or return all rows if ``region`` is ``None``."""
    return df if region is None else df.filter(col("region") == region)


def filter_fares(
    fares: DataFrame,
    routes: DataFrame,
    horizon: int | None = None,
    region: str | Column | None = None,
    chosen: RouteSelection | None = None,
) -> DataFrame:
    """Return enriched fares filtered by horizon, region and routes. ``None`` disables a filter."""
    if horizon is not None:
        fares = filter_horizons(fares, horizon)
    if chosen is not None:
        fares = filter_by_routes(fares, chosen)
    return filter_by_region(enrich_routes(fares, routes), region)
