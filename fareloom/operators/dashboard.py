"""Aggregations for the fare dashboard. Dashboard filters map to function arguments."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from fareloom.functions.money import demand_class, demand_delta
from fareloom.functions.text import ROUTE_ARROW, route_name
from fareloom.operators.history import (
    TOTALS_SCHEMA,
    filter_horizons,
    pivot_by_horizon,
    count_days,
    horizon_columns,
    latest_date,
    filter_latest_days,
    monthly_totals,
    price_pool,
    pool_at,
    roll_up,
)
from fareloom.operators.routes import (
    RouteSelection,
    with_route_attributes,
    in_configured_region,
    filter_by_region,
    filter_by_routes,
    regional_totals,
)
from fareloom.scale.ordered import with_row_number
from fareloom.scale.sizing import stage_for_reuse
from fareloom.settings import BASE_HORIZON, DEMAND_THRESHOLD, HORIZONS, NEAR_HORIZON
from fareloom.sources.schemas import ROUTE, SERIES

ALL_REGIONS = "All regions"
PANELS = ("network", "region", "route", "region_day", "route_day", "latest")

_COMPARED_HORIZONS = (NEAR_HORIZON, BASE_HORIZON)


def network_kpis(
    history: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    threshold: float = DEMAND_THRESHOLD,
) -> DataFrame:
    """Return a single row of network-wide KPIs. Demand is neutral when the delta is null.

    ``history`` may also be monthly totals.
    """
    is_monthly = "day_bits" in history.columns
    n_days = (
        count_days(history).scalar() if is_monthly else count_distinct("fetch_date")
    )
    network_totals = pivot_by_horizon(
        history,
        [],
        (*horizons, *_COMPARED_HORIZONS),
        F.max("last_fetch").alias("last_fetch"),
        count_distinct(route_name()).alias("n_routes"),
        n_days.alias("n_days"),
    )
    near_pool, base_pool = map(pool_at, _COMPARED_HORIZONS)
    delta = when(base_pool.mean == 0, 0.0).otherwise(
        near_pool.percent_change_from(base_pool)
    )
    return network_totals.select(
        "last_fetch",
        "n_routes",
        "n_days",
        *horizon_columns(horizons, "avg"),
        delta.alias("delta_pct"),
        demand_class(zeroifnull(delta), threshold).alias("demand"),
    )


def route_daily_avg(
    history: DataFrame,
    routes: DataFrame,
    chosen: RouteSelection,
    horizon: int = BASE_HORIZON,
    region: str | None = None,
) -> DataFrame:
    """Return the daily average fare per selected route at one horizon, in one or all regions."""
    per_route = roll_up(filter_horizons(history, horizon), *ROUTE, "fetch_date")
    totals = with_route_attributes(
        filter_by_routes(per_route, chosen, row_key=None), routes
    )
    keys = ("fetch_date", "route", "region")
    daily_totals = roll_up(
        filter_by_region(totals, region).withColumn("route", route_name()), *keys
    )
    return daily_totals.select(*keys, price_pool().mean.alias("avg_price"))


def region_daily_avg(
    history: DataFrame,
    routes: DataFrame,
    horizon: int = BASE_HORIZON,
    region: str | None = None,
) -> DataFrame:
    """Return the daily average fare at one horizon for one or all regions."""
    totals = regional_totals(filter_horizons(history, horizon), routes, "fetch_date")
    daily_totals = roll_up(filter_by_region(totals, region), "fetch_date", "region")
    return daily_totals.select(
        "fetch_date", "region", price_pool().mean.alias("avg_price")
    )


def latest_snapshot(
    history: DataFrame, routes: DataFrame, region: str | None = None
) -> DataFrame:
    """Return the average fare per region and horizon on the network's latest fetch date.

    The date is resolved before the region filter is applied, so a region with no data on that
    date returns no rows rather than stale prices.
    """
    totals = regional_totals(
        filter_latest_days(history, 1), routes, "fetch_date", "days_ahead"
    )
    keys = ("fetch_date", "region", "days_ahead")
    return roll_up(filter_by_region(totals, region), *keys).select(
        *keys,
        concat(lit("T+"), col("days_ahead").cast("string")).alias("horizon"),
        price_pool().mean.alias("avg_price"),
    )


def region_summary(
    history: DataFrame, routes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return fares per horizon and the demand delta of every configured region, even if empty."""
    region_stats = pivot_by_horizon(
        regional_totals(history, routes, "days_ahead"),
        ["region"],
        (*horizons, *_COMPARED_HORIZONS),
        count_distinct("route").alias("n_routes"),
    )
    configured_regions = routes.select("region").distinct()
    return configured_regions.join(region_stats, "region", "left").select(
        "region",
        *horizon_columns(horizons, "avg", "min"),
        demand_delta(*map(pool_at, _COMPARED_HORIZONS)).alias("delta_pct"),
        zeroifnull("n_routes").alias("n_routes"),
    )


def demand_ranking(
    regions: DataFrame, threshold: float = DEMAND_THRESHOLD
) -> DataFrame:
    """Rank ``region_summary`` rows from weakest to strongest demand, treating null deltas as 0."""
    # An unpartitioned window is safe here because there is only one row per region.
    rank_window = Window.orderBy("delta_pct", "region")
    return regions.fillna({"delta_pct": 0.0}).select(
        F.row_number().over(rank_window).alias("place"),
        "region",
        "delta_pct",
        demand_class("delta_pct", threshold).alias("demand"),
    )


def route_detail(
    history: DataFrame,
    routes: DataFrame,
    region: str | None = None,
    horizons: Sequence[int] = HORIZONS,
    threshold: float = DEMAND_THRESHOLD,
) -> DataFrame:
    """Return fares per horizon and a demand class for every route in one or all regions."""
    totals = filter_by_region(regional_totals(history, routes, "days_ahead"), region)
    return (
        pivot_by_horizon(totals, ["region", "route"], (*horizons, *_COMPARED_HORIZONS))
        .withColumn("delta_pct", demand_delta(*map(pool_at, _COMPARED_HORIZONS)))
        .withColumn("demand", demand_class("delta_pct", threshold))
        .select(
            "region",
            "route",
            *horizon_columns(horizons, "avg", "min"),
            "delta_pct",
            "demand",
        )
        .orderBy("region", "route")
    )


def observed_routes(
    history: DataFrame, routes: DataFrame, n_default: int = 4
) -> DataFrame:
    """Return route picker options per region choice, with the first ``n_default`` preselected."""
    region = col("region")
    selectable_region = when(
        in_configured_region(routes) & (region != ALL_REGIONS), region
    )
    options = (
        with_route_attributes(history.select(*ROUTE).distinct(), routes)
        .withColumn("choices", array(lit(ALL_REGIONS), selectable_region))
        .select(explode("choices").alias("region_choice"), route_name().alias("route"))
        .dropna(subset="region_choice")
        .distinct()
    )
    row_number = col("place")
    return with_row_number(
        stage_for_reuse(options), "place", ["region_choice"], "route"
    ).withColumns(
        {"place": row_number.cast("int"), "is_default": row_number <= n_default}
    )


def _explode_into_cells(
    totals: DataFrame, label_column: str, **cells: tuple[Column, Column]
) -> DataFrame:
    """Explode each row into one row per matching cell, adding the cell's name and ``item``."""
    cell_structs = [
        when(condition, struct(lit(name).alias(label_column), item.alias("item")))
        for name, (condition, item) in cells.items()
    ]
    return totals.select("*", inline(array(*cell_structs))).dropna(subset=label_column)


def regional_days(totals: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate daily totals by region, day and horizon."""
    return roll_up(
        with_route_attributes(totals, routes), "region", "fetch_date", "days_ahead"
    )


def build_price_panels(
    totals: DataFrame,
    routes: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    monthly: DataFrame | None = None,
    regional: DataFrame | None = None,
) -> DataFrame:
    """Aggregate daily totals to count, average and min price per panel, item, day and horizon.

    Any dashboard selection can be served by filtering the result. Panels that cover the whole
    history are dated with its latest day. Rows are aggregated before being exploded into panels.

    If the stored ``monthly_totals`` and ``regional_days`` are provided, the daily totals are read
    only for the ``route_day`` panel, which needs no shuffle.
    """
    region = col("region")
    is_charted_horizon = col("days_ahead").isin(*horizons)
    is_charted_and_configured = is_charted_horizon & col("is_configured")
    last_day = latest_date(totals if regional is None else regional)
    per_series = roll_up(totals if monthly is None else monthly, *SERIES)
    per_series = with_route_attributes(per_series, routes).withColumns(
        {"fetch_date": last_day, "is_configured": in_configured_region(routes)}
    )
    per_region = regional_days(totals, routes) if regional is None else regional
    route_days = totals.filter(is_charted_horizon).withColumns(
        {"panel": lit("route_day"), "item": route_name()}
    )
    # Route names can collide only if a code contains the arrow separator or is null.
    has_unique_name = concat(*ROUTE).contains(ROUTE_ARROW).eqNullSafe(False)
    ambiguous_route_days = route_days.filter(~has_unique_name)
    if monthly is not None:
        # Skip scanning the daily totals if the monthly totals contain no ambiguous route names.
        ambiguous_route_days = ambiguous_route_days.filter(
            monthly.agg(bool_or(~has_unique_name)).scalar()
        )
    panel_dfs = [
        _explode_into_cells(
            per_series,
            "panel",
            network=(is_charted_horizon, lit("all")),
            region=(is_charted_and_configured, region),
            route=(is_charted_and_configured, route_name()),
        ),
        _explode_into_cells(
            per_region.withColumn("last_day", last_day),
            "panel",
            region_day=(is_charted_horizon, region),
            latest=(col("fetch_date") == col("last_day"), region),
        ),
        ambiguous_route_days,
    ]
    keys = ("panel", "item", "fetch_date", "days_ahead")
    panel_totals = reduce(
        DataFrame.union, (df.select(*keys, *TOTALS_SCHEMA.names) for df in panel_dfs)
    )
    output_columns = (
        *keys,
        "n_prices",
        price_pool().mean.alias("avg_price"),
        "min_price",
    )
    return (
        roll_up(panel_totals, *keys)
        .select(*output_columns)
        .union(route_days.filter(has_unique_name).select(*output_columns))
    )


def compute_kpis(
    history: DataFrame, routes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return row, route and day counts and average fares at network, region and route level.

    ``history`` may also be monthly totals.
    """
    all_rows = lit(True)
    totals = _explode_into_cells(
        with_route_attributes(monthly_totals(history), routes),
        "level",
        network=(all_rows, lit("all")),
        region=(all_rows, col("region")),
        route=(all_rows, route_name()),
    )
    totals = totals.withColumn("key", struct("level", "item"))
    metrics = pivot_by_horizon(
        totals,
        ["key"],
        horizons,
        F.sum("n_rows").alias("n_rows"),
        count_distinct(*ROUTE).alias("n_routes"),
        F.max("last_fetch").alias("last_fetch"),
    )
    return metrics.join(count_days(totals, "key"), "key").select(
        "key.*",
        "n_rows",
        "n_routes",
        "n_days",
        "last_fetch",
        *horizon_columns(horizons, "avg"),
    )
