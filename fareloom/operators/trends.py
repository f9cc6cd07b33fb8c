"""Time series analysis of daily fares.

Every window here runs over daily aggregates, so a window partition holds one row per day
regardless of how many fares its route has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    regr_slope,
    sequence,
    try_divide,
    unix_date,
    when,
)

from fareloom.functions.dates import iso_weekday
from fareloom.functions.money import PricePool, demand_class, demand_delta
from fareloom.operators.history import (
    as_totals,
    filter_horizons,
    pivot_by_horizon,
    latest_date,
    filter_latest_days,
    price_pool,
    pool_at,
    roll_up_priced,
)
from fareloom.operators.routes import with_route_attributes
from fareloom.scale.ordered import get_top_n_per_group
from fareloom.settings import BASE_HORIZON, DEMAND_THRESHOLD, NEAR_HORIZON
from fareloom.sources.schemas import ROUTE, SERIES


def _pool_over(window: WindowSpec) -> PricePool:
    return PricePool(F.sum("sum_cents").over(window), F.sum("n_prices").over(window))


def _daily_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("fetch_date")


def daily_price_change(history: DataFrame) -> DataFrame:
    """Compute each series' daily average and its percent change from the last day with prices."""

    def lag_column(name: str) -> Column:
        return lag(name).over(_daily_window(*SERIES))

    previous_pool = PricePool(col("previous_cents"), col("previous_count"))
    return (
        roll_up_priced(history, *SERIES, "fetch_date")
        .withColumns(
            {
                "previous_date": lag_column("fetch_date"),
                "previous_cents": lag_column("sum_cents"),
                "previous_count": lag_column("n_prices"),
            }
        )
        .select(
            *SERIES,
            "fetch_date",
            price_pool().mean.alias("avg_price"),
            "previous_date",
            previous_pool.mean.alias("previous_avg"),
            price_pool().percent_change_from(previous_pool).alias("change_pct"),
        )
    )


def rolling_fare_trend(history: DataFrame, n_days: int = 7) -> DataFrame:
    """Build a gap-filled daily series with a forward-filled average and a pooled moving average."""
    window = _daily_window(*SERIES)
    fill_end_date = coalesce(date_sub(lead("fetch_date").over(window), 1), "fetch_date")
    is_observed = col("days_since") == 0
    gap_filled = (
        roll_up_priced(history, *SERIES, "fetch_date")
        .withColumns(
            {
                "last_avg": price_pool().mean,
                "n_after": datediff(fill_end_date, "fetch_date"),
            }
        )
        .withColumn("days_since", explode(sequence(lit(0), "n_after")))
        .withColumns(
            {
                "fetch_date": date_add("fetch_date", "days_since"),
                "n_prices": when(is_observed, col("n_prices")).otherwise(0),
                "sum_cents": when(is_observed, col("sum_cents")).otherwise(0.0),
            }
        )
    )
    moving_avg = _pool_over(window.rowsBetween(1 - n_days, 0)).mean.alias(
        f"avg_{n_days}d"
    )
    return gap_filled.select(*SERIES, "fetch_date", "n_prices", "last_avg", moving_avg)


def top_movers(
    history: DataFrame,
    routes: DataFrame,
    n: int = 5,
    horizon: int = BASE_HORIZON,
    n_days: int = 7,
) -> DataFrame:
    """Rank each region's routes by fare increase and decrease between the latest two periods."""
    recent_totals = as_totals(
        filter_horizons(filter_latest_days(history, 2 * n_days), horizon)
    ).withColumn("is_latest", datediff(latest_date(history), "fetch_date") < n_days)

    def aggregate_period(in_period: Column) -> PricePool:
        return PricePool(
            *(F.sum(when(in_period, col(c))) for c in ("sum_cents", "n_prices"))
        )

    current = aggregate_period(col("is_latest"))
    previous = aggregate_period(~col("is_latest"))
    change_pct = col("change_pct")
    movers = (
        recent_totals.groupBy(*ROUTE)
        .agg(
            previous.mean.alias("avg_before"),
            current.mean.alias("avg_now"),
            current.percent_change_from(previous).alias("change_pct"),
        )
        .filter(change_pct != 0)
        .withColumn("direction", when(change_pct > 0, "up").otherwise("down"))
    )
    group_keys = ("region", "direction")
    ranked = get_top_n_per_group(
        with_route_attributes(movers, routes),
        group_keys,
        [F.abs(change_pct).desc(), *ROUTE],
        n,
    )
    return ranked.select(
        *group_keys, "place", *ROUTE, "avg_before", "avg_now", "change_pct"
    )


def route_trend_slope(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares line to each series' daily averages. The slope is in dollars per day."""
    day = unix_date("fetch_date")
    price = price_pool().mean
    slope = when(F.min(price) == F.max(price), 0.0).otherwise(regr_slope(price, day))
    return (
        roll_up_priced(history, *SERIES, "fetch_date")
        .groupBy(*SERIES)
        .agg(
            F.min("fetch_date").alias("first_date"),
            count("*").alias("n_days"),
            slope.alias("slope"),
            (avg(price) - slope * (avg(day) - F.min(day))).alias("intercept"),
        )
        .filter(col("n_days") >= min_days)
    )


def departure_weekday_profile(fares: DataFrame) -> DataFrame:
    """Compute the average fare and price index (series average = 100) per departure weekday."""
    weekday_totals = roll_up_priced(
        fares, *SERIES, iso_weekday("departure_date").alias("weekday")
    )
    series_pool = _pool_over(Window.partitionBy(*SERIES))
    return weekday_totals.select(
        *SERIES,
        "weekday",
        "n_prices",
        price_pool().mean.alias("avg_price"),
        try_divide(price_pool().mean * 100, series_pool.mean).alias("price_index"),
    )


def demand_spells(history: DataFrame, threshold: float = DEMAND_THRESHOLD) -> DataFrame:
    """Find each route's periods of constant daily demand class, ignoring unclassified days."""
    horizons = (NEAR_HORIZON, BASE_HORIZON)
    window = _daily_window(*ROUTE)
    demand_changed = ~col("demand").eqNullSafe(lag("demand").over(window))
    periods = (
        pivot_by_horizon(
            filter_horizons(history, *horizons), [*ROUTE, "fetch_date"], horizons
        )
        .withColumn(
            "demand", demand_class(demand_delta(*map(pool_at, horizons)), threshold)
        )
        .dropna(subset="demand")
        .withColumn("starts_spell", demand_changed)
        .withColumn("spell", count_if("starts_spell").over(window))
        .groupBy(*ROUTE, "spell", "demand")
        .agg(
            F.min("fetch_date").alias("first_date"),
            F.max("fetch_date").alias("last_date"),
            count("*").alias("n_days"),
        )
    )
    next_demand = lead("demand").over(Window.partitionBy(*ROUTE).orderBy("spell"))
    return periods.select(
        *ROUTE,
        "first_date",
        "last_date",
        "demand",
        "n_days",
        next_demand.alias("next_demand"),
    )
