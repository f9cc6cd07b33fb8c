"""Booking-time analytics that compare fares for the same departure across horizons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from fareloom.functions.money import PricePool, demand_class, demand_delta, to_cents
from fareloom.operators.history import (
    filter_horizons,
    filter_bookable,
    pivot_by_horizon,
    horizon_columns,
    pool_at,
)
from fareloom.settings import BASE_HORIZON, DEMAND_THRESHOLD, HORIZONS, NEAR_HORIZON
from fareloom.sources.schemas import ROUTE

DEPARTURE_KEY = (*ROUTE, "departure_date")


def booking_curve(fares: DataFrame, threshold: float = DEMAND_THRESHOLD) -> DataFrame:
    """Return average fares per departure observed at two or more horizons, longest first."""
    avg_columns = horizon_columns(sorted(HORIZONS, reverse=True), "avg")
    return (
        pivot_by_horizon(filter_horizons(fares, *HORIZONS), DEPARTURE_KEY, HORIZONS)
        .dropna(thresh=2, subset=avg_columns)
        .withColumn(
            "delta_pct", demand_delta(pool_at(NEAR_HORIZON), pool_at(BASE_HORIZON))
        )
        .withColumn("demand", demand_class("delta_pct", threshold))
        .select(*DEPARTURE_KEY, *avg_columns, "delta_pct", "demand")
    )


def best_booking_horizon(
    fares: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return, per route and horizon, how often it was cheapest and the average overpayment.

    Only departures priced at every horizon are compared. Ties go to the shortest horizon.
    """
    horizons = sorted(set(horizons))
    min_columns = horizon_columns(horizons, "min")
    departures = (
        pivot_by_horizon(
            filter_bookable(filter_horizons(fares, *horizons)), DEPARTURE_KEY, horizons
        )
        .dropna(subset=min_columns)
        .withColumn("lows", array(*map(to_cents, min_columns)))
        .withColumn("best", array_min("lows"))
        .withColumn("winner", array_position("lows", col("best")) - 1)
    )
    n_departures = count("*")
    horizon_stats = []
    for index, horizon in enumerate(horizons):
        min_cents = col("lows")[index]
        horizon_stats.append(
            struct(
                lit(horizon).alias("days_ahead"),
                n_departures.alias("n_departures"),
                count_if(col("winner") == index).alias("n_wins"),
                PricePool(F.sum(min_cents), n_departures).mean.alias("avg_low"),
                PricePool(F.sum(min_cents - col("best")), n_departures).mean.alias(
                    "avg_overpay"
                ),
            )
        )
    per_route = departures.groupBy(*ROUTE).agg(array(*horizon_stats).alias("scores"))
    return per_route.select(*ROUTE, inline("scores"))


def compute_signal_outcomes(
    fares: DataFrame, threshold: float = DEMAND_THRESHOLD
) -> DataFrame:
    """Return the demand ``signal`` and actual ``outcome`` of each departure observed 30 days out.

    The signal compares the 7-day fares fetched that day, which are for other departures, with this
    departure's 30-day fares. The ``outcome`` uses the departure's own 7-day fares from later days
    instead, and ``later_ratio`` is their ratio to the 30-day fares. All three means must be positive.

    Each route is aggregated to one row per day and departure before windowing to avoid skew.
    """
    day_window = Window.partitionBy(*ROUTE, "fetch_date")
    latest_first_window = Window.partitionBy(*DEPARTURE_KEY).orderBy(desc("fetch_date"))
    base_pool = pool_at(BASE_HORIZON)
    near_pool = pool_at(NEAR_HORIZON)

    def pool_near_fares(window: WindowSpec) -> PricePool:
        return PricePool(
            F.sum(near_pool.cents).over(window), F.sum(near_pool.count).over(window)
        )

    later_pool = pool_near_fares(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    horizons = (NEAR_HORIZON, BASE_HORIZON)
    return (
        pivot_by_horizon(
            filter_horizons(fares, *horizons), [*DEPARTURE_KEY, "fetch_date"], horizons
        )
        .repartition(*ROUTE)
        .select(
            *DEPARTURE_KEY,
            "fetch_date",
            demand_class(
                demand_delta(pool_near_fares(day_window), base_pool), threshold
            ).alias("signal"),
            demand_class(demand_delta(later_pool, base_pool), threshold).alias(
                "outcome"
            ),
            try_divide(later_pool.mean, base_pool.mean).alias("later_ratio"),
        )
        .dropna(subset=["signal", "outcome"])
    )


def demand_signal_backtest(
    fares: DataFrame, threshold: float = DEMAND_THRESHOLD
) -> DataFrame:
    """Aggregate ``compute_signal_outcomes`` to outcome counts and hit rate per route and signal."""
    outcome = col("outcome")
    outcome_counts = [
        count_if(outcome == label).alias(f"n_{label.lower()}")
        for label in ("Strong", "Neutral", "Weak")
    ]
    return (
        compute_signal_outcomes(fares, threshold)
        .groupBy(*ROUTE, "signal")
        .agg(
            count("*").alias("n_cases"),
            *outcome_counts,
            (count_if(outcome == col("signal")) / count("*")).alias("hit_rate"),
            avg("later_ratio").alias("avg_later_ratio"),
        )
    )
