"""Selections from the fare history, and the additive totals on which most reports rest.

Totals are counts, a sum of cents and extremes. They can be added up again at any coarser grain,
so an operator whose argument is called ``history`` takes either the fares themselves or their
``daily_totals``, and returns the same result from both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    date_sub,
    expr,
    lit,
    trunc,
    zeroifnull,
)

from fareloom.functions import ColumnOrName
from fareloom.functions.dates import day_start, utc_date
from fareloom.functions.money import PricePool, to_cents
from fareloom.sources.schemas import (
    DOUBLE,
    LONG,
    SEARCH,
    SERIES,
    TIMESTAMP,
    build_schema,
)

TOTALS_SCHEMA = build_schema(
    n_rows=LONG,
    n_prices=LONG,
    sum_cents=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    last_fetch=TIMESTAMP,
)
_ROLLUP_FUNCTIONS = {
    "n_rows": "sum",
    "n_prices": "sum",
    "sum_cents": "sum",
    "min_price": "min",
    "max_price": "max",
    "last_fetch": "max",
}


def with_fetch_date(rows: DataFrame) -> DataFrame:
    """Add the observation day, unless the table is already stored by it."""
    if "fetch_date" in rows.columns:
        return rows
    return rows.withColumn("fetch_date", utc_date("fetched_at"))


def union_with_archive(fares: DataFrame, archive: DataFrame) -> DataFrame:
    """The stored and the archived fares as one long history, in the columns that both have."""
    shared = [*SEARCH, "departure_date", "price_total"]
    return fares.select(shared).unionByName(archive.select(shared))


def filter_priced(fares: DataFrame) -> DataFrame:
    """Fares that have a price, even if it is zero."""
    return fares.filter(col("price_total").isNotNull())


def filter_bookable(fares: DataFrame) -> DataFrame:
    """Fares with a price above zero."""
    return fares.filter(col("price_total") > 0)


def filter_horizons(history: DataFrame, *horizons: int) -> DataFrame:
    """Rows at any of the given horizons."""
    return history.filter(col("days_ahead").isin(*horizons))


def latest_date(history: DataFrame) -> Column:
    """The newest observation day, as a scalar subquery."""
    return with_fetch_date(history).agg(F.max("fetch_date")).scalar()


def filter_latest_days(history: DataFrame, n_days: int) -> DataFrame:
    """Rows of the ``n_days`` calendar days that end with the newest observation day.

    The bound is put on a stored column, so the scan skips older partitions or row groups.
    """
    if "fetch_date" in history.columns:
        column = "fetch_date"
        bound = date_sub(F.max("fetch_date"), n_days - 1)
    else:
        first_day = date_sub(utc_date(F.max("fetched_at")), n_days - 1)
        column, bound = "fetched_at", day_start(first_day)
    return history.filter(col(column) >= history.agg(bound).scalar())


def as_totals(history: DataFrame) -> DataFrame:
    """Each fare with the totals of a group of one. Totals pass unchanged."""
    if "sum_cents" in history.columns:
        return history
    price = col("price_total")
    return with_fetch_date(history).withColumns(
        {
            "n_rows": lit(1).cast("long"),
            "n_prices": price.isNotNull().cast("long"),
            "sum_cents": coalesce(to_cents(price), lit(0.0)),
            "min_price": price,
            "max_price": price,
            "last_fetch": col("fetched_at"),
        }
    )


def _added_up() -> list[Column]:
    return [expr(f"{how}({name}) AS {name}") for name, how in _ROLLUP_FUNCTIONS.items()]


def roll_up(history: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Totals per key. They are combined before the shuffle, and unused ones are never computed."""
    return as_totals(history).groupBy(*keys).agg(*_added_up())


def roll_up_priced(history: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Totals of the keys that have at least one price."""
    return roll_up(history, *keys).filter(col("n_prices") > 0)


def daily_totals(history: DataFrame) -> DataFrame:
    """Totals per observation day, route and horizon."""
    return roll_up(history, "fetch_date", *SERIES)


def month() -> Column:
    """The first day of the observation day's month."""
    return trunc("fetch_date", "month").alias("month")


def monthly_totals(history: DataFrame) -> DataFrame:
    """Totals per ``month``, route and horizon. Monthly totals pass unchanged.

    ``day_bits`` has a bit for each day of the month with fares, so days can still be counted.
    """
    if "day_bits" in history.columns:
        return history
    day_bits = expr("bit_or(shiftleft(1, dayofmonth(fetch_date) - 1)) AS day_bits")
    return as_totals(history).groupBy(month(), *SERIES).agg(*_added_up(), day_bits)


def count_days(monthly: DataFrame, *keys: str) -> DataFrame:
    """Per key, the ``n_days`` on which any of some monthly totals has fares."""
    months = monthly.groupBy(*keys, "month").agg(
        bit_count(bit_or("day_bits")).alias("n_days")
    )
    return months.groupBy(*keys).agg(zeroifnull(F.sum("n_days")).alias("n_days"))


def price_pool() -> PricePool:
    """The prices behind a row of totals."""
    return PricePool(col("sum_cents"), col("n_prices"))


def pivot_by_horizon(
    history: DataFrame,
    keys: Sequence[ColumnOrName],
    horizons: Sequence[int],
    *further: Column,
) -> DataFrame:
    """One row per key with the horizons side by side, plus any further aggregates.

    Each horizon N gets ``avg_tN``, ``min_tN`` and the columns behind ``pool_at(N)``. Conditional
    aggregates need one shuffle where a pivot needs two.
    """
    measures = {
        "cents": "sum(sum_cents)",
        "n": "sum(n_prices)",
        "min": "min(min_price)",
    }
    aggregates = [
        expr(f"{aggregate} FILTER (WHERE days_ahead = {days:d}) AS {measure}_t{days}")
        for days in dict.fromkeys(horizons)
        for measure, aggregate in measures.items()
    ]
    wide = as_totals(history).groupBy(*keys).agg(*aggregates, *further)
    return wide.withColumns({f"avg_t{days}": pool_at(days).mean for days in horizons})


def pool_at(days: int) -> PricePool:
    """The prices at one horizon behind a row of ``by_horizon``."""
    return PricePool(col(f"cents_t{days}"), col(f"n_t{days}"))


def horizon_columns(horizons: Sequence[int], *measures: str) -> list[str]:
    """Names such as ``avg_t7, min_t7, avg_t30, min_t30``."""
    return [f"{measure}_t{days}" for days in horizons for measure in measures]
