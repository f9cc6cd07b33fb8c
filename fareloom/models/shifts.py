"""Detect persistent fare level shifts using medians and ranks, which are robust to bad prices.

After aggregation a route has one value per day, so its windows share one shuffle and avoid skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    get,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from fareloom.operators.distribution import compute_median_prices
from fareloom.operators.history import filter_horizons, filter_bookable, with_fetch_date
from fareloom.scale.lookup import join_lookup
from fareloom.settings import HORIZONS
from fareloom.sources.schemas import ROUTE, SERIES

# Window length in days on each side of a date, and the minimum observations required per side.
SIDE_DAYS = 28
MIN_SIDE_VALUES = 20
# Minimum number of days between two shifts of the same route.
MIN_DAYS_APART = 14
# Minimum fraction of the change required both immediately and between the outer window ends,
# each measured over END_VALUES observations.
MIN_SHARE = 0.5
END_VALUES = 7


def compute_daily_levels(fares: DataFrame) -> DataFrame:
    """Return each route's daily ``level``: the median of prices normalized by series median."""
    prices = with_fetch_date(filter_bookable(filter_horizons(fares, *HORIZONS)))
    series_medians = compute_median_prices(prices, SERIES)
    normalized = join_lookup(
        prices, series_medians, SERIES, "inner", ["fetched_at", "price_total"]
    )
    normalized = normalized.withColumn(
        "price_total", col("price_total") / col("median_price")
    )
    return compute_median_prices(normalized, [*ROUTE, "fetch_date"]).toDF(
        *ROUTE, "fetch_date", "level"
    )


def detect_level_shifts(
    fares: DataFrame, min_change_pct: float = 10, min_score: float = 0.9
) -> DataFrame:
    """Detect the dates of persistent shifts in each route's fare level.

    The four weeks starting at a date are compared with the previous four. ``change_pct`` is the
    change in median level, and ``score`` is the fraction of all (earlier, later) day pairs that
    move strictly in that ``direction``. A date is reported if both meet their minimum, and

    - at least half the change occurs between the two adjacent weeks, which rules out drift;
    - at least half the change remains between the first and last week, which rules out sales;
    - it ranks first among candidates within two weeks, by score, change size, then earliest date.
    """
    earlier = col("earlier")
    later = col("later")
    score = col("score")
    change_pct = (_median(later) / _median(earlier) - 1) * 100
    magnitude = F.abs("change_pct")

    def meets_min_share(before: Column, after: Column) -> Column:
        total_change = _median(later) - _median(earlier)
        return try_divide(_median(after) - _median(before), total_change) >= MIN_SHARE

    def first_week(levels: Column) -> Column:
        return F.slice(levels, 1, END_VALUES)

    def last_week(levels: Column) -> Column:
        return F.slice(levels, -END_VALUES, END_VALUES)

    windows = {
        "earlier": _day_range_window(-SIDE_DAYS, -1),
        "later": _day_range_window(0, SIDE_DAYS - 1),
    }
    rank_key = struct(
        score, magnitude.alias("size"), (-unix_date("fetch_date")).alias("earliness")
    )
    neighbor_window = _day_range_window(1 - MIN_DAYS_APART, MIN_DAYS_APART - 1)
    return (
        compute_daily_levels(fares)
        .withColumns(
            {
                name: collect_list("level").over(window)
                for name, window in windows.items()
            }
        )
        .filter(least(size(earlier), size(later)) >= MIN_SIDE_VALUES)
        .withColumn("change_pct", change_pct)
        .filter(magnitude >= min_change_pct)
        .filter(meets_min_share(last_week(earlier), first_week(later)))
        .filter(meets_min_share(first_week(earlier), last_week(later)))
        .withColumn(
            "score", _directional_pair_fraction(earlier, later, col("change_pct") > 0)
        )
        .filter(score >= min_score)
        .withColumn("is_clearest", rank_key == F.max(rank_key).over(neighbor_window))
        .filter("is_clearest")
        .select(
            *ROUTE,
            col("fetch_date").alias("shift_date"),
            when(col("change_pct") > 0, "up").otherwise("down").alias("direction"),
            "change_pct",
            score,
        )
    )


def _day_range_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy(*ROUTE)
        .orderBy(unix_date("fetch_date"))
        .rangeBetween(start, end)
    )


def _median(levels: Column) -> Column:
    """Return the lower median of an array column."""
    return get(sort_array(levels), shiftright(size(levels) - 1, 1))


def _directional_pair_fraction(
    earlier: Column, later: Column, is_increase: Column
) -> Column:
    def add_matching_pairs(acc: Column, old: Column) -> Column:
        matches = F.filter(
            later, lambda new: when(is_increase, new > old).otherwise(new < old)
        )
        return acc + size(matches)

    n_pairs = size(earlier) * size(later)
    return try_divide(aggregate(earlier, lit(0), add_matching_pairs), n_pairs)
