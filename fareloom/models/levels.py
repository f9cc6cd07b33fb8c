"""Fare forecasting and level shift detection per route.

Both are based on log daily median fares. All windows are partitioned within a route and hold one
row per day and horizon, so they share one shuffle and avoid skew from high-volume routes.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    expm1,
    first,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    log,
    median,
    regr_sxx,
    regr_sxy,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from fareloom.models import clamp
from fareloom.operators.distribution import compute_median_prices
from fareloom.operators.history import latest_date, with_fetch_date
from fareloom.scale.sizing import stage_for_reuse
from fareloom.sources.schemas import ROUTE, SERIES

# Daily medians are clipped to between half and double the series' baseline fare.
MAX_DEVIATION = math.log(2)
# Shrinkage prior: the number of zero-valued pseudo-observations added to each mean.
PRIOR_DAYS = 2
# Half-life in days of the recency weights used to estimate the current level.
HALF_LIFE = 7

# Min and max observed days on each side of a candidate shift. The min rules out temporary sales.
MIN_PERSISTENCE_DAYS = 21
MAX_SIDE_DAYS = 42


def compute_daily_medians(fares: DataFrame) -> DataFrame:
    """Return the median price per series and fetch date."""
    return compute_median_prices(with_fetch_date(fares), [*SERIES, "fetch_date"])


def _shrunk_mean(
    value: Column, window: WindowSpec, weight: Column | float = 1.0
) -> Column:
    total_weight = F.sum(when(value.isNotNull(), weight)).over(window)
    return zeroifnull(F.sum(value * weight).over(window) / (total_weight + PRIOR_DAYS))


def _decompose(daily_medians: DataFrame) -> DataFrame:
    """Split log medians into a series and weekday baseline (``usual``) and a residual (``excess``).

    Rows with a null median are excluded from the fit but still get a baseline.
    """
    series_window = Window.partitionBy(*SERIES)
    weekday_window = Window.partitionBy(*ROUTE, "weekday")
    log_price = log("median_price")
    baseline = col("usual")
    residual = clamp(log_price - baseline, MAX_DEVIATION)
    return (
        daily_medians.repartition(*ROUTE)
        .withColumn("weekday", weekday(date_add("fetch_date", "days_ahead")))
        .withColumn("usual", median(log_price).over(series_window))
        .withColumn("usual", baseline + _shrunk_mean(residual, weekday_window))
        .withColumn("usual", baseline + _shrunk_mean(residual, series_window))
        .withColumn("excess", residual)
    )


def forecast_route_fares(
    fares: DataFrame, n_days: int = 7, held_out_days: int = 7, min_history: int = 7
) -> DataFrame:
    """Forecast each series' daily median for the ``n_days`` after the training cutoff.

    The last ``held_out_days`` are excluded from training and returned as ``actual_price``; pass 0
    to forecast beyond the available data. A forecast is the baseline fare for the departure
    weekday, adjusted by the route's recent residual, which is pooled across horizons for stability.
    """
    cutoff = date_sub(latest_date(fares), held_out_days)
    daily_medians = stage_for_reuse(compute_daily_medians(fares))
    training_rows = daily_medians.filter(col("fetch_date") <= cutoff)
    actuals = daily_medians.withColumnRenamed("median_price", "actual_price")
    forecast_rows = (
        training_rows.groupBy(*SERIES)
        .count()
        .filter(col("count") >= min_history)
        .withColumn("step", explode(sequence(lit(1), lit(n_days))))
        .select(*SERIES, date_add(cutoff, "step").alias("fetch_date"))
        .join(actuals, [*SERIES, "fetch_date"], "left")
    )
    recency_weight = F.pow(0.5, datediff(cutoff, "fetch_date") / HALF_LIFE)
    recent_residual = _shrunk_mean(
        col("excess"), Window.partitionBy(*ROUTE), col("recency")
    )
    return (
        _decompose(training_rows.unionByName(forecast_rows, allowMissingColumns=True))
        .withColumn("recency", recency_weight)
        .withColumn("forecast_price", exp(col("usual") + recent_residual))
        .filter(col("median_price").isNull())
        .select(*SERIES, "fetch_date", "actual_price", "forecast_price")
    )


def _with_step_scores(levels: DataFrame, date_window: WindowSpec) -> DataFrame:
    """Fit two parallel lines around each day. ``step`` is their gap, ``score`` its t-statistic.

    The common slope absorbs drift. Noise is estimated from day-to-day differences, which are
    largely unaffected by level shifts and sales.
    """
    level = col("level")
    day = unix_date("fetch_date")

    def compute_moments(start: int, end: int) -> Column:
        moments = {
            "n": count(level),
            "x": avg(day),
            "y": avg(level),
            "xx": regr_sxx(level, day),
            "xy": regr_sxy(level, day),
        }
        frame = date_window.rowsBetween(start, end)
        return struct(
            *[moment.over(frame).alias(name) for name, moment in moments.items()]
        )

    before, after = col("before"), col("after")
    sxx = before["xx"] + after["xx"]
    day_gap = after["x"] - before["x"]
    step = (
        after["y"] - before["y"] - try_divide(before["xy"] + after["xy"], sxx) * day_gap
    )
    leverage = (
        F.pow(before["n"], -1) + F.pow(after["n"], -1) + try_divide(day_gap**2, sxx)
    )
    noise = avg("jitter").over(Window.partitionBy(*ROUTE)) * math.sqrt(math.pi) / 2
    return (
        levels.withColumns(
            {
                "before": compute_moments(-MAX_SIDE_DAYS, -1),
                "after": compute_moments(0, MAX_SIDE_DAYS - 1),
                "jitter": F.abs(level - lag(level).over(date_window)),
            }
        )
        .withColumn(
            "step", when(least(before["n"], after["n"]) >= MIN_PERSISTENCE_DAYS, step)
        )
        .withColumn(
            "score", F.abs("step") / (greatest(noise, lit(1e-6)) * sqrt(leverage))
        )
    )


def fare_level_shifts(
    fares: DataFrame, min_change_pct: float = 10, min_score: float = 5
) -> DataFrame:
    """Detect the dates of persistent step changes in each route's fare level.

    Horizon and weekday effects are removed first. A date is then reported if its step

    - is at least ``min_change_pct``, and ``min_score`` times its standard error, after detrending;
    - retains at least half its size between the medians of the weeks before and after it, and
      also between the third weeks before and after it, which rules out temporary sales;
    - has the highest score among nearby candidates, which determines the shift date.

    Nothing is reported within three weeks of either end of a route's history, where a step cannot
    yet be distinguished from the start or end of a sale.
    """
    date_window = Window.partitionBy(*ROUTE).orderBy("fetch_date")

    def rolling_week_median(start: int) -> Column:
        week_levels = collect_list("level").over(
            date_window.rowsBetween(start, start + 6)
        )
        return get(sort_array(week_levels), 3)

    levels = (
        _decompose(compute_daily_medians(fares))
        .groupBy(*ROUTE, "fetch_date")
        .agg(avg("excess").alias("level"))
        .withColumns(
            {
                "week_to_date": rolling_week_median(-6),
                "week_ahead": rolling_week_median(0),
            }
        )
    )
    step, score = col("step"), col("score")
    immediate_change = col("week_ahead") - lag("week_to_date").over(date_window)
    post_level = last("week_to_date").over(
        date_window.rowsBetween(0, MIN_PERSISTENCE_DAYS - 1)
    )
    pre_level = first("week_ahead").over(
        date_window.rowsBetween(-MIN_PERSISTENCE_DAYS, -1)
    )
    retained_share = least(
        try_divide(immediate_change, step), try_divide(post_level - pre_level, step)
    )
    neighbor_window = date_window.orderBy(unix_date("fetch_date")).rangeBetween(
        -MIN_PERSISTENCE_DAYS, MIN_PERSISTENCE_DAYS
    )
    return (
        _with_step_scores(levels, date_window)
        .withColumn("share_left", retained_share)
        .filter(
            (F.abs(expm1(step)) * 100 >= min_change_pct)
            & (score >= min_score)
            & (col("share_left") >= 0.5)
        )
        .withColumn("best_score", F.max(score).over(neighbor_window))
        .filter(score == col("best_score"))
        .select(
            *ROUTE,
            col("fetch_date").alias("shift_date"),
            when(step > 0, "up").otherwise("down").alias("direction"),
            (expm1(step) * 100).alias("change_pct"),
            score,
        )
    )
