"""Predict whether the lowest fare will be higher a week before departure than a month before.

The model is a linear discriminant with three features, each using only history from before the
prediction day: the route's typical fare increase, today's low relative to recent lows, and the
day-of-week effect on that difference. Its sufficient statistics are sums, so a single aggregation
gives the point-in-time model for every day.
"""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    date_sub,
    datediff,
    exp,
    least,
    lit,
    log,
    weekday,
    when,
    zeroifnull,
)

from fareloom.functions.dates import utc_date
from fareloom.models import clamp
from fareloom.operators.booking import DEPARTURE_KEY
from fareloom.operators.history import (
    filter_horizons,
    filter_bookable,
    pivot_by_horizon,
)
from fareloom.scale.sizing import stage_for_reuse
from fareloom.settings import BASE_HORIZON, NEAR_HORIZON
from fareloom.sources.folders import stage
from fareloom.sources.schemas import ROUTE

# Log price differences are clamped to this magnitude.
MAX_DEVIATION = 0.7
# Number of observed days in the rolling window of a route's recent lows.
RECENT_DAYS = 14
N_FEATURES = 3
# Ridge term added to each feature's sum of squares, to avoid overconfidence on small samples.
PRIOR_STDDEV = 0.1
# Magnitude of the log-odds when all training examples so far have the same label.
MAX_LOG_ODDS = 20.0

_MODEL_SCHEMA = pa.schema({"known_on": pa.date32(), "weights": pa.list_(pa.float64())})
_COMPARED_HORIZONS = (NEAR_HORIZON, BASE_HORIZON)
_NEAR_LOW, _BASE_LOW = (f"min_t{days}" for days in _COMPARED_HORIZONS)


def _build_route_features(lows_df: DataFrame) -> DataFrame:
    """Build point-in-time features for each route as of the start of each observation day."""

    def trailing_mean(value: Column, *keys: str, n_days: int | None = None) -> Column:
        frame_start = -n_days if n_days else Window.unboundedPreceding
        window = Window.partitionBy(*ROUTE, *keys).orderBy("fetch_date")
        return avg(value).over(window.rowsBetween(frame_start, -1))

    log_near = log(_NEAR_LOW)
    log_base = log(_BASE_LOW)
    diff_from_recent = clamp(log_base - col("recent_low"), MAX_DEVIATION)
    return (
        lows_df.repartition(*ROUTE)
        .groupBy(*ROUTE, "fetch_date")
        .agg(*[F.min(col_name).alias(col_name) for col_name in (_NEAR_LOW, _BASE_LOW)])
        .withColumns(
            {
                "usual_climb": trailing_mean(clamp(log_near - log_base, MAX_DEVIATION)),
                "recent_low": trailing_mean(log_base, n_days=RECENT_DAYS),
                "weekday": weekday("fetch_date"),
            }
        )
        .withColumn("weekday_lift", trailing_mean(diff_from_recent, "weekday"))
        .select(*ROUTE, "fetch_date", "usual_climb", "recent_low", "weekday_lift")
    )


def build_booking_examples(fares: DataFrame) -> DataFrame:
    """Return departures priced at both horizons, with features ``signs`` and label ``rose``.

    ``asked_at`` is the prediction time, and ``settled_at`` is when the label becomes available.
    """
    last_fetch = col("last_fetch")
    lows_df = stage_for_reuse(
        pivot_by_horizon(
            filter_bookable(filter_horizons(fares, *_COMPARED_HORIZONS)),
            [*DEPARTURE_KEY, "fetch_date"],
            _COMPARED_HORIZONS,
            F.max(when(col("days_ahead") == BASE_HORIZON, last_fetch)).alias(
                "asked_at"
            ),
            F.max(last_fetch).alias("settled_at"),
        ).select(
            *DEPARTURE_KEY, "fetch_date", _NEAR_LOW, _BASE_LOW, "asked_at", "settled_at"
        )
    )
    departures_df = lows_df.groupBy(*DEPARTURE_KEY).agg(
        F.min(_BASE_LOW).alias("low_t30"),
        (F.min(_NEAR_LOW) > F.min(_BASE_LOW)).alias("rose"),
        F.max("asked_at").alias("asked_at"),
        F.max("settled_at").alias("settled_at"),
    )
    diff_from_recent = clamp(log("low_t30") - col("recent_low"), MAX_DEVIATION)
    features = array(
        *map(zeroifnull, ("usual_climb", diff_from_recent, "weekday_lift"))
    )
    return (
        departures_df.dropna(subset="rose")
        .withColumn("fetch_date", utc_date("asked_at"))
        .join(_build_route_features(lows_df), [*ROUTE, "fetch_date"])
        .select(*departures_df.columns, features.alias("signs"))
    )


def _fit_discriminant(neg_moments: np.ndarray, pos_moments: np.ndarray) -> list[float]:
    """Fit the intercept and weights for the log-odds of a rise from per-class moment matrices."""
    n_neg = neg_moments[0, 0]
    n_pos = pos_moments[0, 0]
    if not (n_neg and n_pos):
        return [MAX_LOG_ODDS if n_pos else -MAX_LOG_ODDS] + [0.0] * N_FEATURES
    neg_mean = neg_moments[0, 1:] / n_neg
    pos_mean = pos_moments[0, 1:] / n_pos
    mean_correction = n_neg * np.outer(neg_mean, neg_mean) + n_pos * np.outer(
        pos_mean, pos_mean
    )
    scatter = (neg_moments + pos_moments)[1:, 1:] - mean_correction
    covariance = (scatter + PRIOR_STDDEV * np.eye(N_FEATURES)) / (n_neg + n_pos)
    weights = np.linalg.solve(covariance, pos_mean - neg_mean)
    return np.append(
        np.log(n_pos / n_neg) - weights @ (neg_mean + pos_mean) / 2, weights
    ).tolist()


def _fit_daily_models(training_df: DataFrame) -> dict[date, list[float]]:
    """Fit a model for each day in the ``settled_at`` range, on the labels known by end of day."""
    terms = [lit(1.0), *(col("signs")[i] for i in range(N_FEATURES))]
    moments = array(*[F.sum(x * y) for x in terms for y in terms])
    sums = training_df.groupBy(utc_date("settled_at"), "rose").agg(moments).collect()
    if not sums:
        return {}
    first_day = min(row[0] for row in sums)
    last_day = max(row[0] for row in sums)
    daily_moments = np.zeros(
        ((last_day - first_day).days + 1, 2, len(terms), len(terms))
    )
    for day, label, flat_moments in sums:
        daily_moments[(day - first_day).days, int(label)].flat = flat_moments
    return {
        first_day + timedelta(n): _fit_discriminant(*totals)
        for n, totals in enumerate(daily_moments.cumsum(0))
    }


def predict_fare_rise(fares: DataFrame, n_days: int = 14) -> DataFrame:
    """Predict the probability of a fare rise for departures in the latest ``n_days``.

    Each prediction uses only earlier departures whose labels were known before its own prediction
    day, so an unusually early prediction time does not affect other rows. The probability is 0.5
    when there is no training data.
    """
    examples_df = stage(build_booking_examples(fares))
    age_days = datediff(
        examples_df.agg(F.max("departure_date")).scalar(), "departure_date"
    )
    models = _fit_daily_models(
        examples_df.filter(age_days >= n_days + BASE_HORIZON - NEAR_HORIZON)
    )
    model_table = pa.table([list(models), list(models.values())], schema=_MODEL_SCHEMA)
    model_date = least(
        date_sub(utc_date("asked_at"), 1), lit(max(models, default=None))
    )
    weights = col("weights")
    features = col("signs")
    log_odds = sum(
        (weights[i + 1] * features[i] for i in range(N_FEATURES)), weights[0]
    )
    return (
        examples_df.filter(age_days < n_days)
        .withColumn("known_on", model_date)
        .join(
            broadcast(fares.sparkSession.createDataFrame(model_table)),
            "known_on",
            "left",
        )
        .withColumn("p_rise", 1 / (1 + exp(-zeroifnull(log_odds))))
        .select(*DEPARTURE_KEY, "low_t30", "rose", "p_rise")
    )
