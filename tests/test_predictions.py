"""Check predictive models for holdout accuracy, data leakage and handling of unseen input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fareloom.models import buy_or_wait, levels, pricing
from fareloom.sources.schemas import SERIES
from fareloom.sources.tables import Tables
from tests.builders import day, entry, fare, values


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return Tables(spark, sample_folder)


@pytest.fixture(scope="module")
def offers(sample_folder):
    """Return the sample fares that have a positive price, with their fetch date and age in days."""
    fares_pdf = pd.read_parquet(f"{sample_folder}/fares.parquet")
    dates = fares_pdf.fetched_at.dt.normalize()
    return fares_pdf.assign(date=dates, age=(dates.max() - dates).dt.days).query(
        "price_total > 0"
    )


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def lower_medians(fares_pdf, keys):
    return (
        fares_pdf.groupby(keys)
        .price_total.quantile(0.5, interpolation="lower")
        .rename("naive")
    )


def inflate_future_prices(fares_df, cutoff):
    price = col("price_total")
    is_future = col("fetched_at") >= cutoff.to_pydatetime()
    return fares_df.withColumn(
        "price_total", when(is_future, price * 3).otherwise(price)
    )


def test_price_model_beats_median_baseline_without_leakage(sample, offers, tmp_path):
    holdout = offers[offers.age < 14]
    fares_df = inflate_future_prices(sample.fares, holdout.date.min())
    priced_df = pricing.train_and_price_latest_fares(
        fares_df, sample.routes, str(tmp_path)
    )
    predictions = priced_df.select("id", "predicted_price").toPandas()
    assert sorted(predictions.id) == sorted(holdout.id)

    baseline = lower_medians(offers[offers.age >= 14], list(SERIES)).reset_index()
    scored = holdout.merge(predictions).merge(baseline)
    error = mean_absolute_log_error(scored.predicted_price, scored.price_total)
    assert error < 0.8 * mean_absolute_log_error(scored.naive, scored.price_total)


@pytest.mark.usefixtures("either_size")
def test_saved_model_prices_unseen_and_incomplete_offers(spark, frames, tmp_path):
    distances = {"HUB-AAA": 500, "HUB-FAR": 9000, "HUB-NEW": 9100, "HUB-NIL": 0}
    routes_df = frames(
        "routes", [entry(route, distance_km=km) for route, km in distances.items()]
    )
    train_df = frames("fares", [fare(100), fare(900, "HUB-FAR"), fare(0), fare(None)])
    pricing.FarePriceModel.train(train_df, routes_df, str(tmp_path))

    unseen_rows = [
        fare(None, ahead=14, airline=None, stops=None),
        fare(1, "HUB-NEW"),
        fare(1, "HUB-NIL"),
    ]
    priced_df = pricing.FarePriceModel.load(spark, str(tmp_path)).price(
        frames("fares", unseen_rows), routes_df
    )
    assert dict(values(priced_df, "id", "predicted_price")) == pytest.approx(
        {1: 100, 2: 900, 3: 300}
    )


def test_predicted_prices_are_null_without_training_data(frames, tmp_path):
    fares_df = frames("fares", [fare(5)])
    routes_df = frames("routes", [])
    priced_df = pricing.train_and_price_latest_fares(fares_df, routes_df, str(tmp_path))
    assert values(priced_df, "predicted_price") == [None]


def test_forecast_beats_last_value_baseline_without_leakage(sample, offers):
    fares_df = inflate_future_prices(sample.fares, offers[offers.age < 7].date.min())
    forecast = levels.forecast_route_fares(fares_df).toPandas()
    train_series = lower_medians(offers[offers.age >= 7], [*SERIES, "date"]).groupby(
        list(SERIES)
    )
    assert len(forecast) == 7 * (train_series.size() >= 7).sum()

    scored = forecast.dropna().merge(train_series.last().reset_index())
    actual = scored.actual_price / 3
    assert mean_absolute_log_error(
        scored.forecast_price, actual
    ) < 0.8 * mean_absolute_log_error(scored.naive, actual)


@pytest.mark.usefixtures("either_size")
def test_forecast_extends_beyond_end_of_history(frames):
    rows = [fare(100, on=t) for t in range(7)] + [
        fare(5, "HUB-NEW", t) for t in range(6)
    ]
    forecast_df = levels.forecast_route_fares(
        frames("fares", rows), n_days=1, held_out_days=0
    )
    assert values(forecast_df) == [("HUB", "AAA", 30, day(7), None, pytest.approx(100))]


def test_predict_fare_rise_beats_base_rate_without_leakage(sample, offers):
    min_fares = offers.pivot_table(
        "price_total", ["origin", "destination", "departure_date"], "days_ahead", "min"
    )
    min_fares = min_fares[[7, 30]].dropna().reset_index()
    departures = pd.to_datetime(min_fares.departure_date)
    age = (departures.max() - departures).dt.days
    rose = min_fares[7] > min_fares[30]

    predictions = buy_or_wait.predict_fare_rise(sample.fares).toPandas()
    assert (len(predictions), predictions.rose.sum()) == (
        (age < 14).sum(),
        rose[age < 14].sum(),
    )
    baseline_brier_score = ((rose[age >= 37].mean() - predictions.rose) ** 2).mean()
    assert (
        (predictions.p_rise - predictions.rose) ** 2
    ).mean() < 0.8 * baseline_brier_score

    first_date = predictions.departure_date.min()
    offers_at_cutoff = offers[
        (offers.departure_date == first_date) & (offers.days_ahead == 30)
    ]
    fares_df = inflate_future_prices(
        sample.fares, offers_at_cutoff.fetched_at.max() + pd.Timedelta(1, "us")
    )
    perturbed_df = buy_or_wait.predict_fare_rise(fares_df).where(
        col("departure_date") == first_date
    )
    expected = sorted(predictions[predictions.departure_date == first_date].p_rise)
    assert values(perturbed_df, "p_rise") == pytest.approx(expected)


@pytest.mark.usefixtures("as_if_large")
def test_predict_fare_rise_handles_empty_or_single_class_training_data(frames):
    def make_rising_fares(day_offset):
        return [fare(100, on=day_offset), fare(120, on=day_offset + 23, ahead=7)]

    assert values(
        buy_or_wait.predict_fare_rise(frames("fares", make_rising_fares(0))), "p_rise"
    ) == [0.5]
    only_rises_df = frames("fares", make_rising_fares(0) + make_rising_fares(37))
    assert values(buy_or_wait.predict_fare_rise(only_rises_df), "p_rise") == [
        pytest.approx(1)
    ]


def test_fare_fetched_months_early_does_not_affect_other_predictions(sample, frames):
    before = values(buy_or_wait.predict_fare_rise(sample.fares))
    last_date = max(row[2] for row in before)
    early_rows = [
        fare(100, "NEW-ONE", -99, days_ahead, departure_date=last_date)
        for days_ahead in (7, 30)
    ]
    after = values(
        buy_or_wait.predict_fare_rise(
            sample.fares.unionByName(frames("fares", early_rows))
        )
    )
    assert [row[-1] for row in after if row[0] == "NEW"] == [0.5]
    other_probabilities = [row[-1] for row in after if row[0] != "NEW"]
    assert other_probabilities == pytest.approx([row[-1] for row in before])
