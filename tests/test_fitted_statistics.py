"""Check sigma clipping, the fare index, route clustering and level shift detection.

Expected results come from brute-force references or synthetic data with known patterns.
"""

import math
from fractions import Fraction
from itertools import product
from random import Random
from statistics import mean, pvariance

import numpy as np
import pandas as pd
import pytest

from fareloom.models import clipping, fare_index, levels, segments, shifts
from tests.builders import day, fare, values


def reference_sigma_clip(cents):
    prices, n_iterations = list(map(Fraction, cents)), 0
    while True:
        mean_price, variance = mean(prices), pvariance(prices)
        inliers = [
            price for price in prices if (price - mean_price) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(prices):
            return (
                len(cents),
                len(prices),
                n_iterations,
                pytest.approx(float(mean_price / 100)),
            )
        prices, n_iterations = inliers, n_iterations + 1


@pytest.mark.usefixtures("either_size")
def test_sigma_clipping_matches_exact_reference(frames):
    rng = Random(2)
    series = {
        "AT3": [100] * 9 + [1100],
        "BEYOND": [100] * 10 + [1100],
        "DEEP": [1] * 30 + [4**n for n in range(2, 20)],
        "HUGE": [*range(10_000, 10_040), 10**20],
        "ONE": [0],
        "WIDE": [round(rng.gauss(30_000, 2000)) for _ in range(150)]
        + [0, 90_000, 3_000_000],
    }
    rows = [
        fare(c / 100, f"HUB-{name}") for name, cents in series.items() for c in cents
    ]
    result_df = clipping.clipped_route_average(
        frames("fares", [*rows, fare(None, "HUB-NONE")])
    )
    actual = values(
        result_df, "destination", "n_prices", "n_kept", "n_rounds", "avg_price"
    )
    assert actual == [
        (name, *reference_sigma_clip(cents)) for name, cents in series.items()
    ]


@pytest.mark.usefixtures("either_size")
def test_fare_index_matches_least_squares_fit(frames):
    rng = Random(4)
    rows = [
        fare(round(rng.uniform(50, 150) * (route + 1), 2), f"HUB-{route}", day_offset)
        for route in range(12)
        for day_offset in range(route, route + 4)
        for _ in range(rng.randint(1, 3))
    ]
    route_days = pd.DataFrame(rows).groupby(["destination", "fetched_at"]).price_total
    route_days = route_days.agg(lambda prices: np.log(prices).mean()).reset_index()
    day_dummies = pd.get_dummies(route_days.fetched_at)
    route_dummies = pd.get_dummies(route_days.destination)
    coefs = np.linalg.lstsq(
        np.hstack([day_dummies, route_dummies]).astype(float), route_days.price_total
    )[0]
    expected = [
        (
            30,
            day(day_offset),
            n_routes,
            pytest.approx(100 * math.exp(coefs[day_offset] - coefs[0])),
        )
        for day_offset, n_routes in enumerate(day_dummies.sum())
    ]

    rows += [
        fare(9, "FAR-OFF", 50),
        fare(9, ahead=7),
        fare(0, "HUB-0", 50),
        fare(9, ahead=14),
    ]
    actual = values(fare_index.mix_adjusted_fare_index(frames("fares", rows)))
    assert actual == [(7, day(0), 1, 100), *expected, (30, day(50), 1, None)]


def segment_routes(frames, ratios):
    rows = [
        fare(round(100 * ratio, 2), f"HUB-{route}", ahead=days_ahead)
        for route, (late_ratio, early_ratio) in enumerate(ratios)
        for days_ahead, ratio in ((7, late_ratio), (30, 1), (90, early_ratio))
    ]
    result_pdf = segments.cluster_routes(
        frames("fares", [*rows, fare(5, "HUB-PART")])
    ).toPandas()
    return (
        np.log(result_pdf[["late_ratio", "early_ratio"]].to_numpy()),
        result_pdf.segment.to_numpy(),
    )


def squared_error(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_route_clustering_is_near_optimal(frames):
    ratios = [
        (100, 1),
        (0.01, 1),
        (1.3, 0.9),
        (1.35, 0.9),
        (1.2, 1),
        (0.8, 1.1),
        (0.85, 1),
    ]
    points, labels = segment_routes(frames, ratios)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert list(
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    ) == list(labels)
    assignments = product(range(4), repeat=len(ratios) - 1)
    min_error = min(
        squared_error(points, np.array([0, *assignment])) for assignment in assignments
    )
    assert squared_error(points, labels) <= 1.1 * min_error


@pytest.mark.parametrize("n_distinct", [2, 5])
def test_uses_as_many_clusters_as_distinct_points_allow(frames, n_distinct):
    ratios = (
        [(1, 1)] * 200
        + [(1 + n / 10_000, 1) for n in range(1, n_distinct - 1)]
        + [(50, 50)]
    )
    _, labels = segment_routes(frames, ratios)
    assert set(labels) == set(range(min(n_distinct, 4)))


def make_patterned_histories():
    patterns = {
        "UP": lambda t: 0.2 * (t >= 40),
        "TWICE": lambda t: -0.3 * (30 <= t < 70),
        "ON_DRIFT": lambda t: 0.003 * t - 0.25 * (t >= 55),
        "SALE": lambda t: -0.35 * (40 <= t < 50),
        "LATE_SALE": lambda t: -0.35 * (t >= 97),
        "LAST_TEN_DAYS": lambda t: -0.35 * (t >= 90),
        "FIRST_TEN_DAYS": lambda t: -0.35 * (t < 10),
        "WEEKEND": lambda t: 0.3 * (t % 7 < 2),
        "DRIFT": lambda t: 0.008 * t,
        "MISREAD": lambda t: math.log(100) * (t == 50),
        "FLAT": lambda t: 0,
    }
    rng = Random(8)
    rows = [
        fare(
            round(base_price * math.exp(pattern(t) + rng.gauss(0, 0.04)), 2),
            f"HUB-{name}",
            t,
            days_ahead,
        )
        for name, pattern in patterns.items()
        for t in range(100)
        for days_ahead, base_price in ((7, 400), (30, 300), (90, 250))
        if t != 20
    ]
    rows += [fare(100, "HUB-CONSTANT", t) for t in range(60)]
    rows += [fare(100 if t < 30 else 90.5, "HUB-SMALL_DROP", t) for t in range(60)]
    return rows


def test_level_shift_detection_ignores_sales_seasonality_and_drift(frames):
    shifts_df = levels.fare_level_shifts(frames("fares", make_patterned_histories()))
    assert values(
        shifts_df, "destination", "shift_date", "direction", "change_pct"
    ) == [
        ("ON_DRIFT", day(55), "down", pytest.approx(-22, abs=4)),
        ("TWICE", day(30), "down", pytest.approx(-26, abs=4)),
        ("TWICE", day(70), "up", pytest.approx(35, abs=6)),
        ("UP", day(40), "up", pytest.approx(22, abs=4)),
    ]


def test_rank_based_detection_ignores_sales_seasonality_and_drift(frames):
    actual = values(
        shifts.detect_level_shifts(frames("fares", make_patterned_histories()))
    )
    assert [row[1:4] for row in actual] == [
        ("ON_DRIFT", day(55), "down"),
        ("TWICE", day(30), "down"),
        ("TWICE", day(70), "up"),
        ("UP", day(40), "up"),
    ]


def test_detects_shift_at_boundary_between_archive_and_fares(answer):
    archive = [fare(100, on=t) for t in range(20)] + [fare(0), fare(999, ahead=14)]
    fares = [fare(125 if t < 39 else 100, on=t) for t in range(20, 40)]
    get_shifts = answer("fare_level_shifts", fares=fares, fare_archive=archive)
    assert get_shifts() == [("HUB", "AAA", day(20), "up", 25, 0.95)]


def test_archive_shifts_include_step_change_but_not_temporary_sale(answer):
    step_rows = [fare(130 if t >= 45 else 100, on=t) for t in range(90)]
    sale_rows = [fare(65 if 45 <= t < 55 else 100, "HUB-SALE", t) for t in range(90)]
    get_shifts = answer("archive_level_shifts", fare_archive=step_rows + sale_rows)
    assert get_shifts("destination", "shift_date", "direction", "change_pct") == [
        ("AAA", day(45), "up", pytest.approx(30, abs=1))
    ]
