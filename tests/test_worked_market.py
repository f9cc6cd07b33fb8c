"""Test trend, booking horizon, competition and itinerary queries against hand-computed results."""

import pytest
from pytest import approx

from tests.builders import day, entry, fare


def departure(prices, on=100):
    """Build fares for one departure date from a mapping of booking horizon to prices."""
    return [
        fare(price, on=on - ahead, ahead=ahead)
        for ahead in prices
        for price in prices[ahead]
    ]


def test_key_route_trend_rounds_half_to_even_and_keeps_duplicate_routes(answer):
    key_routes = [
        entry(route, name=name) for route, name in [("HUB-AAA", "a"), ("A-B", "b")] * 2
    ]
    fares = [
        fare(100.5),
        fare(102.5),
        fare(None, on=1),
        fare(1, ahead=7),
        fare(1, "HUB-BBB"),
    ]
    result = answer("key_route_trend", fares=fares, key_routes=key_routes)
    assert result("key_ord", "name", "fetch_date", "avg_price", "min_price") == [
        (1, "a", day(0), 102, 100),
        (1, "a", day(1), None, None),
        (3, "a", day(0), 102, 100),
        (3, "a", day(1), None, None),
    ]


@pytest.fixture
def network():
    routes = [
        entry("HUB-AAA", distance_km=1),
        entry("HUB-AAA"),
        entry("HUB-BBB", "South", 3000),
    ]
    fares = [
        fare(300),
        fare(0, ahead=7),
        fare(None),
        fare(200, on=31),
        fare(250, "HUB-BBB"),
    ]
    return {
        "routes": [*routes, entry("HUB-NIL", distance_km=0)],
        "fares": [*fares, fare(50, "HUB-NIL"), fare(60, "HUB-OFF")],
        "load_factors": [{"month_start": day(0), "load_factor": 0.5}],
    }


def test_rask_requires_distance_and_same_month_load_factor(answer, network):
    result = answer("rask_estimate", **network)
    assert result(
        "destination", "month_start", "avg_price", "yield_per_km", "rask"
    ) == [
        ("AAA", day(0), 150, 0.15, 0.075),
        ("AAA", day(31), 200, 0.2, None),
        ("BBB", day(0), 250, approx(1 / 12), approx(1 / 24)),
        ("NIL", day(0), 50, None, None),
        ("OFF", day(0), 60, None, None),
    ]


def test_regional_yield_divides_summed_avg_prices_by_total_distance(answer, network):
    assert answer("regional_rask", **network)() == [
        ("network", "all", day(0), 2, 0.1, 0.05),
        ("network", "all", day(31), 1, 0.2, None),
        ("region", "North", day(0), 1, 0.15, 0.075),
        ("region", "North", day(31), 1, 0.2, None),
        ("region", "South", day(0), 1, approx(1 / 12), approx(1 / 24)),
    ]


def test_distance_fare_curve_requires_two_distinct_distances(answer):
    routes = [
        entry("H-A", distance_km=100),
        entry("H-B", distance_km=400),
        entry("H-C", "X", 400),
    ]
    fares = [fare(100, "H-A"), fare(0, "H-A"), fare(100, "H-B"), fare(400, "H-C")]
    result = answer(
        "distance_fare_curve", fares=[*fares, fare(9, "H-A", ahead=7)], routes=routes
    )
    assert result("destination", "elasticity", "expected_price", "price_ratio") == [
        ("A", None, None, None),
        ("A", approx(0.5), approx(100), approx(1)),
        ("B", approx(0.5), approx(200), approx(0.5)),
        ("C", approx(0.5), approx(200), approx(2)),
    ]


def test_daily_price_change_skips_gaps_and_is_null_for_zero_baseline(answer):
    fares = [
        fare(150, on=9),
        fare(0),
        fare(None, on=1),
        fare(90, on=2),
        fare(110, on=2),
    ]
    result = answer("daily_price_change", fares=fares)
    assert result(
        "fetch_date", "avg_price", "previous_date", "previous_avg", "change_pct"
    ) == [
        (day(0), 0, None, None, None),
        (day(2), 100, day(0), 0, None),
        (day(9), 150, day(2), 100, 50),
    ]


def test_rolling_trend_forward_fills_gaps_and_averages_over_seven_day_window(answer):
    fares = [fare(10), fare(30), fare(50, on=1), fare(70, on=9), fare(None, on=10)]
    result = answer("rolling_fare_trend", fares=fares)
    assert result("fetch_date", "n_prices", "last_avg", "avg_7d") == [
        (day(0), 2, 20, 20),
        (day(1), 1, 50, 30),
        *((day(on), 0, 50, 30) for on in range(2, 7)),
        (day(7), 0, 50, 50),
        (day(8), 0, 50, None),
        (day(9), 1, 70, 70),
    ]


def test_top_movers_break_ties_by_name_and_exclude_unchanged_and_zero_baseline_routes(
    answer,
):
    prices = dict.fromkeys("aBCDEF", (100, 110)) | {
        "G": (100, 50),
        "H": (100, 100),
        "I": (0, 9),
    }
    fares = [
        fare(p, f"HUB-{dest}", on)
        for dest in prices
        for on, p in zip((7, 8), prices[dest])
    ]
    fares += [fare(1, "HUB-G", 0), fare(1, on=14, ahead=7)]
    assert answer("top_movers", fares=fares)(
        "direction", "place", "destination", "change_pct"
    ) == [
        ("down", 1, "G", -50),
        *(("up", rank, dest, 10) for rank, dest in enumerate("BCDEF", 1)),
    ]


def test_trend_slope_weights_days_equally_and_requires_three_days(answer):
    fares = [
        fare(90, on=1),
        fare(110, on=1),
        fare(102, on=2),
        fare(108, on=5),
        fare(None),
    ]
    fares += [fare(7, on=on, ahead=7) for on in range(3)]
    fares += [fare(1, on=on, ahead=90) for on in (0, 1)]
    result = answer("route_trend_slope", fares=fares)
    assert result("days_ahead", "first_date", "n_days", "slope", "intercept") == [
        (7, day(0), 3, 0, 7),
        (30, day(1), 3, approx(2), approx(100)),
    ]


def test_weekday_profile_groups_by_departure_weekday_and_indexes_to_pooled_mean(answer):
    fares = [
        fare(50),
        fare(100, on=7),
        fare(150, on=4),
        fare(None, on=1),
        fare(0, ahead=7),
    ]
    result = answer("departure_weekday_profile", fares=fares)
    assert result("days_ahead", "weekday", "n_prices", "avg_price", "price_index") == [
        (7, 1, 1, 0, None),
        (30, 3, 2, 75, 75),
        (30, 7, 1, 150, 150),
    ]


def test_demand_spells_skip_unclassified_days_and_treat_three_percent_as_neutral(
    answer,
):
    prices_7d = [110, 0, None, 104, 103, 97, 96]
    fares = [
        fare(p, on=on, ahead=a)
        for on, p7 in enumerate(prices_7d)
        for a, p in ((7, p7), (30, 100))
    ]
    result = answer("demand_spells", fares=fares)
    assert result("first_date", "last_date", "demand", "n_days", "next_demand") == [
        (day(0), day(3), "Strong", 2, "Neutral"),
        (day(4), day(5), "Neutral", 2, "Weak"),
        (day(6), day(6), "Weak", 1, None),
    ]


def test_booking_curve_requires_two_horizons(answer):
    fares = departure({90: [80], 30: [90, 110], 7: [120]}) + departure(
        {30: [0], 7: [5]}, on=101
    )
    fares += departure({30: [5], 14: [5], 7: [None]}, on=102)
    assert [row[2:] for row in answer("booking_curve", fares=fares)()] == [
        (day(100), 80, 100, 120, 20, "Strong"),
        (day(101), None, 0, 5, None, None),
    ]


def test_best_booking_horizon_breaks_ties_by_shortest_horizon(answer):
    fares = departure({90: [100], 30: [100, 500], 7: [130]})
    fares += departure({90: [80], 30: [100], 7: [90]}, on=101)
    fares += departure({90: [1], 30: [1], 7: [0]}, on=102)
    assert [row[2:] for row in answer("best_booking_horizon", fares=fares)()] == [
        (7, 2, 0, 110, 20),
        (30, 2, 1, 100, 10),
        (90, 2, 1, 90, 0),
    ]


def test_cheapest_offers_are_deduplicated_before_ranking(answer):
    fares = [
        fare(0),
        fare(20),
        *[fare(10, airline=None)] * 2,
        fare(10, stops=1),
        fare(30),
    ]
    assert answer("cheapest_offers", fares=fares)("place", "id") == [
        (1, 3),
        (2, 5),
        (3, 2),
    ]


def test_airline_position_normalizes_names_and_credits_all_tied_airlines(answer):
    fares = [
        fare(100, airline=" Test\xa0 AIR"),
        fare(100, airline=None),
        fare(0, airline="Free"),
    ]
    fares += [fare(200, on=1, airline="test air"), fare(300, on=1, airline="")]
    assert [row[2:] for row in answer("airline_route_position", fares=fares)()] == [
        ("test air", 2, 0.5, 150, 2, 2),
        ("unknown", 2, 0.5, 200, 2, 1),
    ]


def test_nonstop_premium_compares_fares_within_same_search(answer):
    fares = [
        fare(150),
        fare(900),
        fare(100, stops=2),
        fare(1, stops=None),
        fare(0, stops=1),
    ]
    fares += [fare(5, on=1), fare(5, on=2, stops=1)]
    assert answer("nonstop_premium", fares=fares)() == [
        ("HUB", "AAA", 30, 1, 150, 100, 1.5)
    ]


def test_pareto_frontier_keeps_first_duplicate_and_drops_dominated_offers(answer):
    offers = [
        (300, "55 min"),
        (200, "2 hr"),
        (200, "PT2H0M"),
        (200, "3 hr"),
        (250, "2 hr"),
    ]
    offers += [(100, "4 hr 5 min"), (1, "soon"), (0, "1 min")]
    result = answer(
        "price_duration_frontier", fares=[fare(p, duration=d) for p, d in offers]
    )
    assert result("id", "duration_minutes") == [(1, 55), (2, 120), (6, 245)]


def test_round_trip_requires_later_return_with_same_fetch_date(answer):
    fares = [
        fare(100, "A-B", ahead=7),
        fare(150, "A-B", ahead=7),
        fare(1, "B-A", ahead=7),
    ]
    fares += [fare(80, "B-A"), fare(0, "B-A"), fare(1, "B-A", on=1)]
    assert answer("round_trip_fares", fares=fares)() == [
        ("A", "B", day(0), day(7), day(30), 23, 100, 80, 180)
    ]


def test_split_ticket_requires_one_cent_saving_and_breaks_ties_by_via_airport(answer):
    prices = {
        "A-Z": 0.31,
        "A-b": 0.1,
        "b-Z": 0.2,
        "A-C": 0.2,
        "C-Z": 0.1,
        "A-Y": 0.3,
        "b-Y": 0.2,
    }
    result = answer(
        "split_ticket_savings", fares=[fare(p, route) for route, p in prices.items()]
    )
    assert result() == [("A", "Z", day(0), day(30), "C", 0.31, 0.3, 0.01)]


def test_percentiles_are_observed_prices(answer):
    result = answer(
        "fare_percentiles", fares=[fare(price) for price in (40, 0, 20, 20, None)]
    )
    assert result() == [("HUB", "AAA", 30, 4, 0, 0, 20, 20, 40)]


def test_backtest_compares_signal_with_later_fares_for_same_departure(answer):
    def make_case(on, price_7d, *later_prices):
        outcomes = [fare(price, on=on + 23, ahead=7) for price in later_prices]
        return [fare(100, on=on), fare(price_7d, on=on, ahead=7), *outcomes]

    fares = (
        make_case(0, 104, 100, 120)
        + make_case(1, 103.01, 97)
        + make_case(2, 103, 0, 100, None)
    )
    # Excluded: a later mean of 0, no later fare, and a same-departure fare from the signal date.
    fares += (
        make_case(3, 110, 0)
        + make_case(4, 110)
        + [fare(50, on=4, ahead=7, departure_date=day(34))]
    )
    result = answer(
        "demand_signal_backtest", fares=fares[::2], fare_archive=fares[1::2]
    )
    assert [row[2:] for row in result()] == [
        ("Neutral", 1, 0, 0, 1, 0, 0.5),
        ("Strong", 2, 1, 1, 0, 0.5, pytest.approx(1.035)),
    ]
