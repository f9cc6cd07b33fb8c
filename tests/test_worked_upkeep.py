"""Test collection metrics, health checks and audits against hand-computed results."""

import json

from tests.builders import attempt, day, entry, fare, log_row, moment, response

GOOD, BAD = "$100", "Sold out"
# Deliberately malformed suffixes that could parse as the rest of an enclosing JSON document.
JSON_INJECTION_FRAGMENTS = ('],"x":[1', '],"body":[{}', ",{}", " x")


def test_resume_worklist_distinguishes_failed_from_unrequested_searches(answer):
    failed = response(2, attempt("local", BAD), run_id=2, ahead=7)
    responses = [response(1, attempt("local", GOOD), ahead=90), failed, failed]
    responses += [
        response(3, run_id=2),
        response(4, attempt("fallback", GOOD), run_id=2),
    ]
    runs = [{"run_id": 2, "run_date": day(1)}]
    routes = [entry("HUB-AAA")] * 2
    assert answer(
        "resume_worklist", responses=responses, runs=runs, routes=routes
    )() == [
        (2, "HUB", "AAA", 7, day(8), "failed", 1),
        (2, "HUB", "AAA", 90, day(91), "not_requested", 0),
    ]


def test_run_totals_deduplicate_responses_and_include_failures(answer):
    successful = response(1, attempt("local", *[GOOD] * 12))
    responses = [
        successful,
        successful,
        response(2, ahead=7),
        response(3, route="hub-AAA"),
    ]
    responses.append(response(4, run_id=2))
    assert answer("run_totals", responses=responses)() == [(1, 2, 3, 10), (2, 1, 1, 0)]


def test_ingest_funnel_counts_each_dropped_offer_at_first_failed_stage(answer):
    selected = attempt("local", None, BAD, "1.2.3", *[GOOD] * 7, None, BAD)
    retried = response(
        1, attempt("fallback", GOOD), attempt(None, None, BAD, GOOD), selected
    )
    assert answer(
        "ingest_funnel", responses=[retried, retried, response(2, run_id=2)]
    )() == [
        (1, 16, 3, 2, 1, 2, 1, 7),
        (2, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_offer_cap_bias_counts_miss_only_when_truncated_offer_is_cheaper(answer):
    price_lists = [[*[GOOD] * 10, "$40"], [GOOD] * 11, ["$0", GOOD], ["$0"]]
    responses = [
        response(n, attempt("local", *prices)) for n, prices in enumerate(price_lists)
    ]
    result = answer("offer_cap_bias", responses=responses)
    assert result() == [("HUB", "AAA", 30, 3, 2, 1, 100, 80, 25)]


def test_run_health_assigns_log_rows_to_latest_started_run(answer):
    runs = [
        {"started_at": moment(on, hours=20), "run_date": day(on)} for on in (1, 1, 3, 9)
    ]
    log = [
        log_row("error"),
        log_row("success", on=1, message="mode=fallback", n_records=4),
    ]
    log += [log_row("error", on=2, message="mode=fallback"), log_row("success", on=3)]
    result = answer("run_health", runs=runs, fetch_log=log)
    assert result(
        "run_id", "n_requests", "n_error", "n_fallback", "n_saved", "error_rate"
    ) == [
        (2, 2, 1, 1, 4, 0.5),
        (3, 1, 0, 0, 0, 0),
    ]


def test_failure_streaks_use_id_order_and_require_two_consecutive_errors(answer):
    statuses = [
        "error",
        "error",
        "success",
        "error",
        "skipped",
        "error",
        "error",
        "error",
    ]
    log = [log_row(status, on=-index) for index, status in enumerate(statuses)]
    result = answer("failure_streaks", fetch_log=log)
    assert result("first_id", "last_id", "n_errors", "first_at", "ongoing") == [
        (1, 2, 2, moment(-1, hours=20), False),
        (6, 8, 3, moment(-7, hours=20), True),
    ]


def test_reconciliation_classifies_each_mismatch_type(answer):
    fares = [fare(None, on=on) for on in (0, 2, 2, 3, 4)]
    log = [
        log_row("success", on=on, n_records=n)
        for on, n in enumerate((None, 1, 1, 2, 1))
    ]
    log.append(log_row("error", n_records=1))
    result = answer("reconcile_log_fares", fares=fares, fetch_log=log)
    assert result("fetch_date", "n_logged", "n_stored", "finding") == [
        (day(0), 0, 1, "unlogged"),
        (day(1), 1, 0, "lost"),
        (day(2), 1, 2, "surplus"),
        (day(3), 2, 1, "short"),
    ]


def test_collection_gaps_are_bounded_by_observed_days_and_count_matching_errors(answer):
    log = [log_row("error", on=on) for on in (0, 1, 2, 9)] + [
        log_row("error", on=5, days_ahead=7)
    ]
    fares = [fare(None, on=on) for on in (0, 3, 4, 6)]
    result = answer("collection_gaps", fares=fares, fetch_log=log)
    assert [row[3:] for row in result()] == [
        (day(1), day(2), 2, 2),
        (day(5), day(5), 1, 0),
    ]


def test_freshness_covers_listed_and_observed_routes(answer):
    fares = [fare(1, "H-A"), fare(None, "H-A", 2), fare(1, "H-B"), fare(1, "H-D", 2)]
    result = answer(
        "route_freshness", fares=fares, routes=[entry(f"H-{dest}") for dest in "AABC"]
    )
    assert result("destination", "n_days", "days_behind", "state") == [
        ("A", 2, 0, "current"),
        ("B", 1, 2, "stale"),
        ("C", 0, None, "never_seen"),
        ("D", 1, 0, "unlisted"),
    ]


def test_audit_counts_fare_under_every_failed_check(answer):
    fares = [
        fare(5),
        fare(None),
        fare(0, airline=""),
        fare(5, price_base=None, currency=None),
    ]
    fares += [
        fare(5, ahead=14, airline=None),
        fare(5, "hub-AAA", departure_date=day(31)),
    ]
    result = answer("audit_fares", fares=fares, routes=[entry("HUB-AAA")])
    assert result() == [(day(0), 6, 1, 1, 1, 1, 2, 1, 1, 1, 1)]


def test_detects_misspelled_routes_in_fares_and_route_list(answer):
    routes = [entry("Hub-AAA", "Old"), entry("hub-AAA"), entry("HUB-BBB")]
    fares = [fare(1, route) for route in ("HUB-AAA", "HUB- bbb", "HUB-BBB", "HUB-CCC")]
    assert [
        row[:6] for row in answer("misspelled_routes", fares=fares, routes=routes)()
    ] == [
        ("HUB", " bbb", "HUB", "BBB", "North", 1),
        ("HUB", "AAA", "hub", "AAA", "North", 1),
    ]


def test_outliers_differ_from_lower_median_by_more_than_factor_of_five(answer):
    prices = [0, 19.99, 20, 100, 120, 500, 500.01, None]
    result = answer("fare_outliers", fares=[*map(fare, prices), fare(0, ahead=7)])
    assert result("price_total", "median_price", "direction") == [
        (0, 100, "low"),
        (19.99, 100, "low"),
        (500.01, 100, "high"),
    ]


def test_decode_raw_offers_validates_field_types(answer):
    valid = {
        "price_raw": "$5",
        "price_usd": 5,
        "is_best": True,
        "departure": "12:10 AM on Fri",
    }
    invalid = {
        "price_raw": 5,
        "price_usd": float("nan"),
        "is_best": "true",
        "departure": "13:00 PM",
    }
    offers = [
        (json.dumps(valid), "2 hr"),
        (json.dumps(invalid), "2 HR"),
        (None, "PT1H5M"),
    ]
    fares = [fare(1, raw_offer=raw, duration=duration) for raw, duration in offers]
    assert answer("decode_raw_offers", fares=fares)() == [
        (1, True, "$5", 5, True, 10, 120),
        (2, True, None, None, None, None, None),
        (3, False, None, None, None, None, 65),
    ]


def test_currency_exposure_is_share_of_total_fare_value(answer):
    prices = {"\xa0EUR 1": 60, "€1": 30, "GBP 1": None}
    fares = [
        fare(p, raw_offer=json.dumps({"price_raw": raw})) for raw, p in prices.items()
    ]
    assert answer(
        "currency_exposure", fares=[*fares, fare(10), fare(0), fare(0, on=31)]
    )() == [
        ("Unknown", day(0), "EUR", 1, 60, 0.6),
        ("Unknown", day(0), "USD", 1, 30, 0.3),
        ("Unknown", day(0), "unknown", 2, 5, 0.1),
        ("Unknown", day(31), "unknown", 1, 0, None),
    ]


def test_rejects_landed_lines_with_trailing_content_after_json_object(answer):
    dates = {"fetched_at": "2024-01-01T10:00:00", "departure_date": "2024-01-31"}
    line = json.dumps(response(7, attempt("local", GOOD)) | dates)
    lines = [{"payload": line + suffix} for suffix in (*JSON_INJECTION_FRAGMENTS, " ")]
    verdicts = answer("validate_landed_lines", landed_lines=lines)("verdict")
    assert verdicts == ["malformed"] * len(JSON_INJECTION_FRAGMENTS) + ["ok"]
    assert answer("scan_offers", landed_lines=lines)("line_id") == [len(lines)]


def test_rejects_raw_offers_with_trailing_content_after_json_object(answer):
    fares = [
        fare(1, raw_offer='{"price_raw": "$5"}' + suffix)
        for suffix in JSON_INJECTION_FRAGMENTS
    ]
    assert answer("decode_raw_offers", fares=fares)("readable") == [False] * len(
        JSON_INJECTION_FRAGMENTS
    )
    assert answer("currency_exposure", fares=fares)("source_currency") == ["unknown"]
    assert answer("reprice_history", fares=fares)() == []
