"""A small edge-case dataset, far dirtier than real data, with a third of its rows on one route.

All data is synthetic, including the malformed JSON and price strings.
"""

import json
from random import Random

from tests.builders import day, entry, fare, log_row, moment, response, search

HOT_ROUTE = "HUB-AAA"
ROUTES = [
    *(
        "AAA-HUB",
        "HUB-BBB",
        "AAA-BBB",
        "BBB-AAA",
        "HUB-CCC",
        "CCC-BBB",
        "BBB-DDD",
        "DDD-EEE",
    ),
    *("hub-AAA", "HUB-AAA ", "HUB-HUB", "ÅÅÅ-𝔸𝔸𝔸", "ÅÅÅ-ＡＡＡ", "-"),
]
N_DAYS = 45
PRICES = [
    None,
    0.0,
    -0.0,
    0.01,
    20.0,
    50.0,
    80.0,
    97.0,
    100.0,
    100.5,
    103.0,
    500.0,
    99_999.99,
]
AIRLINES = [
    *(None, "", " ", "Testair", "TESTAIR", "\u00a0Testair\u2003"),
    *("A, B", 'Q"\\\r\n,\t"', "#1"),
]
DURATIONS = [
    *("2 hr", "120 min", "1 hr 5 min", "PT6H30M"),
    *(None, "", "PT6H", "2  hr", "12345 hr", "2 hr\n"),
]
PRICE_TEXTS = [
    *(
        None,
        "",
        "Sold out.",
        ".",
        "0",
        "$850",
        "$1,250",
        "-$50",
        "$2.675",
        "$0.125",
        "€450",
        "5.",
    ),
    *(
        "TRY\u00a032,351",
        "\u202f\tEUR 100",
        "GBP 99.99",
        "JPY 90,000",
        "try 100",
        "450 EUR",
    ),
    *("EUR 1.234,56", "1.234.567", "Fr. 500", "EURO 7", "٤٥٠", "USD 12\n"),
]
RAW_OFFERS = [
    None,
    "",
    "null",
    "{}",
    '[{"price_raw": "$5"}]',
    '{"price_raw": "$5"',
    '{"price_raw": "$5"} tail',
    '{"price_raw": "$5"}{"price_raw": "$6"}',
    "{'price_raw': '$5'}",
    ' {"price_raw": "EUR 100", "price_usd": NaN, "is_best": true, "departure": "12:10 AM"} ',
    '{"name": "\\"NaN", "price_raw": "NaN 7", "price_usd": 7, "departure": "12:59 PM on Fri"}',
    '{"price_raw": 450, "price_usd": "450", "is_best": "true", "departure": 705}',
    '{"price_raw": {"a": 1}, "price_usd": 1e2, "is_best": 1, "departure": "13:05 PM"}',
    '{"price_raw": null, "price_usd": null, "is_best": null, "departure": "7:60 PM"}',
    *(
        json.dumps({"price_raw": text, "price_usd": 0.1, "is_best": False})
        for text in PRICE_TEXTS
    ),
]


def _route(rng: Random) -> str:
    return HOT_ROUTE if rng.random() < 1 / 3 else rng.choice(ROUTES)


def _ids(rng: Random, n: int) -> list[int]:
    """Return unique positive and negative ids that are uncorrelated with time."""
    return rng.sample(range(-(10**15), 10**15), n)


def _assign_ids(rng: Random, rows: list[dict], column: str) -> list[dict]:
    return [row | {column: row_id} for row, row_id in zip(rows, _ids(rng, len(rows)))]


def _make_fares_and_log(rng: Random) -> tuple[list[dict], list[dict]]:
    fares, log = [], []
    for _ in range(2000):
        route = _route(rng)
        fetch_day = rng.randrange(N_DAYS)
        days_ahead = rng.choice([7, 7, 30, 30, 90, 14])
        second_of_day = rng.choice([0, 599.5, 43_200, 86_399.999999])
        departure = day(fetch_day + days_ahead if rng.random() < 0.8 else 100)
        for _ in range(rng.choice([0, 1, 2, 3])):
            price = rng.choice([*PRICES, *(rng.randrange(5000, 15000) / 100,) * 13])
            offer = fare(price, route, fetch_day, days_ahead) | {
                "fetched_at": moment(fetch_day, seconds=second_of_day),
                "departure_date": departure,
                "price_base": rng.choice([price] * 8 + [None, 1.0]),
                "currency": rng.choice(["USD"] * 8 + [None, "usd"]),
                "airline": rng.choice(AIRLINES),
                "duration": rng.choice(DURATIONS),
                "stops": rng.choice([None, -1, 0, 0, 1, 2]),
                "raw_offer": rng.choice(RAW_OFFERS),
            }
            fares += [offer] * rng.choice([1] * 8 + [2, 5])
        delay = rng.choice([-0.000001, 0, 5, 120, 120.000001])
        log_entry = log_row(
            rng.choice(["success", "success", "error", "error", "Error"]), route
        )
        log.append(
            log_entry
            | {
                "fetched_at": moment(fetch_day, seconds=second_of_day + delay),
                "days_ahead": days_ahead,
                "n_records": rng.choice([None, 0, 1, 2]),
                "message": rng.choice([None, "", "mode=local", "mode=fallback"]),
            }
        )
    edge_cases = [
        ("EEE-FFF", 10.3, 10.0),
        ("ZER-OUT", 5.0, 0.0),
        ("NO-PRICE", None, None),
    ]
    for route, near_term_price, base_price in edge_cases:
        fares += [fare(near_term_price, route, ahead=7), fare(base_price, route)]
    return _assign_ids(rng, fares, "id"), _assign_ids(rng, log, "id")


def _make_attempts(rng: Random) -> list | None:
    def make_flight() -> dict | None:
        fields = {
            "name": rng.choice(AIRLINES),
            "price": rng.choice(PRICE_TEXTS),
            "duration": rng.choice(DURATIONS),
            "stops": rng.choice([None, "", "0", "2", "Unknown", "-1", "1234567890"]),
            "is_best": rng.choice([None, True, False]),
        }
        return rng.choice([fields] * 9 + [None])

    def make_attempt() -> dict | None:
        flights = [make_flight() for _ in range(rng.choice([0, 1, 2, 14]))]
        with_invalid_prefix = [{"price": "none"}] * 10 + flights
        fields = {
            "fetch_mode": rng.choice(
                ["local", "local", "fallback", "fallback", "Local", None]
            ),
            "flights": rng.choice([flights] * 4 + [None, with_invalid_prefix]),
        }
        return rng.choice([fields] * 9 + [None])

    return rng.choice([[make_attempt() for _ in range(rng.randrange(5))]] * 9 + [None])


def _make_responses(rng: Random) -> list[dict]:
    rows = []
    for request_id in [-(2**63), 2**63 - 1, *_ids(rng, 200)]:
        run_id = rng.choice([-5, 1, 2, 3, 9, 21, 999])
        days_ahead = rng.choice([7, 30])
        row = response(request_id, run_id=run_id) | search(
            _route(rng), request_id % 4, days_ahead
        )
        rows += [row | {"attempts": _make_attempts(rng)}] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def _make_landed_lines(rng: Random) -> list[dict]:
    def make_payload(**overrides) -> str:
        dates = {"fetched_at": "2024-01-05T23:59:59.5", "departure_date": "2024-02-29"}
        request = (
            response(rng.randrange(30)) | dates | {"attempts": _make_attempts(rng)}
        )
        return json.dumps(request | overrides, ensure_ascii=rng.random() < 0.5)

    invalid_values = {
        "request_id": [None, "7", 7.0, 2**63, True, [7]],
        "days_ahead": [2**31, "", {"n": 7}],
        "origin": [None, 7, False, ["HUB"], ""],
        "fetched_at": [
            "2024-01-05 10:00:00",
            "2024-01-05T24:00:00",
            "2024-01-05T10:00:00Z",
            1704,
        ],
        "departure_date": ["2023-02-29", "2024-2-9", "0000-01-01", " 2024-02-09"],
        "attempts": ["", {}, 3, [3], [[]], [{"fetch_mode": 1}]]
        + [[{"flights": flights}] for flights in ({}, [1])],
    }
    payloads = [
        make_payload(**{key: value})
        for key, values in invalid_values.items()
        for value in values
    ]
    for flight in (
        {"stops": 1},
        {"is_best": "true"},
        {"price": 5},
        {"name": {}},
        {"other": 1},
    ):
        payloads.append(
            make_payload(attempts=[{"fetch_mode": "local", "flights": [flight]}])
        )
    payloads += [make_payload(extra={"attempts": 1}) for _ in range(60)]
    payloads += [
        None,
        "",
        " \t ",
        "\u00a0",
        "<html>",
        "null",
        "7",
        "{}",
        "[]",
        f"[{make_payload()}]",
    ]
    payloads += [
        make_payload()[:-1],
        make_payload() + "}",
        make_payload() * 2,
        f" {make_payload()}\t",
    ]
    lines = [{"landed_at": moment(5), "payload": text} for text in payloads]
    return _assign_ids(rng, lines, "line_id")


def _make_fare_export(rng: Random, existing_ids: list[int]) -> list[dict]:
    choices = {
        "fetched_at": ["2023-12-31T23:59:59.999999", "2024-01-01T00:00:00"] * 6
        + [
            None,
            "",
            "2023-02-29T10:00:00",
            "2024-01-01T10:00:60",
            "2024-01-01T10:00:00.1234567",
        ],
        "origin": ["HUB"] * 12 + [None, "", " "],
        "departure_date": ["2024-02-01"] * 12
        + [None, "2024-02-30", "2024-02-01\n", "1/2/24"],
        "days_ahead": ["7", "030"] * 6 + [None, "T+7", "-7", " 7", "1234567890", "７"],
        "price_total": [
            "100",
            "99.95",
            "2.675",
            "0",
            None,
            "",
            "n/a",
            "1e3",
            "-5",
            "NaN",
            "1,000",
        ],
        "stops": ["0", "2", None, "Unknown"],
        "airline": AIRLINES,
    }
    rows = []
    for fare_id in existing_ids + _ids(rng, 150):
        row = {name: rng.choice(options) for name, options in choices.items()}
        rows += [row | {"id": fare_id, "destination": "AAA"}] * rng.choice([1, 1, 2])
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for each table, keyed by table name."""
    rng = Random(7)
    fares, log = _make_fares_and_log(rng)
    regions = ["North", "north", "Île", "Unknown", "All regions", "all", ""]
    listed_routes = [
        HOT_ROUTE,
        *ROUTES[:7],
        *ROUTES[:3],
        "ZER-OUT",
        "NO-PRICE",
        "NEV-ERS",
    ]
    distances = [None, 0, 500, 800, 9000]
    entries = [
        entry(route, rng.choice(regions), rng.choice(distances))
        for route in listed_routes
    ]
    routes = _assign_ids(rng, entries, "route_ord")
    routes += [entry("NEV-ERS", "Unserved"), entry(HOT_ROUTE, "", route_ord=2**62)]
    key_routes = [HOT_ROUTE, "BBB-AAA", HOT_ROUTE, "NEV-ERS"]
    closing_rates = [None, float("nan"), 0.0, -1.0, 0.0312345, 0.031, 1.1, 1.2345678]
    return {
        "fares": fares,
        "fetch_log": log,
        "responses": _make_responses(rng),
        "landed_lines": _make_landed_lines(rng),
        "fare_export": _make_fare_export(rng, [row["id"] for row in fares[:30]]),
        "routes": routes,
        "key_routes": [search(route) | {"name": route} for route in key_routes],
        "runs": [
            {
                "run_id": n,
                "run_date": day(n),
                "started_at": moment(n // 3 + 1, hours=n % 2 * 12),
            }
            for n in range(1, 40)
        ],
        "fx_quotes": [
            {
                "quote_date": day(quote_day),
                "ticker": ticker,
                "close": rng.choice(closing_rates),
            }
            for quote_day in (2, 3, 7, 8, 20)
            for ticker in (
                "TRYUSD=X",
                "EURUSD=X",
                "GBPUSD=X",
                "JPYUSD=X",
                "USDTRY=X",
                "USDUSD=X",
            )
            if rng.random() < 0.8
        ],
        "load_factors": [{"month_start": day(0), "load_factor": 0.8}],
    }
