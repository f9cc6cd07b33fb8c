"""Check column expressions against hand-computed cases and Python's built-in arithmetic."""

import math
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit

from fareloom.functions import dates, documents, money, text
from fareloom.functions.money import PricePool


@pytest.fixture
def evaluate(spark):
    def apply(function, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return df.select(function("value")).toArrow().column(0).to_pylist()

    return apply


def test_round_to_cents_matches_python_round(evaluate):
    rng = Random(1)
    near_ties = [n / 1000 for n in range(5, 40_000, 10)]
    amounts = [
        *near_ties,
        *(
            math.nextafter(tie, towards)
            for tie in near_ties
            for towards in (0, math.inf)
        ),
        *(n * 0.0274 for n in range(20_000)),
        *(n / 8 for n in range(100)),
        *(10 ** rng.uniform(-4, 12) for _ in range(5000)),
    ]
    assert evaluate(money.round_to_cents, amounts, "double") == [
        round(x, 2) for x in amounts
    ]


def test_demand_class_is_neutral_at_exact_threshold(spark):
    n = col("id")
    baseline = PricePool(n * 100.0, lit(3))
    class_cols = [
        money.demand_class(
            money.demand_delta(PricePool(n * cents + offset, lit(3)), baseline)
        )
        for cents, offset in [(103.0, 1), (103.0, 0), (97.0, 0), (97.0, -1), (0.0, 0)]
    ]
    actual = spark.range(1, 2000).select(array(*class_cols)).distinct().collect()
    assert [row[0] for row in actual] == [
        ["Strong", "Neutral", "Neutral", "Weak", None]
    ]


PRICES = {
    "$1,250": ("USD", 1250.0, True),
    "TRY\u00a032,351": ("TRY", 32351.0, True),
    "\u00a0EUR 100": ("EUR", 100.0, True),
    "EUR 1.234,56": ("EUR", 1.23456, True),
    "€450": ("USD", 450.0, False),
    "450 EUR": ("USD", 450.0, False),
    "try 100": ("USD", 100.0, False),
    "-$50": ("USD", 50.0, False),
    "Fr. 500": ("USD", 0.5, False),
    "0": ("USD", 0.0, False),
    "1.234.567": ("USD", None, False),
    "Sold out.": ("USD", None, False),
    "": ("USD", None, False),
    None: (None, None, None),
}


def test_parses_price_strings(evaluate):
    parsers = (text.price_currency, text.price_amount, text.states_currency)
    actual = zip(*(evaluate(parser, PRICES) for parser in parsers))
    assert dict(zip(PRICES, actual)) == PRICES


CASES = {
    text.duration_minutes: {
        "6 hr 30 min": 390,
        "2 hr": 120,
        "55 min": 55,
        "PT6H30M": 390,
        "PT6H": None,
        "2 HR": None,
        "2 hr\n": None,
        "99999999999 min": None,
    },
    text.clock_minute: {
        "12:10 AM": 10,
        "12:10 PM": 730,
        "7:05 PM on Fri, Feb 23": 1145,
        "0:10 AM": None,
        "7:05 pm": None,
        " 7:05 PM": None,
    },
    text.parse_timestamp: {
        "2024-02-29T23:59:59.000001": datetime(2024, 2, 29, 23, 59, 59, 1, UTC),
        "2023-02-29T00:00:00": None,
        "2024-01-01T00:00:00+02:00": None,
        "2024-01-01": None,
    },
    text.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "2024-13-01": None,
        "2024": None,
    },
    text.carrier_name: {
        "\u00a0Test \t AIR ": "test air",
        "\u2003": "unknown",
        None: "unknown",
    },
    documents.is_object: {
        ' {"a": [1, {"b": "}"}]} ': True,
        '{"a": 1} {"a": 2}': False,
        '{}, "seal": 0}': False,
        '{}, "more": {}': False,
        '{}, "body": {}': False,
        '{"a": NaN}': False,
        "[{}]": False,
        None: False,
    },
    documents.nan_as_null: {
        '{"a": NaN, "b": [NaN]}': '{"a": null, "b": [null]}',
        '{"NaN": "\\" NaN", "b": NaN}': '{"NaN": "\\" NaN", "b": null}',
        '["' + "\\n" * 50_000 + '", NaN]': '["' + "\\n" * 50_000 + '", null]',
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_parsers(evaluate, function):
    assert (
        dict(zip(CASES[function], evaluate(function, CASES[function])))
        == CASES[function]
    )


def test_utc_date_rolls_over_at_midnight_utc(evaluate):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 59, 999_999, UTC),
        datetime(2024, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert evaluate(dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
