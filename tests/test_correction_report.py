"""Tests that the correction report prunes unneeded offer columns when counting fares."""

import json
import re

import pytest

from fareloom.jobs import correct
from fareloom.operators import quality
from fareloom.sources.store import FareStore
from tests.builders import day, fare, values

QUOTES = [{"quote_date": day(0), "ticker": "EURUSD=X", "close": 1.5}]
EUR_RAW_OFFER = json.dumps({"price_raw": "EUR 10"})


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("reprice", [True, False])
def test_counts_scan_only_columns_needed_for_repricing(
    spark, frames, tmp_path, monkeypatch, capsys, reprice
):
    original_corrections_by_day = quality.corrections_by_day

    def count_and_explain(fares, drop_copies=True):
        counts_df = original_corrections_by_day(fares, drop_copies)
        if not drop_copies:
            counts_df.explain("formatted")
        return counts_df

    monkeypatch.setattr(quality, "corrections_by_day", count_and_explain)
    store = FareStore(spark, str(tmp_path))
    null_fare = fare(None, on=1, airline=None)
    rows = [
        fare(10, raw_offer=EUR_RAW_OFFER),
        fare(15, raw_offer=EUR_RAW_OFFER),
        null_fare,
        null_fare,
        fare(5, on=2),
    ]
    store.append_fares(frames("fares", rows))
    report_df = correct.correct_history(
        store.fares, frames("fx_quotes", QUOTES) if reprice else None
    )

    read_schemas = re.findall(r"ReadSchema: .*", capsys.readouterr().out)
    assert read_schemas and not any("airline" in schema for schema in read_schemas)
    n_changed = int(reprice)
    assert values(report_df, "fetch_date", "n_fares", "n_repriced", "n_removed") == [
        (day(0), 2, n_changed, n_changed),
        (day(1), 2, 0, 1),
        (day(2), 1, 0, 0),
    ]
