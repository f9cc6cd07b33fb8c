"""Tests for ingest rules on hand-computed cases, and collection job recovery and idempotency."""

import json

import pytest

from fareloom.jobs import collect
from fareloom.operators import currency, landing, offers, searches
from fareloom.settings import IngestRules
from fareloom.sources.commits import AppendTable
from fareloom.sources.schemas import REQUESTS, RESPONSES
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables
from fareloom.streaming.base import read_landing
from fareloom.streaming.ingest import IncrementalIngest
from tests.builders import (
    attempt,
    day,
    entry,
    fare,
    response,
    values,
    write_file,
    write_tables,
)

GOOD, BAD = "$100", "Sold out"


def test_caps_offers_before_validation_and_selects_first_usable_mode(frames):
    responses = [
        response(1, attempt("fallback", *[GOOD] * 3), attempt("local", *[GOOD] * 12)),
        response(2, attempt("local", BAD, None, *[GOOD] * 10)),
        response(
            3, attempt("local", *[BAD] * 10, GOOD), attempt("fallback", GOOD, GOOD)
        ),
        response(
            4,
            attempt("local"),
            None,
            attempt("local", GOOD),
            attempt("local", GOOD, GOOD),
        ),
        response(5, attempt("Local", GOOD), attempt(None, GOOD)),
    ]
    outcomes_df = offers.compute_request_outcomes(frames("responses", responses * 2))
    assert values(
        offers.build_fetch_log(outcomes_df), "request_id", "n_records", "message"
    ) == [
        (1, 10, "mode=local"),
        (2, 8, "mode=local"),
        (3, 2, "mode=fallback"),
        (4, 1, "mode=local"),
        (5, 0, "All modes failed"),
    ]


def test_every_offer_is_either_priced_or_rejected(frames):
    offers_df = offers.explode_all_offers(
        frames("responses", [response(1, attempt("local", None, GOOD, BAD))])
    )
    assert values(offers.get_priced_offers(offers_df), "offer_pos", "amount") == [
        (1, 100.0)
    ]
    rejected_rows = values(
        offers.get_rejected_offers(offers_df), "offer_pos", "reject_reason"
    )
    assert rejected_rows == [(0, "missing"), (2, "unparseable")]


def test_run_resolves_all_fx_rates_from_one_quote_date(frames):
    quotes = [
        (0, "GBP", 1.3),
        (1, "TRY", 0.03),
        (1, "EUR", float("nan")),
        (3, "EUR", 1.1),
    ]
    rows = [
        {"quote_date": day(d), "ticker": f"{c}USD=X", "close": rate}
        for d, c, rate in quotes
    ]
    runs_df = frames("runs", [{"run_date": day(2)}])
    rates_df = currency.resolve_fx_rates(runs_df, frames("fx_quotes", rows))
    assert values(rates_df, "currency", "quote_date", "rate", "rate_source") == [
        ("EUR", day(1), 1.08, "fallback"),
        ("GBP", day(1), 1.27, "fallback"),
        ("TRY", day(1), 0.03, "live"),
        ("USD", day(1), 1.0, "fixed"),
    ]


def test_request_ids_are_stable_when_runs_and_routes_are_appended(frames):
    def build_grid_rows(n):
        runs_df = frames("runs", [{"run_date": day(0)}] * n)
        return set(
            values(
                searches.build_search_grid(
                    runs_df, frames("routes", [entry("A-B")] * n)
                )
            )
        )

    assert build_grid_rows(2) < build_grid_rows(3)


def test_landed_request_without_offers_is_retained(frames):
    request = response(7) | {
        "fetched_at": "2024-01-01T10:00:00",
        "departure_date": "2024-01-31",
    }
    lines = [{"payload": json.dumps(request)}, {"payload": "not JSON"}]
    scan_result = landing.scan_offers(frames("landed_lines", lines))
    assert values(scan_result.requests, "line_id", "request_id") == [(1, 7)]
    assert scan_result.offers.isEmpty()


def test_collect_applies_ingest_rules_and_is_idempotent(spark, frames, tmp_path):
    responses = [
        response(9, attempt("local", GOOD), attempt("cache", "CHF 10", BAD, GOOD)),
        response(4, attempt("cache", "$7"), on=1),
        response(5),
    ]
    data_dir = write_tables(tmp_path / "data", responses=responses)
    rules = IngestRules(max_offers=2, modes=("cache",), fallback_rates={"CHF": 2})
    store_dir = str(tmp_path / "store")
    store = FareStore(spark, store_dir)
    store.append_fares(frames("fares", [fare(1, id=500)]))

    assert collect.collect_fares(
        spark, data_dir, store_dir, rules
    ) == collect.CollectionStats(3, 2, 1)
    assert collect.collect_fares(
        spark, data_dir, store_dir, rules
    ) == collect.CollectionStats(0, 0, 0)

    stored_rows = values(
        store.fares.read(), "id", "price_total", "price_base", "currency", "raw_offer"
    )
    assert [row[1:4] for row in stored_rows] == [
        (1, 1, "USD"),
        (7, 7, "USD"),
        (20, 20, "USD"),
    ]
    assert json.loads(stored_rows[-1][-1])["price_raw"] == "CHF 10"
    assert [row[1] for row in values(store.log.read(), "id", "request_id")] == [4, 5, 9]
    assert values(store.unparseable_prices.read(), "request_id", "price") == [(9, BAD)]


def test_empty_batch_creates_readable_empty_tables(spark, empty_folder, tmp_path):
    collect.collect_fares(spark, empty_folder, str(tmp_path))
    tables = Tables(spark, str(tmp_path))
    assert tables.fares.count() == tables.fetch_log.count() == 0


@pytest.mark.parametrize(
    "rules", [{"max_offers": 0}, {"modes": ()}, {"fallback_rates": {"EUR": 0}}]
)
def test_rejects_invalid_ingest_rules(rules):
    with pytest.raises(ValueError):
        IngestRules(**rules)


def test_incremental_ingest_recovers_from_failure_and_skips_duplicates(
    spark, tmp_path, monkeypatch
):
    job = IncrementalIngest(
        spark, str(tmp_path / "store"), write_tables(tmp_path / "rates")
    )
    first_response = response(2, attempt("local", GOOD, BAD, GOOD), on=5)
    write_file(tmp_path / "landing" / "a.parquet", [first_response], RESPONSES)
    stream = read_landing(spark, str(tmp_path / "landing"), RESPONSES)
    original_append = AppendTable.append

    def fail_on_log_append(table, *args):
        if table.path == job.store.log.path:
            raise OSError("made-up stop")
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(AppendTable, "append", fail_on_log_append)
        job.catch_up(stream)
    assert (job.store.fares.read().count(), job.store.log.read().count()) == (2, 0)

    late_response = response(1, attempt("fallback", "EUR 100"))
    write_file(
        tmp_path / "landing" / "b.parquet", [first_response, late_response], RESPONSES
    )
    job.catch_up(stream)
    assert values(job.read()) == [
        (1, "success", 1, 1, 108.0),
        (2, "success", 2, 2, 200.0),
    ]
    assert [row[1] for row in values(job.store.fares.read(), "id", "request_id")] == [
        2,
        2,
        1,
    ]
    assert job.store.unparseable_prices.read().count() == 1


def test_built_records_can_be_appended_directly_to_store(spark, frames, tmp_path):
    store = FareStore(spark, str(tmp_path))
    responses_df = frames(
        "responses", [response(1, attempt("local", GOOD, GOOD)), response(2)]
    )
    priced_df = offers.get_priced_offers(
        offers.explode_winning_offers(offers.select_winning_attempts(responses_df))
    )
    store.append_fares(offers.build_fare_records(currency.convert_to_usd(priced_df)))
    store.append_fetch_log(
        offers.build_fetch_log(offers.compute_request_outcomes(responses_df))
    )
    assert values(store.fares.read(), "id") == values(store.log.read(), "id") == [1, 2]


def test_daily_collection_is_idempotent(spark, frames, tmp_path):
    near_term_response = response(1, attempt("local", "$120"), ahead=7)
    data_dir = write_tables(tmp_path / "data", responses=[near_term_response])
    FareStore(spark, str(tmp_path)).append_fares(
        frames("fares", [fare(100), fare(None)])
    )
    for n_new in (1, 0):
        report_df = collect.collect_and_report(spark, data_dir, str(tmp_path))
        assert values(report_df) == [("HUB", "AAA", n_new, 3, 120, 100, 20)]


@pytest.mark.parametrize("streamed", [False, True])
def test_missing_attempts_column_fails_job_until_file_is_fixed(
    spark, tmp_path, streamed
):
    rates_dir = write_tables(tmp_path / "rates")
    landing_dir = tmp_path / "in box"
    store_dir = tmp_path / "store"
    first_response, second_response = (
        response(n, attempt("local", GOOD)) for n in (1, 2)
    )
    write_file(
        landing_dir / "responses.parquet" / "a.parquet", [first_response], RESPONSES
    )
    write_file(
        landing_dir / "responses.parquet" / "b.parquet", [second_response], REQUESTS
    )

    def run_job():
        if streamed:
            stream = read_landing(spark, str(landing_dir), RESPONSES)
            IncrementalIngest(spark, str(store_dir), rates_dir).catch_up(stream)
        else:
            collect.collect_fares(spark, f"{landing_dir},{rates_dir}", str(store_dir))

    with pytest.raises(Exception, match="b.parquet lacks the columns attempts"):
        run_job()
    assert not list(store_dir.glob("*.parquet"))

    write_file(
        landing_dir / "responses.parquet" / "b.parquet", [second_response], RESPONSES
    )
    run_job()
    assert (
        values(FareStore(spark, str(store_dir)).log.read(), "status") == ["success"] * 2
    )


def test_landed_lines_are_ingested_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    dates = {"fetched_at": "2024-01-01T10:00:00", "departure_date": "2024-01-31"}
    responses = [
        response(7, attempt("local", GOOD)),
        response(7, attempt("local", "$1")),
        response(8),
    ]
    payloads = [*(json.dumps(record | dates) for record in responses), "not JSON", None]
    lines = [{"payload": payload} for payload in payloads]
    tables = Tables(spark, write_tables(tmp_path / "data", landed_lines=lines))

    def simulate_failure(*_):
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(FareStore, "append_fetch_log", simulate_failure)
        collect.ingest_landed_lines(tables, str(tmp_path))
    for n_new_logged in (2, 0):
        report_df = collect.ingest_landed_lines(tables, str(tmp_path))
        assert values(report_df) == [("HUB-AAA", 30, 1, 0, 2, n_new_logged, 1)]
    store = FareStore(spark, str(tmp_path))
    assert values(store.fares.read(), "price_total") == [100]
    quarantined_rows = values(store.line_quarantine.read(), "verdict", "payload")
    assert quarantined_rows == [("blank", None), ("malformed", "not JSON")]
