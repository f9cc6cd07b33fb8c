"""Tests for the output and idempotency of table maintenance jobs."""

import json

import duckdb
import pytest
from pyspark.sql.functions import col

from fareloom.jobs import clean, maintain, transfer
from fareloom.sources import folders
from fareloom.sources.commits import PublishedTableSet
from fareloom.sources.schemas import FARES, RESPONSES
from fareloom.sources.store import STORED_FARES, FareStore
from fareloom.sources.tables import Tables
from tests.builders import attempt, day, entry, fare, response, values


def test_landed_lines_are_split_into_responses_and_quarantine(frames, tmp_path):
    dates = {"fetched_at": "2024-01-01T10:00:00", "departure_date": "2024-01-31"}
    valid_json = json.dumps(response(7, attempt("local", "$5")) | dates)
    # The truncated line is intentionally malformed.
    payloads = [valid_json, valid_json, " ", valid_json[:-1], "{}"]
    lines = frames("landed_lines", [{"payload": payload} for payload in payloads])
    transfer.validate_landed_lines(lines, str(tmp_path))
    outputs = transfer.validate_landed_lines(lines, str(tmp_path))
    assert outputs["responses"].schema == RESPONSES
    assert values(outputs["responses"], "request_id") == [7]
    assert values(outputs["quarantine"], "line_id", "verdict", "payload") == [
        (2, "repeat", valid_json),
        (3, "blank", " "),
        (4, "malformed", valid_json[:-1]),
        (5, "invalid", "{}"),
    ]


def test_fare_import_is_idempotent(spark, frames, tmp_path):
    row = {
        "fetched_at": "2024-01-01T10:00:00",
        "departure_date": "2024-01-31",
        "days_ahead": "30",
    }
    row |= {"origin": "HUB", "destination": "AAA", "price_total": "9.5"}
    dump = frames(
        "fare_export", [row, row, row | {"days_ahead": "T+30"}, row | {"id": 2}]
    )
    store = FareStore(spark, str(tmp_path))
    store.append_fares(frames("fares", [fare(100)]))

    for expected_counts in [(1, 1), (2, 0)]:
        summary = transfer.import_fare_export(dump, str(tmp_path))
        assert values(summary, "n_stored", "n_imported") == [expected_counts]
        assert values(store.fares.read(), "id", "price_total") == [(1, 100), (2, 9.5)]
        quarantined = values(
            store.import_quarantine.read(), "id", "days_ahead", "reject_reason"
        )
        assert quarantined == [(3, "T+30", "bad_days_ahead")]


def test_export_overwrites_previous_version(spark, frames, tmp_path):
    for prices in ([1, 2, 3], [12_345_678.91]):
        fares = frames("fares", [fare(price) for price in prices])
        transfer.export_fare_history(fares, frames("routes", []), str(tmp_path))
        assert (
            values(transfer.read_exported_history(spark, str(tmp_path)), "price_total")
            == prices
        )
        assert duckdb.sql(f"FROM '{tmp_path}/current/*.csv'").shape[0] == len(prices)
        all_files_df = spark.read.csv(
            str(tmp_path), header=True, recursiveFileLookup=True
        )
        assert all_files_df.count() == len(prices)


def test_route_upsert_does_not_overwrite_newer_record(spark, frames, tmp_path):
    older = entry("A-B", "Old", 500, route_ord=1)
    newer = entry("A-B", "New", None, route_ord=5)
    for row in (older, newer, older):
        maintain.upsert_routes(frames("routes", [row]), str(tmp_path))
    routes = maintain.route_table(spark, str(tmp_path)).read()
    assert values(routes) == [("A", "B", "A-B", "New", None, 1, 5)]


def test_summary_refresh_rewrites_only_days_with_new_fares(
    spark, frames, tmp_path, monkeypatch
):
    history = [fare(10), fare(20, on=1), fare(5)]
    table = maintain.daily_summary_table(spark, str(tmp_path))
    maintain.refresh_daily_summary(frames("fares", history[:2]), table.path)
    before = table.partitions()

    def failing_rename(*_):
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(folders, "rename", failing_rename)
        maintain.refresh_daily_summary(frames("fares", history), table.path)
    assert table.partitions() == before

    for _ in range(2):
        maintain.refresh_daily_summary(frames("fares", history), table.path)
    summary = values(table.read(), "fetch_date", "n_rows", "min_price")
    assert summary == [(day(0), 2, 5), (day(1), 1, 20)]
    rewritten = [
        name for name, path in table.partitions().items() if path != before[name]
    ]
    assert rewritten == ["2024-01-01"]


@pytest.mark.usefixtures("either_size")
def test_removed_duplicates_reference_retained_fare(spark, frames, tmp_path):
    rows = [fare(None, airline=None)] * 90 + [fare(0.0), fare(-0.0), fare(0.0, on=1)]
    deduped = clean.dedupe_fares(frames("fares", rows), str(tmp_path))
    assert set(FARES.names) <= set(deduped.columns)
    assert values(deduped, "id", "n_copies") == [(1, 90), (91, 2), (93, 1)]
    removed = values(
        PublishedTableSet(spark, str(tmp_path)).read("removed"), "id", "kept_id"
    )
    assert removed == [(duplicate_id, 1) for duplicate_id in range(2, 91)] + [(92, 91)]


def test_repricing_updates_only_price_columns_and_is_idempotent(
    spark, frames, tmp_path
):
    chf_offer = json.dumps({"price_raw": "CHF 100"})
    fares = frames(
        "fares",
        [
            fare(100, on=400, raw_offer=chf_offer),
            fare(100, raw_offer=chf_offer),
            fare(7, price_base=6),
        ],
    )
    quotes = frames(
        "fx_quotes", [{"quote_date": day(1), "ticker": "CHFUSD=X", "close": 1.1}]
    )
    changes = clean.reprice_history(fares, quotes, str(tmp_path))
    assert values(changes) == [(1, "CHF", 1.1, 100, 110)]

    corrected = PublishedTableSet(spark, str(tmp_path)).read("fares")
    price_cols = ("price_total", "price_base")
    assert values(corrected, "id", *price_cols) == [
        (1, 110, 110),
        (2, 100, 100),
        (3, 7, 6),
    ]
    non_price_df = fares.drop(*price_cols)
    assert values(corrected, *non_price_df.columns) == values(non_price_df)
    assert clean.reprice_history(corrected, quotes, str(tmp_path)).isEmpty()


def test_summary_includes_late_fares_with_lower_ids(spark, frames, tmp_path):
    store_dir = str(tmp_path / "store")
    summary_dir = str(tmp_path / "summary")
    for row in (fare(10, id=50), fare(20, id=3)):
        FareStore(spark, store_dir).append_fares(frames("fares", [row]))
        maintain.refresh_daily_summary(Tables(spark, store_dir).fares, summary_dir)
    assert values(
        maintain.daily_summary_table(spark, summary_dir).read(), "n_rows"
    ) == [2]


def test_summary_refresh_rejects_plain_table_with_out_of_order_ids(frames, tmp_path):
    maintain.refresh_daily_summary(frames("fares", [fare(1, id=50)]), str(tmp_path))
    with pytest.raises(ValueError, match="below id 50"):
        maintain.refresh_daily_summary(
            frames("fares", [fare(1), fare(1, id=50)]), str(tmp_path)
        )


def test_cleaning_writes_fare_store_and_is_idempotent(spark, frames, tmp_path):
    eur_offer = json.dumps({"price_raw": "EUR 100"})
    rows = [
        fare(100, ahead=7, raw_offer=eur_offer),
        fare(110, ahead=7, raw_offer=eur_offer),
        fare(100),
    ]
    fares = frames("fares", rows).withColumn("request_id", col("id") + 70)
    quotes = frames(
        "fx_quotes", [{"quote_date": day(0), "ticker": "EURUSD=X", "close": 1.1}]
    )
    report = clean.clean_and_report(fares, quotes, str(tmp_path))
    assert values(report) == [("HUB", "AAA", 2, 1, 1, 110, 100, 10, 5)]

    published = PublishedTableSet(spark, str(tmp_path))
    store = FareStore(spark, f"{tmp_path}/current")
    assert values(published.read("removed")) == [(2, 1)]
    assert values(published.read("changes")) == [(1, "EUR", 1.1, 100, 110)]
    retained = values(store.fares.read(), "id", "request_id", "price_base")
    assert retained == [(1, 71, 110), (3, 73, 100)]

    cleaned = values(store.fares.read(), *STORED_FARES.names)
    history = Tables(spark, f"{tmp_path}/current").fares
    rerun_report = clean.clean_and_report(history, quotes, str(tmp_path))
    assert values(rerun_report, "n_removed", "n_repriced") == [(0, 0)]
    assert values(store.fares.read(), *STORED_FARES.names) == cleaned
