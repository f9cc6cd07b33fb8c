"""Large-history cleaning: only candidate duplicates are fully compared, with the same results."""

import json
import re

import pytest
from pyspark.sql.functions import xxhash64

from fareloom.jobs import clean, correct
from fareloom.operators import quality
from fareloom.scale import sieve
from fareloom.scale.writing import (
    MAX_OPEN_FILES,
    MAX_OPEN_FILES_CONFIG_KEY,
    unsorted_writes,
)
from fareloom.sources.commits import PublishedTableSet
from fareloom.sources.store import FareStore
from tests.builders import day, fare, values
from tests.disturbances import rows_given_to

pytestmark = pytest.mark.usefixtures("as_if_large")

UNIQUE_FARES = [fare(50, on=n % 3, stops=n) for n in range(1, 41)]
QUOTES = [{"quote_date": day(0), "ticker": "EURUSD=X", "close": 1.5}]
EUR_RAW_OFFER = json.dumps({"price_raw": "EUR 10"})
# The first two become duplicates after repricing. The third is repriced but stays unique.
EUR_FARES = [
    fare(10, raw_offer=EUR_RAW_OFFER),
    fare(15, raw_offer=EUR_RAW_OFFER),
    fare(10, on=1, raw_offer=EUR_RAW_OFFER),
]


@pytest.fixture
def store(spark, tmp_path):
    return FareStore(spark, str(tmp_path / "store"))


def test_dedupe_shuffles_only_candidate_duplicates(spark, frames, store, tmp_path):
    store.append_fares(
        frames("fares", [fare(7), fare(7), fare(7), fare(8), *UNIQUE_FARES])
    )
    published = PublishedTableSet(spark, str(tmp_path / "cleaned"))
    with (
        rows_given_to(quality, "copy_sets") as compared_counts,
        rows_given_to(quality, "removed_copies") as matched_counts,
        rows_given_to(clean, "clustered_by") as shuffled_counts,
    ):
        deduped_df = clean.dedupe_fares(store.fares.read(), published.path)
    assert (compared_counts, matched_counts, shuffled_counts) == ([4], [4], [2])
    expected_df = quality.copy_sets(store.fares.read())
    assert values(deduped_df, *expected_df.columns) == values(expected_df)
    assert values(published.read("removed")) == [(2, 1), (3, 1)]


@pytest.mark.parametrize("n_words", [1, 8])
def test_saturated_hash_filter_flags_all_duplicates_and_keeps_all_rows(
    spark, tmp_path, monkeypatch, n_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", n_words)
    df = spark.range(1000).union(spark.range(100))
    unique_ids, candidate_ids = map(
        values, sieve.split_duplicates_by_hash(df, xxhash64("id"), str(tmp_path))
    )
    assert all(row_id >= 100 for row_id in unique_ids) and len(candidate_ids) > 200
    assert sorted(unique_ids + candidate_ids) == values(df)


def test_overlapping_writes_restore_max_open_files_config(spark):
    original_limit = spark.conf.get(MAX_OPEN_FILES_CONFIG_KEY)
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with pytest.raises(OSError, match="made-up stop"), unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_OPEN_FILES_CONFIG_KEY) == str(MAX_OPEN_FILES)
        raise OSError("made-up stop")
    assert spark.conf.get(MAX_OPEN_FILES_CONFIG_KEY) == original_limit


@pytest.mark.parametrize("drop_copies", [True, False])
def test_correct_history_shuffles_only_candidate_duplicates(frames, store, drop_copies):
    store.append_fares(frames("fares", EUR_FARES + UNIQUE_FARES))
    with rows_given_to(correct, "clustered_by") as shuffled_counts:
        correct.correct_history(store.fares, frames("fx_quotes", QUOTES), drop_copies)
    assert shuffled_counts == [1 if drop_copies else 0]
    converted = [(fare_id, 15) for fare_id in ((1, 3) if drop_copies else (1, 2, 3))]
    unchanged = [(fare_id, 50) for fare_id in range(4, 44)]
    assert values(store.fares.read(), "id", "price_total") == converted + unchanged
    lineage = set(
        values(store.fares.read(), "fetch_date", "first_commit", "corrected_in")
    )
    assert lineage == {(day(0), 43, 44), (day(1), 43, 44), (day(2), None, None)}


def test_clean_and_report_groups_only_candidate_duplicates(spark, frames, tmp_path):
    fares_df = frames("fares", EUR_FARES + UNIQUE_FARES)
    quotes_df = frames("fx_quotes", QUOTES)
    with rows_given_to(quality, "copy_sets") as compared_counts:
        report_df = clean.clean_and_report(fares_df, quotes_df, str(tmp_path))
    assert compared_counts == [2]
    assert values(report_df, "n_kept", "n_removed", "n_repriced") == [(42, 1, 2)]
    published = PublishedTableSet(spark, str(tmp_path))
    assert values(published.read("removed")) == [(2, 1)]
    assert values(published.read("changes"), "id") == [1, 3]


def test_clean_and_report_lists_changes_without_full_rescan(
    frames, tmp_path, monkeypatch, capsys
):
    removed_copies = quality.removed_copies
    price_changes = quality.price_changes
    group_counts = []

    def spy_removed_copies(fares, sets):
        group_counts.append(sets.count())
        return removed_copies(fares, sets)

    def explain_price_changes(fares):
        price_changes(fares).explain("formatted")
        return price_changes(fares)

    monkeypatch.setattr(quality, "removed_copies", spy_removed_copies)
    monkeypatch.setattr(quality, "price_changes", explain_price_changes)
    fares_df = frames("fares", EUR_FARES + UNIQUE_FARES)
    quotes_df = frames("fx_quotes", QUOTES)
    clean.clean_and_report(fares_df, quotes_df, str(tmp_path))
    assert group_counts == [1]
    assert re.search(r"PartitionFilters: .*repriced", capsys.readouterr().out)


def test_clean_and_report_handles_nulls_duplicate_ids_and_empty_input(
    spark, frames, tmp_path
):
    null_fare = fare(None, airline=None, origin=None)
    edge_cases = [
        fare(5, id=1),
        fare(5, id=1),
        *(null_fare | {"id": fare_id} for fare_id in (2, 3, 90)),
    ]
    quotes_df = frames("fx_quotes", QUOTES)
    published = PublishedTableSet(spark, str(tmp_path))
    report_df = clean.clean_and_report(
        frames("fares", edge_cases), quotes_df, published.path
    )
    assert values(report_df, "origin", "n_kept", "n_removed", "n_repriced") == [
        ("HUB", 1, 1, 0)
    ]
    assert values(published.read("removed")) == [(1, 1), (3, 2), (90, 2)]
    assert FareStore(spark, published.current_folder()).fares.id_ceiling() == 90

    assert (
        values(clean.clean_and_report(frames("fares", []), quotes_df, published.path))
        == []
    )
    assert values(published.read("removed")) == values(published.read("changes")) == []


def test_clean_and_report_partitions_staged_fares_by_candidate_flag(
    frames, tmp_path, monkeypatch, capsys
):
    sets_of_one = quality.sets_of_one

    def explain_sets_of_one(unique_df, *extra_cols):
        unique_df.explain("formatted")
        return sets_of_one(unique_df, *extra_cols)

    monkeypatch.setattr(quality, "sets_of_one", explain_sets_of_one)
    null_fare = fare(None, airline=None)
    fares_df = frames("fares", [*EUR_FARES, *UNIQUE_FARES, null_fare, null_fare])
    quotes_df = frames("fx_quotes", QUOTES)
    report_df = clean.clean_and_report(fares_df, quotes_df, str(tmp_path))
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*may_repeat", plan) and "Join" not in plan
    assert values(report_df, "n_kept", "n_removed", "n_repriced") == [(43, 2, 2)]
