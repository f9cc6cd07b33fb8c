"""Tests that the summary merges new fares in one pass, taking their dates from partition paths."""

from fareloom.jobs import compact, maintain
from fareloom.operators.history import daily_totals
from fareloom.sources import folders
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables
from tests.builders import fare, values
from tests.disturbances import rows_given_to


def test_new_fares_are_staged_only_after_compaction(spark, frames, tmp_path):
    store = FareStore(spark, f"{tmp_path}/store")
    tables = Tables(spark, f"{tmp_path}/store")
    summary = maintain.daily_summary_table(spark, f"{tmp_path}/summary")

    def append_fares(*rows):
        store.append_fares(frames("fares", list(rows)).drop("id"))

    def refresh_and_count_staged():
        with rows_given_to(folders, "stage") as staged:
            maintain.refresh_summary_from_tables(tables, summary.path)
        assert values(summary.read()) == values(daily_totals(store.fares.read()))
        return len(staged)

    def list_first_day_files():
        return set(tmp_path.glob("summary/*/fetch_date=2024-01-01/*.parquet"))

    store.create()
    assert refresh_and_count_staged() == 0
    append_fares(fare(1), fare(None, on=1))
    append_fares(fare(1))
    assert refresh_and_count_staged() == 0
    original_files = list_first_day_files()
    append_fares(fare(2, on=1), fare(2, on=1), fare(None, on=2, airline=None))
    assert refresh_and_count_staged() == 0

    append_fares(fare(3, on=2))
    compact.compact(store.fares)
    assert refresh_and_count_staged() == 1
    assert original_files and list_first_day_files() == original_files
