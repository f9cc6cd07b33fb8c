"""Plans that correct the stored history and propagate the changes to aggregates and streams."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs import clean, correct
from fareloom.jobs.daily_fares import DailyFares, daily_fares
from fareloom.sources.commits import PublishedTableSet
from fareloom.sources.folders import create_scratch_folder
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables, compute_checksum
from fareloom.streaming.averages import DailyAverages
from fareloom.streaming.backfill import IncrementalStore
from fareloom.streaming.follow import follow


def correct_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the fares repriced and duplicates removed per day by an in-place correction."""
    tables = Tables(spark, data_folder)
    store = FareStore(spark, create_scratch_folder(spark))
    store.append_fares(tables.fares)
    return correct.correct_history(store.fares, tables.fx_quotes)


def refresh_after_corrections(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the published daily fares after incremental loads, repricing and deduplication."""
    source = Tables(spark, data_folder)
    store = IncrementalStore(
        source, create_scratch_folder(spark), ["fares", "fetch_log", "routes"], 2
    )
    published = DailyFares(spark, create_scratch_folder(spark))
    stream = DailyAverages(
        spark, create_scratch_folder(spark), lambda: store.tables.routes
    )

    # The second increment is corrected in two steps: repricing only, then deduplication.
    correction_steps = [
        [(source.fx_quotes, True)],
        [(source.fx_quotes, False), (None, True)],
    ]
    for increment, steps in enumerate(correction_steps):
        store.grow(increment)
        published.refresh(store.tables)
        follow(stream, [store.fares])
        for quotes, drop_duplicates in steps:
            correct.correct_history(store.fares, quotes, drop_duplicates)
            published.refresh(store.tables)

    follow(stream, [store.fares])
    result = published.read()
    if compute_checksum(
        daily_fares(stream.table.read(), store.tables.routes)
    ) != compute_checksum(result):
        raise RuntimeError(
            "the streamed averages differ from the published daily fares"
        )
    return result


def stream_republished_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream daily averages from a deduplicated history that is republished after each load."""
    store = IncrementalStore(
        Tables(spark, data_folder), create_scratch_folder(spark), ["fares", "routes"], 2
    )
    deduplicated = PublishedTableSet(spark, create_scratch_folder(spark))
    stream = DailyAverages(
        spark, create_scratch_folder(spark), lambda: store.tables.routes
    )
    for increment in range(2):
        store.grow(increment)
        clean.dedupe_fares(store.tables.fares, deduplicated.path)
        follow(stream, [FareStore(spark, deduplicated.current_folder()).fares])
    return stream.read()
