"""Correct a store's fare history in place, rewriting only the affected date partitions.

As in compaction, a single commit replaces those partitions. The commit is marked as a correction
and its rows reference it, so downstream summaries and streams recompute only those dates.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fareloom.jobs.compact import retire_replaced_files, with_first_commit
from fareloom.operators import quality
from fareloom.operators.history import with_fetch_date
from fareloom.scale.sizing import clustered_by, is_broadcastable
from fareloom.scale.writing import unsorted_writes
from fareloom.sources import folders
from fareloom.sources.changes import CORRECTION_COLUMN
from fareloom.sources.commits import COMPRESSION
from fareloom.sources.schemas import (
    CORRECTED_IN,
    FARES,
    FIRST_COMMIT,
    LINEAGE,
    build_schema,
)
from fareloom.sources.store import SequencedTable
from fareloom.sources.tables import REPLACING_MARKER, read_parquet


def correct_history(
    table: SequencedTable,
    quotes: DataFrame | None,
    drop_copies: bool = True,
    first_day: date | None = None,
) -> DataFrame:
    """Reprice a store's fares from ``quotes``, if given, then deduplicate offers.

    Returns the original ``n_fares`` and the repriced and removed counts for each date from
    ``first_day`` onward. Unaffected partitions keep their files, so a rerun writes nothing to the
    store. Among duplicates, the fare with the lowest id is kept.
    """
    retire_replaced_files(table)
    commit_number = table.id_ceiling() + 1
    fares = with_first_commit(table.read())
    if first_day is not None:
        fares = fares.filter(col("fetch_date") >= first_day)

    with folders.temporary_folder(table.spark) as temp_folder:
        unique_fares, duplicate_candidates = fares, fares.limit(0)
        if drop_copies:
            unique_fares, duplicate_candidates = quality.split_duplicate_candidates(
                fares, temp_folder
            )
        report = folders.stage(
            _build_correction_report(fares, duplicate_candidates, quotes)
        )
        affected_days = report.filter(
            col("n_repriced") + col("n_removed") > 0
        ).collect()
        if affected_days:
            is_affected = col("fetch_date").isin(
                [day.fetch_date for day in affected_days]
            )
            corrected = _apply_corrections(
                unique_fares.filter(is_affected),
                duplicate_candidates.filter(is_affected),
                quotes,
            )
            n_expected = sum(day.n_fares - day.n_removed for day in affected_days)
            _overwrite_partitions(table, corrected, commit_number, n_expected)
    return report


def _build_correction_report(
    fares: DataFrame, duplicate_candidates: DataFrame, quotes: DataFrame | None
) -> DataFrame:
    """Compute ``corrections_by_day`` for all fares, deduplicating only ``duplicate_candidates``.

    The full history scan reads only the columns needed for repricing, and none without quotes.
    """
    fare_counts = quality.corrections_by_day(
        _reprice_stored_fares(fares, quotes), drop_copies=False
    )
    removed_counts = quality.corrections_by_day(
        _reprice_stored_fares(duplicate_candidates, quotes)
    ).select("fetch_date", "n_removed")
    partial_counts = fare_counts.unionByName(removed_counts, allowMissingColumns=True)
    count_columns = ("n_fares", "n_repriced", "n_removed")
    return partial_counts.groupBy("fetch_date").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _apply_corrections(
    unique_fares: DataFrame, duplicate_candidates: DataFrame, quotes: DataFrame | None
) -> DataFrame:
    """Return corrected fares clustered by date. ``unique_fares`` is read by date, so needs no shuffle."""
    repriced = with_fetch_date(
        quality.sets_of_one(_reprice_stored_fares(unique_fares, quotes), FIRST_COMMIT)
    )
    if is_broadcastable(unique_fares.select(FARES.names)):
        # Repricing repartitions a small history across all cores, which loses the date clustering.
        repriced = clustered_by(repriced, "fetch_date")
    deduplicated = with_fetch_date(
        quality.copy_sets(
            _reprice_stored_fares(duplicate_candidates, quotes), FIRST_COMMIT
        )
    )
    return repriced.unionByName(clustered_by(deduplicated, "fetch_date"))


def _reprice_stored_fares(fares: DataFrame, quotes: DataFrame | None) -> DataFrame:
    if quotes is None:
        return fares.withColumn("repriced", lit(False))
    return quality.reprice_fares(fares, quotes, FIRST_COMMIT)


def _overwrite_partitions(
    table: SequencedTable, fares: DataFrame, commit_number: int, n_expected: int
) -> None:
    schema = build_schema(table.schema, LINEAGE)
    fares = fares.withColumn(CORRECTED_IN, lit(commit_number)).to(schema)
    with table.commit(commit_number) as staging_folder, unsorted_writes(table.spark):
        fares.write.parquet(
            staging_folder, partitionBy="fetch_date", compression=COMPRESSION
        )
        if read_parquet(table.spark, staging_folder, schema).count() != n_expected:
            raise RuntimeError(
                f"the corrected days of {table.path} lack or repeat fares"
            )
        folders.make_file(table.spark, f"{staging_folder}/{REPLACING_MARKER}")
        folders.make_file(table.spark, f"{staging_folder}/{CORRECTION_COLUMN}")
    retire_replaced_files(table)
