"""Jobs that write cleaned copies of the fare history. The source is never modified.

Each job publishes a store whose ``fares`` table has the standard schema and layout, so every report
can read it, plus audit columns that record what was done to each fare.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from fareloom.functions.money import demand_delta
from fareloom.operators import quality
from fareloom.operators.history import (
    pivot_by_horizon,
    horizon_columns,
    pool_at,
    with_fetch_date,
)
from fareloom.scale.sieve import MAYBE_DUPLICATE
from fareloom.scale.sizing import clustered_by, is_file_scan
from fareloom.scale.writing import unsorted_writes
from fareloom.settings import BASE_HORIZON, NEAR_HORIZON
from fareloom.sources.commits import PublishedTableSet
from fareloom.sources.folders import stage, temporary_folder
from fareloom.sources.schemas import COMMIT, ROUTE, build_schema
from fareloom.sources.store import STORED_FARES, open_fare_table
from fareloom.sources.tables import read_parquet, table_path

_COMPARED_HORIZONS = (NEAR_HORIZON, BASE_HORIZON)


def _cluster_by_fetch_date(fares: DataFrame) -> DataFrame:
    return clustered_by(with_fetch_date(fares), "fetch_date")


def _get_max_id(rows: DataFrame) -> int:
    return rows.agg(F.max("id")).first()[0] or 0


def _write_history(cleaned: DataFrame, max_id: int, folder: str) -> StructType:
    """Write fares already clustered by day, preserving their ids. Returns the table schema."""
    extra_fields = {
        f.name: f.dataType for f in cleaned.schema if f.name not in STORED_FARES.names
    }
    table = open_fare_table(
        cleaned.sparkSession, folder, build_schema(STORED_FARES, **extra_fields)
    )
    with unsorted_writes(table.spark):
        table.append(cleaned, max(max_id, 1))
    return table.schema


def _write_deduplicated(
    unique: DataFrame,
    candidates: DataFrame,
    max_id: int,
    folder: str,
    *extra_columns: str,
    by_day: bool
) -> StructType:
    """Write the first fare of each duplicate group and the ``removed`` ids. Returns the schema.

    Set ``by_day`` if the ``unique`` fares are already clustered by day, as when read from a store,
    so that only the duplicate ``candidates`` are shuffled.
    """
    with temporary_folder(unique.sparkSession) as temp_folder:
        singletons = quality.sets_of_one(unique, *extra_columns)
        duplicate_groups = stage(
            quality.copy_sets(candidates, *extra_columns), temp_folder
        )
        if by_day:
            deduplicated = with_fetch_date(singletons).unionByName(
                _cluster_by_fetch_date(duplicate_groups)
            )
        else:
            deduplicated = _cluster_by_fetch_date(
                singletons.unionByName(duplicate_groups)
            )
        schema = _write_history(deduplicated, max_id, folder)
        quality.removed_copies(candidates, duplicate_groups).write.parquet(
            table_path(folder, "removed")
        )
    return schema


def _stage_repriced(marked: DataFrame, quotes: DataFrame, folder: str) -> DataFrame:
    """Reprice and stage fares, partitioned to read duplicate candidates or changed fares alone."""
    spark = marked.sparkSession
    path = table_path(folder, "fares")
    fares = quality.reprice_fares(marked, quotes, MAYBE_DUPLICATE)
    with unsorted_writes(spark):
        fares.write.parquet(path, partitionBy=[MAYBE_DUPLICATE, "repriced"])
    return read_parquet(spark, path, fares.schema)


def dedupe_fares(fares: DataFrame, output_folder: str) -> DataFrame:
    """Publish the deduplicated ``fares`` and the ``removed`` ids. Returns the fares."""
    spark = fares.sparkSession
    table_set = PublishedTableSet(spark, output_folder)
    by_day = {COMMIT, "fetch_date"} <= set(fares.columns) and is_file_scan(fares)
    with temporary_folder(spark) as temp_folder, table_set.edition() as staging_folder:
        unique, candidates = quality.split_duplicate_candidates(fares, temp_folder)
        schema = _write_deduplicated(
            unique, candidates, _get_max_id(fares), staging_folder, by_day=by_day
        )
    return open_fare_table(spark, table_set.current_folder(), schema).read()


def reprice_history(
    fares: DataFrame, quotes: DataFrame, output_folder: str
) -> DataFrame:
    """Publish the repriced ``fares`` and the price ``changes``. Returns the changes."""
    spark = fares.sparkSession
    table_set = PublishedTableSet(spark, output_folder)
    with table_set.edition() as staging_folder:
        repriced = _cluster_by_fetch_date(quality.reprice_fares(fares, quotes))
        schema = _write_history(repriced, _get_max_id(fares), staging_folder)
        changes = quality.price_changes(
            open_fare_table(spark, staging_folder, schema).read()
        )
        changes.write.parquet(table_path(staging_folder, "changes"))
    return table_set.read("changes", changes.schema)


def clean_and_report(
    fares: DataFrame, quotes: DataFrame, output_folder: str
) -> DataFrame:
    """Reprice and deduplicate fares, and return each route's demand signal before and after.

    Publishes the cleaned ``fares``, the ``removed`` ids and the price ``changes``.
    """
    spark = fares.sparkSession
    table_set = PublishedTableSet(spark, output_folder)
    delta = demand_delta(*map(pool_at, _COMPARED_HORIZONS))
    raw_pivot = pivot_by_horizon(
        fares, ROUTE, _COMPARED_HORIZONS, F.max("id").alias("id")
    )
    raw_demand = stage(raw_pivot.select(*ROUTE, "id", delta.alias("raw_delta_pct")))
    with temporary_folder(spark) as folder, table_set.edition() as staging_folder:
        stage_repriced = partial(_stage_repriced, quotes=quotes, folder=folder)
        unique, candidates = quality.split_duplicate_candidates(
            fares, folder, stage_repriced
        )
        max_id = _get_max_id(raw_demand)
        schema = _write_deduplicated(
            unique, candidates, max_id, staging_folder, "repriced", by_day=False
        )
        quality.price_changes(unique.unionByName(candidates)).write.parquet(
            table_path(staging_folder, "changes")
        )

    counts = {
        "n_kept": count("*"),
        "n_removed": F.sum(col("n_copies") - 1),
        "n_repriced": count_if("repriced"),
    }
    cleaned = open_fare_table(spark, table_set.current_folder(), schema).read()
    return (
        pivot_by_horizon(
            cleaned,
            ROUTE,
            _COMPARED_HORIZONS,
            *(expr.alias(name) for name, expr in counts.items())
        )
        .select(
            *ROUTE,
            *counts,
            *horizon_columns(_COMPARED_HORIZONS, "avg"),
            delta.alias("delta_pct")
        )
        .join(raw_demand.drop("id"), list(ROUTE))
    )
