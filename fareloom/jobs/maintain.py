"""Maintenance jobs that keep derived tables up to date."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from fareloom.operators import estimates
from fareloom.operators.history import TOTALS_SCHEMA, as_totals, daily_totals, roll_up
from fareloom.operators.routes import as_route_versions, merge_route_versions
from fareloom.operators.searches import find_pending_searches
from fareloom.sources.changes import (
    ChangeSet,
    Retraction,
    read_changes_since,
    get_source_commit_paths,
)
from fareloom.sources.commits import MergedTable, CommitDirectory, PublishedTableSet
from fareloom.sources.schemas import (
    DATE,
    INT,
    LONG,
    ROUTE_KEY,
    SERIES_KEY,
    STRING,
    build_schema,
)
from fareloom.sources.tables import Position, Tables, get_read_position

ROUTE_TABLE_SCHEMA = build_schema(
    ROUTE_KEY,
    label=STRING,
    region=STRING,
    distance_km=INT,
    first_ord=LONG,
    last_ord=LONG,
)
DAILY_SUMMARY_SCHEMA = build_schema(
    build_schema(fetch_date=DATE), SERIES_KEY, TOTALS_SCHEMA
)

# Placeholder table id for plain files with no commit log. Positions in such a table are row ids.
_PLAIN_TABLE = "plain"


def route_table(spark: SparkSession, table_folder: str) -> MergedTable:
    """Return the route table, which holds the latest entry for each route."""
    return MergedTable(spark, table_folder, ROUTE_TABLE_SCHEMA)


def upsert_routes(entries: DataFrame, table_folder: str) -> None:
    """Idempotently upsert route list entries into a route table."""
    table = route_table(entries.sparkSession, table_folder)
    table.merge(as_route_versions(entries), merge_route_versions)


def daily_summary_table(spark: SparkSession, table_folder: str) -> MergedTable:
    """Return the materialized ``daily_totals``, readable by any operator that takes a ``history``."""
    return MergedTable(spark, table_folder, DAILY_SUMMARY_SCHEMA, "fetch_date")


def refresh_daily_summary(
    fares: DataFrame, table_folder: str, source: CommitDirectory | None = None
) -> Position | None:
    """Incrementally refresh a daily summary from the fares and return its new read position.

    In a store, new fares are detected by commit, regardless of id. Only dates with new or corrected
    fares are rewritten, unless the source table was replaced, which triggers a full rebuild. A plain
    table must be append-only with increasing ids; otherwise ``ValueError`` is raised.
    Totals and position are committed atomically, so an interrupted run cannot double-count fares.
    For ``source``, see ``read_changes_since``.
    """
    table = daily_summary_table(fares.sparkSession, table_folder)
    position = _get_summary_position(table)
    if get_read_position(fares) is not None:
        changes = read_changes_since(fares, position, source=source)
        commit_paths = get_source_commit_paths(changes, position, source)
    else:
        changes = _get_plain_table_changes(fares, position, table)
        commit_paths = []
    if changes.position != position:
        outdated = changes.retraction.covers(col("fetch_date"))
        # Pre-aggregate only when the fares must be staged to discover their date partitions.
        totals = as_totals(changes.rows) if commit_paths else daily_totals(changes.rows)
        totals = totals.select(DAILY_SUMMARY_SCHEMA.names)
        table.merge(
            totals,
            daily_totals,
            outdated=outdated,
            note=changes.position,
            sources=commit_paths,
        )
    return changes.position


def refresh_summary_from_tables(tables: Tables, table_folder: str) -> Position | None:
    """Refresh a summary from a data folder, skipping file listing for already processed commits."""
    position = _get_summary_position(daily_summary_table(tables.spark, table_folder))
    source = CommitDirectory(tables.spark, tables.location("fares"))
    return refresh_daily_summary(tables.fares_since(position), table_folder, source)


def _get_summary_position(summary: MergedTable) -> Position | None:
    metadata = summary.last_note()
    return metadata and Position(*metadata)


def _get_plain_table_changes(
    fares: DataFrame, position: Position | None, summary: MergedTable
) -> ChangeSet:
    is_same_table = position is not None and position.table == _PLAIN_TABLE
    max_id = fares.agg(F.max("id")).first()[0]
    if is_same_table:
        is_new = col("id") > position.commit
        actual, expected = (
            roll_up(history)
            .select(zeroifnull("n_rows"), zeroifnull("sum_cents"))
            .first()
            for history in (fares.filter(~is_new), summary.read())
        )
        if actual[0] != expected[0] or not math.isclose(
            actual[1], expected[1], rel_tol=1e-14
        ):
            raise ValueError(
                f"fares were added, removed or repriced at or below id {position.commit}; "
                "keep them in a store, or start a new summary"
            )
        fares = fares.filter(is_new)
    new_position = None if max_id is None else Position(_PLAIN_TABLE, max_id)
    return ChangeSet(
        Retraction(everything=not is_same_table), fares, fares, new_position
    )


def publish_coverage_sketches(
    fares: DataFrame, routes: DataFrame, output_folder: str
) -> DataFrame:
    """Publish the daily coverage ``sketches`` and return counts estimated from the sketches alone."""
    sketches = {"sketches": estimates.build_coverage_sketches(fares, routes)}
    published = PublishedTableSet(fares.sparkSession, output_folder).publish(sketches)
    return estimates.estimate_coverage_counts(published["sketches"])


def resume_worklist(
    spark: SparkSession, data_folder: str, output_folder: str
) -> DataFrame:
    """Publish the latest run's pending searches as the collector's ``worklist`` and return it."""
    tables = Tables(spark, data_folder)
    worklist = find_pending_searches(tables.response_prices, tables.runs, tables.routes)
    return PublishedTableSet(spark, output_folder).publish({"worklist": worklist})[
        "worklist"
    ]
