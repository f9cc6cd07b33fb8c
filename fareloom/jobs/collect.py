"""Collection job: ingest landed responses as fares and log rows, exactly once.

A request is complete once it appears in the log, which is written last. Every other table appends
only the requests it does not already contain. Ingestion is therefore idempotent: redelivered
responses add nothing, and a rerun completes a batch that was interrupted between two writes.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    zeroifnull,
)

from fareloom.functions.money import demand_delta
from fareloom.jobs.transfer import quarantine_lines
from fareloom.operators import landing, offers
from fareloom.operators.currency import convert_to_usd, resolve_fx_rates
from fareloom.operators.history import (
    pivot_by_horizon,
    horizon_columns,
    pool_at,
    with_fetch_date,
)
from fareloom.operators.monitoring import compute_store_growth
from fareloom.scale.ordered import stage_with_row_numbers
from fareloom.scale.sizing import sort_with_parallelism
from fareloom.settings import BASE_HORIZON, DEFAULT_RULES, NEAR_HORIZON, IngestRules
from fareloom.sources.commits import AppendTable, added_after
from fareloom.sources.folders import stage, temporary_folder
from fareloom.sources.schemas import REQUESTS, RESPONSES, ROUTE
from fareloom.sources.store import FareStore, RowPositions
from fareloom.sources.tables import Tables

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionStats:
    """Counts of logged requests, saved fares and unparseable prices for one batch."""

    n_requests: int = 0
    n_saved: int = 0
    n_unparseable: int = 0


def _filter_new_requests(
    table: AppendTable, requests: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the requests not yet in a table, scanning only the given days' partitions."""
    if not table.commits():
        return requests
    existing_ids = table.read(days).select("request_id").distinct()
    return requests.join(existing_ids, "request_id", "anti")


def _compute_collection_stats(requests: DataFrame) -> CollectionStats:
    """Aggregate condensed requests, raising ``ValueError`` if a required column contains nulls."""
    *totals, n_incomplete = requests.agg(
        count("*"),
        zeroifnull(F.sum("n_records")),
        zeroifnull(F.sum(array_size("unparseable"))),
        count_if(greatest(*map(isnull, REQUESTS.names))),
    ).first()
    if n_incomplete:
        raise ValueError(
            f"{n_incomplete} requests lack one of {', '.join(REQUESTS.names)}"
        )
    return CollectionStats(*totals)


def ingest(
    responses: DataFrame,
    run_rates: DataFrame | None,
    store: FareStore,
    rules: IngestRules = DEFAULT_RULES,
    fetch_dates: DataFrame | None = None,
) -> CollectionStats:
    """Write the fares and the outcome of each request that the store has not logged yet.

    New ids are greater than all existing ids and follow request and offer order. The condensed
    requests are sorted, numbered and staged once; both fares and log are written from that result.
    Passing a small ``fetch_dates`` DataFrame with every ``fetch_date`` in the responses avoids an
    extra scan of them.
    """
    incoming = with_fetch_date(responses.select(RESPONSES.names))
    has_commits = store.fares.commits() or store.log.commits()
    fetch_dates = incoming if fetch_dates is None else fetch_dates
    date_rows = (
        fetch_dates.select("fetch_date").distinct().collect() if has_commits else []
    )
    days = [row.fetch_date for row in date_rows]
    new_requests = _filter_new_requests(
        store.log,
        offers.deduplicate_requests(offers.condense_responses(incoming, rules)),
        days,
    )

    with temporary_folder(responses.sparkSession) as folder:
        requests, n_requests = stage_with_row_numbers(
            sort_with_parallelism(new_requests, "request_id"), "place", folder
        )
        stats = _compute_collection_stats(requests)
        row_number = col("place")

        priced_offers = offers.get_priced_offers(
            offers.explode_condensed_offers(
                _filter_unsaved_requests(store, requests, days)
            )
        )
        fares = offers.build_fare_records(
            convert_to_usd(priced_offers, run_rates, rules.fallback_rates)
        )
        fare_position = (row_number - 1) * rules.max_offers + col("offer_pos") + 1
        store.append_fares(
            fares, RowPositions(fare_position, n_requests * rules.max_offers)
        )

        if stats.n_unparseable:
            unparseable_table = store.unparseable_prices
            unparseable = requests.select(
                "request_id", "fetch_date", inline("unparseable")
            )
            unparseable_table.append(
                _filter_new_requests(unparseable_table, unparseable, days)
            )
            logger.warning(
                "%d unreadable prices: see %s",
                stats.n_unparseable,
                unparseable_table.path,
            )

        store.append_fetch_log(
            offers.build_fetch_log(requests), RowPositions(row_number, n_requests)
        )

    logger.info("saved %d fares from %d requests", stats.n_saved, n_requests)
    return stats


def _filter_unsaved_requests(
    store: FareStore, requests: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the requests with no stored fares: all of them, unless a previous run was interrupted.

    The overlap check compares only ids, so the common case avoids shuffling the flight data.
    """
    existing_ids = store.fares.read(days).select("request_id")
    if not days or existing_ids.join(requests, "request_id", "semi").isEmpty():
        return requests
    return _filter_new_requests(store.fares, requests, days)


def collect_fares(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    rules: IngestRules = DEFAULT_RULES,
) -> CollectionStats:
    """Ingest a data folder's responses into a store, using each run's FX rates.

    Raises ``ValueError`` before writing anything if an input file is missing a column.
    """
    tables = Tables(spark, input_folder, strict=True)
    run_rates = resolve_fx_rates(tables.runs, tables.fx_quotes, rules.fallback_rates)
    return ingest(tables.responses, run_rates, FareStore(spark, store_folder), rules)


def ingest_landed_lines(
    tables: Tables,
    store_folder: str,
    rules: IngestRules = DEFAULT_RULES,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Validate raw JSON lines, by default ``tables.landed_lines``, and ingest them into a store.

    Invalid lines are quarantined, and only the first valid line per request is used. Returns the
    total and newly added counts of the fares and log tables per route and horizon.
    """
    tables, store = replace(tables, strict=True), FareStore(tables.spark, store_folder)
    lines = tables.landed_lines if lines is None else lines
    run_rates = resolve_fx_rates(tables.runs, tables.fx_quotes, rules.fallback_rates)
    high_water_marks = store.fares.id_ceiling(), store.log.id_ceiling()
    with temporary_folder(tables.spark) as folder:
        classified = landing.classify_lines(
            stage(landing.parse_landed_lines(lines), folder)
        )
        quarantine_lines(classified.filter(isnull("response")), store.line_quarantine)
        responses = classified.filter(col("verdict") == landing.OK).select("response.*")
        ingest(responses, run_rates, store, rules)
    return compute_store_growth(store.fares.read(), store.log.read(), *high_water_marks)


def collect_and_report(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    rules: IngestRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily collection, then return each route's demand signal over all stored fares."""
    table = FareStore(spark, store_folder).fares
    is_new = added_after(table.id_ceiling())
    collect_fares(spark, input_folder, store_folder, rules)

    horizons = (NEAR_HORIZON, BASE_HORIZON)
    counts = (count_if(is_new).alias("n_new"), count("*").alias("n_total"))
    return pivot_by_horizon(table.read(), ROUTE, horizons, *counts).select(
        *ROUTE,
        "n_new",
        "n_total",
        *horizon_columns(horizons, "avg"),
        demand_delta(*map(pool_at, horizons)).alias("delta_pct"),
    )
