"""Plans that validate, clean, summarise, import and export the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from fareloom.functions.money import to_cents, to_dollars
from fareloom.jobs import clean, compact, maintain, transfer
from fareloom.operators import distribution, estimates, landing, quality
from fareloom.sources.folders import create_scratch_folder
from fareloom.sources.schemas import FARES, SERIES
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables
from fareloom.streaming.backfill import N_DELIVERIES, assign_delivery_number

# Number of appends used to write the history before compaction.
N_APPENDS = 8

_FARE_SUMMARY_COLUMNS = ("id", "fetched_at", *SERIES, "price_total")


def audit_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarise, per observation day, the stored fares that violate the reports' assumptions."""
    tables = Tables(spark, data_folder)
    return quality.audit_fares(tables.fares, tables.routes)


def misspelled_routes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find fares that fail to match a configured route only due to padded or lowercase codes."""
    tables = Tables(spark, data_folder)
    return quality.misspelled_routes(tables.fares, tables.routes)


def fare_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find price outliers within each route, such as misparsed or unconverted amounts."""
    return distribution.fare_outliers(Tables(spark, data_folder).fares)


def decode_raw_offers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse each fare's raw JSON and duration string into typed columns."""
    return quality.decode_raw_offers(Tables(spark, data_folder).fares)


def currency_exposure(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each currency's contribution to each region's monthly average fare."""
    tables = Tables(spark, data_folder)
    return quality.currency_exposure(tables.fares, tables.routes)


def dedupe_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate offers that were listed or saved more than once, and count their copies."""
    deduplicated = clean.dedupe_fares(
        Tables(spark, data_folder).fares, create_scratch_folder(spark)
    )
    return deduplicated.select(*_FARE_SUMMARY_COLUMNS, "n_copies")


def reprice_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reconvert fares using the historical FX quotes and return the prices that change."""
    tables = Tables(spark, data_folder)
    return clean.reprice_history(
        tables.fares, tables.fx_quotes, create_scratch_folder(spark)
    )


def clean_and_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report how each route's demand signal changes after repricing and deduplication."""
    tables = Tables(spark, data_folder)
    return clean.clean_and_report(
        tables.fares, tables.fx_quotes, create_scratch_folder(spark)
    )


def sample_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a deterministic sample of 25 fares per route and horizon, with weights."""
    sample = estimates.sample_fares(Tables(spark, data_folder).fares)
    return sample.select(*_FARE_SUMMARY_COLUMNS, "weight")


def approx_coverage_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the approximate distinct count of airline departures per region."""
    tables = Tables(spark, data_folder)
    return maintain.publish_coverage_sketches(
        tables.fares, tables.routes, create_scratch_folder(spark)
    )


def scan_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse the valid rows of the text export into typed fares."""
    fares = landing.scan_fares(Tables(spark, data_folder).fare_export)
    return fares.select("id", "fetched_at", "fetch_date", *FARES.names[2:])


def import_fare_export(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge the text export into a copy of the fare table.

    Returns the stored and imported fares per day and horizon.
    """
    tables = Tables(spark, data_folder)
    folder = create_scratch_folder(spark)
    FareStore(spark, folder).append_fares(tables.fares)
    return transfer.import_fare_export(tables.fare_export, folder)


def export_fare_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the fare history with regions to CSV and read it back."""
    tables = Tables(spark, data_folder)
    folder = create_scratch_folder(spark)
    transfer.export_fare_history(tables.fares, tables.routes, folder)
    return transfer.read_exported_history(spark, folder)


def upsert_routes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the route list in batches and return the resulting route table."""
    routes = Tables(spark, data_folder).routes
    folder = create_scratch_folder(spark)
    batch_col = assign_delivery_number(routes, "route_ord")
    for batch_number in range(N_DELIVERIES):
        maintain.upsert_routes(routes.filter(batch_col == batch_number), folder)
    return maintain.route_table(spark, folder).read()


def refresh_daily_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Refresh the daily summary table as each batch of history is added, then return it."""
    fares = Tables(spark, data_folder).fares.select(FARES.names)
    folder = create_scratch_folder(spark)
    batch_col = assign_delivery_number(fares, "id")
    for batch_number in range(N_DELIVERIES):
        maintain.refresh_daily_summary(fares.filter(batch_col <= batch_number), folder)
    summary = maintain.daily_summary_table(spark, folder).read()
    sum_price = to_dollars("sum_cents").alias("sum_price")
    return summary.select(
        "fetch_date", *SERIES, "n_rows", "n_prices", sum_price, "min_price", "max_price"
    )


def compact_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Append the history in batches, compact it and return fare and file statistics per day."""
    fares = Tables(spark, data_folder).fares
    store = FareStore(spark, create_scratch_folder(spark))
    batch_col = assign_delivery_number(fares, "id", N_APPENDS)
    for batch_number in range(N_APPENDS):
        store.append_fares(fares.filter(batch_col == batch_number))
    stats_before = compact.list_files_by_day(store.fares)
    compact.compact(store.fares)
    file_stats = spark.createDataFrame(
        [
            (date.fromisoformat(day), stats_before[day].count, *stats_after)
            for day, stats_after in compact.list_files_by_day(store.fares).items()
        ],
        "fetch_date date, files_before long, files_after long, bytes_after long",
    )
    fares_by_day = store.fares.read().groupBy("fetch_date")
    return fares_by_day.agg(
        count("*").alias("n_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        count("price_total").alias("n_prices"),
        to_dollars(zeroifnull(F.sum(to_cents("price_total")))).alias("sum_price"),
    ).join(file_stats, "fetch_date")
