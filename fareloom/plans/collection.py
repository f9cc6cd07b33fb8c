"""Plans for fare collection, from search planning through ingestion into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.jobs import collect, maintain, transfer
from fareloom.operators import currency, landing, offers, searches
from fareloom.operators.offers import OFFER_KEY
from fareloom.sources.folders import create_scratch_folder
from fareloom.sources.schemas import FARES, FETCH_LOG, FLIGHT, REQUESTS, ROUTE
from fareloom.sources.store import FareStore
from fareloom.sources.tables import Tables


def _load_capped_offers(tables: Tables) -> DataFrame:
    return offers.explode_all_offers(
        offers.deduplicate_requests(offers.cap_offers(tables.response_prices))
    )


def build_search_grid(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the searches required for each run: every listed route at every horizon."""
    tables = Tables(spark, data_folder)
    return searches.build_search_grid(tables.runs, tables.routes)


def resume_worklist(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the searches the latest run must still make or retry after an interruption."""
    return maintain.resume_worklist(spark, data_folder, create_scratch_folder(spark))


def validate_landed_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Validate the landed lines, quarantine invalid ones and return each line's result."""
    lines = Tables(spark, data_folder, strict=True).landed_lines
    return transfer.validate_landed_lines(lines, create_scratch_folder(spark))[
        "verdicts"
    ]


def scan_offers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract every offer from the landed JSON lines, with its request, fetch mode and position."""
    scanned_offers = landing.scan_offers(Tables(spark, data_folder).landed_lines).offers
    return scanned_offers.select(
        "line_id",
        "attempt_pos",
        "offer_pos",
        *REQUESTS.names,
        "fetch_mode",
        *FLIGHT.names
    )


def cap_offers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the offers considered for ingestion: the first ten of each attempt."""
    return _load_capped_offers(Tables(spark, data_folder)).select(
        *OFFER_KEY, "fetch_mode", "price"
    )


def parse_offer_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse each capped offer's price string into a currency and amount, or a rejection reason."""
    parsed_offers = offers.parse_offer_prices(
        _load_capped_offers(Tables(spark, data_folder))
    )
    return parsed_offers.select(
        *OFFER_KEY,
        "price",
        "source_currency",
        "currency_assumed",
        "amount",
        "reject_reason"
    )


def select_source_mode(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the validly priced offers from the attempt selected for each request."""
    selected = offers.select_winning_attempts(
        Tables(spark, data_folder).response_prices
    )
    priced_offers = offers.get_priced_offers(
        offers.explode_winning_offers(offers.deduplicate_requests(selected))
    )
    return priced_offers.select(*OFFER_KEY, "fetch_mode", "price")


def resolve_fx_rates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Resolve the USD exchange rate per run and currency, flagged as live or fallback."""
    tables = Tables(spark, data_folder)
    return currency.resolve_fx_rates(tables.runs, tables.fx_quotes)


def convert_to_usd(spark: SparkSession, data_folder: str) -> DataFrame:
    """Convert each validly priced offer to USD at its run's rate, flagging missing rates."""
    priced_offers = offers.get_priced_offers(
        _load_capped_offers(Tables(spark, data_folder))
    )
    return currency.convert_to_usd(
        priced_offers, resolve_fx_rates(spark, data_folder)
    ).select(
        *OFFER_KEY, "source_currency", "amount", "rate", "rate_missing", "price_usd"
    )


def build_fare_records(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build fare records from the selected offers, using fallback exchange rates."""
    selected = offers.deduplicate_requests(
        offers.select_winning_attempts(Tables(spark, data_folder).responses)
    )
    usd_offers = currency.convert_to_usd(
        offers.get_priced_offers(offers.explode_winning_offers(selected))
    )
    offer_columns = FARES.names[FARES.names.index("airline") :]
    return offers.build_fare_records(usd_offers).select(
        "request_id", "offer_pos", *offer_columns
    )


def build_fetch_log(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build each request's log entry: its fetch mode and fare count, or that all modes failed."""
    outcomes = offers.compute_request_outcomes(
        Tables(spark, data_folder).response_prices
    )
    log_columns = [name for name in FETCH_LOG.names if name != "id"]
    return offers.build_fetch_log(outcomes).select("request_id", *log_columns)


def run_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the routes searched, requests made and fares saved per run."""
    return offers.run_totals(
        offers.compute_request_outcomes(Tables(spark, data_folder).response_prices)
    )


def ingest_funnel(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the landed offers dropped at each ingestion stage, per run."""
    return offers.ingest_funnel(Tables(spark, data_folder).response_prices)


def offer_cap_bias(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure how often, and by how much, the ten-offer cap misses the lowest fare."""
    requests = offers.deduplicate_requests(Tables(spark, data_folder).response_prices)
    priced_offers = offers.get_priced_offers(
        offers.explode_winning_offers(offers.select_source_mode(requests))
    )
    run_rates = resolve_fx_rates(spark, data_folder)
    return offers.offer_cap_bias(currency.convert_to_usd(priced_offers, run_rates))


def append_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the fare history into a new date-partitioned table and read it back."""
    store = FareStore(spark, create_scratch_folder(spark))
    store.append_fares(Tables(spark, data_folder).fares)
    return store.fares.read().select(*FARES.names, "fetch_date")


def append_fetch_log(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the fetch log into a new table and read it back with defaults filled in."""
    store = FareStore(spark, create_scratch_folder(spark))
    store.append_fetch_log(Tables(spark, data_folder).fetch_log)
    return store.log.read().select(*FETCH_LOG.names, "fetch_date")


def collect_fares(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest the responses into an empty store with the collection job and return its fares."""
    store_dir = create_scratch_folder(spark)
    collect.collect_fares(spark, data_folder, store_dir)
    search_columns = ("fetched_at", *ROUTE, "departure_date", "days_ahead")
    offer_columns = ("airline", "price_total", "duration", "stops")
    return (
        FareStore(spark, store_dir)
        .fares.read()
        .select("request_id", "offer_pos", *search_columns, *offer_columns)
    )


def collect_and_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest the responses into a copy of the history and return each route's demand signal."""
    store_dir = create_scratch_folder(spark)
    FareStore(spark, store_dir).append_fares(Tables(spark, data_folder).fares)
    return collect.collect_and_report(spark, data_folder, store_dir)


def ingest_landed_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest the JSON lines into a copied store; count old and new rows per route and horizon."""
    tables = Tables(spark, data_folder)
    store_dir = create_scratch_folder(spark)
    FareStore(spark, store_dir).load(tables.fares, tables.fetch_log)
    return collect.ingest_landed_lines(tables, store_dir)
