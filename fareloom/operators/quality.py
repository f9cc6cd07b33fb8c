"""Data quality checks, deduplication and repricing for the stored fare history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import VariantType

from fareloom.functions import optimizer_barrier, documents, row_hash, text
from fareloom.functions.dates import month_start
from fareloom.functions.money import round_to_cents
from fareloom.operators.currency import with_historical_rate
from fareloom.operators.history import (
    price_pool,
    roll_up,
    filter_priced,
    with_fetch_date,
)
from fareloom.operators.routes import get_listed_routes, regional_totals
from fareloom.scale.lookup import join_lookup
from fareloom.scale.sieve import MAYBE_DUPLICATE, StageAll, split_duplicates_by_hash
from fareloom.scale.sizing import (
    is_broadcastable,
    stage_for_reuse,
    repartition_if_small,
)
from fareloom.settings import HOME_CURRENCY, HORIZONS
from fareloom.sources.schemas import FARES, PROVENANCE, ROUTE, build_schema

_CONTENT_COLUMNS = [name for name in FARES.names if name != "id"]
_PRICE_COLUMNS = ("price_total", "price_base")


def audit_fares(
    fares: DataFrame, routes: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count, per day, the fares that fail each data quality check and those that pass them all."""
    price = col("price_total")
    violations = {
        "n_no_price": price.isNull(),
        "n_zero_price": price.eqNullSafe(0),
        "n_base_differs": ~price.eqNullSafe(col("price_base")),
        "n_not_usd": ~col("currency").eqNullSafe(HOME_CURRENCY),
        "n_no_airline": coalesce("airline", lit("")) == "",
        "n_odd_horizon": ~col("days_ahead").isin(*horizons),
        "n_date_mismatch": datediff("departure_date", "fetch_date")
        != col("days_ahead"),
        "n_unlisted": col("listed").isNull(),
    }
    return (
        join_lookup(with_fetch_date(fares), get_listed_routes(routes), ROUTE)
        .groupBy("fetch_date")
        .agg(
            count("*").alias("n_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
            count_if(~greatest(*violations.values())).alias("n_clean"),
        )
    )


def misspelled_routes(history: DataFrame, routes: DataFrame) -> DataFrame:
    """Find unlisted routes that match a listed route after normalizing case and whitespace.

    Reports join on exact codes, so the fares counted here are missing from their route and region.
    The typo may also be in the route list. If several entries match, the latest one is used.
    """
    normalized_key = array(*map(text.airport_code, ROUTE)).alias("plain")
    listed_codes = [col(code).alias(f"listed_{code}") for code in ROUTE]
    latest_entry = max_by(struct(*listed_codes, "region"), "route_ord").alias("entry")
    return (
        roll_up(history, *ROUTE)
        .join(routes, list(ROUTE), "anti")
        .select("*", normalized_key)
        .join(routes.groupBy(normalized_key).agg(latest_entry), "plain")
        .select(*ROUTE, "entry.*", col("n_rows").alias("n_fares"), "last_fetch")
    )


def _get_provenance_columns(fares: DataFrame) -> list[str]:
    return [name for name in PROVENANCE.names if name in fares.columns]


def split_duplicate_candidates(
    fares: DataFrame, scratch_dir: str, stage_all: StageAll | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split fares into known-unique rows and duplicate candidates for ``copy_sets`` to compare.

    Price columns are excluded from the hash, so the split stays valid after repricing. A small
    history is not worth splitting, so all its rows are candidates. Both DataFrames are readable
    as long as ``scratch_dir`` exists. For ``stage_all``, see ``split_duplicates_by_hash``.
    """
    if is_broadcastable(fares.select(FARES.names)):
        if stage_all is not None:
            fares = stage_all(fares.withColumn(MAYBE_DUPLICATE, lit(True)))
        return fares.limit(0), fares
    offer_hash = row_hash(
        *(name for name in _CONTENT_COLUMNS if name not in _PRICE_COLUMNS)
    )
    return split_duplicates_by_hash(fares, offer_hash, scratch_dir, stage_all)


def sets_of_one(fares: DataFrame, *carried: str) -> DataFrame:
    """Project known-unique fares to the ``copy_sets`` output schema without a shuffle."""
    n_copies = lit(1).cast("long").alias("n_copies")
    last_id = col("id").alias("last_id")
    return fares.select(
        *FARES.names, *_get_provenance_columns(fares), *carried, n_copies, last_id
    )


def copy_sets(fares: DataFrame, *carried: str) -> DataFrame:
    """Deduplicate fares that differ only in id, adding ``n_copies`` and ``last_id`` per group.

    The fare with the lowest id is kept and supplies any provenance and ``carried`` columns.
    """
    first_values = {
        name: min_by(name, "id").alias(name)
        for name in (*_get_provenance_columns(fares), *carried)
    }
    groups = fares.groupBy(_CONTENT_COLUMNS).agg(
        F.min("id").alias("id"),
        count("*").alias("n_copies"),
        F.max("id").alias("last_id"),
        *first_values.values(),
    )
    return groups.select(*FARES.names, *first_values, "n_copies", "last_id")


def removed_copies(fares: DataFrame, sets: DataFrame) -> DataFrame:
    """Map the ``id`` of each duplicate dropped by ``copy_sets`` to its surviving ``kept_id``.

    Most duplicates come in pairs, where both ids are already known. Only larger groups are joined
    back to the history, and a group's ids are never collected in one place.
    """
    n_copies = col("n_copies")
    kept_id = col("id").alias("kept_id")
    pair_duplicates = sets.filter(n_copies == 2).select(
        col("last_id").alias("id"), kept_id
    )
    # Use a struct as the join key for null-safe equality; plain join keys never match on null.
    join_key = struct(*_CONTENT_COLUMNS).alias("content")
    large_groups = stage_for_reuse(sets.filter(n_copies > 2).select(join_key, kept_id))
    members = join_lookup(
        fares.select("id", join_key), large_groups, ["content"], "inner"
    )
    return pair_duplicates.unionByName(
        members.filter(col("id") != col("kept_id")).drop("content")
    )


def _with_audit_fields(fares: DataFrame, *fields: str) -> DataFrame:
    """Parse ``raw_offer`` fields into an ``audit`` struct of variants, null if parsing fails."""
    schema = build_schema(**dict.fromkeys(fields, VariantType()))
    audit = documents.parse_json_object(documents.nan_as_null("raw_offer"), schema)
    return repartition_if_small(fares, "id").withColumn(
        "audit", optimizer_barrier(audit)
    )


def _with_original_price(fares: DataFrame) -> DataFrame:
    """Add each fare's fetch date, raw price string and source currency."""
    return (
        _with_audit_fields(with_fetch_date(fares), "price_raw")
        .withColumn("price_raw", documents.json_string(col("audit.price_raw")))
        .withColumn("source_currency", text.price_currency("price_raw"))
        .drop("audit")
    )


def decode_raw_offers(fares: DataFrame) -> DataFrame:
    """Parse each fare's ``raw_offer`` JSON and duration string into typed columns."""
    audit = col("audit")
    return _with_audit_fields(
        fares, "price_raw", "price_usd", "is_best", "departure"
    ).select(
        "id",
        audit.isNotNull().alias("readable"),
        documents.json_string(audit["price_raw"]).alias("price_raw"),
        documents.json_number(audit["price_usd"]).alias("price_usd"),
        documents.json_boolean(audit["is_best"]).alias("is_best"),
        text.clock_minute(documents.json_string(audit["departure"])).alias(
            "departure_minute"
        ),
        text.duration_minutes("duration").alias("duration_minutes"),
    )


def currency_exposure(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute each source currency's share of total fare value per region and month."""
    fares_with_currency = (
        _with_original_price(filter_priced(fares))
        .fillna({"source_currency": "unknown"})
        .withColumn("month_start", month_start("fetch_date"))
    )
    keys = ("month_start", "source_currency")
    monthly_total = F.sum("sum_cents").over(Window.partitionBy("region", "month_start"))
    return roll_up(
        regional_totals(fares_with_currency, routes, *keys), "region", *keys
    ).select(
        "region",
        *keys,
        "n_prices",
        price_pool().mean.alias("avg_price"),
        try_divide("sum_cents", monthly_total).alias("value_share"),
    )


def reprice_fares(fares: DataFrame, quotes: DataFrame, *carried: str) -> DataFrame:
    """Recompute each fare's price from its raw price string at the fetch date's exchange rate.

    Fares without a parsable price or a rate pass through unchanged. ``repriced`` flags the changed
    rows, and ``old_price``, ``source_currency`` and ``rate`` describe the change. Input columns
    outside the stored schema are dropped unless listed in ``carried``.
    """
    old_price = col("price_total")
    new_price = col("new_price")
    is_repriced = col("repriced")
    columns = [*FARES.names, *_get_provenance_columns(fares), *carried]
    return (
        with_historical_rate(_with_original_price(fares.select(columns)), quotes)
        .withColumn("new_price", text.price_amount("price_raw") * col("rate"))
        .withColumn("new_price", round_to_cents(new_price))
        .withColumn(
            "repriced", new_price.isNotNull() & ~new_price.eqNullSafe(old_price)
        )
        .withColumns(
            {
                "old_price": when(is_repriced, old_price),
                "price_total": when(is_repriced, new_price).otherwise(old_price),
                "price_base": when(is_repriced, new_price).otherwise(col("price_base")),
            }
        )
        .select(*columns, "repriced", "old_price", "source_currency", "rate")
    )


def price_changes(repriced_fares: DataFrame) -> DataFrame:
    """Return the old and new price of each fare changed by ``reprice_fares``."""
    return repriced_fares.filter("repriced").select(
        "id",
        "source_currency",
        "rate",
        "old_price",
        col("price_total").alias("new_price"),
    )


def corrections_by_day(
    repriced_fares: DataFrame, drop_copies: bool = True
) -> DataFrame:
    """Count total, repriced and duplicate fares per day in the output of ``reprice_fares``.

    Fares are compared by a 128-bit hash, so finding the affected days shuffles no string columns.
    """
    content_hashes = [row_hash(lit(salt), *_CONTENT_COLUMNS) for salt in range(2)]
    n_kept = count_distinct(*content_hashes) if drop_copies else count("*")
    return (
        with_fetch_date(repriced_fares)
        .groupBy("fetch_date")
        .agg(
            count("*").alias("n_fares"),
            count_if("repriced").alias("n_repriced"),
            (count("*") - n_kept).alias("n_removed"),
        )
    )
