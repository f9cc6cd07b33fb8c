"""Transformations from search responses to priced offers, fare records and request outcomes.

A response contains every attempt for its request, so the offer cap and attempt selection are
applied within the row. The only shuffle is for deduplicating requests, and it uses partial
aggregation to combine duplicates on the map side.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    flatten,
    get,
    lit,
    nullifzero,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from fareloom.functions import text
from fareloom.functions.money import PricePool, to_cents
from fareloom.settings import (
    DEFAULT_RULES,
    FETCH_MODES,
    HOME_CURRENCY,
    MAX_OFFERS,
    IngestRules,
)
from fareloom.sources import schemas
from fareloom.sources.schemas import REQUESTS, ROUTE, SERIES

OFFER_KEY = ("request_id", "attempt_pos", "offer_pos")

# Reject reasons for an offer's price.
MISSING = "missing"
UNPARSEABLE = "unparseable"


def _has_usable_price(flight: Column) -> Column:
    return text.is_valid_price(flight["price"])


def _size_or_zero(items: Column) -> Column:
    return zeroifnull(array_size(items))


def _winning_attempt() -> Column:
    return get("attempts", "winner_pos")


def deduplicate_requests(responses: DataFrame) -> DataFrame:
    """Keep one response per ``request_id``. Duplicates are identical, so any one can be kept."""
    return responses.dropDuplicates(["request_id"])


def cap_offers(responses: DataFrame, max_offers: int = MAX_OFFERS) -> DataFrame:
    """Keep the first ``max_offers`` offers of each attempt, in source order and regardless of price."""

    def truncate_flights(attempt: Column) -> Column:
        return attempt.withField("flights", F.slice(attempt["flights"], 1, max_offers))

    return responses.withColumn("attempts", transform("attempts", truncate_flights))


def select_source_mode(
    responses: DataFrame,
    modes: Sequence[str] = FETCH_MODES,
    max_offers: int = MAX_OFFERS,
) -> DataFrame:
    """Add ``winner_pos``, the position of the attempt that supplies a request's fares.

    Attempts are prioritized by the order of ``modes``, then by array position. The first with a
    usable price within the offer cap is selected; the position is null if there is none.
    """

    def get_mode_if_usable(attempt: Column) -> Column:
        capped_offers = F.slice(attempt["flights"], 1, max_offers)
        return when(exists(capped_offers, _has_usable_price), attempt["fetch_mode"])

    mode_positions = [
        nullifzero(array_position("usable_modes", mode)) for mode in modes
    ]
    return (
        responses.withColumn("usable_modes", transform("attempts", get_mode_if_usable))
        .withColumn("winner_pos", (coalesce(*mode_positions) - 1).cast("int"))
        .drop("usable_modes")
    )


def select_winning_attempts(
    responses: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``winner_pos`` to each response and apply the offer cap to its attempts."""
    resolved_responses = select_source_mode(responses, rules.modes, rules.max_offers)
    return cap_offers(resolved_responses, rules.max_offers)


def _explode_flights(attempts: DataFrame) -> DataFrame:
    passthrough_columns = [
        name for name in attempts.columns if name not in ("attempt", "attempts")
    ]
    return attempts.select(
        *passthrough_columns,
        "attempt.fetch_mode",
        posexplode("attempt.flights").alias("offer_pos", "flight")
    ).select(*passthrough_columns, "fetch_mode", "offer_pos", "flight.*")


def explode_all_offers(responses: DataFrame) -> DataFrame:
    """Return one row per flight of every attempt, with its fetch mode and both array positions."""
    return _explode_flights(
        responses.select("*", posexplode("attempts").alias("attempt_pos", "attempt"))
    )


def explode_winning_offers(resolved_responses: DataFrame) -> DataFrame:
    """Like ``explode_all_offers``, but only for the winning attempt of each request."""
    winning_attempts = resolved_responses.withColumn("attempt", _winning_attempt())
    return _explode_flights(
        winning_attempts.withColumnRenamed("winner_pos", "attempt_pos")
    )


def parse_offer_prices(offers: DataFrame) -> DataFrame:
    """Parse each offer's price string into a currency and amount, or set a ``reject_reason``.

    ``currency_assumed`` flags prices read as dollars for lack of a currency code, even with a euro sign.
    """
    reason = when(col("price").isNull(), MISSING).when(
        col("amount").isNull(), UNPARSEABLE
    )
    return offers.withColumns(
        {
            "source_currency": text.price_currency("price"),
            "currency_assumed": ~text.states_currency("price"),
            "amount": text.price_amount("price"),
        }
    ).withColumn("reject_reason", reason)


def get_priced_offers(offers: DataFrame) -> DataFrame:
    """Return the offers with a usable price, with the price parsed."""
    return parse_offer_prices(offers.filter(text.is_valid_price("price"))).drop(
        "reject_reason"
    )


def get_rejected_offers(offers: DataFrame) -> DataFrame:
    """Return the offers without a usable price, with their ``reject_reason``."""
    return parse_offer_prices(
        offers.filter(~text.is_valid_price("price").eqNullSafe(True))
    )


def build_fare_records(converted_offers: DataFrame) -> DataFrame:
    """Add all stored fare columns except ``id`` to currency-converted offers.

    ``raw_offer`` keeps the original price string, so a fare can be audited or repriced later.
    """
    offers = converted_offers.fillna(
        {
            "name": "",
            "departure": "",
            "arrival": "",
            "duration": "",
            "stops": "0",
            "is_best": False,
        }
    ).withColumns({"stops": text.parse_count("stops"), "price_raw": col("price")})
    raw_offer = struct(
        "name",
        "price_raw",
        "price_usd",
        "departure",
        "arrival",
        "duration",
        "stops",
        "is_best",
    )
    return offers.withColumns(
        {
            "airline": col("name"),
            "price_total": col("price_usd"),
            "price_base": col("price_usd"),
            "currency": lit(HOME_CURRENCY),
            "raw_offer": to_json(raw_offer, {"ignoreNullFields": "false"}),
        }
    )


def _count_usable_offers() -> Column:
    return _size_or_zero(F.filter(_winning_attempt()["flights"], _has_usable_price))


def with_outcome(resolved_responses: DataFrame) -> DataFrame:
    """Add each request's ``winning_mode`` and its fare count as ``n_records``."""
    return resolved_responses.withColumns(
        {
            "winning_mode": _winning_attempt()["fetch_mode"],
            "n_records": _count_usable_offers(),
        }
    )


def _unparseable_prices() -> Column:
    """Collect the position and text of each non-null, unparseable price across all attempts."""

    def collect_from_attempt(attempt: Column, attempt_pos: Column) -> Column:
        def describe_if_unparseable(flight: Column, offer_pos: Column) -> Column:
            fields = {
                "attempt_pos": attempt_pos,
                "offer_pos": offer_pos,
                "price": flight["price"],
            }
            error_record = struct(
                *[value.alias(name) for name, value in fields.items()]
            )
            return when(~_has_usable_price(flight), error_record)

        return array_compact(transform(attempt["flights"], describe_if_unparseable))

    return flatten(array_compact(transform("attempts", collect_from_attempt)))


def condense_responses(
    responses: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Reduce each response to its outcome, winning ``flights`` and ``unparseable`` prices for ingest.

    Unselected attempts and offers beyond the cap are dropped here, before any shuffle.
    """
    derived_columns = {
        "flights": _winning_attempt()["flights"],
        "unparseable": _unparseable_prices(),
    }
    outcomes = with_outcome(select_winning_attempts(responses, rules))
    return outcomes.withColumns(derived_columns).drop("attempts", "winner_pos")


def explode_condensed_offers(requests: DataFrame) -> DataFrame:
    """Explode condensed requests into one row per flight of the winning attempt."""
    flights = requests.select("*", posexplode("flights").alias("offer_pos", "flight"))
    return flights.select("*", "flight.*").drop("flight", "flights", "unparseable")


def compute_request_outcomes(
    responses: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the outcome of each request. Offers are reduced to a count before deduplication."""
    outcomes = with_outcome(select_winning_attempts(responses, rules))
    return outcomes.select(*REQUESTS.names, "winning_mode", "n_records").distinct()


def build_fetch_log(outcomes: DataFrame) -> DataFrame:
    """Add the fetch log's ``route``, ``status`` and ``message`` columns to each outcome."""
    mode = col("winning_mode")
    return outcomes.withColumns(
        {
            "route": text.logged_route_name(),
            "status": when(mode.isNull(), schemas.ERROR).otherwise(schemas.SUCCESS),
            "message": coalesce(
                concat(lit(schemas.MODE_PREFIX), mode), lit(schemas.FAILURE_MESSAGE)
            ),
        }
    )


def run_totals(outcomes: DataFrame) -> DataFrame:
    """Count the routes searched, requests made and fares saved per collection run."""
    return outcomes.groupBy("run_id").agg(
        count_distinct(*ROUTE).alias("n_routes"),
        count("*").alias("n_requests"),
        F.sum("n_records").alias("n_saved"),
    )


def ingest_funnel(
    responses: DataFrame, rules: IngestRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per run, the landed offers dropped at each ingest step and the offers saved."""

    def count_flights(predicate: Callable[[Column], Column] | None = None) -> Column:
        def add_flight_count(acc: Column, attempt: Column) -> Column:
            flights = attempt["flights"]
            return acc + _size_or_zero(
                F.filter(flights, predicate) if predicate else flights
            )

        return zeroifnull(aggregate("attempts", lit(0), add_flight_count))

    eligible_attempts = F.filter(
        "attempts", lambda attempt: attempt["fetch_mode"].isin(*rules.modes)
    )
    filtered_responses = (
        responses.withColumn("landed", count_flights())
        .withColumn("attempts", eligible_attempts)
        .withColumn("tried", count_flights())
    )
    step_counts = select_winning_attempts(filtered_responses, rules).select(
        "request_id",
        "run_id",
        "landed",
        "tried",
        count_flights().alias("capped"),
        count_flights(lambda flight: flight["price"].isNotNull()).alias("quoted"),
        count_flights(_has_usable_price).alias("usable"),
        _count_usable_offers().alias("saved"),
    )

    def count_dropped(before_col: str, after_col: str) -> Column:
        return F.sum(col(before_col) - col(after_col))

    return (
        step_counts.distinct()
        .groupBy("run_id")
        .agg(
            F.sum("landed").alias("n_offers"),
            count_dropped("landed", "tried").alias("n_other_mode"),
            count_dropped("tried", "capped").alias("n_over_cap"),
            count_dropped("capped", "quoted").alias("n_missing"),
            count_dropped("quoted", "usable").alias("n_unparseable"),
            count_dropped("usable", "saved").alias("n_superseded"),
            F.sum("saved").alias("n_saved"),
        )
    )


def offer_cap_bias(
    converted_offers: DataFrame, max_offers: int = MAX_OFFERS
) -> DataFrame:
    """Measure, per series, how much the offer cap overstates the lowest fare of a search.

    The cap keeps the first offers, not the cheapest. Pass the winning attempts' uncapped offers,
    converted to dollars. Searches with no positive price within the cap are excluded.
    """
    price = col("price_usd")
    is_within_cap = col("offer_pos") < max_offers
    capped_low = col("kept_low")
    uncapped_low = col("true_low")
    n_requests = count("*")
    capped_pool = PricePool(F.sum(capped_low), n_requests)
    uncapped_pool = PricePool(F.sum(uncapped_low), n_requests)
    return (
        converted_offers.filter(price > 0)
        .groupBy("request_id", *SERIES)
        .agg(
            to_cents(F.min(when(is_within_cap, price))).alias("kept_low"),
            to_cents(F.min(price)).alias("true_low"),
            bool_or(~is_within_cap).alias("was_cut"),
        )
        .dropna(subset="kept_low")
        .groupBy(*SERIES)
        .agg(
            n_requests.alias("n_requests"),
            count_if("was_cut").alias("n_cut"),
            count_if(uncapped_low < capped_low).alias("n_missed"),
            capped_pool.mean.alias("avg_kept_low"),
            uncapped_pool.mean.alias("avg_true_low"),
            capped_pool.percent_change_from(uncapped_pool).alias("overstated_pct"),
        )
    )
