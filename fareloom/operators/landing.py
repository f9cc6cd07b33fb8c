"""Parsing and validation of raw text input: landed JSON lines and historical fare exports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    forall,
    least,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import VariantType

from fareloom.functions import optimizer_barrier, text
from fareloom.functions.documents import (
    is_object,
    is_string_or_null,
    json_string,
    parse_json_object,
)
from fareloom.operators.history import with_fetch_date
from fareloom.operators.offers import explode_all_offers
from fareloom.scale.lookup import join_lookup
from fareloom.scale.sizing import repartition_if_small
from fareloom.sources.schemas import (
    BOOLEAN,
    FARES,
    FLIGHT,
    INT,
    LONG,
    REQUESTS,
    RESPONSES,
    ROUTE,
    STRING,
    build_attempts_type,
    build_schema,
)

# Validation statuses of a landed line, stored in the ``verdict`` column.
BLANK = "blank"
MALFORMED = "malformed"
INVALID = "invalid"
DUPLICATE = "repeat"
OK = "ok"

# String fields are declared as variants to preserve their JSON type for validation.
_VARIANT = VariantType()
_FLIGHT_STRING_FIELDS = [field.name for field in FLIGHT if field.dataType == STRING]
_PAYLOAD_SCHEMA = build_schema(
    request_id=LONG,
    run_id=LONG,
    fetched_at=_VARIANT,
    origin=_VARIANT,
    destination=_VARIANT,
    departure_date=_VARIANT,
    days_ahead=INT,
    attempts=build_attempts_type(
        build_schema(**dict.fromkeys(_FLIGHT_STRING_FIELDS, _VARIANT), is_best=BOOLEAN),
        _VARIANT,
    ),
)

_EXPORT_PARSERS = {
    "fetched_at": text.parse_timestamp,
    "departure_date": text.parse_date,
    "days_ahead": text.parse_count,
    "price_total": text.parse_decimal,
    "price_base": text.parse_decimal,
    "stops": text.parse_count,
}


class LandedOffers(NamedTuple):
    """Requests and offers parsed from valid lines. Each line has one request and zero or more offers."""

    requests: DataFrame
    offers: DataFrame


def _has_valid_field_types(attempts: Column) -> Column:
    """Check that every string field of every attempt and flight is a JSON string or null."""

    def is_valid_flight(flight: Column) -> Column:
        return least(
            *[is_string_or_null(flight[name]) for name in _FLIGHT_STRING_FIELDS]
        )

    def is_valid_attempt(attempt: Column) -> Column:
        flights = attempt["flights"]
        has_valid_flights = flights.isNull() | forall(flights, is_valid_flight)
        return is_string_or_null(attempt["fetch_mode"]) & has_valid_flights

    return attempts.isNull() | forall(attempts, is_valid_attempt)


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Parse each payload into a typed ``response`` column, which is null for invalid payloads."""
    body = col("body")
    parsed = repartition_if_small(lines, "line_id").withColumn(
        "body", optimizer_barrier(parse_json_object("payload", _PAYLOAD_SCHEMA))
    )
    typed = parsed.select(
        *lines.columns,
        "body.request_id",
        "body.run_id",
        text.parse_timestamp(json_string(body["fetched_at"])).alias("fetched_at"),
        *[json_string(body[name]).alias(name) for name in ROUTE],
        text.parse_date(json_string(body["departure_date"])).alias("departure_date"),
        "body.days_ahead",
        "body.attempts",
    )
    is_complete = least(*[col(name).isNotNull() for name in REQUESTS.names])
    attempts = (
        col("attempts").try_cast(RESPONSES["attempts"].dataType).alias("attempts")
    )
    response = when(
        is_complete & _has_valid_field_types(col("attempts")),
        struct(*REQUESTS.names, attempts),
    )
    return typed.select(*lines.columns, optimizer_barrier(response).alias("response"))


def scan_offers(lines: DataFrame) -> LandedOffers:
    """Extract requests and offers from landed lines, skipping invalid lines but keeping duplicates."""
    responses = (
        parse_landed_lines(lines)
        .dropna(subset="response")
        .select("line_id", "response.*")
    )
    return LandedOffers(responses.drop("attempts"), explode_all_offers(responses))


def classify_lines(parsed: DataFrame) -> DataFrame:
    """Add a ``verdict`` to parsed lines. A request's first valid line is ok; later ones are duplicates.

    The input is read twice, so stage it first to avoid parsing every payload again.
    """
    lines = parsed.withColumn("request_id", col("response.request_id"))
    duplicate_requests = (
        lines.dropna(subset="request_id")
        .groupBy("request_id")
        .agg(F.min("line_id").alias("first_line"), count("*").alias("n_lines"))
        .filter(col("n_lines") > 1)
        .drop("n_lines")
    )
    payload = col("payload")
    verdict = (
        when(col("line_id") > col("first_line"), DUPLICATE)
        .when(col("request_id").isNotNull(), OK)
        .when(payload.isNull() | payload.rlike(r"\A[ \t]*+\z"), BLANK)
        .when(is_object(payload), INVALID)
        .otherwise(MALFORMED)
    )
    joined = join_lookup(lines, duplicate_requests, ["request_id"], row_key=["line_id"])
    return joined.select(*lines.columns, verdict.alias("verdict"))


def _validate_export(export: DataFrame) -> DataFrame:
    """Add the parsed values as ``typed`` and the first invalid required field as ``reject_reason``."""
    typed = struct(
        *[parse(name).alias(name) for name, parse in _EXPORT_PARSERS.items()]
    )
    required_fields = {
        c: col("typed")[c] for c in ("fetched_at", "departure_date", "days_ahead")
    }
    required_fields |= {name: nullif(col(name), lit("")) for name in ROUTE}
    reject_reasons = [
        when(value.isNull(), f"bad_{name}") for name, value in required_fields.items()
    ]
    return (
        repartition_if_small(export, "id")
        .withColumn("typed", optimizer_barrier(typed))
        .withColumn("reject_reason", coalesce(*reject_reasons))
    )


def scan_fares(export: DataFrame) -> DataFrame:
    """Parse the valid rows of a text export into deduplicated, typed fares with a ``fetch_date``.

    A valid row has a parseable timestamp, date and horizon, and both airports. Other values may be null.
    """
    valid_rows = _validate_export(export).filter(col("reject_reason").isNull())
    fares = valid_rows.withColumns(
        {name: col("typed")[name] for name in _EXPORT_PARSERS}
    )
    return with_fetch_date(fares.select(FARES.names).distinct())


def rejected_export_rows(export: DataFrame) -> DataFrame:
    """Return the distinct raw rows that ``scan_fares`` rejects, with a ``reject_reason``."""
    return (
        _validate_export(export).dropna(subset="reject_reason").drop("typed").distinct()
    )
