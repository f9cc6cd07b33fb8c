"""Schema definitions and key columns for all tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# A route is one direction between two airports, a series is a route at one booking horizon, and a
# search is one request for a series. Fares with the same search key came from the same request.
ROUTE = ("origin", "destination")
SERIES = (*ROUTE, "days_ahead")
SEARCH = (*SERIES, "fetched_at")

# The commit that currently holds a row, and the commit that originally added it, if different.
COMMIT = "commit"
FIRST_COMMIT = "first_commit"
# The latest commit that corrected a row's observation day, if the row existed at that point.
CORRECTED_IN = "corrected_in"

# Values of fetch_log.status, and the components of fetch_log.message.
SUCCESS = "success"
ERROR = "error"
MODE_PREFIX = "mode="
FAILURE_MESSAGE = "All modes failed"


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_attempts_type(
    flight_schema: StructType, fetch_mode: DataType = STRING
) -> ArrayType:
    """Build the array type for a response's attempts, each containing an array of flights."""
    return ArrayType(
        build_schema(fetch_mode=fetch_mode, flights=ArrayType(flight_schema))
    )


COMMIT_SCHEMA = build_schema(**{COMMIT: LONG})
LINEAGE = build_schema(**{FIRST_COMMIT: LONG, CORRECTED_IN: LONG})
ROUTE_KEY = build_schema(origin=STRING, destination=STRING)
SERIES_KEY = build_schema(ROUTE_KEY, days_ahead=INT)

FARES = build_schema(
    id=LONG,
    fetched_at=TIMESTAMP,
    origin=STRING,
    destination=STRING,
    departure_date=DATE,
    days_ahead=INT,
    airline=STRING,
    price_total=DOUBLE,
    price_base=DOUBLE,
    currency=STRING,
    duration=STRING,
    stops=INT,
    raw_offer=STRING,
)
PROVENANCE = build_schema(request_id=LONG, offer_pos=INT)
FARE_ARCHIVE = build_schema(
    build_schema(archive_id=LONG), FARES[1:6], price_total=DOUBLE
)
FETCH_LOG = build_schema(
    id=LONG,
    fetched_at=TIMESTAMP,
    route=STRING,
    days_ahead=INT,
    status=STRING,
    n_records=INT,
    message=STRING,
)
REQUESTS = build_schema(
    request_id=LONG,
    run_id=LONG,
    fetched_at=TIMESTAMP,
    origin=STRING,
    destination=STRING,
    departure_date=DATE,
    days_ahead=INT,
)
FLIGHT = build_schema(
    name=STRING,
    price=STRING,
    departure=STRING,
    arrival=STRING,
    duration=STRING,
    stops=STRING,
    is_best=BOOLEAN,
)
RESPONSES = build_schema(REQUESTS, attempts=build_attempts_type(FLIGHT))
RESPONSE_PRICES = build_schema(
    REQUESTS, attempts=build_attempts_type(build_schema(price=STRING))
)
LANDED_LINES = build_schema(line_id=LONG, landed_at=TIMESTAMP, payload=STRING)
FARE_EXPORT = build_schema(
    id=LONG, **{name: STRING for name in FARES.names if name != "id"}
)
ROUTES = build_schema(
    route_ord=LONG,
    origin=STRING,
    destination=STRING,
    label=STRING,
    region=STRING,
    distance_km=INT,
)
KEY_ROUTES = build_schema(key_ord=LONG, origin=STRING, destination=STRING, name=STRING)
RUNS = build_schema(run_id=LONG, run_date=DATE, started_at=TIMESTAMP)
FX_QUOTES = build_schema(quote_date=DATE, ticker=STRING, close=DOUBLE)
LOAD_FACTORS = build_schema(month_start=DATE, load_factor=DOUBLE)
