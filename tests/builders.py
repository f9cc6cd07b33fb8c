"""Builders for test rows and tables. All airports, airlines and prices are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.sources import schemas

SCHEMAS = {
    "fares": schemas.FARES,
    "fare_archive": schemas.FARE_ARCHIVE,
    "fetch_log": schemas.FETCH_LOG,
    "responses": schemas.RESPONSES,
    "landed_lines": schemas.LANDED_LINES,
    "fare_export": schemas.FARE_EXPORT,
    "routes": schemas.ROUTES,
    "key_routes": schemas.KEY_ROUTES,
    "runs": schemas.RUNS,
    "fx_quotes": schemas.FX_QUOTES,
    "load_factors": schemas.LOAD_FACTORS,
}


def day(day_offset: int) -> date:
    """Return the date ``day_offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=day_offset)


def moment(day_offset: int, **time_offset: float) -> datetime:
    """Return the UTC timestamp ``time_offset`` after the start of ``day(day_offset)``."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day_offset, **time_offset)


def search(route: str = "HUB-AAA", on: int = 0, ahead: int = 30) -> dict:
    origin, destination = route.split("-")
    return {
        "fetched_at": moment(on, hours=20),
        "origin": origin,
        "destination": destination,
        "departure_date": day(on + ahead),
        "days_ahead": ahead,
    }


def fare(
    price: float | None, route: str = "HUB-AAA", on: int = 0, ahead: int = 30, **more
) -> dict:
    offer = {"airline": "Testair", "currency": "USD", "duration": "2 hr", "stops": 0}
    return (
        search(route, on, ahead)
        | offer
        | {"price_total": price, "price_base": price}
        | more
    )


def log_row(status: str, route: str = "HUB-AAA", on: int = 0, **more) -> dict:
    row = {
        "fetched_at": moment(on, hours=20),
        "route": route,
        "days_ahead": 30,
        "status": status,
    }
    return row | more


def attempt(mode: str | None, *prices: str | None) -> dict:
    return {"fetch_mode": mode, "flights": [{"price": price} for price in prices]}


def response(
    request_id: int, *attempts: dict | None, run_id: int = 1, **search_kwargs
) -> dict:
    request = {"request_id": request_id, "run_id": run_id} | search(**search_kwargs)
    return request | {"attempts": list(attempts)}


def entry(
    route: str, region: str = "North", distance_km: int | None = 1000, **more
) -> dict:
    origin, destination = route.split("-")
    route_fields = {"origin": origin, "destination": destination, "label": route}
    return route_fields | {"region": region, "distance_km": distance_km} | more


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table.

    Missing values are null, except in the leading id column, which defaults to the 1-based row
    number.
    """
    rows_with_ids = [
        {schema.names[0]: row_number} | row for row_number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema))


def write_file(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to a data folder as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars for a single column. Nulls sort first."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    sorted_rows = sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


class DataFrameFactory:
    """Create DataFrames with the schema of a named table."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def __call__(self, name: str, rows: list[dict]) -> DataFrame:
        return self.spark.createDataFrame(
            to_arrow_table(rows, SCHEMAS[name]), SCHEMAS[name]
        )
