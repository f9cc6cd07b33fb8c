"""The tables written by collection: fares and the fetch log, partitioned by observation day."""

import re
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, now, raise_error
from pyspark.sql.types import StructType

from fareloom.functions.dates import utc_date
from fareloom.scale.ordered import stage_with_row_numbers
from fareloom.scale.sizing import clustered_by
from fareloom.sources import schemas
from fareloom.sources.commits import AppendTable
from fareloom.sources.folders import temporary_folder
from fareloom.sources.schemas import DATE, INT, LONG, SEARCH, STRING, build_schema
from fareloom.sources.tables import table_path

# Collected rows keep their request id, which is used to detect duplicate deliveries.
STORED_FARES = build_schema(schemas.FARES, schemas.PROVENANCE, fetch_date=DATE)
STORED_LOG = build_schema(schemas.FETCH_LOG, request_id=LONG, fetch_date=DATE)
UNPARSEABLE_PRICES = build_schema(
    request_id=LONG, attempt_pos=INT, offer_pos=INT, price=STRING, fetch_date=DATE
)
IMPORT_QUARANTINE = build_schema(schemas.FARE_EXPORT, reject_reason=STRING)
LINE_QUARANTINE = build_schema(schemas.LANDED_LINES, verdict=STRING)

REQUIRED_IN_FARES = (*SEARCH, "departure_date")
REQUIRED_IN_LOG = ("fetched_at", "route", "days_ahead", "status")

_MISSING_VALUE_MESSAGE = "a row has no value for "


class RowPositions(NamedTuple):
    """Precomputed row numbers: ``place`` is unique per row, from 1 to at most ``count``."""

    place: Column
    count: int


@dataclass(frozen=True)
class SequencedTable(AppendTable):
    """An append-only table with unique ids, whose latest commit number is at least its highest id.

    New ids can therefore be allocated from a folder listing, without scanning the table.
    """

    required: tuple[str, ...] = ()

    def id_ceiling(self) -> int:
        """Return an inclusive upper bound on the stored ids."""
        return self.last_commit() or 0

    def add(self, df: DataFrame, row_positions: RowPositions | None = None) -> int:
        """Append rows, creating the table if needed, and return the number of ids used.

        Rows without an ``id`` column get new ids above all existing ones. A null in a required
        column or a duplicate id raises ``ValueError``, and nothing is written.
        """
        self.create()
        if row_positions is not None:
            id_offset = self.id_ceiling()
            if row_positions.count:
                self._write(
                    df.withColumn("id", row_positions.place + id_offset),
                    id_offset + row_positions.count,
                )
            return row_positions.count
        clustered_df = clustered_by(df, self.partition_by) if self.partition_by else df
        if "id" not in df.columns:
            with temporary_folder(self.spark) as folder:
                numbered_df, n_rows = stage_with_row_numbers(
                    clustered_df.to(self.schema).drop("id"), "id", folder
                )
                return self.add(numbered_df, RowPositions(col("id"), n_rows))
        n_rows, max_id = self._check_ids(df.select("id"))
        if n_rows:
            self._write(clustered_df, max(max_id, self.id_ceiling() + 1))
        return n_rows

    def _check_ids(self, ids_df: DataFrame) -> tuple[int, int | None]:
        count_exprs = F.count("*"), count_distinct("id")
        n_rows, n_distinct_ids, min_id, max_id = ids_df.agg(
            *count_exprs, F.min("id"), F.max("id")
        ).first()
        if n_distinct_ids < n_rows:
            raise ValueError(f"the rows for {self.path} have null or repeated ids")
        if n_rows and self.has_reached(min_id):
            existing_df = self.read().filter(col("id").between(min_id, max_id))
            if duplicate := ids_df.join(existing_df, "id", "semi").first():
                raise ValueError(f"{self.path} already holds id {duplicate.id}")
        return n_rows, max_id

    def _write(self, df: DataFrame, commit_number: int) -> None:
        """Append rows, validating required columns during the write to avoid an extra scan."""
        null_checks = {
            name: coalesce(name, raise_error(_MISSING_VALUE_MESSAGE + name))
            for name in self.required
        }
        try:
            self.append(df.to(self.schema).withColumns(null_checks), commit_number)
        except (PySparkException, Py4JJavaError) as error:
            if match := re.search(rf"{_MISSING_VALUE_MESSAGE}\w+", str(error)):
                raise ValueError(
                    f"nothing was added to {self.path}: {match[0]}"
                ) from None
            raise


def open_fare_table(
    spark: SparkSession, folder: str, schema: StructType = STORED_FARES
) -> SequencedTable:
    """Return the fares table of the store in ``folder``."""
    path = table_path(folder, "fares")
    return SequencedTable(spark, path, schema, "fetch_date", REQUIRED_IN_FARES)


class FareStore:
    """Write access to a data folder. ``Tables`` reads the same folder for reports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.fares = open_fare_table(spark, folder)
        self.log = SequencedTable(
            spark,
            table_path(folder, "fetch_log"),
            STORED_LOG,
            "fetch_date",
            REQUIRED_IN_LOG,
        )
        self.unparseable_prices = AppendTable(
            spark, table_path(folder, "unparseable_prices"), UNPARSEABLE_PRICES
        )
        self.import_quarantine = SequencedTable(
            spark, table_path(folder, "import_quarantine"), IMPORT_QUARANTINE
        )
        self.line_quarantine = AppendTable(
            spark, table_path(folder, "quarantine"), LINE_QUARANTINE
        )

    def create(self) -> None:
        """Create empty fares and fetch log tables if they do not exist."""
        self.fares.create()
        self.log.create()

    def load(self, fares_df: DataFrame, log_df: DataFrame) -> None:
        """Bootstrap from an existing fare history and log, unchanged. Skip non-empty tables."""
        for table, df in ((self.fares, fares_df), (self.log, log_df)):
            if not table.commits():
                table.add(df.withColumn("fetch_date", utc_date("fetched_at")))

    def append_fares(
        self, fares_df: DataFrame, row_positions: RowPositions | None = None
    ) -> int:
        """Append fares without deduplicating offers. See ``SequencedTable.add``."""
        return self.fares.add(
            fares_df.withColumn("fetch_date", utc_date("fetched_at")), row_positions
        )

    def append_fetch_log(
        self, outcomes_df: DataFrame, row_positions: RowPositions | None = None
    ) -> int:
        """Append request outcomes to the fetch log. See ``SequencedTable.add``.

        If missing or null, ``fetched_at`` defaults to now, ``n_records`` to 0 and ``message`` to
        an empty string.
        """
        defaults = {"fetched_at": now(), "n_records": lit(0), "message": lit("")}
        filled_df = outcomes_df.withColumns(
            {
                name: (
                    coalesce(name, default) if name in outcomes_df.columns else default
                )
                for name, default in defaults.items()
            }
        )
        return self.log.add(
            filled_df.withColumn("fetch_date", utc_date("fetched_at")), row_positions
        )
