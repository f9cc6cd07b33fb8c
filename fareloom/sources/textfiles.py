"""Read text files as raw input tables, for collectors and databases that do not write Parquet."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from fareloom.sources import spreadsheet
from fareloom.sources.schemas import FARE_EXPORT


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files with one search result per line as ``landed_lines``, without parsing the JSON.

    Line ids are derived from the file splits, so they are stable across task retries. They are
    unique only within a single read.
    """
    return spark.read.text(path, recursiveFileLookup=True).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("payload"),
    )


def read_fare_dump(
    spark: SparkSession, path: str, file_format: Literal["csv", "json"] = "csv"
) -> DataFrame:
    """Read a database dump of fares as ``fare_export``, with all columns but the id as strings.

    CSV files need a header with the table's columns in order, and JSON files one object per line.
    """
    if file_format == "csv":
        return spreadsheet.read_csv(spark, path, FARE_EXPORT)
    return spark.read.schema(FARE_EXPORT).json(path, mode="FAILFAST")
