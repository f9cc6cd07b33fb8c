"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maximum number of rows in a worksheet, excluding the header.
MAX_SHEET_ROWS = 1_048_575

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped from the data.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that each fit a worksheet. Null is an empty cell, an empty string ``""``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_SHEET_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files in the ``write_csv`` dialect, failing on a mismatched header or malformed row."""
    # Spark reads any string equal to nullValue as null. With a value that occurs in no file, only
    # unquoted empty cells are null, which distinguishes them from empty strings.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
    )
    return reader.schema(schema).csv(path, enforceSchema=False)
