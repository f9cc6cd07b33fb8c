"""Spark session configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def session_builder(app_name: str = "fareloom") -> SparkSession.Builder:
    """Return a session builder for the jobs, leaving master, memory and sizing to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Unlike the INT96 default, this encoding has statistics for timestamp predicate pushdown.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        # Recording the Python call site of every expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
