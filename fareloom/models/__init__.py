"""Statistical models of fares: robust averages, an index, segments, shifts and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, so that one misread price can't dominate a mean."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
