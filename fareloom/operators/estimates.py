"""Approximate aggregations and sampling with bounded cost, for histories too large to sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    xxhash64,
)

from fareloom.functions.dates import month_start
from fareloom.operators.history import filter_priced
from fareloom.operators.routes import enrich_routes
from fareloom.scale.ordered import get_top_n_per_group
from fareloom.sources.schemas import ROUTE, SERIES

# A sketch has 2**14 registers: at most 16 KB, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14

_PERCENTILES = (10, 50, 90, 99)


def approx_fare_quantiles(
    fares: DataFrame, routes: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate price quantiles per region, month and horizon, with rank error <= 1 / ``accuracy``."""
    keys = ("region", "month_start", "days_ahead")
    quantiles = percentile_approx(
        "price_total", [percent / 100 for percent in _PERCENTILES], accuracy
    )
    return (
        enrich_routes(filter_priced(fares), routes)
        .withColumn("month_start", month_start("fetch_date"))
        .groupBy(*keys)
        .agg(count("*").alias("n_prices"), quantiles.alias("bands"))
        .withColumns(
            {f"p{percent}": col("bands")[i] for i, percent in enumerate(_PERCENTILES)}
        )
        .drop("bands")
    )


def build_coverage_sketches(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Count fares and build a HyperLogLog sketch of airline departures per region and day."""
    # xxhash64 skips nulls, so include a null flag to hash a missing airline as a distinct value.
    departure_hash = xxhash64(
        *ROUTE, "departure_date", "airline", col("airline").isNull()
    )
    return (
        enrich_routes(fares, routes)
        .groupBy("region", "fetch_date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(departure_hash, SKETCH_PRECISION).alias("departures"),
        )
    )


def estimate_coverage_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct airline departures per region, monthly and overall."""
    periods = array(date_format("fetch_date", "yyyy-MM"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("departures")).alias("n_departures"),
        )
    )


def sample_fares(fares: DataFrame, per_series: int = 25, seed: int = 0) -> DataFrame:
    """Sample each series uniformly and add the inverse sampling probability as ``weight``.

    Fares are selected by a hash of their id, so the sample is independent of row order and retries.
    """
    sample_hash = xxhash64(lit(seed).cast("long"), "id")
    sampled = get_top_n_per_group(
        fares.withColumn("draw", sample_hash), SERIES, ["draw", "id"], per_series
    )
    series_size = col("count")
    return sampled.join(fares.groupBy(*SERIES).count(), list(SERIES)).select(
        *fares.columns,
        (series_size / least(series_size, lit(per_series))).alias("weight"),
    )
