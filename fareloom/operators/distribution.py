"""Exact price percentiles and fare outlier detection.

Fares are first counted per distinct price. Groups with many distinct prices are then sorted in
blocks, so no single task holds an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fareloom.functions.money import to_cents
from fareloom.operators.history import filter_bookable, filter_priced
from fareloom.scale.lookup import join_lookup
from fareloom.scale.ordered import with_cumulative_sum
from fareloom.sources.schemas import SERIES


def count_prices(fares: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (``n``) of each price per group."""
    return filter_priced(fares).groupBy(*keys, "price_total").agg(count("*").alias("n"))


def fare_percentiles(
    fares: DataFrame,
    keys: Sequence[str] = SERIES,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Compute exact price percentiles per group using the nearest-rank method."""
    cumulative_counts = with_cumulative_sum(
        count_prices(fares, keys), "n", keys, "price_total"
    )
    percentile_aggs = []
    for percent in percents:
        reaches_rank = col("so_far") * 100 >= col("in_all") * percent
        percentile_aggs.append(
            F.min(when(reaches_rank, col("price_total"))).alias(f"p{percent}")
        )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("n_prices"), *percentile_aggs
    )


def compute_median_prices(fares: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the lower median of each group's positive prices as ``median_price``."""
    medians = fare_percentiles(filter_bookable(fares), keys, [50])
    return medians.select(*keys, col("p50").alias("median_price"))


def fare_outliers(fares: DataFrame, factor: int = 5) -> DataFrame:
    """Return fares priced more than ``factor`` times above or below their series median."""
    price = to_cents("price_total")
    median = to_cents("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        join_lookup(
            filter_priced(fares), compute_median_prices(fares, SERIES), SERIES, "inner"
        )
        .select(
            "id", *SERIES, "price_total", "median_price", direction.alias("direction")
        )
        .dropna(subset="direction")
    )
