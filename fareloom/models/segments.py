"""Cluster routes by how their fares change as departure approaches."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, log, when

from fareloom.operators.distribution import compute_median_prices
from fareloom.operators.history import filter_horizons
from fareloom.settings import BASE_HORIZON, FAR_HORIZON, HORIZONS, NEAR_HORIZON
from fareloom.sources.folders import stage
from fareloom.sources.schemas import ROUTE, SERIES


def build_booking_profiles(fares: DataFrame) -> DataFrame:
    """Return each route's near- and far-horizon median fares relative to the base horizon."""

    def median_at(horizon: int) -> Column:
        return F.max(when(col("days_ahead") == horizon, col("median_price")))

    return (
        compute_median_prices(filter_horizons(fares, *HORIZONS), SERIES)
        .groupBy(*ROUTE)
        .agg(
            (median_at(NEAR_HORIZON) / median_at(BASE_HORIZON)).alias("late_ratio"),
            (median_at(FAR_HORIZON) / median_at(BASE_HORIZON)).alias("early_ratio"),
        )
        .dropna()
    )


def cluster_routes(
    fares: DataFrame, n_segments: int = 4, n_starts: int = 3
) -> DataFrame:
    """Return booking profiles with a ``segment`` assigned by k-means on the two log ratios.

    The best of ``n_starts`` fits is used. Segments are numbered from 0 by their centroid's late
    ratio, so the highest segment has the steepest fare increase before departure.
    """
    profiles = stage(build_booking_profiles(fares))
    features = array(log("late_ratio"), log("early_ratio"))
    distinct_points = [
        row[0] for row in profiles.select(features).distinct().take(n_segments + 1)
    ]
    if len(distinct_points) <= n_segments:
        point_index = (
            array_position(
                lit(sorted(distinct_points)).cast("array<array<double>>"), features
            )
            - 1
        )
        return profiles.withColumn("segment", point_index.cast("int"))

    features_df = profiles.withColumn("features", array_to_vector(features))
    kmeans = KMeans(k=n_segments, initSteps=n_segments + 1, maxIter=500, tol=1e-6)
    model = min(
        (kmeans.setSeed(seed).fit(features_df) for seed in range(n_starts)),
        key=_model_selection_key,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return model.transform(features_df).select(*profiles.columns, segment)


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest sum of squared errors."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
