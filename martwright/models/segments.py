"""Customer segmentation using k-means on recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

_FEATURES = ("recency_days", "order_count", "revenue")


def segment_customers(
    activity: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based `segment` id to the output of `customer_activity`.

    All three features are long-tailed, so they are log-transformed and standardized. Otherwise a
    few resellers would get their own segments, leaving all other customers in a single one.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _FEATURES
    ]
    num_segments = activity.select(*log_features).distinct().limit(num_segments).count()
    if num_segments < 2:
        return activity.withColumn("segment", lit(0))
    means, stddevs = activity.agg(
        *(array(*map(agg_fn, log_features)) for agg_fn in (avg, stddev_pop))
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = activity.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Centroid shifts below 0.01 standard deviations change very few cluster assignments.
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
