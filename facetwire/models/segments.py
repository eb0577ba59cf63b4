"""Author segmentation by audience size and activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    least,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from facetwire.operators.posts import get_latest_profiles
from facetwire.operators.skew import skew_aware_join
from facetwire.scratch import materialize

FEATURE_COLUMNS = (
    "followers_count",
    "friends_count",
    "favourites_count",
    "statuses_count",
)
# Spark's default of 20 iterations can stop before k-means converges.
MAX_ITERATIONS = 200


def segment_authors(tweets: DataFrame, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each author's k-means segment and distance to its centroid.

    Clusters on log-transformed, standardised `FEATURE_COLUMNS`. Authors with a null or negative
    count are excluded.
    """
    valid_profiles = (
        get_latest_profiles(tweets)
        .dropna(subset=FEATURE_COLUMNS)
        .filter(least(*FEATURE_COLUMNS) >= 0)
    )
    log_counts = materialize(
        valid_profiles.select(
            "user_id", *(log1p(column).alias(column) for column in FEATURE_COLUMNS)
        )
    )
    if log_counts.isEmpty():
        return log_counts.select(
            "user_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    stats = log_counts.agg(
        *(
            struct(avg(column), stddev_pop(column), F.min(column) < F.max(column))
            for column in FEATURE_COLUMNS
        )
    )
    standardised = {
        column: (col(column) - mean) / stddev if has_variance else lit(0.0)
        for column, (mean, stddev, has_variance) in zip(FEATURE_COLUMNS, stats.first())
    }
    features_df = log_counts.withColumns(standardised).withColumn(
        "features", array_to_vector(array(*FEATURE_COLUMNS))
    )
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=n_segments,
        seed=seed,
        tol=1e-2,
        maxIter=MAX_ITERATIONS,
        solver="row",
        predictionCol="segment",
    )
    assignments = kmeans.fit(features_df).transform(features_df)

    centroids = materialize(
        assignments.groupBy("segment").agg(
            *(avg(column).alias(f"mean_{column}") for column in FEATURE_COLUMNS)
        )
    )
    distance = sqrt(
        sum((col(column) - col(f"mean_{column}")) ** 2 for column in FEATURE_COLUMNS)
    )
    return skew_aware_join(assignments, centroids, ["segment"]).select(
        "user_id", "segment", distance.alias("distance")
    )
