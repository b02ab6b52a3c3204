"""Cluster daily vessel summaries into behaviour patterns with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
)

from wakeline.sources.tables import read_table, create_small_df, write_table

FEATURES = ("mean_sog", "max_sog", "distance_km", "moving_seconds")
NUM_CLUSTERS = 6
MIN_FIXES = 10

_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)


def filter_eligible_days(summaries: DataFrame) -> DataFrame:
    """Keep daily summaries with at least ``MIN_FIXES`` fixes and a non-null mean speed."""
    return summaries.filter((col("fixes") >= MIN_FIXES) & col("mean_sog").isNotNull())


def train(days: DataFrame, folder: str) -> None:
    """Fit k-means on materialized daily summaries and save the scaling statistics and standardized centroids."""
    feature_stats = days.agg(
        array(*map(avg, FEATURES)).alias("means"),
        array(*map(stddev_pop, FEATURES)).alias("deviations"),
    ).first()
    centroids = []
    if feature_stats.means[0] is not None:
        vectors = days.select(
            array_to_vector(array(*_standardize_features(feature_stats))).alias(
                "features"
            )
        )
        model = KMeans(k=NUM_CLUSTERS, maxIter=100, tol=1e-3, seed=7).fit(vectors)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    write_table(
        create_small_df(
            days.sparkSession, [(*feature_stats, centroids)], _MODEL_SCHEMA
        ),
        folder,
    )


def predict(days: DataFrame, folder: str) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid. Clusters are numbered by ascending mean speed."""
    model = read_table(days.sparkSession, folder, _MODEL_SCHEMA).first()
    scaled = _standardize_features(model)
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled, centroid, strict=True))
            for centroid in model.centres
        )
    )
    nearest = (
        array_position(distances, array_min(distances)) - 1 if model.centres else lit(0)
    )
    return days.withColumn("cluster_no", nearest.cast("int"))


def _standardize_features(feature_stats: Row) -> list[Column]:
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(
            FEATURES, feature_stats.means, feature_stats.deviations, strict=True
        )
    ]
