"""Behavioural customer segmentation using k-means on the gold aggregates, without any PII."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from vaultmere.session import run_concurrently
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import Table

CENTROIDS = Table(
    "models", "customer_segments", "Size and standardized centre of each segment."
)

FEATURE_COLUMNS = (
    "account_count",
    "total_txn_count",
    "total_txn_amount",
    "flagged_txn_count",
)

# Random initialization always starts with k distinct centroids.
_INIT_MODES = ("k-means||", "k-means||", "random")


def standardize_features(customers: DataFrame) -> DataFrame:
    """Log-transform the `FEATURE_COLUMNS` and scale them to zero mean and unit variance."""
    log_cols = (
        log1p(zeroifnull(name).cast("double")).alias(name) for name in FEATURE_COLUMNS
    )
    features_df = materialize(customers.select("customer_id", *log_cols))
    stat_exprs = (
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in FEATURE_COLUMNS
    )
    return features_df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(
                FEATURE_COLUMNS, features_df.agg(*stat_exprs).first()
            )
        }
    )


def assign_segments(
    features_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a `segment` column using the best of several k-means runs.

    Models are fitted on distinct points weighted by frequency, because many inactive customers
    share the same feature vector. If there are at most `num_segments` distinct points, each
    becomes its own segment.
    """
    vector = array_to_vector(array(*FEATURE_COLUMNS))
    distinct_df = materialize(features_df.groupBy(*FEATURE_COLUMNS).count())
    sample_points = sorted(
        [*point]
        for point in distinct_df.select(*FEATURE_COLUMNS).take(num_segments + 1)
    )
    if len(sample_points) <= num_segments:
        position = array_position(
            lit(sample_points).cast("array<array<double>>"), array(*FEATURE_COLUMNS)
        )
        return features_df.withColumn("segment", position.cast("int") - 1)

    def fit(run_index: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            initMode=_INIT_MODES[run_index],
            seed=seed + run_index,
            weightCol="count",
        )
        kmeans.setParams(maxIter=100, tol=0.005, predictionCol="segment")
        return kmeans.fit(distinct_df.withColumn("features", vector))

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    models = run_concurrently(
        features_df.sparkSession, (partial(fit, i) for i in range(len(_INIT_MODES)))
    )
    best_model = min(models, key=selection_key)
    return best_model.transform(features_df.withColumn("features", vector)).drop(
        "features"
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the customer count and the means of the `FEATURE_COLUMNS` per segment."""
    means = (avg(name).alias(name) for name in FEATURE_COLUMNS)
    return assignments.groupBy("segment").agg(
        count("*").alias("customer_count"), *means
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return each customer's segment and squared distance from its centroid."""
    centroid_lookup = centroids.select(
        "segment", struct(*FEATURE_COLUMNS).alias("centre")
    )
    squared_distance = sum(
        (col(name) - col(f"centre.{name}")) ** 2 for name in FEATURE_COLUMNS
    )
    # Safe to broadcast: there is only one centroid per segment.
    joined_df = assignments.join(broadcast(centroid_lookup), "segment")
    return joined_df.select(
        "customer_id", "segment", squared_distance.alias("squared_distance")
    )
