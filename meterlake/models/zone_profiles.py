"""Clustering of pickup zones by hourly demand profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize

_HOURS = range(24)
_NUM_INITS = 3
_MAX_INITS = 12


def cluster_zone_profiles(
    rides: DataFrame, num_clusters: int = 4, min_pickups: int = 50
) -> DataFrame:
    """Run k-means on each zone's hourly distribution of pickups.

    Returns each zone with its cluster's lowest zone id and its squared distance to the cluster centroid.
    """
    rides_with_zone = rides.where(F.isnotnull("pu_location_id"))
    hourly_counts = rides_with_zone.groupBy(
        "pu_location_id", F.hour("pickup_ts").alias("hour")
    ).count()
    hourly_shares = (
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        / F.sum("count")
        for hour in _HOURS
    )
    profiles = materialize(
        hourly_counts.groupBy("pu_location_id")
        .agg(
            F.sum("count").alias("total_pickups"),
            F.array(*hourly_shares).alias("profile"),
        )
        .where(F.col("total_pickups") >= min_pickups)
        .sortWithinPartitions("pu_location_id"),
        "zone-profiles",
    )

    if profiles.select("profile").distinct().count() <= num_clusters:
        clustered = profiles.withColumn("prediction", F.col("profile"))
    else:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        clustered = _fit_best_kmeans(features_df, num_clusters).transform(features_df)

    centroids = clustered.groupBy("prediction").agg(
        F.min("pu_location_id").alias("cluster_id"),
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("centre"),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return clustered.join(F.broadcast(centroids), "prediction").select(
        "pu_location_id",
        "total_pickups",
        "cluster_id",
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
            "squared_distance"
        ),
    )


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Run k-means to convergence with several seeds and return the lowest-cost model with no empty cluster."""
    valid_models = []
    for seed in range(_MAX_INITS):
        failed_inits = seed - len(valid_models)
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=2 + failed_inits, maxIter=500, tol=1e-9
        ).fit(features_df)
        if len(model.clusterCenters()) == num_clusters and all(
            model.summary.clusterSizes
        ):
            valid_models.append(model)
        if len(valid_models) == _NUM_INITS:
            break
    if not valid_models:
        raise RuntimeError(
            f"k-means found no {num_clusters} non-empty clusters in {_MAX_INITS} starts"
        )
    return min(valid_models, key=lambda model: model.summary.trainingCost)
