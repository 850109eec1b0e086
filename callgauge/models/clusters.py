"""Clustering of client-server connections by hourly traffic profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    count,
    expr,
    lit,
    zip_with,
)

from callgauge.functions import rules
from callgauge.functions.clock import Day, local_time
from callgauge.sources.schemas import TWO_SIDED_SOURCES
from callgauge.sources.tables import read_reports
from callgauge.sources.workspace import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 300
_MAX_STARTS = 20


def profile_connections(reports: DataFrame) -> DataFrame:
    """Compute `calls` and `profile` (the share of calls in each local hour) per connection."""
    calls = (
        reports.filter(rules.is_call())
        .dropna(subset=["clientorgid", "serverorgid", "ts"])
        .withColumn("hour", F.hour(local_time("ts")))
    )
    hourly_shares = (expr(f"count_if(hour = {hour}) / count(*)") for hour in _HOURS)
    return calls.groupBy("clientorgid", "serverorgid").agg(
        count("*").alias("calls"), array(*hourly_shares).alias("profile")
    )


def cluster_connections(
    reports: DataFrame, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster the profiles with k-means; add `cluster` and the `squared_distance` to its centroid.

    Connections are weighted equally, regardless of call volume.
    """
    if clusters < 2:
        raise ValueError(f"there must be at least two clusters: {clusters}")
    profiles = materialize(profile_connections(reports))
    effective_k = profiles.select("profile").distinct().limit(clusters).count()
    if effective_k < 2:
        return profiles.withColumns({"cluster": lit(0), "squared_distance": lit(0.0)})
    features = profiles.withColumn("features", array_to_vector("profile"))
    assignments = (
        _fit_kmeans(features, effective_k, seed).transform(features).drop("features")
    )

    centroid = array(*(expr(f"avg(profile[{hour}])") for hour in _HOURS))
    # One row per cluster, so it is always small enough to broadcast.
    centroids = broadcast(assignments.groupBy("cluster").agg(centroid.alias("mean")))
    squared_diffs = zip_with("profile", "mean", lambda share, mean: (share - mean) ** 2)
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return assignments.join(centroids, "cluster").select(
        *assignments.columns, squared_distance.alias("squared_distance")
    )


def _fit_kmeans(features: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    kmeans = KMeans(
        k=clusters, maxIter=_MAX_ITERATIONS, tol=1e-9, predictionCol="cluster"
    )
    for attempt in range(_MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(features)
        sizes = model.summary.clusterSizes
        if len(sizes) == clusters and all(sizes):
            return model
    raise RuntimeError(
        f"{_MAX_STARTS} starts all left one of the {clusters} clusters empty"
    )


def client_traffic_clusters(
    spark: SparkSession,
    location: str,
    clusters: int = 4,
    seed: int = 0,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> DataFrame:
    """Cluster connections by hourly traffic profile to separate nightly batch from daytime use."""
    reports = read_reports(spark, location, TWO_SIDED_SOURCES, first_day, last_day)
    return cluster_connections(reports, clusters, seed)
