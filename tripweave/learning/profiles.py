"""Clustering of stops by their hourly departure profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.clock import hour_of_day
from tripweave.storage.scratch import materialize, materialize_with_count
from tripweave.timetable.calls import get_departures

_SHARE_COLUMNS = tuple(f"share_{hour}" for hour in range(24))


def build_hourly_profiles(stop_times: DataFrame, min_departures: int) -> DataFrame:
    """Compute total `departures` and hourly shares for stops with at least `min_departures`."""
    departures = get_departures(stop_times).withColumn(
        "hour", hour_of_day(F.col("departure_s"))
    )
    shares = [
        F.expr(f"count_if(hour = {h}) / count(*) AS {n}")
        for h, n in enumerate(_SHARE_COLUMNS)
    ]
    profiles = departures.groupBy("stop_id").agg(
        F.count("*").alias("departures"), *shares
    )
    return profiles.filter(F.col("departures") >= min_departures)


def cluster_profiles(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a k-means `cluster_id` to each profile."""
    profiles, count = materialize_with_count(profiles)
    if not count:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(_SHARE_COLUMNS), outputCol="features"
    ).transform(profiles)
    # The default solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        tol=2e-4,
        solver="row",
        predictionCol="cluster_id",
    )
    return materialize(kmeans.fit(vectors).transform(vectors).drop("features"))


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's stop count and mean profile for hours 0 to 23."""
    mean_profile = F.array(*map(F.avg, _SHARE_COLUMNS)).alias("mean_profile")
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("stops"), mean_profile
    )
