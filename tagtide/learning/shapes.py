"""Cluster entities by hourly usage profile to identify the phases of an event."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, pmod

from tagtide.frames import checkpoint, checkpoint_and_aggregate
from tagtide.functions.times import HOUR, period_number

_HOURS = range(24)


def compute_hourly_profiles(occurrences: DataFrame, min_uses: int = 5) -> DataFrame:
    """Return `(entity, cnt, shape)`, where `shape` is the fraction of uses per UTC hour of day."""
    shares = ", ".join(
        f"sum(if(hour = {hour}, uses, 0)) / sum(uses)" for hour in _HOURS
    )
    return (
        occurrences.groupBy(
            "entity", pmod(period_number("ts", HOUR), len(_HOURS)).alias("hour")
        )
        .agg(count("*").alias("uses"))
        .groupBy("entity")
        .agg(F.sum("uses").alias("cnt"), expr(f"array({shares}) AS shape"))
        .filter(f"cnt >= {min_uses}")
    )


def cluster_hourly_profiles(
    profiles: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each entity's k-means `cluster_id` and Euclidean `distance` from the centroid."""
    profiles, num_profiles = checkpoint_and_aggregate(profiles, count("*"))
    if num_profiles:
        vectors = profiles.withColumn("features", array_to_vector("shape"))
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=40, predictionCol="cluster_id"
        ).fit(vectors)
        assignments = checkpoint(model.transform(vectors).drop("features"))
    else:
        assignments = profiles.withColumn("cluster_id", lit(0))
    mean_sql = ", ".join(f"avg(shape[{hour}])" for hour in _HOURS)
    centroids = assignments.groupBy("cluster_id").agg(
        expr(f"array({mean_sql}) AS mean")
    )
    squared_distance = "aggregate(zip_with(shape, mean, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b)"
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(broadcast(centroids), "cluster_id").selectExpr(
        "entity", "cnt", "cluster_id", f"sqrt({squared_distance}) AS distance"
    )
