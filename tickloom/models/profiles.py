"""Cluster symbols by their hourly volume profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_hour
from tickloom.operators.ticks import deduplicate_ticks, usable
from tickloom.workspace import materialize

_NUM_RESTARTS = 10
_MAX_ITERATIONS = 500
# K-means converges when no centroid moves further than this, so centroids match their cluster means to this precision.
_CONVERGENCE_TOLERANCE = 1e-5


def volume_profiles(ticks: DataFrame, min_ticks: int = 50) -> DataFrame:
    """Compute each symbol's ``profile`` (volume share per UTC hour) and ``peak_hour`` (the earliest, if tied)."""
    hourly_totals = (
        deduplicate_ticks(usable(ticks, positive=["volume"]))
        .groupBy("symbol", utc_hour("ts").alias("hour"))
        .agg(F.sum("volume").alias("volume"), F.count("*").alias("tick_count"))
    )
    by_hour = F.array(
        *(
            F.sum(F.when(F.col("hour") == hour, F.col("volume")).otherwise(0.0))
            for hour in range(24)
        )
    )
    symbol_totals = hourly_totals.groupBy("symbol").agg(
        by_hour.alias("by_hour"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
    )
    return symbol_totals.filter(F.col("tick_count") >= min_ticks).select(
        "symbol",
        (F.array_position("by_hour", F.array_max("by_hour")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform("by_hour", lambda volume: volume / F.col("volume")).alias(
            "profile"
        ),
    )


def cluster_volume_profiles(
    ticks: DataFrame, num_clusters: int = 4, min_ticks: int = 50
) -> DataFrame:
    """Cluster symbols by profile with k-means, and compute each symbol's ``distance`` to its centroid.

    No cluster is empty. Fewer than ``num_clusters`` are returned only if there are fewer distinct profiles.
    """
    profiles = materialize(volume_profiles(ticks, min_ticks))
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.select(
            "symbol",
            "peak_hour",
            F.lit(0).alias("cluster_no"),
            F.lit(0.0).alias("distance"),
        )

    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster_no",
        initSteps=num_clusters,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(_NUM_RESTARTS))
    converged_models = (
        model for model in models if model.summary.numIter < _MAX_ITERATIONS
    )
    model = next(
        (model for model in converged_models if all(model.summary.clusterSizes)), None
    )
    if model is None:
        raise ArithmeticError(
            f"k-means did not settle, or left a cluster empty, in each of {_NUM_RESTARTS} attempts"
        )

    centroid = F.lit([centroid.tolist() for centroid in model.clusterCenters()])[
        F.col("cluster_no")
    ]
    squared_diffs = F.zip_with(
        "profile", centroid, lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return model.transform(points).select(
        "symbol", "peak_hour", "cluster_no", distance.alias("distance")
    )
