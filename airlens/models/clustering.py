"""K-means clustering of stations by the daily profile of their NO2 baseline."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from airlens.concurrency import run_concurrently
from airlens.operators.rollups import STATION_KEY
from airlens.scratch import materialize

_HOURS_PER_DAY = 24


def build_station_profiles(baseline: DataFrame) -> DataFrame:
    """Return the mean-normalized hourly NO2 profile of each named station that has all 24 hours.

    Normalizing keeps only the shape, such as the two rush-hour peaks of a traffic site.
    """
    levels_df = baseline.dropna(subset=list(STATION_KEY)).filter(col("p75_no2") > 0)
    stations_df = levels_df.groupBy(*STATION_KEY).agg(
        sort_array(collect_list(struct("hour_of_day", "p75_no2"))).alias("hours")
    )
    hourly_levels = col("hours.p75_no2")
    mean = aggregate(hourly_levels, lit(0.0), lambda acc, x: acc + x) / _HOURS_PER_DAY
    complete_df = stations_df.filter(F.size("hours") == _HOURS_PER_DAY).withColumn(
        "mean", mean
    )
    return complete_df.select(
        *STATION_KEY,
        transform(hourly_levels, lambda x: x / col("mean")).alias("profile")
    )


def cluster_station_profiles(
    baseline: DataFrame, k: int = 3, restarts: int = 4
) -> DataFrame:
    """Return each station's profile, k-means ``cluster`` and distance to the cluster centroid."""
    profiles_df = materialize(build_station_profiles(baseline)).withColumn(
        "features", array_to_vector(col("profile"))
    )
    distinct_sample = sorted(
        row.profile for row in profiles_df.select("profile").distinct().take(k + 1)
    )
    if len(distinct_sample) <= k:
        profile_position = array_position(
            lit(distinct_sample).cast("array<array<double>>"), col("profile")
        )
        clustered_df = profiles_df.withColumn(
            "cluster", (profile_position - 1).cast("int")
        )
    else:
        clustered_df = _fit_best_kmeans(profiles_df, k, restarts).transform(profiles_df)

    centroid = array(*(avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)))
    centroids_df = clustered_df.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k centroids.
    return clustered_df.join(broadcast(centroids_df), "cluster").select(
        *STATION_KEY, "profile", "cluster", distance.alias("distance")
    )


def _fit_best_kmeans(profiles_df: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty cluster."""

    def fit(df: DataFrame, **kwargs) -> KMeansModel:
        return KMeans(
            k=k, predictionCol="cluster", maxIter=100, tol=1e-6, **kwargs
        ).fit(df)

    models = run_concurrently(
        *(partial(fit, profiles_df, seed=seed) for seed in range(restarts))
    )
    for model in sorted(models, key=lambda candidate: candidate.summary.trainingCost):
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    # Nearly all profiles are duplicates. Initializing from distinct ones avoids empty clusters.
    return fit(profiles_df.dropDuplicates(["profile"]), initMode="random", seed=0)
