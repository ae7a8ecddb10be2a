"""Normal value ranges per sensor, computed by iterative sigma clipping."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, isnan, least, sqrt, var_pop

from airlens.operators.relational import (
    filter_by_station,
    unpivot_pollutants,
    broadcast_if_small,
    union_by_name,
)
from airlens.operators.rollups import SENSOR_KEY
from airlens.scratch import materialize
from airlens.standards import POLLUTANTS

# Maximum number of readings per station that a single task clips in memory.
MAX_LOCAL_READINGS = 500_000
# Prevents floating-point error in the mean of a constant series from marking its values as outliers.
_TOLERANCE = 1e-9

_RANGES_SCHEMA = (
    "station_id long, pollutant string, n_values long, n_kept long,"
    " kept_min double, kept_max double, kept_mean double"
)


def compute_sensor_normal_ranges(
    live: DataFrame,
    deviations: float = 3.0,
    max_local_readings: int = MAX_LOCAL_READINGS,
) -> DataFrame:
    """Sigma-clip each sensor's values until convergence and summarize the remaining inliers.

    Each iteration drops values more than ``deviations`` population standard deviations from the
    mean. Stations with at most ``max_local_readings`` are clipped within a single task. For larger
    stations, each iteration is a distributed aggregation.
    """
    if deviations < 1:
        raise ValueError("with fewer than one deviation, a pass could drop every value")
    readings = filter_by_station(live, None).select("station_id", *POLLUTANTS)
    counts_df = readings.groupBy("station_id").count()
    skewed_df = materialize(
        counts_df.filter(col("count") > max_local_readings).select("station_id")
    )
    n_skewed = skewed_df.count()
    if not n_skewed:
        return _sigma_clip_local(readings, deviations)
    skewed_df = broadcast_if_small(skewed_df, n_skewed)
    return _sigma_clip_local(
        readings.join(skewed_df, "station_id", "left_anti"), deviations
    ).unionByName(
        _sigma_clip_distributed(
            readings.join(skewed_df, "station_id", "left_semi"), deviations
        )
    )


def _sigma_clip_local(readings: DataFrame, deviations: float) -> DataFrame:
    def clip_station(station_table: pa.Table) -> pa.Table:
        ranges = []
        for pollutant in POLLUTANTS:
            values = inliers = station_table[pollutant].drop_null().to_numpy()
            if not len(values):
                continue
            while (
                is_outlier := np.abs(inliers - inliers.mean())
                > deviations * inliers.std() + _TOLERANCE
            ).any():
                inliers = inliers[~is_outlier]
            ranges.append(
                {
                    "station_id": station_table["station_id"][0].as_py(),
                    "pollutant": pollutant,
                    "n_values": len(values),
                    "n_kept": len(inliers),
                    "kept_min": inliers.min(),
                    "kept_max": inliers.max(),
                    "kept_mean": inliers.mean(),
                }
            )
        return pa.Table.from_pylist(ranges)

    return readings.groupBy("station_id").applyInArrow(clip_station, _RANGES_SCHEMA)


def _sigma_clip_distributed(readings: DataFrame, deviations: float) -> DataFrame:
    """Sigma-clip each sensor's value histogram with one distributed aggregation per iteration.

    The inliers always form an interval, so only its bounds are carried between iterations.
    """
    values_df = unpivot_pollutants(readings, ["station_id"]).filter(
        col("value").isNotNull()
    )
    histogram_df = materialize(values_df.groupBy(*SENSOR_KEY, "value").count())
    bounds_df = histogram_df.groupBy(*SENSOR_KEY).agg(
        F.sum("count").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    max_distance = col("deviation") * deviations + _TOLERANCE
    low = greatest("kept_min", col("kept_mean") - max_distance)
    high = least("kept_max", col("kept_mean") + max_distance)
    has_outliers = ~isnan(max_distance) & (
        (low > col("kept_min")) | (high < col("kept_max"))
    )

    converged_dfs = []
    n_pending = bounds_df.count()
    while n_pending or not converged_dfs:
        joined_df = histogram_df.join(
            broadcast_if_small(bounds_df, n_pending), list(SENSOR_KEY)
        )
        inliers_df = joined_df.filter(col("value").between(col("low"), col("high")))
        ranges_df = materialize(_summarize_histogram(inliers_df))
        converged_dfs.append(ranges_df.filter(~has_outliers).drop("deviation"))
        bounds_df = ranges_df.filter(has_outliers).select(
            *SENSOR_KEY, "n_values", low.alias("low"), high.alias("high")
        )
        n_pending = bounds_df.count()
    return union_by_name(converged_dfs)


def _summarize_histogram(histogram_df: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and population standard deviation from each sensor's histogram.

    Spark has no weighted variance, and a sum of squares would suffer catastrophic cancellation.
    Instead, values are grouped by frequency and Spark's numerically stable per-group variances are
    pooled. A sensor with n values has fewer than sqrt(2n) such groups.
    """
    group_key = (*SENSOR_KEY, "n_values")
    frequency_groups_df = histogram_df.groupBy(*group_key, "count").agg(
        F.sum("count").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )
    sensor_window = Window.partitionBy(*group_key)
    size, mean = col("size"), col("mean")
    pooled_mean = F.sum(size * mean).over(sensor_window) / F.sum(size).over(
        sensor_window
    )
    squared_deviations = size * (col("variance") + (mean - col("kept_mean")) ** 2)
    return (
        frequency_groups_df.withColumn("kept_mean", pooled_mean)
        .groupBy(*group_key)
        .agg(
            F.sum(size).alias("n_kept"),
            F.min("least").alias("kept_min"),
            F.max("most").alias("kept_max"),
            F.max("kept_mean").alias("kept_mean"),
            sqrt(F.sum(squared_deviations) / F.sum(size)).alias("deviation"),
        )
    )
