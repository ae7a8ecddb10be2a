"""Statistical and ML queries on the readings. Models are evaluated on the snapshot's last week."""

from pyspark.sql import DataFrame, SparkSession

from airlens.functions.times import start_of_day_before
from airlens.models import anomalies, clustering, forecast, imputation
from airlens.operators import clipping
from airlens.operators.staging import nullify_non_finite_measures, rename_raw_columns
from airlens.queries.context import AS_OF, get_mart_views
from airlens.sources.snapshot import Snapshot

TRAIN_UNTIL = start_of_day_before(AS_OF, days=7)


def forecast_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's day-ahead hourly NO2 forecast alongside the observed values."""
    return forecast.forecast_no2(get_mart_views(spark, data_dir).live, TRAIN_UNTIL)


def estimate_missing_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 from the other pollutants, both for missing values and for a holdout set."""
    return imputation.estimate_missing_pm25(
        get_mart_views(spark, data_dir).live, TRAIN_UNTIL
    )


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by the daily profile of their NO2 baseline."""
    return clustering.cluster_station_profiles(get_mart_views(spark, data_dir).baseline)


def detect_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck, spike and drift episodes per sensor, and list sensors that were not evaluated."""
    return anomalies.detect_sensor_anomalies(get_mart_views(spark, data_dir).live)


def detect_trial_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in the unserviced field trial sensors to identify which need recalibration."""
    readings_df = nullify_non_finite_measures(
        rename_raw_columns(Snapshot(spark, data_dir).trial)
    )
    return anomalies.detect_sensor_anomalies(readings_df)


def sensor_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's normal range by iteratively clipping outliers."""
    return clipping.compute_sensor_normal_ranges(get_mart_views(spark, data_dir).live)
