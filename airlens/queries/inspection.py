"""Ad hoc queries for inspecting the raw live table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airlens.operators import inspection
from airlens.operators.relational import union_by_name
from airlens.queries.context import AS_OF
from airlens.sources.snapshot import Snapshot


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent raw readings with all pollutant columns."""
    return inspection.get_latest_readings(Snapshot(spark, data_dir).live)


def latest_reading_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw reading for each station name."""
    return inspection.get_latest_reading_per_name(Snapshot(spark, data_dir).live)


def recent_daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means per station name for the last week."""
    return inspection.compute_recent_daily_averages(
        Snapshot(spark, data_dir).live, AS_OF
    )


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five PM2.5 means of the last 24 hours, both nulls first and nulls last."""
    live_df = Snapshot(spark, data_dir).live
    return union_by_name(
        inspection.get_most_polluted_stations(
            live_df, AS_OF, missing_last=missing_last
        ).select(lit(missing_last).alias("missing_last"), "*")
        for missing_last in (False, True)
    )


def missing_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest readings with null NO2, PM10 or PM2.5, listing which are missing."""
    return inspection.find_incomplete_readings(Snapshot(spark, data_dir).live)


def ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and station coverage of the live table per ingestion day."""
    return inspection.compute_ingestion_stats(Snapshot(spark, data_dir).live)


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct station names, addresses and coordinates reported by the live feed."""
    return inspection.list_station_coordinates(Snapshot(spark, data_dir).live)
