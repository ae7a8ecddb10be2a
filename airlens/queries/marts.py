"""Queries for the staged readings and the marts built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from airlens import schemas
from airlens.operators import baseline, ranking, rollups, staging
from airlens.operators.relational import union_by_name
from airlens.plans import increments, marts
from airlens.queries.context import AS_OF, CITY, get_mart_views
from airlens.scratch import scratch_path
from airlens.sources.json_lines import read_json_lines, write_json_lines
from airlens.sources.snapshot import Snapshot
from airlens.standards import POLLUTANTS


def stage_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw live rows with standardized column names, types and coordinates."""
    return staging.with_coordinates(get_mart_views(spark, data_dir).live)


def stage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw backfill rows that have a timestamp, using the staged live schema."""
    return staging.with_coordinates(get_mart_views(spark, data_dir).backfill)


def stage_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw daily archive rows with standardized column names, types and coordinates."""
    return staging.with_coordinates(get_mart_views(spark, data_dir).archive)


def attach_station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live readings with catalog attributes, dropping stations not in the catalog."""
    snapshot = Snapshot(spark, data_dir)
    enriched_df = staging.attach_station_metadata(snapshot.live, snapshot.catalog)
    return enriched_df.select(
        "id", *schemas.FEED_KEY, *POLLUTANTS, *schemas.STATION_ATTRIBUTES
    )


def unify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union live and backfill readings and deduplicate by station and time, preferring live."""
    return get_mart_views(spark, data_dir).unified


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means of all six pollutants per station."""
    return get_mart_views(spark, data_dir).hourly


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means and peaks per station from the unified readings only."""
    return rollups.daily_rollup(get_mart_views(spark, data_dir).unified)


def reconcile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart from official archive values, falling back to computed rollups."""
    return get_mart_views(spark, data_dir).daily


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly means, minima, maxima, coverage and an air quality class per station."""
    return get_mart_views(spark, data_dir).weekly


def classify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar fields and PM2.5 and NO2 health bands to each live reading."""
    return get_mart_views(spark, data_dir).detail


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension with coordinates, active period and reading count."""
    return get_mart_views(spark, data_dir).stations


def percentile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 75th percentile of each pollutant per station and hour of day."""
    return get_mart_views(spark, data_dir).baseline


def approx_percentile_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the baseline in a single pass using quantile sketches with bounded rank error."""
    return baseline.compute_approx_percentile_baseline(
        get_mart_views(spark, data_dir).unified
    )


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's means, maxima and reading count over the last 30 days."""
    return ranking.compute_station_stats(get_mart_views(spark, data_dir).live, AS_OF)


def rank_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by pollution over the last 30 days and assign each a zone class."""
    return get_mart_views(spark, data_dir).ranking


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unified readings and all marts, and return row and station counts per table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    marts.publish_marts(snapshot, warehouse, AS_OF, CITY)
    count_exprs = (
        count("*").alias("n_rows"),
        count_distinct("station_id").alias("n_stations"),
    )
    return union_by_name(
        table.read().agg(lit(name).alias("table_name"), *count_exprs)
        for name, table in warehouse.marts.tables.items()
    )


def merge_hourly_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming readings into the hourly mart and return the inserts, updates and deletes."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("live", "backfill")
    warehouse.marts.hourly.replace(
        get_mart_views(spark, data_dir).hourly, in_place=True
    )
    return increments.merge_hourly_increment(snapshot.incoming, warehouse)


def export_hourly_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hourly mart as gzipped JSON Lines and read back each line with its parsed values."""
    output_dir = scratch_path(spark, "hourly-json")
    write_json_lines(get_mart_views(spark, data_dir).hourly, output_dir, gzip=True)
    return read_json_lines(spark, output_dir, schemas.HOURLY)
