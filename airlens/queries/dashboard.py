"""Queries that serve the public app and the operations dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from airlens.concurrency import run_concurrently
from airlens.operators import baseline, series, stations
from airlens.operators.relational import union_by_name
from airlens.plans import dashboard
from airlens.plans.marts import publish_alerts
from airlens.queries.context import AS_OF, LOCAL_ZONE, get_mart_views
from airlens.scratch import scratch_path
from airlens.sources.snapshot import Snapshot


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the named stations that have readings, sorted by name, for the station picker."""
    return stations.station_list(get_mart_views(spark, data_dir).unified)


def latest_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hourly values for each station."""
    return stations.latest_per_station(
        get_mart_views(spark, data_dir).newest_hour_per_station().hourly
    )


def latest_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent hourly rows across all stations."""
    return stations.latest_hourly_metrics(
        get_mart_views(spark, data_dir).newest_hours(100).hourly, 100
    )


def cleanest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three least polluted stations whose latest hour is within all guidelines."""
    return stations.cleanest_stations(
        get_mart_views(spark, data_dir).newest_hour_per_station().hourly
    )


def station_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's pollutant limits, using the guidelines if it has no history."""
    catalog_df = Snapshot(spark, data_dir).catalog
    return baseline.compute_station_limits(
        get_mart_views(spark, data_dir).baseline, catalog_df
    )


def latest_vs_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's latest hourly values with its limits and the health guidelines."""
    views = get_mart_views(spark, data_dir)
    latest_hourly_df = views.newest_hour_per_station().hourly
    return stations.latest_vs_limits(
        latest_hourly_df, baseline.compute_station_limits(views.baseline)
    )


def station_alert_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map layer of all stations, flagging those that have an alert."""
    views = get_mart_views(spark, data_dir)
    return stations.station_alert_map(views.stations, views.alerts)


def station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's coordinates, air status and health note for the public banner."""
    views = get_mart_views(spark, data_dir)
    return stations.station_status(views.stations, views.alerts)


def station_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate closed map rings around each station, one per time range."""
    return stations.station_rings(get_mart_views(spark, data_dir).stations)


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station counts (total, with and without alerts) and the last update time."""
    views = get_mart_views(spark, data_dir)
    return stations.network_summary(views.live, views.stations, views.alerts)


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly means for the last seven days, in local time."""
    return series.hourly_series(
        get_mart_views(spark, data_dir).recent(days=7).hourly, AS_OF, LOCAL_ZONE
    )


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily means for the last seven days."""
    return series.daily_series(
        get_mart_views(spark, data_dir).recent(days=7).daily, AS_OF
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum of each station's hourly and daily series for chart legends."""
    return series.series_summary(
        hourly_series(spark, data_dir), daily_series(spark, data_dir)
    )


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard datasets from one version of the marts and return their row counts."""
    marts = dashboard.DashboardMarts.computed(get_mart_views(spark, data_dir))
    tables = dashboard.refresh_dashboard(
        marts, scratch_path(spark, "dashboard"), AS_OF, LOCAL_ZONE
    )
    return union_by_name(
        table.read().agg(lit(name).alias("data_set"), count("*").alias("n_rows"))
        for name, table in tables.items()
    )


def serve_station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for each station's page in the public app, read from materialized marts."""
    snapshot = Snapshot(spark, data_dir)
    views = get_mart_views(spark, data_dir).unified_once()
    marts = snapshot.sandbox().marts
    run_concurrently(
        lambda: publish_alerts(
            views.live, baseline.compute_percentile_baseline(views.unified), marts
        ),
        lambda: marts.hourly.replace(views.hourly, in_place=True),
        lambda: marts.stations.replace(views.stations),
    )
    return dashboard.serve_station_pages(marts, snapshot.catalog)
