"""Serving datasets for the operations dashboard and the public app."""

from collections.abc import Collection
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from airlens.concurrency import run_concurrently
from airlens.location import Location
from airlens.operators import series, stations
from airlens.operators.alerts import recent_alert_details
from airlens.plans.marts import MartViews
from airlens.scratch import materialize
from airlens.sources.table import Table
from airlens.sources.warehouse import Marts, Warehouse


class DashboardMarts(NamedTuple):
    """One version of the marts that the dashboard reads."""

    hourly: DataFrame
    daily: DataFrame
    detail: DataFrame
    stations: DataFrame
    alerts: DataFrame

    @classmethod
    def published(cls, warehouse: Warehouse, as_of: datetime) -> "DashboardMarts":
        """Read the marts from the last completed publish."""
        marts = warehouse.marts
        if not marts.version:
            raise RuntimeError("The marts are incomplete: no publish has finished.")
        first_day = series.period_start(as_of, "7 days").date()
        return cls(
            marts.hourly.read_from(first_day),
            marts.daily.read_from(first_day),
            marts.detail.read(),
            marts.stations.read(),
            marts.alerts.read(),
        )

    @classmethod
    def computed(cls, views: MartViews) -> "DashboardMarts":
        """Compute the subset of each mart that the dashboard shows, once, from the raw tables."""
        last_week = views.recent(days=7)
        hourly, daily, station_dim, alerts = run_concurrently(
            lambda: materialize(last_week.hourly),
            lambda: materialize(last_week.daily),
            lambda: materialize(views.stations),
            lambda: materialize(views.alerts),
        )
        return cls(hourly, daily, views.detail, station_dim, alerts)


def refresh_dashboard(
    marts: DashboardMarts, output_dir: str, as_of: datetime, time_zone: str
) -> dict[str, Table]:
    """Overwrite the seven datasets in ``output_dir`` for all stations and return them by name."""
    hourly_points = series.hourly_series(marts.hourly, as_of, time_zone)
    daily_points = series.daily_series(marts.daily, as_of)
    datasets = {
        "network_summary": stations.network_summary(
            marts.detail, marts.stations, marts.alerts
        ),
        "station_alert_map": stations.station_alert_map(marts.stations, marts.alerts),
        "recent_alert_details": recent_alert_details(marts.alerts, time_zone),
        "station_list": stations.station_list(marts.stations),
        "hourly_series": hourly_points,
        "daily_series": daily_points,
        "series_summary": series.series_summary(hourly_points, daily_points),
    }
    root = Location(marts.hourly.sparkSession, output_dir)
    tables = {name: Table(root / name, df.schema) for name, df in datasets.items()}
    run_concurrently(
        *(partial(tables[name].replace, df) for name, df in datasets.items())
    )
    return tables


def serve_station_pages(
    marts: Marts, catalog: DataFrame, station_ids: Collection[int] | None = None
) -> DataFrame:
    """Build the public app's page for the given stations, or for all in the catalog or the marts.

    The raw tables are not scanned. With ``station_ids``, only those stations' buckets are read.
    """
    tables = marts.stations, marts.alerts, marts.hourly, marts.baseline
    if station_ids is None:
        requested = catalog.select(col("objectid").alias("station_id"))
        return stations.build_station_pages(
            requested, *(table.read() for table in tables)
        )
    station_id_col = explode(lit(list(station_ids)).cast("array<long>")).alias(
        "station_id"
    )
    requested = catalog.sparkSession.range(1).select(station_id_col)
    return stations.build_station_pages(
        requested, *(t.read_stations(station_ids) for t in tables)
    )
