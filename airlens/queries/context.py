"""Reference time, location and setup helpers shared by the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from airlens.operators.rollups import STATION_KEY
from airlens.plans.marts import MartViews, publish_rollups
from airlens.scratch import materialize
from airlens.sources.snapshot import Snapshot
from airlens.sources.warehouse import Warehouse
from airlens.standards import POLLUTANTS

# Snapshot timestamp. Lookback windows end here, so results never depend on the system clock.
AS_OF = datetime(2026, 1, 31, 12, 30, tzinfo=UTC)
CITY = "Zulmera"
LOCAL_ZONE = "Europe/Madrid"


def get_mart_views(spark: SparkSession, data_dir: str) -> MartViews:
    """Return the marts as views over a snapshot's raw tables."""
    return MartViews(Snapshot(spark, data_dir), AS_OF, CITY)


def seed_rollup_tables(views: MartViews, warehouse: Warehouse) -> None:
    """Seed a sandbox warehouse with the hourly, daily and weekly marts for a job to update."""
    unified_df = materialize(views.unified.select(*STATION_KEY, "ts", *POLLUTANTS))
    publish_rollups(unified_df, views.archive, warehouse.marts)
