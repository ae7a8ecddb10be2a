"""Lazy mart views over the raw tables, and the jobs that publish them."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from airlens.concurrency import run_concurrently
from airlens.functions.times import (
    HOUR,
    time_bucket_index,
    hour_start,
    start_of_day_before,
)
from airlens.operators import rollups, staging
from airlens.operators.alerts import rebuild_alerts
from airlens.operators.baseline import (
    Baseline,
    compute_baseline_from_sources,
    compute_percentile_baseline,
)
from airlens.operators.ranking import rank_stations, compute_station_stats
from airlens.operators.relational import DaySplitJoinSide, split_by_day
from airlens.scratch import materialize
from airlens.sources.table import Table
from airlens.sources.warehouse import Marts, RawTables, Warehouse
from airlens.standards import POLLUTANTS


@dataclass(frozen=True, eq=False)
class MartViews:
    """Every mart as a DataFrame over the raw tables, for queries that cannot wait for a publish.

    Only ``daily`` reads the archive. ``detail``, ``ranking`` and the readings evaluated in
    ``alerts`` use live data only; everything else also includes the backfill.

    A query over a few hours can filter the views first. The filter is then applied at the scan,
    before the shuffles that unify and aggregate the readings.
    """

    raw: RawTables
    as_of: datetime
    city: str | None = None
    start: datetime | None = None
    station_hours: DaySplitJoinSide | None = None
    stored_readings: DataFrame | None = None

    def recent(self, days: int) -> "MartViews":
        """Return views that scan only the readings since midnight ``days`` days ago."""
        return replace(self, start=start_of_day_before(self.as_of, days))

    def newest_hours(self, n: int) -> "MartViews":
        """Return views that scan only the network's latest ``n`` hours with readings."""
        hours = self._both_sources.select(
            time_bucket_index("ts", HOUR).alias("hour")
        ).distinct()
        start_hour = hours.orderBy(desc("hour")).limit(n).agg(F.min("hour")).first()[0]
        return replace(
            self, start=datetime.fromtimestamp((start_hour or 0) * HOUR, UTC)
        )

    def newest_hour_per_station(self) -> "MartViews":
        """Return views filtered to each station's latest hour with readings."""
        by_station = self._both_sources.groupBy("station_id")
        return self._within(by_station.agg(hour_start(F.max("ts")).alias("hour_ts")))

    def hours_with(self, condition: Column) -> "MartViews":
        """Return views filtered to the station-hours where any reading matches ``condition``."""
        matching = self._both_sources.filter(condition)
        hours = matching.select("station_id", hour_start("ts").alias("hour_ts"))
        return self._within(hours.distinct())

    def unified_once(self) -> "MartViews":
        """Return views whose rollups share one materialized projection of the unified readings."""
        rollup_input = self.unified.select(
            *rollups.STATION_KEY, "ts", *POLLUTANTS, "lat", "lon"
        )
        return replace(self, stored_readings=materialize(rollup_input))

    @cached_property
    def live(self) -> DataFrame:
        return self._narrowed(staging.stage_readings(self.raw.live))

    @cached_property
    def backfill(self) -> DataFrame:
        return self._narrowed(staging.stage_readings(self.raw.backfill))

    @cached_property
    def archive(self) -> DataFrame:
        return self._narrowed(staging.stage_archive(self.raw.archive))

    @cached_property
    def unified(self) -> DataFrame:
        if self.stored_readings is not None:
            return self.stored_readings
        is_unfiltered = self.start is None and self.station_hours is None
        return staging.unify_readings(
            self.live, self.backfill, self.city, keys_first=is_unfiltered
        )

    @cached_property
    def hourly(self) -> DataFrame:
        if self.stored_readings is not None:
            return rollups.hourly_rollup(
                self.stored_readings, self.stored_readings.count()
            )
        if self.station_hours is None:
            return rollups.hourly_rollup_from_sources(self.live, self.backfill)
        return rollups.hourly_rollup(self.unified)

    @cached_property
    def daily(self) -> DataFrame:
        return rollups.reconcile_daily(self.unified, self.archive)

    @cached_property
    def weekly(self) -> DataFrame:
        return rollups.weekly_rollup(self.unified)

    @cached_property
    def stations(self) -> DataFrame:
        return rollups.station_dimension(self.unified)

    @cached_property
    def detail(self) -> DataFrame:
        return rollups.classify_readings(self.live)

    @cached_property
    def baseline(self) -> DataFrame:
        return self._baseline.levels

    @cached_property
    def alerts(self) -> DataFrame:
        return rebuild_alerts(self.live, self.baseline, self._baseline.max_rows)

    @cached_property
    def ranking(self) -> DataFrame:
        return rank_stations(compute_station_stats(self.live, self.as_of))

    @cached_property
    def _baseline(self) -> Baseline:
        return compute_baseline_from_sources(self.live, self.backfill)

    @property
    def _both_sources(self) -> DataFrame:
        return staging.union_reading_sources(self.live, self.backfill)

    def _within(self, station_hours: DataFrame) -> "MartViews":
        return replace(
            self, station_hours=split_by_day(materialize(station_hours), "hour_ts")
        )

    def _narrowed(self, readings: DataFrame) -> DataFrame:
        if self.start is not None:
            readings = readings.filter(col("ts") >= self.start)
        if self.station_hours is None:
            return readings
        return rollups.filter_to_periods(readings, self.station_hours, "hour_ts")


def publish_marts(
    raw: RawTables, warehouse: Warehouse, as_of: datetime, city: str | None = None
) -> None:
    """Build a new version of the unified readings and all eight marts, then switch to it.

    The new version overwrites the inactive one (blue-green), so the current version stays readable
    during the publish and if it fails. The unified readings and the baseline are written first and
    read back, so each is computed once and all downstream marts see the same rows.
    """
    views = MartViews(raw, as_of, city)
    marts = warehouse.spare_marts
    version = warehouse.marts.version + 1

    def publish_unified_and_derived() -> None:
        marts.unified.replace(views.unified, in_place=True)
        unified = marts.unified.read()
        # Alerts are on the critical path, so start their baseline before the rollups.
        baseline = compute_percentile_baseline(unified)
        run_concurrently(
            lambda: publish_alerts(views.live, baseline, marts),
            lambda: publish_rollups(unified, views.archive, marts),
            lambda: marts.stations.replace(rollups.station_dimension(unified)),
        )

    marts.version_note.write_note("")
    run_concurrently(
        publish_unified_and_derived,
        lambda: marts.detail.replace(views.detail, in_place=True),
        lambda: marts.ranking.replace(views.ranking),
    )
    marts.version_note.write_note(str(version))


def publish_rollups(unified: DataFrame, archive: DataFrame, marts: Marts) -> None:
    """Overwrite the hourly, daily and weekly marts.

    Pass materialized readings as ``unified``, because each rollup scans them.
    """
    hourly = rollups.hourly_rollup(unified, unified.count())
    run_concurrently(
        lambda: marts.hourly.replace(hourly, in_place=True),
        lambda: marts.daily.replace(rollups.reconcile_daily(unified, archive)),
        lambda: marts.weekly.replace(rollups.weekly_rollup(unified)),
    )


def publish_alerts(live: DataFrame, baseline: DataFrame, marts: Marts) -> None:
    """Overwrite the baseline, then rebuild the alerts from it.

    In a published version, each table keeps its rows until the new ones are computed and staged,
    so it stays readable if the job fails partway.
    """

    def overwrite(table: Table, df: DataFrame) -> None:
        if marts.version:
            table.revise(lambda _: df, in_place=True)
        else:
            table.replace(df, in_place=True)

    overwrite(marts.baseline, baseline)
    overwrite(marts.alerts, rebuild_alerts(live, marts.baseline.read()))
