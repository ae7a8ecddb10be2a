"""Incremental updates of the stored rollups from new readings, without a full publish.

A new reading may supersede a modelled one, which a running aggregate cannot retract. Each affected
station and period is therefore recomputed from the raw tables, including cold storage, and only
partitions with changed rows are rewritten. Affected periods are derived from the whole incoming
batch, not just the inserted rows, so a rerun completes an interrupted run.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airlens.concurrency import run_concurrently
from airlens.operators import rollups, staging
from airlens.operators.changes import apply_changes, diff_rows
from airlens.operators.relational import DaySplitJoinSide, split_by_day
from airlens.operators.rollups import PERIOD_START_FUNCS, STATION_KEY, filter_to_periods
from airlens.scratch import materialize
from airlens.sources.table import Days, Table
from airlens.sources.warehouse import Warehouse
from airlens.standards import POLLUTANTS


def merge_hourly_increment(incoming: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store a batch of readings, update the hourly mart incrementally, and return the changes."""
    days, (hour_keys,) = _store_increment(incoming, warehouse.live, ["hour_ts"])
    readings = _read_unified_for_periods(warehouse, hour_keys, "hour_ts", days)
    return _merge(
        warehouse.marts.hourly, rollups.hourly_rollup(readings), hour_keys, days
    )


def refresh_rollups(incoming: DataFrame, warehouse: Warehouse) -> None:
    """Store a batch of readings and recompute the affected hourly, daily and weekly rollups."""
    days, (hour_keys, day_keys, week_keys) = _store_increment(
        incoming, warehouse.live, ["hour_ts", "day", "week_start"]
    )
    full_week_days = _expand_to_full_weeks(days)
    unified = _read_unified_for_periods(
        warehouse, week_keys, "week_start", full_week_days, keys_first=True
    )
    readings = materialize(unified)
    archive = filter_to_periods(
        staging.stage_archive(warehouse.archive.read(days)), day_keys, "day"
    )
    hourly = rollups.hourly_rollup(filter_to_periods(readings, hour_keys, "hour_ts"))
    daily = rollups.reconcile_daily(
        filter_to_periods(readings, day_keys, "day"), archive
    )
    marts = warehouse.marts
    run_concurrently(
        lambda: _merge(marts.hourly, hourly, hour_keys, days),
        lambda: _merge(marts.daily, daily, day_keys, days),
        lambda: _merge(
            marts.weekly, rollups.weekly_rollup(readings), week_keys, full_week_days
        ),
    )


def _store_increment(
    incoming: DataFrame, live: Table, periods: Iterable[str]
) -> tuple[list[date], list[DaySplitJoinSide]]:
    """Append the new readings and return the batch's days and its (station, period) keys."""

    def get_affected_keys(period: str) -> DaySplitJoinSide:
        period_start = PERIOD_START_FUNCS[period]("fecha_carg").alias(period)
        keys = incoming.select(col("objectid").alias("station_id"), period_start)
        return split_by_day(materialize(keys.distinct()), period)

    days, _, *affected_keys = run_concurrently(
        lambda: live.days_of(incoming),
        lambda: live.append(
            live.unseen_in_batch(staging.deduplicate_arrivals(incoming), incoming)
        ),
        *(partial(get_affected_keys, period) for period in periods),
    )
    return days, affected_keys


def _read_unified_for_periods(
    warehouse: Warehouse,
    affected_keys: DaySplitJoinSide,
    period: str,
    days: Days,
    keys_first: bool = False,
) -> DataFrame:
    """Read the unified readings for the affected periods, with only the columns rollups need."""
    live, backfill = (
        filter_to_periods(
            staging.stage_readings(table.read_with_cold(days)), affected_keys, period
        )
        for table in (warehouse.live, warehouse.backfill)
    )
    unified = staging.unify_readings(live, backfill, keys_first=keys_first)
    return unified.select(*STATION_KEY, "ts", *POLLUTANTS)


def _merge(
    table: Table, recomputed: DataFrame, affected_keys: DaySplitJoinSide, days: Days
) -> DataFrame:
    """Replace the table's affected periods with the recomputed rows and return the changes."""
    table.recover()
    existing = affected_keys.join_to(
        table.read(days), ["station_id", table.time_column], "left_semi"
    )
    changes = materialize(diff_rows(existing, recomputed, table.key))
    merge_changes = partial(
        apply_changes, changes=changes, key=table.key, time=table.time_column
    )
    table.revise(merge_changes, table.partitions_of(changes), in_place=True)
    return changes


def _expand_to_full_weeks(days: Iterable[date]) -> set[date]:
    return {
        day + timedelta(days=offset - day.weekday())
        for day in days
        for offset in range(7)
    }
