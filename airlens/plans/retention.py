"""Retention jobs that move expired raw readings to cold storage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airlens.functions.times import as_utc
from airlens.plans.increments import refresh_rollups
from airlens.sources.table import UNFINISHED_MOVE, Table
from airlens.sources.warehouse import Warehouse


def expire_raw_readings(
    live: Table, cold: Table, as_of: datetime, keep_days: int = 90
) -> None:
    """Move readings older than ``keep_days``, unchanged, from the live table to cold storage.

    Rows are deleted from the live table only after they are written to the cold table, and are
    never copied twice. Only partitions that contain expired rows are rewritten.
    """
    is_expired = col(live.time_column) < as_utc(as_of) - timedelta(days=keep_days)
    live.recover()
    expired = live.read().filter(is_expired)
    if days := live.days_of(expired):
        live.note(UNFINISHED_MOVE).write_note("started")
        cold.append(cold.unseen_in_bulk(expired, days), in_place=True)
        partitions = live.partitions_of(expired)
        live.revise(lambda df: df.filter(~is_expired), partitions, in_place=True)
    live.note(UNFINISHED_MOVE).write_note("")


def retention_cycle(
    warehouse: Warehouse, incoming: DataFrame, as_of: datetime, keep_days: int = 90
) -> None:
    """Expire old readings, ingest new ones, and refresh the affected rollups.

    Incoming readings are deduplicated against both the live and cold tables. Those already expired
    on arrival end up in cold storage. Safe to rerun after a failure at any stage.
    """
    expire_raw_readings(warehouse.live, warehouse.cold, as_of, keep_days)
    refresh_rollups(incoming, warehouse)
    expire_raw_readings(warehouse.live, warehouse.cold, as_of, keep_days)
