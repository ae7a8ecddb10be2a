"""Queries that run each stream to completion on a snapshot and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airlens import schemas
from airlens.functions.times import to_utc_midnight, utc_day
from airlens.operators.notifications import mark_recorded
from airlens.operators.relational import union_by_name
from airlens.operators.rollups import STATION_KEY
from airlens.queries.context import get_mart_views, seed_rollup_tables
from airlens.queries.loading import to_ingested_records
from airlens.sources.snapshot import Snapshot
from airlens.standards import CORE_POLLUTANTS
from airlens.streaming import alerts, readings
from airlens.streaming.landing import Landing


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polled feed responses and return the readings added to the live table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("live")
    readings.stream_ingest(
        Landing(snapshot.path("feed_responses")), warehouse
    ).awaitTermination()
    return to_ingested_records(warehouse.live.read())


def stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live readings and return the incrementally updated hourly means per station."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    readings.stream_hourly(
        Landing(snapshot.path("live_readings")), warehouse
    ).awaitTermination()
    return warehouse.live_hourly.read().selectExpr(*schemas.HOURLY.names)


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming readings and return the latest reading for each station."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("live")
    incoming_source = Landing(snapshot.path("incoming_readings"))
    readings.stream_latest_reading(incoming_source, warehouse).awaitTermination()
    return warehouse.latest_reading.read().drop("arrival_id")


def stream_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming readings and return the refreshed hourly, daily and weekly marts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("live", "backfill", "archive")
    seed_rollup_tables(get_mart_views(spark, data_dir), warehouse)
    incoming_source = Landing(snapshot.path("incoming_readings"))
    readings.stream_refresh_marts(incoming_source, warehouse).awaitTermination()

    grains = [
        ("hour", warehouse.marts.hourly, col("hour_ts"), F.year(utc_day("hour_ts"))),
        ("day", warehouse.marts.daily, to_utc_midnight("day"), F.year("day")),
        ("week", warehouse.marts.weekly, col("week_start"), col("year")),
    ]
    return union_by_name(
        table.read().select(
            lit(grain).alias("grain"),
            *STATION_KEY,
            period_start.alias("period_start"),
            year.alias("year"),
            *(f"avg_{name}" for name in CORE_POLLUTANTS),
            "n_readings",
        )
        for grain, table, period_start, year in grains
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from streaming each incoming reading once against the current baseline."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("live")
    incoming_source = Landing(snapshot.path("incoming_readings"))
    alerts.stream_alerts(
        incoming_source, get_mart_views(spark, data_dir).baseline, warehouse
    ).awaitTermination()
    return warehouse.raised.read()


def stream_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live readings and return the outbox with each message's delivery status."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("ledger")
    live_source, receipts_source = (
        Landing(snapshot.path(n)) for n in ("live_readings", "delivery_receipts")
    )
    baseline = get_mart_views(spark, data_dir).baseline
    alerts.stream_outbox(
        live_source, baseline, receipts_source, warehouse
    ).awaitTermination()
    outbox = mark_recorded(
        warehouse.outbox.read(), warehouse.ledger.read(), "delivered"
    )
    return outbox.select(*schemas.FLAGGED_POLLUTANT.names, "delivered", "message")
