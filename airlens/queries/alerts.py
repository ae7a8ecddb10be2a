"""Queries for alerts and their notifications."""

from pyspark.sql import DataFrame, SparkSession

from airlens import schemas
from airlens.concurrency import run_concurrently
from airlens.operators import alerts, notifications, zones
from airlens.plans import ingest, notify
from airlens.plans.marts import MartViews
from airlens.queries.context import AS_OF, CITY, LOCAL_ZONE, get_mart_views
from airlens.sources.snapshot import Snapshot


def detect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live readings that exceed their station's baseline for that hour of day."""
    return get_mart_views(spark, data_dir).alerts


def alert_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's severity and main pollutant, with advice for the public."""
    return alerts.classify_alert_severity(get_mart_views(spark, data_dir).alerts)


def current_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert for each station, with severity and advice."""
    return alerts.get_latest_alerts(get_mart_views(spark, data_dir).alerts)


def recent_alert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest alerts in local time, with a display label per exceeded pollutant."""
    return alerts.recent_alert_details(
        get_mart_views(spark, data_dir).alerts, LOCAL_ZONE
    )


def alert_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations that alert in the same hour into zones where their map rings overlap."""
    views = get_mart_views(spark, data_dir)
    return zones.alert_zones(views.alerts, views.live)


def alert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past alerts added or removed when the incoming readings shift the baseline."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("live", "backfill")
    ingest.append_new_readings(snapshot.incoming, warehouse.live)
    before = get_mart_views(spark, data_dir)
    after = MartViews(warehouse.raw(), AS_OF)
    baselines = run_concurrently(lambda: before.baseline, lambda: after.baseline)
    return alerts.compute_alert_revisions(before.live, *baselines)


def pending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for which no message has been sent yet."""
    ledger = Snapshot(spark, data_dir).ledger
    return notifications.get_pending_alerts(
        get_mart_views(spark, data_dir).alerts, ledger
    )


def undelivered_pollutant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged pollutants with no ledger entry, even if the alert has other sent messages."""
    ledger = Snapshot(spark, data_dir).ledger
    return notifications.get_undelivered_pollutant_alerts(
        get_mart_views(spark, data_dir).alerts, ledger
    )


def dispatch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one message per unsent pollutant to the outbox and record them in the ledger."""
    warehouse = Snapshot(spark, data_dir).sandbox("ledger")
    current_alerts = get_mart_views(spark, data_dir).alerts
    return notify.dispatch_alerts(
        current_alerts, warehouse.ledger, warehouse.outbox, AS_OF, CITY
    )


def record_sent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the delivery receipts and return the full ledger; ``inserted`` flags the new rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("ledger")
    ledger = warehouse.ledger
    inserted = notify.record_sent_alerts(
        snapshot.receipts, ledger, warehouse.refused_receipts
    )
    sent = notifications.get_sent_messages(ledger.read())
    return notifications.mark_recorded(sent, inserted, "inserted")


def feed_to_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one full cycle (ingest, rebuild baseline and alerts, notify) and return its messages."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("live", "backfill", "ledger")
    messages = notify.run_notification_cycle(snapshot.responses, warehouse, AS_OF, CITY)
    return messages.select(*schemas.FLAGGED_POLLUTANT.names, "from_feed", "message")


def outbox_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored outbox messages without a delivery receipt, numbered in send order."""
    snapshot = Snapshot(spark, data_dir)
    outbox = snapshot.sandbox().outbox
    unsent = notifications.get_unsent_messages(
        get_mart_views(spark, data_dir).alerts, snapshot.ledger
    )
    outbox.append(unsent, in_place=True)
    messages = outbox.read().select(*schemas.FLAGGED_POLLUTANT.names, "message")
    return notifications.get_outbox_backlog(messages, snapshot.receipts)


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered alerts' latency from reading to ingestion to delivery, per station-day."""
    snapshot = Snapshot(spark, data_dir)
    live = get_mart_views(spark, data_dir).live
    return notifications.compute_delivery_latency(
        snapshot.ledger, snapshot.receipts, live
    )
