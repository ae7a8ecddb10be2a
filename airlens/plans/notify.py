"""Exactly-once alert dispatch using an outbox table and a ledger of sent messages."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airlens import schemas
from airlens.operators import notifications
from airlens.operators.relational import ROWS_PER_TASK, split_by_day
from airlens.plans.ingest import ingest_feed
from airlens.plans.marts import MartViews, publish_alerts
from airlens.scratch import materialize
from airlens.sources.table import Days, Table
from airlens.sources.warehouse import Warehouse


def dispatch_alerts(
    alerts: DataFrame,
    ledger: Table,
    outbox: Table,
    sent_at: datetime,
    city: str | None = None,
    by_pollutant: bool = False,
) -> DataFrame:
    """Append pending messages to the outbox, record them as sent, and return them.

    Alerts never expire, so all of them are compared with the ledger, once. Later steps access only
    the days with pending messages. Those days are checkpointed first and the ledger is populated
    from the outbox, so the next run completes one that failed during or between the two writes.
    """
    unsent = notifications.get_unsent_messages(alerts, ledger.read(), by_pollutant)
    # The message text accounts for most of the row size, so only the outbox stores it.
    flagged_pollutants = materialize(
        unsent.select(*schemas.FLAGGED_POLLUTANT.names), ROWS_PER_TASK
    )
    pending = notifications.build_alert_messages(flagged_pollutants)
    checkpoint = outbox.note("unrecorded_days")
    days = {
        *outbox.days_of(pending),
        *map(date.fromisoformat, checkpoint.read_note().split()),
    }
    if not days:
        return pending
    checkpoint.write_note(" ".join(map(str, days)))
    messages = outbox.unseen_in_bulk(pending, days)
    outbox.append(messages, in_place=True)
    ledger_rows = notifications.messages_to_ledger_rows(
        outbox.read(days), sent_at, city
    )
    ledger.append(ledger.unseen_in_bulk(ledger_rows, days), in_place=True)
    checkpoint.write_note("")
    return messages


def record_sent_alerts(
    receipts: DataFrame, ledger: Table, rejections: Table
) -> DataFrame:
    """Insert delivery receipts into the ledger, once per message, and return the inserted rows.

    Receipts missing the station, timestamp or pollutant are written to ``rejections`` instead.
    """
    rejections.append(
        rejections.unseen(notifications.find_incomplete_receipts(receipts))
    )
    confirmed = notifications.receipts_to_ledger_rows(receipts)
    return ledger.insert(ledger.unseen_in_batch(confirmed, receipts))


def confirm_deliveries(
    receipts: DataFrame, warehouse: Warehouse, message_days: Days = ()
) -> None:
    """Store new delivery receipts and add outbox messages with a matching receipt to the ledger.

    A receipt may arrive before or after its message, so the scan covers both the days of these
    receipts and the ``message_days`` with new outbox messages. No other days are read.
    """
    receipts_table = warehouse.receipts
    ledger = warehouse.ledger
    if receipt_days := receipts_table.days_of(receipts):
        receipts_table.append(
            receipts_table.unseen(
                notifications.receipts_to_ledger_rows(receipts), receipt_days
            )
        )
    days = {*receipt_days, *message_days}
    confirmed = notifications.filter_ledger_by_messages(
        receipts_table.read(days), warehouse.outbox.read(days)
    )
    ledger.append(ledger.unseen(confirmed, days))


def run_notification_cycle(
    responses: DataFrame, warehouse: Warehouse, as_of: datetime, city: str | None = None
) -> DataFrame:
    """Ingest the feed, rebuild the baseline and alerts, and dispatch unsent messages.

    New readings shift the baseline thresholds, so older readings can also trigger messages. The
    returned messages have a ``from_feed`` flag, set if their reading was ingested in this cycle.
    """
    inserted = ingest_feed(responses, warehouse.live, warehouse.rejected_responses)
    views = MartViews(warehouse.raw(), as_of, city)
    marts = warehouse.marts
    publish_alerts(views.live, views.baseline, marts)
    messages = dispatch_alerts(
        marts.alerts.read(), warehouse.ledger, warehouse.outbox, as_of, city
    )
    new_readings = inserted.select(
        col("objectid").alias("station_id"),
        col("fecha_carg").alias("alert_ts"),
        lit(True).alias("from_feed"),
    )
    feed_flags = split_by_day(new_readings, "alert_ts")
    flagged_messages = feed_flags.join_to(messages, ["station_id", "alert_ts"], "left")
    return flagged_messages.fillna({"from_feed": False})
