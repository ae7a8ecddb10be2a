"""Streams that evaluate readings on arrival. Later baseline changes do not affect past results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from airlens import schemas
from airlens.operators.alerts import detect_alerts
from airlens.operators.notifications import get_unsent_messages
from airlens.operators.relational import broadcast_if_small, union_by_name
from airlens.operators.staging import deduplicate_arrivals, stage_readings
from airlens.plans.notify import confirm_deliveries
from airlens.scratch import materialize
from airlens.sources.table import Table
from airlens.sources.warehouse import Warehouse
from airlens.streaming.landing import Landing


def stream_alerts(
    incoming: Landing, baseline: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Append alerts to ``raised`` for each reading's first arrival, skipping readings in ``live``.

    ``baseline`` is snapshotted when the stream first starts, and restarts reuse that snapshot.
    Readings are recorded in ``judged`` only after their alerts are written, so a crash loses none.
    """
    thresholds = _load_baseline_snapshot(baseline, warehouse.baseline_copy("alerts"))
    raised = warehouse.raised
    evaluated = warehouse.judged

    def process_batch(batch: DataFrame, _: int) -> None:
        days = evaluated.days_of(batch)
        not_in_live = warehouse.live.unseen_in_batch(deduplicate_arrivals(batch), batch)
        new_readings = materialize(evaluated.unseen_in_batch(not_in_live, batch))
        raised.append(
            raised.unseen(detect_alerts(stage_readings(new_readings), thresholds), days)
        )
        evaluated.append(new_readings)

    return incoming.consume(
        incoming.read(warehouse.spark, schemas.INCOMING_READINGS),
        process_batch,
        warehouse.checkpoint("alerts"),
    )


def stream_outbox(
    stored_readings: Landing,
    baseline: DataFrame,
    receipts: Landing,
    warehouse: Warehouse,
) -> StreamingQuery:
    """Write messages for raw live rows to the outbox once, and confirmed deliveries to the ledger.

    ``baseline`` is snapshotted as in ``stream_alerts``. Receipts are also streamed, so one that
    arrives after the last reading is still recorded. Both sources feed one query, which gives the
    ledger a single writer and uses the trigger of ``stored_readings``.
    """
    thresholds = _load_baseline_snapshot(baseline, warehouse.baseline_copy("outbox"))
    ledger = warehouse.ledger
    outbox = warehouse.outbox
    sources = {
        "reading": stored_readings.read(warehouse.spark, schemas.RAW_READINGS),
        "receipt": receipts.read(warehouse.spark, schemas.DELIVERY_RECEIPTS),
    }

    def process_batch(batch: DataFrame, _: int) -> None:
        readings, receipts_df = (
            batch.dropna(subset=name).select(f"{name}.*") for name in sources
        )
        if days := warehouse.live.days_of(readings):
            alerts = detect_alerts(stage_readings(readings), thresholds)
            unsent = get_unsent_messages(alerts, ledger.read(days))
            outbox.append(outbox.unseen(unsent, days), in_place=True)
        confirm_deliveries(receipts_df, warehouse, days)

    combined = union_by_name(
        df.select(struct("*").alias(name)) for name, df in sources.items()
    )
    return stored_readings.consume(
        combined, process_batch, warehouse.checkpoint("outbox")
    )


def _load_baseline_snapshot(baseline: DataFrame, snapshot_table: Table) -> DataFrame:
    snapshot_table.load_once(lambda: baseline)
    return broadcast_if_small(snapshot_table.read())
