"""Tests that streams match batch results across micro-batches, restarts and partial writes."""

import random

import pytest

from airlens import schemas
from airlens.operators.notifications import mark_recorded
from airlens.plans.marts import MartViews, publish_rollups
from airlens.queries import marts_sql, streams_sql
from airlens.queries.loading import to_ingested_records
from airlens.sources.snapshot import Snapshot
from airlens.streaming import alerts, readings
from airlens.streaming.landing import Landing
from tests import row_by_row
from tests.builders import (
    AS_OF,
    make_delivery,
    create_df,
    write_landing_file,
    make_baseline_row,
    reading,
)
from tests.compare import assert_same_rows, read_table, to_records, run_sql, values
from tests.interruptions import run_with_partial_write_failure
from tests.row_by_row import normalize_json_fields
from tests.snapshots import SCHEMAS


@pytest.fixture
def snapshot(spark, awkward):
    return Snapshot(spark, awkward)


@pytest.fixture
def replay(awkward, tmp_path):
    """Stream a table as three files, injecting a partial write failure into each given table."""

    def run(table_name, start_stream, failing_tables, order_by=None):
        rows = read_table(awkward, table_name)
        random.Random(9).shuffle(rows)
        if order_by:
            rows.sort(key=lambda row: row[order_by])
        chunk_size = len(rows) // 3
        folder = tmp_path / "landing"

        def process_available_files():
            start_stream(Landing(str(folder), files_per_batch=1)).awaitTermination()

        write_landing_file(folder, rows[:chunk_size], SCHEMAS[table_name])
        process_available_files()
        write_landing_file(
            folder, rows[chunk_size : 2 * chunk_size], SCHEMAS[table_name]
        )
        write_landing_file(folder, rows[2 * chunk_size :], SCHEMAS[table_name])
        for table in failing_tables:
            run_with_partial_write_failure(table, process_available_files)
        process_available_files()

    return run


def test_ingest_stream_matches_batch(snapshot, replay):
    warehouse = snapshot.sandbox("live")
    replay(
        "feed_responses",
        lambda source: readings.stream_ingest(source, warehouse),
        failing_tables=[warehouse.rejected_responses, warehouse.live],
        order_by="response_id",
    )
    responses = to_records(snapshot.responses)
    expected = row_by_row.ingest_responses(responses, to_records(snapshot.live))
    stored = to_records(to_ingested_records(warehouse.live.read()))
    assert_same_rows(normalize_json_fields(stored), normalize_json_fields(expected))
    assert values(warehouse.rejected_responses.read(), "response_id") == [
        row["response_id"]
        for row in row_by_row.response_outcomes(responses)
        if row["outcome"] != "accepted"
    ]


def test_hourly_stream_matches_batch(snapshot, warehouse, replay):
    replay(
        "live_readings",
        lambda source: readings.stream_hourly(source, warehouse),
        failing_tables=[warehouse.live_hourly],
    )
    stored = warehouse.live_hourly.read().select(*schemas.HOURLY.names)
    assert_same_rows(stored, run_sql(streams_sql.STREAM_HOURLY, snapshot.folder))


def test_latest_reading_stream_matches_batch(snapshot, replay):
    warehouse = snapshot.sandbox("live")
    replay(
        "incoming_readings",
        lambda source: readings.stream_latest_reading(source, warehouse),
        failing_tables=[warehouse.latest_reading],
    )
    stored = warehouse.latest_reading.read().drop("arrival_id")
    assert_same_rows(
        stored, run_sql(streams_sql.STREAM_LATEST_READING, snapshot.folder)
    )


def test_incremental_mart_refresh_matches_full_rebuild(snapshot, replay):
    warehouse = snapshot.sandbox("live", "backfill", "archive")
    views = MartViews(snapshot, AS_OF)
    publish_rollups(views.unified, views.archive, warehouse.marts)
    replay(
        "incoming_readings",
        lambda source: readings.stream_refresh_marts(source, warehouse),
        failing_tables=[warehouse.live, warehouse.marts.daily],
        order_by="arrival_id",
    )
    for table, build_sql in [
        (warehouse.marts.hourly, marts_sql.hourly),
        (warehouse.marts.daily, marts_sql.daily),
        (warehouse.marts.weekly, marts_sql.weekly),
    ]:
        expected = run_sql(build_sql(marts_sql.UNIFIED_WITH_ARRIVALS), snapshot.folder)
        assert_same_rows(table.read(), expected)


def test_alert_stream_reuses_initial_baseline_across_restarts(snapshot, replay):
    warehouse = snapshot.sandbox("live")
    baselines = iter([MartViews(snapshot, AS_OF).baseline])

    def start_stream(source):
        baseline = next(baselines, create_df([], schemas.BASELINE))
        return alerts.stream_alerts(source, baseline, warehouse)

    replay(
        "incoming_readings",
        start_stream,
        [warehouse.raised, warehouse.judged],
        order_by="arrival_id",
    )
    assert_same_rows(
        warehouse.raised.read(), run_sql(streams_sql.STREAM_ALERTS, snapshot.folder)
    )


def test_outbox_stream_matches_batch_and_records_deliveries_in_ledger(snapshot, replay):
    warehouse = snapshot.sandbox("ledger")
    ledger = warehouse.ledger
    outbox = warehouse.outbox
    baseline = MartViews(snapshot, AS_OF).baseline

    def start_stream(source):
        receipts_source = Landing(snapshot.path("delivery_receipts"))
        return alerts.stream_outbox(source, baseline, receipts_source, warehouse)

    replay("live_readings", start_stream, failing_tables=[outbox, ledger])
    messages = mark_recorded(outbox.read(), ledger.read(), "delivered")
    expected = run_sql(streams_sql.STREAM_OUTBOX, snapshot.folder)
    assert_same_rows(messages.drop("display_name", "unit"), expected)
    delivered_keys = values(messages.filter("delivered"), *outbox.key)
    assert delivered_keys
    existing_keys = values(snapshot.ledger, *ledger.key)
    assert values(ledger.read(), *ledger.key) == sorted(existing_keys + delivered_keys)


def test_late_arriving_receipt_is_recorded_in_ledger_exactly_once(warehouse, tmp_path):
    live_dir = tmp_path / "live"
    receipts_dir = tmp_path / "receipts"
    baseline = create_df([make_baseline_row(1, 0, no2=10.0, o3=10.0)], schemas.BASELINE)
    write_landing_file(
        live_dir, [reading(1, 0, no2=50.0, o3=50.0)], schemas.RAW_READINGS
    )
    deliveries = [make_delivery(1, 0, "no2"), make_delivery(2, 0, "no2")]
    for receipts, expected in [([], []), (deliveries, ["no2"]), (deliveries, ["no2"])]:
        write_landing_file(receipts_dir, receipts, schemas.DELIVERY_RECEIPTS)
        inputs = Landing(str(live_dir)), baseline, Landing(str(receipts_dir))
        alerts.stream_outbox(*inputs, warehouse).awaitTermination()
        assert values(warehouse.ledger.read(), "parametro") == expected


def test_hourly_stream_rejects_table_written_with_different_checkpoint(
    warehouse, tmp_path
):
    def run_stream(station_id):
        folder = tmp_path / f"landing-{station_id}"
        write_landing_file(
            folder, [reading(station_id, 0, no2=10.0)], schemas.RAW_READINGS
        )
        warehouse.checkpoint = lambda _: warehouse.root / f"checkpoint-{station_id}"
        readings.stream_hourly(Landing(str(folder)), warehouse).awaitTermination()

    run_stream(1)
    with pytest.raises(Exception, match="another checkpoint"):
        run_stream(2)
    assert values(warehouse.live_hourly.read(), "station_id") == [1]


def test_stream_with_trigger_interval_processes_new_files(warehouse, tmp_path):
    folder = tmp_path / "landing"
    write_landing_file(folder, [reading(1, 0, no2=10.0)], schemas.RAW_READINGS)
    query = readings.stream_hourly(
        Landing(str(folder), interval="100 milliseconds"), warehouse
    )
    try:
        query.processAllAvailable()
        write_landing_file(folder, [reading(1, 0.5, no2=20.0)], schemas.RAW_READINGS)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.live_hourly.read(), "avg_no2", "n_readings") == [(15.0, 2)]
