"""Tests that jobs are idempotent: reruns and retries after a failure produce the same tables."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from airlens import schemas
from airlens.plans import dashboard, history, increments, ingest, notify, retention
from airlens.plans.marts import MartViews, publish_alerts, publish_marts
from airlens.queries import alerts_sql, dashboard_sql, loading, loading_sql, marts_sql
from airlens.queries.context import CITY, LOCAL_ZONE, seed_rollup_tables
from airlens.sources.snapshot import Snapshot
from airlens.sources.warehouse import Warehouse
from tests import row_by_row
from tests.builders import (
    AS_OF,
    at,
    make_delivery,
    make_feed_record,
    create_df,
    raw,
    reading,
    make_response,
)
from tests.compare import assert_same_rows, read_table, to_records, run_sql, values
from tests.interruptions import run_with_partial_write_failure


@pytest.fixture
def snapshot(spark, awkward):
    return Snapshot(spark, awkward)


def test_ingest_is_idempotent_and_first_write_wins(warehouse):
    original = [make_feed_record(s, "2026-01-05T10:00:00", no2=10) for s in (1, 2, 3)]
    correction = [make_feed_record(1, "2026-01-05T11:00:00+01:00", no2=99)]
    responses_df = create_df(
        [make_response(2, correction), make_response(1, original)],
        schemas.FEED_RESPONSES,
    )

    def run_job():
        return ingest.ingest_feed(
            responses_df, warehouse.live, warehouse.rejected_responses
        )

    run_with_partial_write_failure(warehouse.live, run_job)
    assert run_job().count() == 2
    assert run_job().isEmpty()
    late_df = create_df(
        [reading(1, 10, no2=77.0), reading(4, -9000, no2=5.0)],
        schemas.INCOMING_READINGS,
    )
    ingest.append_new_readings(late_df, warehouse.live)
    assert values(warehouse.live.read(), "objectid", "no2") == [
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 5),
    ]


def test_record_sent_alerts_deduplicates_receipts_and_quarantines_incomplete_ones(
    warehouse,
):
    incomplete = make_delivery(1, 0, None)
    rows = [
        make_delivery(1, 0, "no2", limite=1.0),
        make_delivery(1, 0, "no2", limite=2.0),
        incomplete,
    ]
    receipts_df = create_df(
        [*rows, make_delivery(1, 0, "o3"), incomplete], schemas.DELIVERY_RECEIPTS
    )

    def run_job():
        return notify.record_sent_alerts(
            receipts_df, warehouse.ledger, warehouse.refused_receipts
        )

    run_with_partial_write_failure(warehouse.ledger, run_job)
    run_job()
    assert run_job().isEmpty()
    assert values(warehouse.ledger.read(), "parametro", "limite") == [
        ("no2", 1.0),
        ("o3", None),
    ]
    assert values(warehouse.refused_receipts.read(), "receipt_id") == [
        incomplete["receipt_id"]
    ]


def test_dispatch_records_each_message_exactly_once(snapshot):
    warehouse = snapshot.sandbox("ledger")
    warehouse.marts.alerts.replace(MartViews(snapshot, AS_OF).alerts)
    ledger = warehouse.ledger
    outbox = warehouse.outbox

    def run_job():
        return notify.dispatch_alerts(
            warehouse.marts.alerts.read(), ledger, outbox, AS_OF
        )

    run_with_partial_write_failure(outbox, run_job, rows_written=7)
    run_with_partial_write_failure(ledger, run_job, rows_written=7)
    run_job()
    assert run_job().isEmpty()
    assert_same_rows(
        outbox.read(), run_sql(alerts_sql.DISPATCH_ALERTS, snapshot.folder)
    )
    sent_keys = values(snapshot.ledger, *ledger.key) + values(
        outbox.read(), *outbox.key
    )
    assert values(ledger.read(), *ledger.key) == sorted(sent_keys)


def test_dispatch_prunes_old_outbox_partitions(warehouse):
    def dispatch(*hours):
        alert_fields = {
            "station_id": 1,
            "value_no2": 9.0,
            "limit_no2": 1.0,
            "alert_no2": True,
        }
        alerts_df = create_df(
            [alert_fields | {"alert_ts": at(hour)} for hour in hours], schemas.ALERTS
        )
        sent_df = notify.dispatch_alerts(
            alerts_df, warehouse.ledger, warehouse.outbox, AS_OF
        )
        return values(sent_df, "alert_ts")

    assert dispatch(0) == [at(0)]
    for path in Path(warehouse.outbox.location.uri).rglob("*.parquet"):
        path.write_bytes(b"spoiled on purpose, so that reading it would fail")
    assert dispatch(0) == []
    assert dispatch(0, 500) == [at(500)]
    assert values(warehouse.ledger.read(), "fecha_hora_alerta") == [at(0), at(500)]


def test_notification_cycle_is_idempotent(snapshot):
    warehouse = snapshot.sandbox("live", "backfill", "ledger")

    def run_job():
        return notify.run_notification_cycle(snapshot.responses, warehouse, AS_OF)

    run_with_partial_write_failure(warehouse.marts.alerts, run_job)
    n_sent = run_job().count()
    n_live = warehouse.live.read().count()
    assert run_job().isEmpty()
    assert (warehouse.outbox.read().count(), warehouse.live.read().count()) == (
        n_sent,
        n_live,
    )


def test_published_alerts_stay_readable_when_rebuild_fails(snapshot, warehouse):
    views = MartViews(snapshot, AS_OF)
    marts = warehouse.marts
    publish_alerts(views.live, views.baseline, marts)
    marts.version_note.write_note("1")
    published = to_records(marts.alerts.read())
    failing_df = views.live.filter(raise_error("failed on purpose").isNull())
    with pytest.raises(Exception, match="on purpose"):
        publish_alerts(failing_df, views.baseline, marts)
    assert_same_rows(marts.alerts.read(), published)
    publish_alerts(views.live.limit(0), views.baseline, marts)
    assert published and marts.alerts.read().isEmpty()


def test_publish_retry_produces_complete_marts_and_dashboard(
    snapshot, warehouse, tmp_path
):
    stale_rows = [{"station_id": 99, "hour_ts": AS_OF - timedelta(days=900)}]
    target_marts = warehouse.spare_marts
    target_marts.hourly.append(create_df(stale_rows, schemas.HOURLY))
    run_with_partial_write_failure(
        target_marts.unified, lambda: publish_marts(snapshot, warehouse, AS_OF, CITY)
    )
    with pytest.raises(RuntimeError, match="incomplete"):
        dashboard.DashboardMarts.published(warehouse, AS_OF)
    publish_marts(snapshot, warehouse, AS_OF, CITY)
    for table, sql in [
        (warehouse.marts.unified, marts_sql.UNIFY_READINGS),
        (warehouse.marts.hourly, marts_sql.HOURLY_ROLLUP),
        (warehouse.marts.daily, marts_sql.RECONCILE_DAILY),
        (warehouse.marts.weekly, marts_sql.WEEKLY_ROLLUP),
        (warehouse.marts.detail, marts_sql.CLASSIFY_READINGS),
        (warehouse.marts.baseline, marts_sql.PERCENTILE_BASELINE),
        (warehouse.marts.alerts, alerts_sql.DETECT_ALERTS),
        (warehouse.marts.ranking, marts_sql.RANK_STATIONS),
        (warehouse.marts.stations, marts_sql.STATION_DIMENSION),
    ]:
        assert_same_rows(table.read(), run_sql(sql, snapshot.folder))

    marts = dashboard.DashboardMarts.published(warehouse, AS_OF)
    for _ in range(2):
        datasets = dashboard.refresh_dashboard(
            marts, str(tmp_path / "panels"), AS_OF, LOCAL_ZONE
        )
    for name, table in datasets.items():
        sql = getattr(dashboard_sql, name.upper())
        assert_same_rows(table.read(), run_sql(sql, snapshot.folder))


def test_previous_version_stays_readable_until_publish_completes(warehouse):
    def publish():
        publish_marts(warehouse.raw(), warehouse, AS_OF)

    def get_station_pages():
        catalog_df = create_df([], schemas.STATION_CATALOG)
        pages_df = dashboard.serve_station_pages(
            warehouse.marts, catalog_df, [1, 77, 1]
        )
        return values(
            pages_df, "station_id", "avg_no2", "limit_no2", "status", "is_default"
        )

    warehouse.backfill.append(raw([reading(1, 0, no2=5.0), reading(2, 0, no2=6.0)]))
    publish()
    warehouse.backfill.append(raw([reading(1, 1, no2=7.0)]))
    run_with_partial_write_failure(warehouse.spare_marts.hourly, publish)
    assert get_station_pages() == [
        (1, 5, 5, "clear", False),
        (77, None, 25, "clear", True),
    ]
    publish()
    assert (
        get_station_pages()[0] == (1, 7, 6, "clear", False)
        and warehouse.marts.version == 2
    )


def test_rebuild_recovers_from_partial_archive_and_live_writes(snapshot, warehouse):
    source_dirs = snapshot.path("archive_files"), snapshot.path("backfill_files")

    def run_job():
        history.rebuild_from_sources(
            warehouse, snapshot.responses, *source_dirs, snapshot.catalog, AS_OF
        )

    run_with_partial_write_failure(warehouse.archive, run_job)
    run_with_partial_write_failure(warehouse.live, run_job)
    run_job()
    files = read_table(snapshot.folder, "archive_files")
    _, expected_archive = row_by_row.load_archive(files, to_records(snapshot.catalog))
    assert_same_rows(
        warehouse.archive.read().drop("id", "ingested_at"), expected_archive
    )
    responses = to_records(snapshot.responses)
    assert warehouse.marts.detail.read().count() == len(
        row_by_row.ingest_responses(responses, [])
    )


def test_incremental_merge_matches_full_rollup_after_partial_writes(snapshot):
    warehouse = snapshot.sandbox("live", "backfill")
    warehouse.marts.hourly.replace(MartViews(snapshot, AS_OF).hourly)

    def run_job():
        return increments.merge_hourly_increment(snapshot.incoming, warehouse)

    run_with_partial_write_failure(warehouse.live, run_job)
    run_with_partial_write_failure(warehouse.marts.hourly, run_job)
    assert run_job().isEmpty()
    expected = run_sql(
        marts_sql.hourly(marts_sql.UNIFIED_WITH_ARRIVALS), snapshot.folder
    )
    assert_same_rows(warehouse.marts.hourly.read(), expected)


def test_live_reading_with_different_station_name_deletes_backfilled_hour(warehouse):
    backfill_rows = [reading(1, hour, nombre=None, no2=5.0) for hour in (0, 1, 1.5, 2)]
    warehouse.backfill.append(raw(backfill_rows))
    warehouse.marts.hourly.replace(MartViews(warehouse.raw(), AS_OF).hourly)
    incoming_df = create_df(
        [reading(1, 0, no2=9.0), reading(1, 1, no2=7.0)], schemas.INCOMING_READINGS
    )
    changes_df = increments.merge_hourly_increment(incoming_df, warehouse)
    assert values(
        changes_df, "hour_ts", "action", "station_name", "avg_no2", "n_readings"
    ) == [
        (at(0), "delete", None, None, None),
        (at(0), "insert", "Station 1", 9.0, 1),
        (at(1), "insert", "Station 1", 7.0, 1),
        (at(1), "update", None, 5.0, 1),
    ]


def test_one_late_reading_rewrites_one_partition_of_each_rollup(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), station_buckets=4)
    rows = [reading(s, hour, no2=5.0) for s in range(20) for hour in (0, 200, -9000)]
    warehouse.backfill.append(raw(rows))
    seed_rollup_tables(MartViews(warehouse.raw(), AS_OF), warehouse)
    tables = warehouse.marts.hourly, warehouse.marts.daily, warehouse.marts.weekly
    files_before = [set(table.read().inputFiles()) for table in tables]
    late_df = create_df([reading(3, -9000, no2=9.0)], schemas.INCOMING_READINGS)
    increments.refresh_rollups(late_df, warehouse)
    for table, files in zip(tables, files_before):
        assert len(files) >= 8 and len(files - set(table.read().inputFiles())) == 1
        assert values(table.read(), "avg_no2") == [5] * 59 + [9]


def test_late_readings_for_week_in_cold_storage_keep_rollups_complete(warehouse):
    week_rows = [reading(1, hour, no2=10.0) for hour in range(168)]
    warehouse.live.append(create_df(week_rows, schemas.RAW_LIVE))
    seed_rollup_tables(MartViews(warehouse.raw(), AS_OF), warehouse)
    duplicate_row = reading(1, 5, no2=99.0)
    late_row = reading(1, 5.5, no2=179.0)
    incoming_df = create_df([duplicate_row, late_row], schemas.INCOMING_READINGS)

    def run_job():
        retention.retention_cycle(warehouse, incoming_df, AS_OF, keep_days=1)

    run_with_partial_write_failure(warehouse.cold, run_job, rows_written=50)
    assert warehouse.raw().live.count() == 168
    run_with_partial_write_failure(warehouse.marts.weekly, run_job, rows_written=0)
    for _ in range(2):
        run_job()
        assert values(warehouse.marts.weekly.read(), "avg_no2", "n_readings") == [
            (11, 169)
        ]
        assert (warehouse.live.read().count(), warehouse.cold.read().count()) == (
            0,
            169,
        )
    rebuilt_views = MartViews(warehouse.raw(), AS_OF)
    assert_same_rows(warehouse.marts.hourly.read(), rebuilt_views.hourly)
    assert_same_rows(warehouse.marts.daily.read(), rebuilt_views.daily)


def test_retention_cycle_reports_weekly_rollup_with_counts_per_storage_tier(
    spark, any_snapshot
):
    cutoff = AS_OF.replace(tzinfo=None) - timedelta(days=90)
    counts = defaultdict(lambda: {"n_live": 0, "n_cold": 0, "n_new": 0})
    new_readings = to_records(run_sql(loading_sql.APPEND_NEW_READINGS, any_snapshot))
    for row in read_table(any_snapshot, "live_readings") + new_readings:
        ts = row["fecha_carg"]
        week_counts = counts[
            row["objectid"], row["nombre"], ts.date() - timedelta(ts.weekday()), ts.year
        ]
        week_counts["n_cold" if ts < cutoff else "n_live"] += 1
        week_counts["n_new"] += "arrival_id" in row
    report_df = loading.retention_cycle(spark, any_snapshot)
    weekly_rollup = run_sql(
        marts_sql.weekly(marts_sql.UNIFIED_WITH_ARRIVALS), any_snapshot
    )
    expected = [
        row
        | counts[
            row["station_id"],
            row["station_name"],
            row["week_start"].date(),
            row["year"],
        ]
        for row in to_records(weekly_rollup.select(report_df.columns[:-3]))
    ]
    assert_same_rows(report_df, expected)


def test_retention_does_not_lose_or_duplicate_rows(warehouse):
    cutoff = AS_OF - timedelta(days=90)
    expired_rows = [
        reading(1, cutoff - age)
        for age in (timedelta.resolution, timedelta(30), timedelta(31))
    ]
    retained_rows = [reading(1, cutoff), reading(2, AS_OF)]
    warehouse.live.append(create_df(expired_rows + retained_rows, schemas.RAW_LIVE))

    def run_job():
        retention.expire_raw_readings(warehouse.live, warehouse.cold, AS_OF)

    run_with_partial_write_failure(warehouse.cold, run_job)
    run_with_partial_write_failure(warehouse.live, run_job, rows_written=0)
    for _ in range(2):
        run_job()
        assert_same_rows(
            warehouse.cold.read(), create_df(expired_rows, schemas.RAW_LIVE)
        )
        assert_same_rows(
            warehouse.live.read(), create_df(retained_rows, schemas.RAW_LIVE)
        )


def test_retention_report_accounts_for_every_reading(spark, any_snapshot):
    cutoff = AS_OF.replace(tzinfo=None) - timedelta(days=90)
    groups = defaultdict(list)
    for row in read_table(any_snapshot, "live_readings"):
        ts = row["fecha_carg"]
        tier = "cold" if ts < cutoff else "live"
        groups[tier, row["objectid"], ts.date().replace(day=1)].append(ts)
    report_df = loading.expire_raw_readings(spark, any_snapshot)
    assert values(report_df, *report_df.columns) == sorted(
        (*key, len(timestamps), min(timestamps), max(timestamps))
        for key, timestamps in groups.items()
    )
