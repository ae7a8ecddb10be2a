"""Scalability tests: jobs minimize shuffles and keep rows per task bounded as tables grow."""

import gzip
import json
import re
from collections import defaultdict
from pathlib import Path

import pytest

from airlens import schemas
from airlens.models.anomalies import detect_sensor_anomalies
from airlens.operators import notifications, relational, staging, zones
from airlens.operators.alerts import detect_alerts, rebuild_alerts
from airlens.operators.baseline import (
    compute_baseline_from_sources,
    compute_percentile_baseline,
)
from airlens.operators.relational import split_by_day
from airlens.operators.staging import unify_readings
from airlens.plans import history, increments, notify, retention
from airlens.plans.marts import MartViews, publish_marts, publish_rollups
from airlens.scratch import materialize
from airlens.sources.json_lines import read_json_lines, write_json_lines
from airlens.sources.snapshot import Snapshot
from airlens.sources.table import Table
from airlens.sources.warehouse import RawTables
from airlens.streaming.alerts import stream_outbox
from airlens.streaming.landing import Landing
from tests import builders
from tests.builders import AS_OF, at, make_delivery, create_df, raw, reading, staged
from tests.compare import assert_same_rows, values


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def n_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.fixture
def written(monkeypatch) -> dict[str, list[str]]:
    """Capture the physical plan of every subsequent table write, keyed by table name."""
    plans = defaultdict(list)
    original_write = Table._write

    def spy_write(table, df, *args, **options):
        plans[Path(table.location.uri).name].append(get_physical_plan(df))
        original_write(table, df, *args, **options)

    monkeypatch.setattr(Table, "_write", spy_write)
    return plans


def make_raw_tables() -> RawTables:
    live_rows = [
        reading(s, hour, no2=float(hour)) for s in (1, 2) for hour in (2, 3, 26)
    ]
    backfill_rows = [
        reading(s, hour, no2=9.0) for s in (1, None, None) for hour in (0, 2, 2.5, 3)
    ]
    return RawTables(
        raw(live_rows), raw(backfill_rows), create_df([], schemas.RAW_ARCHIVE)
    )


def make_low_baseline():
    baseline_rows = [
        builders.make_baseline_row(s, hour, no2=1.0, o3=1.0)
        for s in (1, 2)
        for hour in (0, 1)
    ]
    return create_df(baseline_rows, schemas.BASELINE)


def materialize_alerts():
    live_df = staged(
        [reading(s, hour, no2=5.0, o3=5.0) for s in (1, 2) for hour in (0, 1)]
    )
    return materialize(detect_alerts(live_df, make_low_baseline()))


@pytest.mark.parametrize(("max_rows", "n_dense"), [(0, 5), (2, 3), (5, 0)])
def test_split_by_day_shuffles_only_dense_days(max_rows, n_dense):
    join_keys = list(schemas.FEED_KEY)
    left_df = raw(
        [reading(s, hour) for s in range(1, 5) for hour in (None, 0, 24)]
    ).select(*join_keys)
    right_rows = [reading(1, None), reading(2, 0), *(reading(s, 24) for s in (1, 2, 3))]
    right_side = split_by_day(
        raw(right_rows).select(*join_keys), "fecha_carg", max_rows
    )
    assert (
        0
        if right_side.is_dense is None
        else right_side.rows.filter(right_side.is_dense).count()
    ) == n_dense
    unmatched_df = right_side.join_to(left_df, join_keys, "left_anti", null_safe=True)
    assert_same_rows(unmatched_df, left_df.exceptAll(right_side.rows))


def test_publish_writes_large_tables_without_extra_shuffles(warehouse, written):
    publish_marts(make_raw_tables(), warehouse, AS_OF)
    expected = {"unified": 1, "hourly": 1, "detail": 0, "alerts": 0}
    assert {name: n_shuffles(*written[name]) for name in expected} == expected


def test_baseline_sorts_by_station_before_shuffle():
    plan = get_physical_plan(
        compute_percentile_baseline(MartViews(make_raw_tables(), AS_OF).live)
    )
    assert re.search(r"Exchange .*\n\W*Sort \[station_id", plan)


def test_refresh_rewrites_rollups_without_shuffle(warehouse, written):
    new_reading = reading(1, 0, no2=4.0)
    increments.refresh_rollups(
        create_df([new_reading], schemas.INCOMING_READINGS), warehouse
    )
    for name in ("hourly", "daily", "weekly"):
        assert values(warehouse.marts.tables[name].read(), "avg_no2") == [4.0]
        assert not any(map(n_shuffles, written[name]))


def test_unsent_messages_are_range_partitioned_once_by_timestamp(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    ledger_df = create_df([make_delivery(1, 0, "no2")], schemas.LEDGER)
    plan = get_physical_plan(
        notifications.get_unsent_messages(materialize_alerts(), ledger_df)
    )
    assert "SortMergeJoin" not in plan and plan.count("rangepartitioning(alert_ts") == 1


def test_backlog_is_numbered_and_sorted_in_one_shuffle():
    outbox_df = materialize(notifications.get_flagged_pollutants(materialize_alerts()))
    receipts_df = create_df([make_delivery(1, 1, "o3")], schemas.DELIVERY_RECEIPTS)
    backlog_df = notifications.get_outbox_backlog(outbox_df, receipts_df)
    assert n_shuffles(get_physical_plan(backlog_df).split("BroadcastExchange")[0]) == 1
    expected_order = [
        (s, pollutant) for _ in (1, 0) for s in (1, 2) for pollutant in ("no2", "o3")
    ]
    expected_order.remove((1, "o3"))
    actual = [
        (row.position, (row.station_id, row.pollutant)) for row in backlog_df.collect()
    ]
    assert actual == list(enumerate(expected_order, 1))


def test_hourly_view_is_range_partitioned_once_by_hour():
    plan = get_physical_plan(MartViews(make_raw_tables(), AS_OF).hourly)
    assert n_shuffles(plan) == plan.count("rangepartitioning(hour_ts") == 1


def test_dispatch_writes_outbox_and_ledger_without_extra_shuffles(warehouse, written):
    notify.dispatch_alerts(
        materialize_alerts(), warehouse.ledger, warehouse.outbox, AS_OF
    )
    assert warehouse.outbox.read().count() == warehouse.ledger.read().count() == 8
    assert not any(map(n_shuffles, written["outbox"] + written["ledger"]))


def test_streamed_messages_are_written_without_rebalance(warehouse, written, tmp_path):
    readings_dir = tmp_path / "readings"
    receipts_dir = tmp_path / "receipts"
    builders.write_landing_file(
        readings_dir, [reading(1, 0, no2=5.0)], schemas.RAW_READINGS
    )
    builders.write_landing_file(receipts_dir, [], schemas.DELIVERY_RECEIPTS)
    query = stream_outbox(
        Landing(str(readings_dir)),
        make_low_baseline(),
        Landing(str(receipts_dir)),
        warehouse,
    )
    query.awaitTermination()
    assert values(warehouse.outbox.read(), "pollutant") == ["no2"]
    assert not any("REBALANCE" in plan for plan in written["outbox"])


def test_single_archive_year_is_split_across_tasks(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 10)
    lines = ["FECHA;NO2", *(f"{day}/1/2025;{day}" for day in range(1, 26))]
    csv_dir = builders.write_files(
        tmp_path / "csv", {"1.csv": "\n".join(lines).encode()}
    )
    catalog_df = create_df([builders.station(1)], schemas.STATION_CATALOG)
    history.load_daily_archive(
        csv_dir, catalog_df, warehouse.archive, warehouse.skipped_files
    )
    assert values(warehouse.archive.read(), "no2") == list(range(1, 26))
    assert len(warehouse.archive.read().inputFiles()) == 3


def test_anomaly_detection_does_not_shuffle_per_pollutant(monkeypatch):
    plans = []

    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("airlens.models.anomalies.materialize", spy_materialize)
    detect_sensor_anomalies(MartViews(make_raw_tables(), AS_OF).live)
    assert not re.search(r"Exchange .*pollutant", plans[0])
    assert "REPARTITION" not in plans[1]


def test_expired_readings_move_to_cold_storage_without_shuffle(warehouse, written):
    warehouse.live.replace(
        create_df([reading(1, "2025-01-01"), reading(2, 0)], schemas.RAW_LIVE)
    )
    written.clear()
    retention.expire_raw_readings(warehouse.live, warehouse.cold, AS_OF)
    assert values(warehouse.cold.read(), "objectid") == [1]
    assert not any(map(n_shuffles, written["cold"] + written["live"]))


@pytest.mark.parametrize("spans_fit", [True, False])
def test_keys_first_unification_matches_default(monkeypatch, spans_fit):
    monkeypatch.setattr("airlens.operators.staging.fits_broadcast", lambda _: spans_fit)
    views = MartViews(make_raw_tables(), AS_OF)
    assert ("first_ts" in get_physical_plan(views.unified)) == spans_fit
    assert_same_rows(views.unified, unify_readings(views.live, views.backfill))


def test_single_backfill_week_is_split_across_tasks(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 10)
    lines = ["objectid,fecha_carg", *(f"{s},2026-01-05T00:00:00Z" for s in range(25))]
    csv_dir = builders.write_files(
        tmp_path / "csv", {"a.csv": "\n".join(lines).encode()}
    )
    history.load_hourly_backfill(csv_dir, warehouse.backfill, warehouse.bad_cells)
    assert values(warehouse.backfill.read(), "objectid") == list(range(25))
    assert len(warehouse.backfill.read().inputFiles()) == 3


def test_isolated_stations_are_excluded_from_bounding_boxes(monkeypatch):
    point_counts, original_boxes = [], zones._boxes

    def spy_boxes(points_df, *args):
        point_counts.append(points_df.count())
        return original_boxes(points_df, *args)

    monkeypatch.setattr(zones, "_boxes", spy_boxes)
    locations = enumerate(builders.point(lat, 0) for lat in (0, 0.015, 40))
    live_df = staged(
        [reading(s, 0, geo_point_2d=location) for s, location in locations]
    )
    zones_df = zones.alert_zones(live_df.withColumnRenamed("ts", "alert_ts"), live_df)
    assert values(zones_df, "station_id", "zone_id") == [(0, 0), (1, 0), (2, 2)]
    assert point_counts == [2]


def test_gzip_export_overwrites_previous_export_and_round_trips(spark, tmp_path):
    for name in ("stale", "Ñora"):
        hourly_df = create_df([{"station_name": name}], schemas.HOURLY)
        write_json_lines(hourly_df, str(tmp_path), gzip=True)
    line = b"".join(
        gzip.decompress(part.read_bytes()) for part in tmp_path.glob("part-*")
    )
    assert json.loads(line) == dict.fromkeys(schemas.HOURLY.names) | {
        "station_name": "Ñora"
    }
    assert values(
        read_json_lines(spark, str(tmp_path), schemas.HOURLY), "station_name"
    ) == ["Ñora"]


def test_snapshot_lowers_max_partition_bytes_unless_already_configured(spark, tmp_path):
    conf_key = "spark.sql.files.maxPartitionBytes"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(conf_key, "1GB")
    for session in (default_session, tuned_session):
        Snapshot(session, str(tmp_path))
    assert (default_session.conf.get(conf_key), tuned_session.conf.get(conf_key)) == (
        "16MB",
        "1GB",
    )


def test_refresh_shuffles_only_conflicting_readings_in_week(warehouse, monkeypatch):
    shuffled_counts = []
    original_deduplicate = staging.winning_readings

    def spy_deduplicate(df):
        shuffled_counts.append(df.count())
        return original_deduplicate(df)

    monkeypatch.setattr(staging, "winning_readings", spy_deduplicate)
    warehouse.backfill.replace(raw([reading(1, hour, no2=9.0) for hour in range(5)]))
    incoming_df = create_df([reading(1, 2, no2=4.0)], schemas.INCOMING_READINGS)
    increments.refresh_rollups(incoming_df, warehouse)
    assert values(warehouse.marts.weekly.read(), "avg_no2", "n_readings") == [(8.0, 5)]
    assert shuffled_counts == [2]


def test_hourly_write_partition_count_scales_with_row_count(
    warehouse, written, monkeypatch
):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 2)
    n_tasks = warehouse.spark.sparkContext.defaultParallelism + 9
    readings_df = staged([reading(s, 0) for s in range(2 * n_tasks - 1)])
    publish_rollups(
        readings_df, MartViews(make_raw_tables(), AS_OF).archive, warehouse.marts
    )
    assert f", {n_tasks}), REPARTITION_BY_NUM" in written["hourly"][0]
    assert warehouse.marts.hourly.read().count() == 2 * n_tasks - 1


def test_large_baseline_join_is_partitioned_by_station():
    live_df = staged(
        [reading(s, hour, no2=5.0) for s in (1, 2, 3, None) for hour in (0, 1, 2, 24)]
    )
    alerts_df = rebuild_alerts(
        live_df, make_low_baseline(), max_rows=relational.MAX_BROADCAST_ROWS + 1
    )
    assert len(alerts_df.collect()) == 6
    plan = get_physical_plan(alerts_df).split("== Initial Plan ==")[0]
    assert not re.search(r"Exchange .*hour", plan)
    assert re.search(
        r"Exchange .*\n(.*(Filter|Project) .*\n)*.*Sort \[station_id", plan
    )
    assert_same_rows(alerts_df, detect_alerts(live_df, make_low_baseline()))


def test_dispatch_limits_rows_per_file_for_pending_messages(warehouse, monkeypatch):
    monkeypatch.setattr(notify, "ROWS_PER_TASK", 2)
    sent_df = notify.dispatch_alerts(
        materialize_alerts(), warehouse.ledger, warehouse.outbox, AS_OF
    )
    assert (sent_df.count(), len(sent_df.inputFiles())) == (8, 4)


def test_dispatch_stores_message_text_only_in_outbox(warehouse):
    sent_df = notify.dispatch_alerts(
        materialize_alerts(), warehouse.ledger, warehouse.outbox, AS_OF
    )
    assert "message" not in warehouse.spark.read.parquet(*sent_df.inputFiles()).columns
    assert_same_rows(sent_df, warehouse.outbox.read())


def test_keys_first_shuffles_only_keys_of_unique_live_readings(monkeypatch):
    live = [reading(s, hour, no2=1.0) for s in (1, None) for hour in (0, 2)]
    live = staged([*live, reading(1, 3, no2=2.0), reading(1, 3, no2=3.0)])
    backfill = staged(
        [reading(s, hour, no2=9.0) for s in (1, None) for hour in (0, 1, 2)]
    )
    expected_df = unify_readings(live, backfill)
    shuffled_values = []
    original_deduplicate = staging.winning_readings

    def spy_deduplicate(df):
        shuffled_values.extend(values(df.dropna(subset="no2"), "no2"))
        return original_deduplicate(df)

    monkeypatch.setattr(staging, "winning_readings", spy_deduplicate)
    assert_same_rows(unify_readings(live, backfill, keys_first=True), expected_df)
    assert shuffled_values == [2.0, 3.0, *[9.0] * 6]


def test_backfill_deduplicates_and_writes_in_one_shuffle(warehouse, written, tmp_path):
    lines = [
        "objectid,fecha_carg,no2",
        *(f"1,2026-01-05T00:00:00Z,{n}" for n in (1, 2)),
    ]
    content = "\n".join([*lines, "1,,3", "1,,3", ",2026-01-05T00:00:00Z,4"]).encode()
    csv_dir = builders.write_files(tmp_path / "csv", {"a.csv": content})
    history.load_hourly_backfill(csv_dir, warehouse.backfill, warehouse.bad_cells)
    assert values(warehouse.backfill.read(), "id", "no2") == [
        (2, 1),
        (4, 3),
        (5, 3),
        (6, 4),
    ]
    assert n_shuffles(written["backfill"][0].split("BroadcastExchange")[0]) == 1


def test_large_insert_with_single_timestamp_is_split_across_tasks(
    warehouse, monkeypatch
):
    monkeypatch.setattr("airlens.sources.table.ROWS_PER_TASK", 10)
    inserted_df = warehouse.live.insert(
        create_df([reading(s, 0) for s in range(25)], schemas.RAW_LIVE)
    )
    assert (
        values(warehouse.live.read(), "objectid")
        == values(inserted_df, "objectid")
        == [*range(25)]
    )
    assert len(warehouse.live.read().inputFiles()) == 3


@pytest.mark.parametrize("max_sorted_rows", [100, 6])
def test_baseline_partitions_only_skewed_stations_by_hour(max_sorted_rows):
    views = MartViews(make_raw_tables(), AS_OF)
    baseline = compute_baseline_from_sources(
        views.live, views.backfill, max_sorted_rows=max_sorted_rows
    )
    (shuffle,) = re.findall(r"\bExchange .*", get_physical_plan(baseline.levels))
    assert "hour_of_day" not in shuffle and ("busy_hour" in shuffle) == (
        max_sorted_rows == 6
    )
    assert_same_rows(baseline.levels, compute_percentile_baseline(views.unified))
    assert baseline.max_rows == baseline.levels.count()


def test_alerts_are_exploded_by_pollutant_after_ledger_lookup():
    ledger_df = create_df([make_delivery(1, 0, "no2")], schemas.LEDGER)
    undelivered_df = notifications.get_undelivered_pollutant_alerts(
        materialize_alerts(), ledger_df
    )
    plan = get_physical_plan(undelivered_df)
    assert n_shuffles(plan) == 1 and plan.index("Generate") < plan.index("Exchange")
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert values(undelivered_df, "hidden") == [False] * 6 + [True]


@pytest.mark.parametrize("stored", [True, False])
def test_hourly_view_partition_count_scales_with_row_count(spark, monkeypatch, stored):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 2)
    n_tasks = spark.sparkContext.defaultParallelism + 9
    live_df = raw([reading(s, 0) for s in range(2 * n_tasks - 1)])
    views = MartViews(make_raw_tables()._replace(live=live_df, backfill=raw([])), AS_OF)
    hourly_df = (views.unified_once() if stored else views).hourly
    assert (hourly_df.rdd.getNumPartitions(), hourly_df.count()) == (
        n_tasks,
        2 * n_tasks - 1,
    )
