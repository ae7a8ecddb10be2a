"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from airlens import schemas
from airlens.operators.alerts import detect_alerts
from airlens.operators.baseline import compute_baseline_from_sources
from airlens.operators.relational import broadcast_if_small
from airlens.operators.rollups import hourly_rollup_from_sources
from airlens.operators.staging import attach_station_metadata, stage_readings
from airlens.queries import (
    alerts,
    dashboard,
    inspection,
    marts,
    marts_sql,
    quality,
    reports,
)
from airlens.queries.context import get_mart_views
from airlens.sources.snapshot import Snapshot
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (marts.stage_live, 0),
        (marts.classify_readings, 0),
        (marts.attach_station_metadata, 0),
        (inspection.latest_readings, 0),
        (marts.unify_readings, 1),
        (marts.percentile_baseline, 1),
        (alerts.detect_alerts, 1),
        (marts.hourly_rollup, 1),
        (marts.weekly_rollup, 2),
        (quality.reporting_gaps, 2),
        (reports.eight_hour_peaks, 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_slow_operators(
    spark, network, plan_of, query, n_shuffles
):
    plan = plan_of(query(spark, network))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_ranking_avoids_single_partition_exchange(spark, network, plan_of):
    assert "SinglePartition" not in plan_of(marts.rank_stations(spark, network))


def test_partial_deduplication_runs_before_shuffle(spark, network, plan_of):
    assert "row_number(), 1, Partial" in plan_of(marts.unify_readings(spark, network))


@pytest.mark.parametrize(
    "query",
    [dashboard.hourly_series, dashboard.daily_series, dashboard.latest_hourly_metrics],
)
def test_every_scan_has_time_filter_pushdown_and_column_pruning(
    spark, network, plan_of, query
):
    plan = plan_of(query(spark, network))
    pushed_filters = re.findall("PushedFilters: .*", plan)
    read_schemas = re.findall("ReadSchema: .*", plan)
    assert len(pushed_filters) == len(read_schemas) > 0
    assert all("GreaterThanOrEqual(fecha_" in filters for filters in pushed_filters)
    assert not any(
        "geo_" in columns or "mediciones" in columns for columns in read_schemas
    )


def test_broadcast_join_is_used_only_within_size_limits(spark, network, plan_of):
    snapshot = Snapshot(spark, network)
    for limits, expected_join in [
        ({"max_rows": 1000}, "BroadcastHashJoin"),
        ({"max_rows": 10}, "SortMergeJoin"),
        ({"max_bytes": 1000}, "SortMergeJoin"),
    ]:
        catalog = broadcast_if_small(snapshot.catalog, **limits)
        assert expected_join in plan_of(snapshot.live.join(catalog, "objectid"))


@pytest.fixture
def skewed(spark, setting):
    """Return skewed raw readings, with a third of the rows in a single station and hour."""
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20KB")
    setting("spark.sql.shuffle.partitions", "32")
    readings = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 500) AS objectid",
        "timestamp_millis(id) AS fecha_carg",
        "sin(id) AS no2",
    )
    return readings.to(schemas.RAW_READINGS)


def test_skew_join_is_used_when_baseline_exceeds_broadcast_row_limit(skewed, plan_of):
    live = stage_readings(skewed)
    baseline = compute_baseline_from_sources(live, live.limit(0), max_sorted_rows=1000)
    alerts_df = detect_alerts(live, broadcast_if_small(*baseline, max_rows=10))
    alerts_df.collect()
    assert "SortMergeJoin(skew=true)" in plan_of(alerts_df)


def test_skew_join_is_used_when_catalog_exceeds_broadcast_byte_limit(
    spark, skewed, plan_of
):
    catalog = spark.range(500).selectExpr(
        "id AS objectid", "repeat(hex(id), 50000) AS direccion"
    )
    enriched_df = attach_station_metadata(skewed, catalog.to(schemas.STATION_CATALOG))
    result_df = enriched_df.selectExpr("no2", "octet_length(direccion)")
    assert len(result_df.collect()) == 30_000
    assert "SortMergeJoin(skew=true)" in plan_of(result_df)


def test_hourly_rollup_matches_sql_with_skew_handling(spark, awkward):
    views = get_mart_views(spark, awkward)
    for max_station_rows in (0, 500):
        hourly = hourly_rollup_from_sources(
            views.live, views.backfill, max_station_rows
        )
        assert_same_rows(hourly, run_sql(marts_sql.HOURLY_ROLLUP, awkward))
