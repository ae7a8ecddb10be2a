"""Tests for stored tables: partition pruning, partition rewrites and failure recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from airlens import schemas
from airlens.scratch import materialize, scratch_path, scratch_scope
from airlens.sources.table import PERIOD_STARTS
from airlens.sources.warehouse import Warehouse
from tests.builders import at, create_df, raw, reading, write_parquet
from tests.compare import values
from tests.interruptions import run_with_partial_write_failure

MONDAY = date(2026, 1, 5)


@pytest.fixture
def table(warehouse):
    return warehouse.backfill


def stations(table, days=None):
    return values(table.read(days), "objectid")


def test_create_writes_schema_and_is_idempotent(spark, table):
    table.create()
    assert spark.read.parquet(table.location.uri).drop("period").schema == table.schema
    table.append(raw([reading(1, 0), reading(2, None)]))
    table.create()
    assert stations(table) == [1, 2]


@pytest.mark.parametrize("period", PERIOD_STARTS)
def test_read_by_days_prunes_other_partitions(table, period):
    inherited = raw([reading(3, "2026-01-07T23:59"), reading(4, "2027-01-07")])
    table = replace(table, period=period, inherited=inherited)
    table.append(raw([reading(1, "2026-01-07"), reading(2, "2025-01-07")]))
    assert stations(table) == [1, 2, 3, 4]
    assert stations(table, [date(2026, 1, 7)]) == [1, 3]
    assert stations(table, []) == []
    with pytest.raises(ValueError, match="only be appended"):
        table.replace(raw([]))


def test_replace_with_missing_column_fails_before_overwriting_data(table):
    table.append(raw([reading(1, 0)]))
    with pytest.raises(AnalysisException, match="no2"):
        table.replace(raw([reading(2, 0)]).drop("no2"))
    assert stations(table) == [1]


def test_warehouse_persists_partition_layout(spark, tmp_path):
    Warehouse(spark, str(tmp_path), period="day", station_buckets=7).create()
    assert Warehouse(spark, str(tmp_path)).marts.hourly.station_buckets == 7
    assert Warehouse(spark, str(tmp_path)).live.period == "day"
    with pytest.raises(ValueError, match="partitioned by day"):
        Warehouse(spark, str(tmp_path), period="month")


@pytest.mark.parametrize("max_broadcast_rows", [0, 2, 100])
def test_existing_keys_are_excluded_with_broadcast_and_shuffle_joins(
    table, max_broadcast_rows
):
    table.append(raw([reading(1, "2025-03-01"), reading(3, 0), reading(2, 0)]))
    batch = raw([reading(s, "2025-03-01" if s < 3 else 0) for s in range(1, 6)])
    assert values(
        table.unseen_in_batch(batch, batch, max_broadcast_rows), "objectid"
    ) == [2, 4, 5]


def test_temporary_files_from_killed_job_are_not_committed_by_next_write(table):
    stale_dir = Path(
        table.location.uri, "_temporary/0/task_1_0001_m_000000", f"period={MONDAY}"
    )
    stale_dir.mkdir(parents=True)
    write_parquet(stale_dir / "part-0.parquet", [reading(1, 0)], schemas.RAW_READINGS)
    table.append(table.unseen(raw([reading(1, 0)])))
    assert stations(table) == [1]


def test_load_once_retries_interrupted_load_and_skips_completed_load(table):
    df = raw([reading(s, 0) for s in (1, 2, 3)])
    run_with_partial_write_failure(table, lambda: table.load_once(lambda: df))
    assert table.load_once(lambda: df)
    assert not table.load_once(lambda: raw([reading(9, 0)]))
    assert stations(table) == [1, 2, 3]


def test_revise_can_empty_a_partition_without_rewriting_others(table):
    table.append(raw([reading(1, 0), reading(2, "2026-02-01")]))
    (untouched_file,) = (
        path for path in table.read().inputFiles() if str(MONDAY) not in path
    )
    table.revise(lambda df: df.filter("objectid <> 1"), [f"period={MONDAY}"])
    assert stations(table) == [2]
    assert untouched_file in table.read().inputFiles()


def test_interrupted_partition_rewrite_is_recovered_before_next_write(table):
    table.append(raw([reading(s, 0) for s in (1, 2, 3)]))

    def update_station_ids():
        partitions = table.partitions_of(table.read())
        table.revise(
            lambda df: df.withColumn("objectid", col("objectid") * 10), partitions
        )

    run_with_partial_write_failure(table, update_station_ids)
    table.append(table.unseen(raw([reading(s, 0) for s in (20, 30, 40)])))
    assert stations(table) == [10, 20, 30, 40]

    run_with_partial_write_failure(table, update_station_ids)
    table.replace(raw([reading(7, 0)]))
    table.recover()
    assert stations(table) == [7]


def test_bucket_files_are_sorted_and_read_stations_prunes_other_buckets(warehouse):
    table = replace(warehouse.marts.hourly, station_buckets=4)
    rows = [
        {"station_id": s * 7 % 40, "hour_ts": at(h)} for h in (1, 0) for s in range(40)
    ]
    table.replace(create_df(rows, schemas.HOURLY))
    for path in Path(table.location.uri).rglob("*.parquet"):
        station_ids = pq.ParquetFile(path).read()["station_id"].to_pylist()
        assert station_ids == sorted(station_ids) and len(station_ids) < 40
        if 5 not in station_ids:
            path.write_bytes(b"spoiled on purpose, so that reading it would fail")
    assert values(table.read_stations([5, 5]), "station_id", "hour_ts") == [
        (5, at(0)),
        (5, at(1)),
    ]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "rows")


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(raw([reading(1, 0)]))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert all(
            str(checkpoint_dir) in path for path in materialize(outer_df).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert values(outer_df, "fecha_carg") == [at(0)]
