"""Queries that validate landed inputs and load them into the raw tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, year
from pyspark.sql.types import StructType

from airlens import schemas
from airlens.concurrency import run_concurrently
from airlens.functions.times import utc_day, week_start
from airlens.operators.monitoring import summarize_stores
from airlens.operators.relational import join_null_safe, union_by_name
from airlens.operators.rollups import STATION_KEY
from airlens.operators.staging import rename_raw_columns
from airlens.plans import history, ingest, retention
from airlens.queries.context import AS_OF, CITY, get_mart_views, seed_rollup_tables
from airlens.sources import archive_csv, backfill_csv, feed
from airlens.sources.csv_folder import read_csv_folder
from airlens.sources.snapshot import Snapshot
from airlens.standards import CORE_POLLUTANTS, POLLUTANTS


def validate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each record in the feed responses against the strict schema."""
    return feed.get_record_results(
        feed.validate_responses(Snapshot(spark, data_dir).responses)
    )


def feed_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each poll: unreadable, empty, rejected or accepted."""
    return feed.get_response_outcomes(
        feed.validate_responses(Snapshot(spark, data_dir).responses)
    )


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that produced no readings, with the reason and first invalid record."""
    validated_df = feed.validate_responses(Snapshot(spark, data_dir).responses)
    return feed.rejected_responses(validated_df).drop("path")


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed responses and return the readings inserted into the live table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("live")
    return to_ingested_records(
        ingest.ingest_feed(
            snapshot.responses, warehouse.live, warehouse.rejected_responses
        )
    )


def append_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming readings not already in the live table and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    inserted_df = ingest.append_new_readings(
        snapshot.incoming, snapshot.sandbox("live").live
    )
    arrival_id = col("source_id").alias("arrival_id")
    return inserted_df.select(arrival_id, "ingested_at", *schemas.FEED_RECORD.names)


def map_archive_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the header fields of each archive file to their target table columns."""
    input_dir = Snapshot(spark, data_dir).path("archive_files")
    return archive_csv.map_headers(
        read_csv_folder(spark, input_dir, archive_csv.CHARSET)
    )


def screen_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive file can be loaded, with the reason if it cannot."""
    snapshot = Snapshot(spark, data_dir)
    files_df = read_csv_folder(
        spark, snapshot.path("archive_files"), archive_csv.CHARSET
    )
    return archive_csv.validate_files(
        files_df, archive_csv.parse_lines(files_df), snapshot.catalog
    )


def load_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily CSV files into the archive table and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    history.load_daily_archive(
        snapshot.path("archive_files"),
        snapshot.catalog,
        warehouse.archive,
        warehouse.skipped_files,
    )
    archive_df = warehouse.archive.read()
    return archive_df.select(
        "objectid", "fecha_medicion", *POLLUTANTS, *schemas.STATION_ATTRIBUTES
    )


def load_hourly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly CSV files into the backfill table and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    history.load_hourly_backfill(
        snapshot.path("backfill_files"), warehouse.backfill, warehouse.bad_cells
    )
    return warehouse.backfill.read().selectExpr(*schemas.FEED_RECORD.names)


def backfill_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid cells in the hourly CSV files that would be loaded as null."""
    input_dir = Snapshot(spark, data_dir).path("backfill_files")
    files_df = read_csv_folder(spark, input_dir, backfill_csv.CHARSET)
    return backfill_csv.bad_cells(backfill_csv.parse_lines(files_df))


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse twice and report the rows inserted per run and base table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    input_dirs = snapshot.path("archive_files"), snapshot.path("backfill_files")
    tables = warehouse.base_tables
    previous_counts = dict.fromkeys(tables, 0)
    report_rows = []
    for run_number in (1, 2):
        history.bootstrap_warehouse(warehouse, *input_dirs, snapshot.catalog)
        counts = run_concurrently(*(table.read().count for table in tables.values()))
        for name, count in zip(tables, counts):
            report_rows.append((run_number, name, count - previous_counts[name], count))
            previous_counts[name] = count
    schema = StructType.fromDDL(
        "start_no int, table_name string, rows_inserted long, rows_stored long"
    )
    return spark.createDataFrame(
        pa.table(list(zip(*report_rows)), names=schema.names), schema
    )


def rebuild_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from only landed responses and CSV files, and return its daily mart."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    input_dirs = snapshot.path("archive_files"), snapshot.path("backfill_files")
    history.rebuild_from_sources(
        warehouse, snapshot.responses, *input_dirs, snapshot.catalog, AS_OF, CITY
    )
    return warehouse.marts.daily.read()


def expire_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move expired live readings to cold storage and summarize both stores by station and month."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox()
    # Retention deletes rows from the live table, so this sandbox needs its own copy.
    warehouse.live.replace(snapshot.sandbox("live").live.read(), in_place=True)
    retention.expire_raw_readings(warehouse.live, warehouse.cold, AS_OF)
    return summarize_stores(
        {"live": warehouse.live.read(), "cold": warehouse.cold.read()}
    )


def retention_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move expired readings to cold storage, ingest incoming ones and return the weekly mart.

    Each row includes its reading count in each store and the number of newly ingested readings.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox("backfill", "archive")
    run_concurrently(
        lambda: warehouse.live.replace(
            snapshot.sandbox("live").live.read(), in_place=True
        ),
        lambda: seed_rollup_tables(get_mart_views(spark, data_dir), warehouse),
    )
    retention.retention_cycle(warehouse, snapshot.incoming, AS_OF)

    stores = {"live": warehouse.live.read(), "cold": warehouse.cold.read()}
    readings_df = union_by_name(
        df.withColumn("store", lit(name)) for name, df in stores.items()
    )
    week_columns = week_start("ts").alias("week_start"), year(utc_day("ts")).alias(
        "year"
    )
    count_conditions = {f"n_{name}": col("store") == name for name in stores}
    count_conditions["n_new"] = col("source_id").isNotNull()
    counts_df = (
        rename_raw_columns(readings_df)
        .groupBy(*STATION_KEY, *week_columns)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    weekly_table = warehouse.marts.weekly
    weekly_df = weekly_table.read().select(
        *weekly_table.key, *(f"avg_{p}" for p in CORE_POLLUTANTS), "n_readings"
    )
    return join_null_safe(weekly_df, counts_df, weekly_table.key, "left").fillna(
        0, list(count_conditions)
    )


def to_ingested_records(live_df: DataFrame) -> DataFrame:
    """Return live rows ingested from feed responses, as feed records with their response ID."""
    response_id = col("source_id").alias("response_id")
    ingested_df = live_df.filter(col("source_id").isNotNull())
    return ingested_df.select(*schemas.FEED_RECORD.names, response_id, "ingested_at")
