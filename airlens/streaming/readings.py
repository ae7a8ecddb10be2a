"""Streaming jobs that keep the readings tables and their rollups up to date."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, desc, lit
from pyspark.sql.streaming import StreamingQuery

from airlens import schemas
from airlens.operators.relational import (
    first_per_key,
    join_null_safe,
    broadcast_if_small,
)
from airlens.operators.rollups import aggregate_hourly_totals, to_hourly_totals
from airlens.operators.staging import stage_readings, rename_raw_columns
from airlens.plans.increments import refresh_rollups
from airlens.plans.ingest import ingest_feed
from airlens.scratch import materialize
from airlens.sources.warehouse import Warehouse
from airlens.streaming.landing import Landing


def stream_ingest(responses: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Validate incoming feed responses, record rejected ones and store deduplicated readings."""
    return responses.consume(
        responses.read(warehouse.spark, schemas.FEED_RESPONSES),
        lambda batch_df, _: ingest_feed(
            batch_df, warehouse.live, warehouse.rejected_responses
        ),
        warehouse.checkpoint("ingest"),
    )


def stream_refresh_marts(incoming: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Store incoming readings and incrementally refresh the hourly, daily and weekly marts."""
    return incoming.consume(
        incoming.read(warehouse.spark, schemas.INCOMING_READINGS),
        lambda batch_df, _: refresh_rollups(batch_df, warehouse),
        warehouse.checkpoint("refresh_marts"),
    )


def stream_hourly(stored_readings: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Incrementally aggregate raw live readings into ``live_hourly``.

    Each reading must arrive exactly once, but may arrive out of order. The table stores the sums
    and counts behind its means, so late data can be merged into any hour. It also stores the IDs of
    the stream and batch that last updated each hour, which are used to skip replayed batches and to
    detect a checkpoint other than the one that populated the table. On a checkpoint mismatch the
    stream fails, because it cannot determine which readings have already been counted.
    """
    table = warehouse.live_hourly
    checkpoint = warehouse.checkpoint("hourly")

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads((checkpoint / "metadata").read_note())["id"]
        table.recover()
        if any(
            row.stream_id != stream_id
            for row in table.read().select("stream_id").take(1)
        ):
            raise RuntimeError(
                f"{table.location.uri} was filled under another checkpoint. Restore that one, or "
                "empty the table and stream all readings again."
            )
        partitions = table.partitions_of(batch_df)
        last_batch_id = (
            table.read_partitions(partitions).agg(F.max("batch_id")).first()[0]
        )
        audit_columns = {"stream_id": lit(stream_id), "batch_id": lit(batch_id)}

        def merge_batch(existing_df: DataFrame) -> DataFrame:
            totals_df = materialize(aggregate_hourly_totals(batch_df))
            keys_df = broadcast_if_small(totals_df.select(*table.key))
            matched_df = join_null_safe(existing_df, keys_df, table.key, "left_semi")
            merged_df = aggregate_hourly_totals(
                totals_df.unionByName(matched_df.drop(*audit_columns))
            ).withColumns(audit_columns)
            return join_null_safe(
                existing_df, keys_df, table.key, "left_anti"
            ).unionByName(merged_df)

        if last_batch_id is None:
            table.revise(
                lambda _: aggregate_hourly_totals(batch_df).withColumns(audit_columns),
                partitions,
            )
        elif last_batch_id < batch_id:
            table.revise(merge_batch, partitions)

    readings_df = stage_readings(
        stored_readings.read(warehouse.spark, schemas.RAW_READINGS)
    )
    return stored_readings.consume(to_hourly_totals(readings_df), upsert, checkpoint)


def stream_latest_reading(incoming: Landing, warehouse: Warehouse) -> StreamingQuery:
    """Maintain the latest reading per station in ``latest_reading``, seeded from the live table.

    Timestamp ties resolve to the stored reading, then to the earliest arrival, so corrections,
    duplicates and late rows never overwrite a reading, regardless of processing order.
    """
    table = warehouse.latest_reading

    def get_latest_per_station(readings_df: DataFrame) -> DataFrame:
        order_by = [desc("ts"), asc_nulls_first("arrival_id")]
        return first_per_key(readings_df, ["station_id"], order_by)

    def to_target_schema(raw_df: DataFrame) -> DataFrame:
        return rename_raw_columns(raw_df).selectExpr(*table.schema.names)

    stored_df = warehouse.live.read_with_cold().withColumn(
        "arrival_id", lit(None).cast("long")
    )
    table.load_once(lambda: get_latest_per_station(to_target_schema(stored_df)))
    return incoming.consume(
        to_target_schema(incoming.read(warehouse.spark, schemas.INCOMING_READINGS)),
        lambda batch_df, _: table.revise(
            lambda existing_df: get_latest_per_station(
                existing_df.unionByName(batch_df)
            )
        ),
        warehouse.checkpoint("latest_reading"),
    )
