"""Normalize, clean and deduplicate raw feed rows into one series of readings per station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from airlens import schemas
from airlens.functions.geo import extract_coordinate
from airlens.functions.numbers import finite_or_null
from airlens.operators.relational import (
    skew_aware_join,
    first_per_key,
    fits_broadcast,
    join_null_safe,
    union_by_name,
)
from airlens.scratch import materialize
from airlens.standards import POLLUTANTS

# Maps raw column names to the names used in the rest of the library.
PLAIN_NAMES = {
    "id": "row_id",
    "objectid": "station_id",
    "nombre": "station_name",
    "direccion": "address",
    "tipozona": "zone_type",
    "tipoemisio": "emission_type",
    "fiwareid": "device_id",
    "fecha_carg": "ts",
    "fecha_medicion": "ts",
    "calidad_am": "reported_quality",
    "parametros": "parameters_text",
    "mediciones": "measurements_text",
    "geo_point_2d": "point",
}


def rename_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Rename raw columns to their English names, leaving values unchanged."""
    return raw_df.toDF(*(PLAIN_NAMES.get(name, name) for name in raw_df.columns))


def nullify_non_finite_measures(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null so they do not propagate into averages."""
    return readings.withColumns({name: finite_or_null(name) for name in POLLUTANTS})


def stage_readings(raw_df: DataFrame) -> DataFrame:
    """Convert raw live or backfill rows to readings, dropping rows with a null timestamp.

    Coordinates remain a JSON string in ``point``. Most steps do not need them, and the rest call
    ``with_coordinates`` as late as possible, when there are fewer rows to parse.
    """
    return _stage(raw_df, ("reported_quality", "parameters_text", "measurements_text"))


def stage_archive(raw_df: DataFrame) -> DataFrame:
    """Stage raw daily archive rows like ``stage_readings``. Duplicate days are kept."""
    return _stage(raw_df, ())


def with_coordinates(rows: DataFrame) -> DataFrame:
    """Replace the JSON ``point`` column with parsed ``lat`` and ``lon`` columns."""
    columns = rows.columns
    point_index = columns.index("point")
    coordinates = (
        extract_coordinate(col("point"), axis).alias(axis) for axis in ("lat", "lon")
    )
    return rows.select(
        *columns[:point_index], *coordinates, *columns[point_index + 1 :]
    )


def _stage(raw_df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    valid_df = rename_raw_columns(raw_df).filter(col("ts").isNotNull())
    columns = ["row_id", "station_id", "station_name", "ts", *POLLUTANTS]
    columns += [
        "address",
        "zone_type",
        "emission_type",
        "device_id",
        "point",
        "ingested_at",
    ]
    return nullify_non_finite_measures(valid_df.selectExpr(*columns, *extra_columns))


def unify_readings(
    live: DataFrame,
    backfill: DataFrame,
    city: str | None = None,
    keys_first: bool = False,
) -> DataFrame:
    """Merge staged live and backfill readings into one reading per station and timestamp.

    A measured reading takes precedence over a modelled one as a whole row, including its nulls.
    Within a source, the row with the lowest row id is kept.

    Use ``keys_first`` for long histories that are cheap to rescan. An eager pass over the keys
    finds the time range containing each station's duplicates. Only the rows in that range that
    could be dropped are shuffled; all others stay in their input partition.
    """
    combined_df = union_reading_sources(live, backfill)
    deduplicated_df = (
        _deduplicate_by_span(combined_df)
        if keys_first
        else winning_readings(combined_df)
    )
    origin = when(col("modelled"), "simulated").otherwise("real")
    return (
        with_coordinates(deduplicated_df)
        .withColumns({"city": lit(city).cast("string"), "origin": origin})
        .selectExpr(*schemas.UNIFIED.names)
    )


def union_reading_sources(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Union staged live and backfill readings, flagging backfill rows as ``modelled``."""
    measured_df = live.withColumn("modelled", lit(False))
    return measured_df.unionByName(backfill.withColumn("modelled", lit(True)))


def winning_readings(
    competing: DataFrame, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the output of ``union_reading_sources`` by station and timestamp.

    If the input is already partitioned by columns derived from those two, pass them as
    ``partitioned_by`` to avoid a shuffle.
    """
    key = dict.fromkeys(["ts", "station_id", *partitioned_by])
    return first_per_key(competing, list(key), ["modelled", "row_id"])


def _deduplicate_by_span(competing: DataFrame) -> DataFrame:
    ts, modelled = col("ts"), col("modelled")
    key_counts = competing.groupBy("station_id", "ts").agg(
        count("*").alias("n"), count_if(~modelled).alias("n_measured")
    )
    measured_duplicate_ts = when(col("n_measured") > 1, ts)
    bounds = F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    bounds += F.min(measured_duplicate_ts).alias("first_repeat"), F.max(
        measured_duplicate_ts
    ).alias("last_repeat")
    duplicate_spans = materialize(
        key_counts.filter(col("n") > 1).groupBy("station_id").agg(*bounds)
    )
    if not fits_broadcast(duplicate_spans):
        return winning_readings(competing)

    def is_in_span(start_col: str, end_col: str) -> Column:
        return coalesce(ts.between(col(start_col), col(end_col)), lit(False))

    joined_df = join_null_safe(
        competing, broadcast(duplicate_spans), ["station_id"], "left"
    )
    in_duplicate_span = is_in_span("first_ts", "last_ts")
    needs_dedup = when(modelled, in_duplicate_span).otherwise(
        is_in_span("first_repeat", "last_repeat")
    )
    passthrough_df, candidates_df = (
        joined_df.filter(p).select(*competing.columns)
        for p in (~needs_dedup, needs_dedup)
    )
    # For rows that are always kept, shuffling just the key is enough to drop their duplicates.
    keys_df = joined_df.filter(in_duplicate_span & ~needs_dedup).select(
        "station_id", "ts", "modelled", lit(True).alias("key_only")
    )
    deduplicated_df = winning_readings(union_by_name([candidates_df, keys_df]))
    return passthrough_df.unionByName(
        deduplicated_df.filter(col("key_only").isNull()).drop("key_only")
    )


def attach_station_metadata(raw_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace raw station attributes with the catalog's, dropping rows for unknown stations."""
    attributes = catalog.select("objectid", *schemas.STATION_ATTRIBUTES)
    return skew_aware_join(
        raw_df.drop(*schemas.STATION_ATTRIBUTES), attributes, ["objectid"]
    )


def deduplicate_arrivals(incoming: DataFrame) -> DataFrame:
    """Return the first arrival per station and timestamp, in the raw live table schema."""
    first_arrivals = first_per_key(incoming, schemas.FEED_KEY, ["arrival_id"])
    return to_live_rows(
        first_arrivals, source_id="arrival_id", ingested_at="received_at"
    )


def to_live_rows(records: DataFrame, source_id: str, ingested_at: str) -> DataFrame:
    """Convert feed records to the raw live table schema, using the given lineage columns.

    The row id is a hash of the key, so it needs no counter and is stable across retries.
    """
    return records.select(
        xxhash64(*schemas.FEED_KEY).alias("id"),
        col(ingested_at).alias("ingested_at"),
        *schemas.FEED_RECORD.names,
        col(source_id).alias("source_id"),
    )
