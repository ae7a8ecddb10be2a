"""Ad hoc queries on the raw live table, for use when the marts are stale or suspect."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    when,
)

from airlens.functions.geo import extract_coordinate_text
from airlens.functions.numbers import any_of
from airlens.functions.times import as_utc, start_of_day_before, utc_day
from airlens.operators.relational import first_per_key, top_n
from airlens.operators.rollups import STATION_KEY, reading_count, rounded_pollutant_aggs
from airlens.operators.staging import nullify_non_finite_measures, rename_raw_columns
from airlens.scratch import materialize
from airlens.standards import CORE_POLLUTANTS, LABELS, POLLUTANTS


def get_latest_readings(raw_live: DataFrame, n: int = 10) -> DataFrame:
    """Return the n latest readings with all their measures."""
    readings = rename_raw_columns(raw_live).select(
        *STATION_KEY, "address", *POLLUTANTS, "reported_quality", "ts", "ingested_at"
    )
    return top_n(readings, n, [desc("ts"), "station_id"])


def get_latest_reading_per_name(raw_live: DataFrame) -> DataFrame:
    """Return the latest reading per station name. Stations that share a name yield one row."""
    readings = rename_raw_columns(raw_live).select(
        *STATION_KEY, "address", *CORE_POLLUTANTS, "ts"
    )
    return first_per_key(readings, ["station_name"], [desc("ts"), "station_id"])


def find_incomplete_readings(raw_live: DataFrame, n: int = 20) -> DataFrame:
    """Return the n latest readings missing NO2, PM10 or PM2.5, labelled like "NO2 PM2.5 "."""
    null_checks = {name: col(name).isNull() for name in CORE_POLLUTANTS}
    missing = concat_ws(
        "",
        *(when(is_null, f"{LABELS[name]} ") for name, is_null in null_checks.items()),
    )
    incomplete = rename_raw_columns(raw_live).filter(any_of(null_checks.values()))
    labelled = incomplete.select(*STATION_KEY, "ts", missing.alias("missing"))
    return top_n(labelled, n, [desc("ts"), "station_id"])


def compute_recent_daily_averages(
    raw_live: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compute daily means and peak PM10 per station name since midnight ``days`` days ago."""
    recent = _filter_readings_since(raw_live, start_of_day_before(as_of, days))
    return recent.groupBy(utc_day("ts").alias("day"), "station_name").agg(
        *rounded_pollutant_aggs("avg", "avg({})", CORE_POLLUTANTS),
        *rounded_pollutant_aggs("peak", "max({})", ["pm10"]),
        reading_count(),
    )


def get_most_polluted_stations(
    raw_live: DataFrame,
    as_of: datetime,
    hours: int = 24,
    n: int = 5,
    missing_last: bool = False,
) -> DataFrame:
    """Return the top n (name, reported quality) groups by mean PM2.5 over the last ``hours`` hours.

    Groups with no PM2.5 values sort first, or last if ``missing_last`` is set.
    """
    group_cols = ["station_name", "reported_quality"]
    recent = _filter_readings_since(raw_live, as_utc(as_of) - timedelta(hours=hours))
    means = recent.groupBy(*group_cols).agg(
        *rounded_pollutant_aggs("avg", "avg({})", CORE_POLLUTANTS)
    )
    descending = desc_nulls_last if missing_last else desc_nulls_first
    return top_n(means, n, [descending("avg_pm25"), *group_cols])


def compute_ingestion_stats(raw_live: DataFrame) -> DataFrame:
    """Compute the row count, distinct name count and first and last ingestion time per UTC day."""
    return raw_live.groupBy(utc_day("ingested_at").alias("ingestion_day")).agg(
        count("*").alias("n_rows"),
        count_distinct("nombre").alias("n_names"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def list_station_coordinates(raw_live: DataFrame) -> DataFrame:
    """List each distinct name, address and location, keeping the feed's raw coordinate text."""
    point = col("point")
    with_location = rename_raw_columns(raw_live).filter(point.isNotNull())
    # Deduplicate first so each point is parsed once rather than once per reading. Without
    # materializing, the optimizer would remove this distinct as redundant.
    locations = materialize(
        with_location.select("station_name", "address", point).distinct()
    )
    coordinate_cols = [
        extract_coordinate_text(point, axis).alias(axis) for axis in ("lon", "lat")
    ]
    return locations.select("station_name", "address", *coordinate_cols).distinct()


def _filter_readings_since(raw_live: DataFrame, start: datetime) -> DataFrame:
    return nullify_non_finite_measures(
        rename_raw_columns(raw_live).filter(col("ts") >= start)
    )
