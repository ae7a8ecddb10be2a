"""Pipeline health checks: table freshness, reporting gaps, feed outages and row reconciliation."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from airlens.functions.labels import classify_by_scale, first_match
from airlens.functions.numbers import round_half_up
from airlens.functions.times import (
    HOUR,
    as_utc,
    time_bucket_index,
    seconds_between,
    utc_day,
)
from airlens.operators.relational import (
    first_per_key,
    unpivot_pollutants,
    union_by_name,
)
from airlens.operators.rollups import station_hours
from airlens.operators.runs import find_consecutive_runs
from airlens.standards import POLLUTANTS, Scale

# Freshness thresholds: seconds without new data before a source is marked warn or error.
WARN_AFTER = 2 * HOUR
ERROR_AFTER = 6 * HOUR
_FRESHNESS_SCALE = Scale({WARN_AFTER: "pass", ERROR_AFTER: "warn"}, "error")


def check_freshness(
    raw_tables: Mapping[str, DataFrame], as_of: datetime, by_station: bool = True
) -> DataFrame:
    """Report the time since the last ingestion per raw table, and per station of the live table.

    Table-level rows have a null ``station_id``. An empty table gets the error status.
    """
    last_ingested_at = F.max("ingested_at").alias("last_ingested_at")
    null_station_id = lit(None).cast("long").alias("station_id")
    freshness_dfs = [
        df.agg(lit(name).alias("table_name"), null_station_id, last_ingested_at)
        for name, df in raw_tables.items()
    ]
    if by_station and "live" in raw_tables:
        stations = raw_tables["live"].groupBy(col("objectid").alias("station_id"))
        freshness_dfs.append(
            stations.agg(lit("live").alias("table_name"), last_ingested_at)
        )
    age = seconds_between("last_ingested_at", lit(as_utc(as_of)))
    return union_by_name(freshness_dfs).withColumns(
        {
            "age_seconds": age,
            "status": classify_by_scale(age, _FRESHNESS_SCALE, missing="error"),
        }
    )


def reconcile_layer_counts(
    raw: DataFrame,
    staged: DataFrame,
    unified: DataFrame,
    hourly: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Return each layer's row count and whether it is consistent with the upstream layer."""
    downstream = {
        "staged": staged,
        "unified": unified,
        "hourly": hourly,
        "daily": daily,
    }
    raw_stats = raw.agg(
        count("*").alias("raw"), F.max("ingested_at").alias("last_ingested_at")
    )
    counts = union_by_name(
        [
            raw_stats,
            *(df.agg(count("*").alias(name)) for name, df in downstream.items()),
        ]
    )
    wide_counts = counts.agg(*(F.max(name).alias(name) for name in counts.columns))

    def build_layer_struct(name: str, as_expected: Column) -> Column:
        return struct(
            lit(name).alias("layer"),
            col(name).alias("n_rows"),
            as_expected.alias("as_expected"),
            when(lit(name == "raw"), col("last_ingested_at")).alias("last_ingested_at"),
        )

    layers = array(
        build_layer_struct("raw", col("raw") > 0),
        build_layer_struct("staged", col("staged") == col("raw")),
        build_layer_struct("unified", col("unified") >= col("staged")),
        build_layer_struct("hourly", col("hourly") > 0),
        build_layer_struct("daily", col("daily") > 0),
    )
    return wide_counts.select(inline(layers))


def summarize_stores(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and time range of raw readings per store, station and UTC month."""
    readings = union_by_name(
        df.withColumn("store", lit(name)) for name, df in stores.items()
    )
    month = trunc(utc_day("fecha_carg"), "month").alias("month_start")
    return readings.groupBy("store", col("objectid").alias("station_id"), month).agg(
        count("*").alias("n_rows"),
        F.min("fecha_carg").alias("first_ts"),
        F.max("fecha_carg").alias("last_ts"),
    )


def find_reporting_gaps(live: DataFrame) -> DataFrame:
    """Find gaps of more than two hours between consecutive readings of a station."""
    # Such a gap cannot fit inside a two-hour bucket, so only each bucket's min and max timestamps
    # matter. This caps the window sort at twelve rows per station per day.
    buckets = live.groupBy(
        "station_id", time_bucket_index("ts", WARN_AFTER).alias("bucket")
    ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    station_window = Window.partitionBy("station_id").orderBy("bucket")
    gaps = buckets.select(
        "station_id",
        lag("last_ts").over(station_window).alias("gap_start"),
        col("first_ts").alias("gap_end"),
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    return gaps.filter(gap_seconds > WARN_AFTER).withColumns(
        {
            "gap_hours": gap_seconds / HOUR,
            "status": classify_by_scale(gap_seconds, _FRESHNESS_SCALE),
        }
    )


def compute_sensor_availability(live: DataFrame) -> DataFrame:
    """Compute each sensor's capture rate and outages over the clock hours its station's data spans.

    An hour is covered if it has a non-null value. ``state`` is working if the last hour is covered,
    not_measured if no hour is covered, and down otherwise.
    """
    hour = col("hour_no")
    station_window = Window.partitionBy("station_id").orderBy("hour_no")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)

    def covered_hour(name: str) -> Column:
        return when(col(name) > 0, hour)

    def outage_hours_before(name: str) -> Column:
        previous_hour = coalesce(
            F.max(covered_hour(name)).over(preceding_window),
            F.min(hour).over(station_window) - 1,
        )
        return covered_hour(name) - previous_hour - 1

    def aggregate_availability(name: str) -> Column:
        outage = col(f"outage_{name}")
        ongoing_outage = F.max(hour) - F.max(covered_hour(name))
        n_hours = F.max(hour) - F.min(hour) + 1
        n_covered = count(covered_hour(name))
        state_cases = [
            (n_covered == 0, "not_measured"),
            (ongoing_outage == 0, "working"),
        ]
        return struct(
            n_hours.alias("n_hours"),
            n_covered.alias("n_covered"),
            (n_covered / n_hours).alias("capture"),
            (count_if(outage > 0) + (ongoing_outage > 0).cast("long")).alias(
                "n_outages"
            ),
            greatest(F.max(outage), ongoing_outage).alias("longest_outage_hours"),
            first_match(state_cases, "down").alias("state"),
        ).alias(name)

    stations = (
        station_hours(live, *(count(name).alias(name) for name in POLLUTANTS))
        .withColumns(
            {f"outage_{name}": outage_hours_before(name) for name in POLLUTANTS}
        )
        .groupBy("station_id")
        .agg(*map(aggregate_availability, POLLUTANTS))
    )
    return unpivot_pollutants(stations, ["station_id"]).select(
        "station_id", "pollutant", "value.*"
    )


def find_feed_outages(outcomes: DataFrame) -> DataFrame:
    """Find runs of more than two hours in which a feed had no accepted response.

    ``outcomes`` is scanned twice, so pass materialized rows rather than a plan that parses
    the responses.
    """
    polls = outcomes.withColumn("failed", col("outcome") != "accepted")
    runs = find_consecutive_runs(polls, "feed", "fetched_at", "response_id", ["failed"])
    is_outage = col("failed") & (
        seconds_between("first_time", "last_time") > WARN_AFTER
    )
    return runs.filter(is_outage).select(
        "feed",
        col("first_time").alias("first_failed_at"),
        col("last_time").alias("last_failed_at"),
        col("n_rows").alias("n_failed"),
        col("next_time").alias("recovered_at"),
    )


def build_station_name_history(live: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of station names and addresses. A revert is a new version."""
    runs = find_consecutive_runs(
        live, "station_id", "ts", "row_id", ["station_name", "address"]
    )
    return runs.select(
        "station_id",
        "station_name",
        col("run_no").cast("int").alias("version_no"),
        "address",
        col("first_time").alias("valid_from"),
        col("next_time").alias("valid_to"),
        col("n_rows").alias("n_readings"),
    )


def compute_backfill_accuracy(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Compute per-sensor error metrics for modelled versus measured values at equal timestamps."""
    join_key = ["ts", "station_id"]
    modelled = first_per_key(backfill, join_key, ["row_id"]).select(
        *join_key, *(col(name).alias(f"modelled_{name}") for name in POLLUTANTS)
    )
    errors = live.join(modelled, join_key).withColumns(
        {name: col(f"modelled_{name}") - col(name) for name in POLLUTANTS}
    )
    pairs = unpivot_pollutants(errors, ["station_id"]).filter(col("value").isNotNull())
    return pairs.groupBy("station_id", "pollutant").agg(
        count("*").alias("n_pairs"),
        round_half_up("avg(value)").alias("bias"),
        round_half_up("avg(abs(value))").alias("mean_abs_error"),
        round_half_up("max(abs(value))").alias("max_abs_error"),
    )
