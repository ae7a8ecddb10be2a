"""Hourly, daily and weekly rollups, the station dimension and classified readings.

Rollups group by station id and name, so a renamed station has one row per name.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    dayofweek,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    struct,
    trunc,
    weekday,
    weekofyear,
    when,
)

from airlens import schemas
from airlens.functions import times
from airlens.functions.labels import classify_by_scale
from airlens.functions.numbers import FLOAT_TOLERANCE, round_half_up
from airlens.operators.relational import (
    DaySplitJoinSide,
    first_per_key,
    range_partition,
    unpivot_pollutants,
)
from airlens.operators.staging import union_reading_sources, winning_readings
from airlens.scratch import materialize
from airlens.standards import (
    CORE_POLLUTANTS,
    NO2_SCALE,
    PM25_SCALE,
    POLLUTANTS,
    WEEKLY_AIR_QUALITY_SCALE,
)

STATION_KEY = ("station_id", "station_name")
SENSOR_KEY = ("station_id", "pollutant")
_PEAK_POLLUTANTS = ("no2", "pm10")
# Above this number of skewed stations, all stations are treated as skewed.
_MAX_SKEWED_STATIONS = 10_000
# Maps each rollup's time column to the function that truncates a timestamp to that period.
PERIOD_START_FUNCS = {
    "hour_ts": times.hour_start,
    "day": times.utc_day,
    "week_start": times.week_start,
}


def rounded_pollutant_aggs(
    prefix: str, sql_template: str, pollutants: Iterable[str] = POLLUTANTS
) -> list[Column]:
    """Apply a SQL template like ``avg({})`` per pollutant, as prefixed two-decimal columns."""
    return [
        round_half_up(sql_template.format(name)).alias(f"{prefix}_{name}")
        for name in pollutants
    ]


def reading_count() -> Column:
    """Count the readings in a group, including those whose measures are all null."""
    return count("*").alias("n_readings")


def filter_to_periods(
    readings: DataFrame, period_keys: DaySplitJoinSide, period: str
) -> DataFrame:
    """Semi-join readings to ``period_keys`` on station and a ``PERIOD_START_FUNCS`` period."""
    with_period = readings.withColumn(period, PERIOD_START_FUNCS[period]("ts"))
    return period_keys.join_to(with_period, ["station_id", period], "left_semi").select(
        *readings.columns
    )


def hourly_rollup(readings: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Average all pollutants per station and UTC hour, range-partitioned by time.

    If the number of readings is given, partitions are sized to be aggregated in memory.
    """
    with_hour = readings.withColumn("hour_ts", times.hour_start("ts"))
    return _aggregate_hourly_means(_range_partition_by_hour(with_hour, n_rows))


def hourly_rollup_from_sources(
    live: DataFrame, backfill: DataFrame, max_station_rows: int = 1_000_000
) -> DataFrame:
    """Compute the ``hourly_rollup`` of staged readings, deduplicating them in the same shuffle.

    This puts each station-hour in a single task. Only skewed stations can have an hour too large
    for that, so their readings are first deduplicated by timestamp in a separate shuffle.
    """
    readings = union_reading_sources(live, backfill).withColumn(
        "hour_ts", times.hour_start("ts")
    )
    station_counts = materialize(readings.groupBy("station_id").count())
    skewed_ids = find_skewed_stations(station_counts, max_station_rows)
    if skewed_ids is None:
        return _aggregate_hourly_means(winning_readings(readings))
    is_skewed = is_station_in(skewed_ids)
    n_rows = station_counts.filter(~is_skewed).agg(F.sum("count")).first()[0]
    by_hour = _range_partition_by_hour(
        readings.filter(~is_skewed) if skewed_ids else readings, n_rows
    )
    hourly = _aggregate_hourly_means(
        winning_readings(by_hour, partitioned_by=["hour_ts"])
    )
    return (
        hourly.union(
            _aggregate_hourly_means(winning_readings(readings.filter(is_skewed)))
        )
        if skewed_ids
        else hourly
    )


def find_skewed_stations(
    station_counts: DataFrame, max_rows: int
) -> list[int | None] | None:
    """Return the station ids whose ``count`` exceeds ``max_rows``, or None if too many do."""
    skewed_df = station_counts.filter(col("count") > max_rows).limit(
        _MAX_SKEWED_STATIONS + 1
    )
    skewed_ids = [row.station_id for row in skewed_df.collect()]
    return skewed_ids if len(skewed_ids) <= _MAX_SKEWED_STATIONS else None


def is_station_in(station_ids: list[int | None]) -> Column:
    """Build a null-safe predicate for membership in ``station_ids``, where None matches null."""
    return coalesce(col("station_id").isin(set(station_ids) - {None}), lit(False)) | (
        col("station_id").isNull() & lit(None in station_ids)
    )


def _range_partition_by_hour(readings: DataFrame, n_rows: int | None) -> DataFrame:
    # Sorting by station greatly improves shuffle compression.
    by_station = readings.sortWithinPartitions("station_id", "hour_ts")
    return range_partition(by_station, ["hour_ts", "station_id"], n_rows)


def _aggregate_hourly_means(readings: DataFrame) -> DataFrame:
    by_hour = readings.groupBy(*STATION_KEY, "hour_ts")
    return by_hour.agg(*rounded_pollutant_aggs("avg", "avg({})"), reading_count())


def to_hourly_totals(readings: DataFrame) -> DataFrame:
    """Convert each reading to partial sums and counts for ``aggregate_hourly_totals``."""
    return readings.select(
        *STATION_KEY,
        times.hour_start("ts").alias("hour_ts"),
        *(col(name).alias(f"sum_{name}") for name in POLLUTANTS),
        *(col(name).isNotNull().cast("long").alias(f"n_{name}") for name in POLLUTANTS),
        lit(1).cast("long").alias("n_readings"),
    )


def aggregate_hourly_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into an hourly rollup, keeping sums and counts for later merges."""
    columns = [f"{prefix}_{name}" for prefix in ("sum", "n") for name in POLLUTANTS] + [
        "n_readings"
    ]
    return totals.groupBy(*STATION_KEY, "hour_ts").agg(
        *rounded_pollutant_aggs("avg", "try_divide(sum(sum_{0}), sum(n_{0}))"),
        *(F.sum(name).alias(name) for name in columns),
    )


def station_hours(readings: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregate readings per non-null station id and UTC hour, ignoring station names.

    This bounds each station to 8,760 rows a year regardless of skew, so it is safe to run a window
    over a station's entire series afterwards.
    """
    valid_df = readings.filter(col("station_id").isNotNull())
    by_hour = valid_df.groupBy("station_id", times.hour_start("ts").alias("hour_ts"))
    return by_hour.agg(*aggs).withColumn(
        "hour_no", times.time_bucket_index("hour_ts", times.HOUR)
    )


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Compute means and peaks per station and UTC day from readings, not from hourly means."""
    return readings.groupBy(*STATION_KEY, times.utc_day("ts").alias("day")).agg(
        *rounded_pollutant_aggs("avg", "avg({})", CORE_POLLUTANTS),
        *rounded_pollutant_aggs("peak", "max({})", _PEAK_POLLUTANTS),
        reading_count(),
    )


def reconcile_daily(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Return one row per station and day, preferring the official archive over computed rows.

    Ties are broken by lowest row id for archive rows and by station name for computed rows.
    """
    official_df = archive.select(
        *STATION_KEY,
        times.utc_day("ts").alias("day"),
        *rounded_pollutant_aggs("avg", "{}", CORE_POLLUTANTS),
        *rounded_pollutant_aggs("peak", "{}", _PEAK_POLLUTANTS),
        lit(1).cast("long").alias("n_readings"),
        lit(False).alias("computed"),
        "row_id",
    )
    computed_df = daily_rollup(readings).withColumn("computed", lit(True))
    deduplicated_df = first_per_key(
        official_df.unionByName(computed_df, allowMissingColumns=True),
        ["station_id", "day"],
        ["computed", "row_id", asc_nulls_last("station_name")],
    )
    origin = when(col("computed"), "intermediate").otherwise("historical_real")
    return deduplicated_df.withColumn("origin", origin).selectExpr(*schemas.DAILY.names)


def weekly_rollup(readings: DataFrame, iso_year: bool = False) -> DataFrame:
    """Compute means, extremes, coverage and a PM2.5 class per station and Monday-based UTC week.

    A week spanning New Year produces one row per calendar year. With ``iso_year`` it is not split,
    and is assigned to the year of its Thursday.
    """
    day = times.utc_day("ts")
    monday = trunc(day, "week")
    year = F.year(date_add(monday, 3) if iso_year else day)
    # A weekday bitmask counts distinct days without the extra shuffle of a distinct count.
    weekday_bit = call_function("shiftleft", lit(1), weekday(day))
    weekly = readings.groupBy(
        *STATION_KEY, monday.alias("monday"), year.alias("year")
    ).agg(
        *rounded_pollutant_aggs("avg", "avg({})"),
        *rounded_pollutant_aggs("max", "max({})", CORE_POLLUTANTS),
        *rounded_pollutant_aggs("min", "min({})", CORE_POLLUTANTS),
        reading_count(),
        bit_count(bit_or(weekday_bit)).cast("long").alias("days_with_data"),
        classify_by_scale(
            avg("pm25"), WEEKLY_AIR_QUALITY_SCALE, tolerance=FLOAT_TOLERANCE
        ).alias("week_class"),
    )
    return weekly.withColumns(
        {
            "week_start": times.to_utc_midnight("monday"),
            "week_end": times.to_utc_midnight(date_add("monday", 6)),
            "week_no": weekofyear("monday"),
        }
    ).selectExpr(*schemas.WEEKLY.names)


def approx_daily_network_profile(readings: DataFrame) -> DataFrame:
    """Estimate the network's reporting station count, median and p95 per day and pollutant.

    All three use fixed-size sketches, so the task for each day only merges sketches. The count is
    accurate to about 1%, and the quantiles have a rank error of at most 0.1%.
    """

    def build_profile_agg(pollutant: str) -> Column:
        reporting_station_id = when(col(pollutant).isNotNull(), col("station_id"))
        quantiles = percentile_approx(pollutant, [0.5, 0.95], 1000)
        return struct(
            count(pollutant).alias("n_values"),
            hll_sketch_estimate(hll_sketch_agg(reporting_station_id, 14)).alias(
                "n_stations"
            ),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p95"),
        ).alias(pollutant)

    daily = readings.groupBy(times.utc_day("ts").alias("day")).agg(
        *map(build_profile_agg, POLLUTANTS)
    )
    profiles = unpivot_pollutants(daily, ["day"]).select("day", "pollutant", "value.*")
    return profiles.filter(col("n_values") > 0)


def station_dimension(readings: DataFrame) -> DataFrame:
    """Return the coordinates, active period and unified reading count per station id and name."""
    active_seconds = times.seconds_between(F.min("ts"), F.max("ts"))
    return readings.groupBy(*STATION_KEY).agg(
        F.max("lat").alias("lat"),
        F.max("lon").alias("lon"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        reading_count(),
        floor(active_seconds / times.DAY).alias("days_active"),
    )


def classify_readings(live: DataFrame) -> DataFrame:
    """Return readings with UTC calendar fields (Sunday is day 0) and PM2.5 and NO2 health bands."""
    day = times.utc_day("ts")
    return live.select(
        *STATION_KEY,
        "ts",
        times.hour_start("ts").alias("hour_ts"),
        day.alias("day"),
        times.hour_of_day("ts").alias("hour_of_day"),
        (dayofweek(day) - 1).alias("day_of_week"),
        *POLLUTANTS,
        "reported_quality",
        classify_by_scale(col("pm25"), PM25_SCALE).alias("pm25_class"),
        classify_by_scale(col("no2"), NO2_SCALE).alias("no2_class"),
    )
