"""Air quality compliance checks against health guidelines and legal limits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, row_number, when, year

from airlens import standards
from airlens.functions.labels import map_values
from airlens.functions.numbers import any_of, round_half_up
from airlens.functions.times import utc_day
from airlens.operators.relational import explode_pollutants, unpivot_pollutants
from airlens.operators.rollups import SENSOR_KEY, station_hours
from airlens.operators.trends import unpivot_daily_means

_MIN_HOURS_PER_WINDOW = 6


def compute_eight_hour_peaks(readings: DataFrame) -> DataFrame:
    """Compute the daily maximum eight-hour rolling mean of ozone and CO, and flag legal exceedances.

    A window ends at every hour that has a value and is assigned to that hour's day. It is valid if
    at least six of its eight hours have a value.
    """
    limits = standards.EIGHT_HOUR_LIMITS
    hourly_df = station_hours(readings, *(avg(name).alias(name) for name in limits))
    rolling_window = (
        Window.partitionBy("station_id").orderBy("hour_no").rangeBetween(-7, 0)
    )

    def rolling_mean(name: str) -> Column:
        has_coverage = count(name).over(rolling_window) >= _MIN_HOURS_PER_WINDOW
        return when(
            col(name).isNotNull() & has_coverage, avg(name).over(rolling_window)
        ).alias(name)

    rolling_df = hourly_df.select(
        "station_id", utc_day("hour_ts").alias("day"), *map(rolling_mean, limits)
    )
    means_df = explode_pollutants(
        rolling_df, ["station_id", "day"], lambda p: {"value": col(p)}, limits
    )
    valid_df = means_df.filter(col("value").isNotNull())
    peaks_df = valid_df.groupBy(*SENSOR_KEY, "day").agg(
        count("*").alias("n_windows"), round_half_up("max(value)").alias("peak_mean")
    )
    return peaks_df.withColumn(
        "exceeded", col("peak_mean") > map_values("pollutant", limits)
    )


def exceeds_alert_threshold() -> Column:
    """Return a predicate for readings above a legal alert threshold.

    Every hour of a sustained exceedance contains at least one such reading.
    """
    return any_of(
        col(name) > threshold for name, threshold in standards.ALERT_THRESHOLDS.items()
    )


def find_sustained_exceedances(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive hours above a legal alert threshold that meet the minimum duration."""
    thresholds = standards.ALERT_THRESHOLDS
    hourly_df = station_hours(
        readings, *(round_half_up(f"avg({name})").alias(name) for name in thresholds)
    )
    values_df = unpivot_pollutants(
        hourly_df, ["station_id", "hour_ts", "hour_no"], thresholds
    )
    exceedances_df = values_df.filter(
        col("value") > map_values("pollutant", thresholds)
    )
    # Gaps and islands: hour number minus row number is constant within a run of consecutive hours.
    episode_id = col("hour_no") - row_number().over(
        Window.partitionBy(*SENSOR_KEY).orderBy("hour_no")
    )
    return (
        exceedances_df.withColumn("episode", episode_id)
        .groupBy(*SENSOR_KEY, "episode")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            count("*").alias("n_hours"),
            F.max("value").alias("peak_value"),
        )
        .filter(
            col("n_hours") >= map_values("pollutant", standards.ALERT_THRESHOLD_HOURS)
        )
        .drop("episode")
    )


def check_annual_limit_compliance(daily_df: DataFrame) -> DataFrame:
    """Compute annual means and exceedance days per station and pollutant, including partial years.

    ``days_over_limit`` and ``too_many_days`` are null for pollutants with no daily limit.
    """

    def count_days_above(thresholds: dict[str, float]) -> Column:
        return F.sum((col("value") > map_values("pollutant", thresholds)).cast("long"))

    annual_mean = round_half_up("avg(value)")
    days_over_limit = count_days_above(standards.DAILY_LIMITS)
    grouped = unpivot_daily_means(daily_df).groupBy(
        "station_id", year("day").alias("year"), "pollutant"
    )
    return grouped.agg(
        count("*").alias("n_days"),
        annual_mean.alias("annual_mean"),
        count_days_above(standards.GUIDELINES).alias("days_over_guideline"),
        (annual_mean > map_values("pollutant", standards.ANNUAL_GUIDELINES)).alias(
            "over_annual_guideline"
        ),
        (annual_mean > map_values("pollutant", standards.ANNUAL_LIMITS)).alias(
            "over_annual_limit"
        ),
        days_over_limit.alias("days_over_limit"),
        (days_over_limit > standards.DAYS_ALLOWED_OVER_LIMIT).alias("too_many_days"),
    )
