"""Chart series over a trailing period, with legend statistics. Periods have no upper bound."""

import calendar
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from airlens.functions.times import as_utc, to_local_time
from airlens.operators.relational import filter_by_station, unpivot_pollutants
from airlens.operators.rollups import STATION_KEY
from airlens.standards import CORE_POLLUTANTS, POLLUTANTS

_FIXED_PERIODS = {
    "1 hour": timedelta(hours=1),
    "24 hours": timedelta(hours=24),
    "7 days": timedelta(days=7),
    "30 days": timedelta(days=30),
}
PERIODS = (*_FIXED_PERIODS, "1 year")


def period_start(as_of: datetime, period: str) -> datetime:
    """Return the start of the period ending at ``as_of``. ``period`` must be in ``PERIODS``."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}")
    end = as_utc(as_of)
    if period in _FIXED_PERIODS:
        return end - _FIXED_PERIODS[period]
    _, days_in_month = calendar.monthrange(end.year - 1, end.month)
    return end.replace(year=end.year - 1, day=min(end.day, days_in_month))


def hourly_series(
    hourly: DataFrame,
    as_of: datetime,
    time_zone: str,
    period: str = "7 days",
    station_id: int | None = None,
    pollutants: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Return hourly means of the selected pollutants, with the local time in ``time_zone``."""
    recent_df = hourly.filter(col("hour_ts") >= period_start(as_of, period))
    return filter_by_station(recent_df, station_id).select(
        *STATION_KEY,
        "hour_ts",
        to_local_time("hour_ts", time_zone).alias("local_time"),
        *(f"avg_{name}" for name in pollutants),
    )


def daily_series(
    daily: DataFrame,
    as_of: datetime,
    period: str = "7 days",
    station_id: int | None = None,
    pollutants: Sequence[str] = CORE_POLLUTANTS,
) -> DataFrame:
    """Return daily means, one row per pollutant, for the days that start within the period."""
    last_excluded_day = (period_start(as_of, period) - timedelta.resolution).date()
    recent_df = filter_by_station(
        daily.filter(col("day") > last_excluded_day), station_id
    )
    return unpivot_pollutants(
        recent_df, [*STATION_KEY, "day"], pollutants, prefix="avg_"
    )


def series_summary(hourly_points: DataFrame, daily_points: DataFrame) -> DataFrame:
    """Compute the count, mean and max of each station's ``hourly_series`` and ``daily_series``."""
    charted_pollutants = [
        name for name in POLLUTANTS if f"avg_{name}" in hourly_points.columns
    ]
    hourly = unpivot_pollutants(
        hourly_points, ["station_id"], charted_pollutants, prefix="avg_"
    )
    daily = daily_points.select(*hourly.columns)
    points = hourly.withColumn("grain", lit("hour")).union(
        daily.withColumn("grain", lit("day"))
    )
    return points.groupBy("grain", "station_id", "pollutant").agg(
        count("value").alias("n_points"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )
