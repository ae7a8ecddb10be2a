"""Monthly and long-term air quality trends per station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    month,
    regr_slope,
    trunc,
    unix_date,
    year,
)

from airlens.functions.labels import map_values
from airlens.functions.numbers import round_half_up
from airlens.operators.relational import filter_by_station, unpivot_pollutants
from airlens.operators.rollups import SENSOR_KEY
from airlens.standards import CORE_POLLUTANTS, PLAUSIBLE_MAXIMA

_DAYS_PER_YEAR = 365.25


def unpivot_daily_means(daily: DataFrame) -> DataFrame:
    """Unpivot daily means to one row per station, day and pollutant, without null ids or means."""
    means = unpivot_pollutants(
        daily, ["station_id", "day"], CORE_POLLUTANTS, prefix="avg_"
    )
    return filter_by_station(means, None).filter(col("value").isNotNull())


def monthly_comparison(daily: DataFrame) -> DataFrame:
    """Return monthly means with those from exactly 1 and 12 months earlier, where available."""
    by_month = unpivot_daily_means(daily).groupBy(
        *SENSOR_KEY, trunc("day", "month").alias("month_start")
    )
    monthly = by_month.agg(
        count("*").alias("n_days"), round_half_up("avg(value)").alias("month_mean")
    )
    month_index = year("month_start") * 12 + month("month_start")
    sensor_window = Window.partitionBy(*SENSOR_KEY).orderBy(month_index)

    def lag_mean(n_months: int) -> Column:
        return F.max("month_mean").over(
            sensor_window.rangeBetween(-n_months, -n_months)
        )

    return monthly.withColumns(
        {"previous_month_mean": lag_mean(1), "previous_year_mean": lag_mean(12)}
    )


def long_term_trends(daily: DataFrame, min_days: int = 365) -> DataFrame:
    """Compute the least-squares slope per year of each sensor's plausible daily means."""
    is_plausible = col("value").between(0, map_values("pollutant", PLAUSIBLE_MAXIMA))
    slope_per_day = regr_slope("value", unix_date("day"))
    return (
        unpivot_daily_means(daily)
        .filter(is_plausible)
        .groupBy(*SENSOR_KEY)
        .agg(
            count("*").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            avg("value").alias("mean_value"),
            (slope_per_day * _DAYS_PER_YEAR).alias("slope_per_year"),
        )
        .filter(col("n_days") >= min_days)
    )
