"""Day-ahead forecasting of hourly NO2."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    expm1,
    lit,
    log1p,
    try_divide,
    weekday,
)

from airlens.functions import times
from airlens.functions.numbers import clamp_to_plausible_range, plausible_or_null
from airlens.models.regression import fit_ridge_regression
from airlens.operators.rollups import station_hours
from airlens.scratch import materialize

_HORIZON_HOURS = 24


def forecast_no2(live: DataFrame, train_until: datetime) -> DataFrame:
    """Forecast each hour from ``train_until`` onward that has both a value and a 24-hour lag.

    The forecast starts from the station's historical mean for that hour of day. A single
    network-wide regression, trained on the earlier hours, predicts the residual from recent
    deviations and weekend indicators. It has no per-station parameters, so it also applies to new
    stations. Only readings at least 24 hours older than the forecast hour are used as features.
    """
    valid_df = live.filter(plausible_or_null(col("no2"), "no2").isNotNull())
    hourly_df = materialize(
        _with_lag_features(station_hours(valid_df, avg("no2").alias("actual")))
    )
    is_training = col("hour_ts") < times.as_utc(train_until)

    # Weather has a multiplicative effect on pollution, so the model is fitted in log space.
    seasonal_mean = col("usual_for_hour")
    day = times.utc_day("hour_ts")
    features = [
        log1p("day_before") - seasonal_mean,
        col("last_day") - col("all_time"),
        col("last_week") - col("all_time"),
        *(_is_weekend(date_sub(day, lag_days)) for lag_days in (0, 1, 2)),
    ]
    residual = fit_ridge_regression(
        hourly_df.filter(is_training), features, log1p("actual") - seasonal_mean
    )
    predicted = clamp_to_plausible_range(expm1(seasonal_mean + residual), "no2")
    return hourly_df.filter(~is_training).select(
        "station_id", "hour_ts", "actual", "day_before", predicted.alias("predicted")
    )


def _with_lag_features(hourly_df: DataFrame) -> DataFrame:
    """Add features as of 24 hours earlier, and drop rows that have no 24-hour lag value."""
    log_level = log1p("actual")
    time_window = Window.partitionBy("station_id").orderBy("hour_no")
    hour_of_day_window = Window.partitionBy(
        "station_id", times.hour_of_day("hour_ts")
    ).orderBy("hour_no")

    def expanding_frame(window: WindowSpec, lag_hours: int) -> WindowSpec:
        return window.rangeBetween(Window.unboundedPreceding, -lag_hours)

    def trailing_mean(span_hours: int) -> Column:
        # Subtracting running totals costs the same for any span, unlike a sliding window frame.
        def trailing_total(agg: Column) -> Column:
            prior_total = agg.over(
                expanding_frame(time_window, _HORIZON_HOURS + span_hours)
            )
            return agg.over(expanding_frame(time_window, _HORIZON_HOURS)) - coalesce(
                prior_total, lit(0)
            )

        return try_divide(
            trailing_total(F.sum(log_level)), trailing_total(count(log_level))
        )

    features_df = hourly_df.withColumns(
        {
            "day_before": F.max("actual").over(
                time_window.rangeBetween(-_HORIZON_HOURS, -_HORIZON_HOURS)
            ),
            "last_day": trailing_mean(24),
            "last_week": trailing_mean(7 * 24),
            "all_time": avg(log_level).over(
                expanding_frame(time_window, _HORIZON_HOURS)
            ),
        }
    )
    seasonal_mean = avg(log_level).over(
        expanding_frame(hour_of_day_window, _HORIZON_HOURS)
    )
    return features_df.withColumn("usual_for_hour", seasonal_mean).filter(
        col("day_before").isNotNull()
    )


def _is_weekend(day: Column) -> Column:
    return (weekday(day) >= 5).cast("double")
