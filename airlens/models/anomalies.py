"""Sensor fault detection: spikes, stuck values and drift.

Real pollution builds up gradually or lasts for hours, and affects several pollutants or the whole
network, whereas a fault affects a single sensor. Thresholds are learned from each sensor's own
history, so low resolution, high noise or a long reporting interval is not flagged as a fault.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    greatest,
    lag,
    lead,
    lit,
    log,
    max_by,
    median,
    min_by,
    percentile,
    percentile_approx,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from airlens.functions.times import HOUR
from airlens.operators.relational import (
    lookup_join,
    explode_pollutants,
    broadcast_if_small,
    union_by_name,
)
from airlens.operators.rollups import SENSOR_KEY, station_hours
from airlens.scratch import materialize
from airlens.standards import PLAUSIBLE_MAXIMA, POLLUTANTS

# A gap longer than this multiple of a sensor's median reporting interval is an outage.
_OUTAGE_INTERVALS = 3

# A spike exceeds the centred rolling median by this multiple of the sensor's median step, and by at
# least a factor of 3. Its rise and its fall must each cover half of that threshold in one reading.
# If another pollutant at the station reaches a third of its score, it is treated as real pollution.
_CONTEXT_WINDOW_HOURS = 9
_SPIKE_STEP_MULTIPLIER = 7
_SPIKE_MIN_LOG_JUMP = math.log(3)
_ABRUPTNESS_RATIO = 1 / 2
_CORROBORATION_THRESHOLD = 1 / 3

# A sensor is stuck if it repeats one value for at least 12 hours and the run's probability is below
# 1e-7. The probability is estimated from that value's repeat rate outside the run, with a 1/4 prior.
_MIN_STUCK_HOURS = 12
_STUCK_PROBABILITY_THRESHOLD = 1e-7
_PRIOR_REPEATS, _PRIOR_HOURS = 1, 4

# A sensor is drifting if its weekly mean deviates from its overall median for more than a week, by
# at least a factor of 1.5 and by this multiple of its median day-to-day change.
_DRIFT_DAYS = 7
_DRIFT_MIN_LOG_SHIFT = math.log(1.5)
_DRIFT_STEP_MULTIPLIER = 3.5


def detect_sensor_anomalies(
    live: DataFrame, max_spike_hours: int = 3, min_sensors: int = 3, min_days: int = 21
) -> DataFrame:
    """Return one row per sensor fault episode, with a ``kind`` of spike, stuck or drift.

    ``n_hours`` counts the episode's hours with data. ``score`` is its magnitude as a multiple of
    the detection threshold. Negative values are error codes and are left to the range checks.
    A jump that lasts longer than ``max_spike_hours`` is treated as real pollution.

    Drift can only be separated from weather on days when at least ``min_sensors`` measure the
    pollutant. A sensor with fewer than ``min_days`` such days gets a row of kind ``unjudged`` with
    a null score; it is still checked for the other faults.
    """
    hourly_df = materialize(_build_hourly_features(live))
    daily_df = materialize(_compute_daily_residuals(hourly_df, min_sensors, min_days))
    episodes_by_kind = {
        "spike": _detect_spikes(hourly_df, max_spike_hours),
        "stuck": _detect_stuck_runs(hourly_df),
        "drift": _detect_drifts(
            daily_df.filter("is_judged").dropna(subset="departure")
        ),
        "unjudged": daily_df.filter("NOT is_judged")
        .groupBy(*SENSOR_KEY)
        .agg(*_episode_extent_aggregates()),
    }
    return union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in episodes_by_kind.items()
    ).select(*SENSOR_KEY, "kind", "first_hour", "last_hour", "n_hours", "score")


def _build_hourly_features(live: DataFrame) -> DataFrame:
    """Return one row per sensor and hour, with log levels and window features for fault detection."""

    def build_hourly_stats(pollutant: str) -> Column:
        value = when(col(pollutant) >= 0, col(pollutant))
        low, high = F.min(value), F.max(value)
        aggs = (
            avg(value).alias("mean"),
            high.alias("high"),
            (low == high).alias("is_constant"),
        )
        return struct(*aggs).alias(pollutant)

    def build_level_columns(pollutant: str) -> dict[str, Column]:
        stats = col(pollutant)
        # Added before the log transform so that noise near zero does not produce large ratios.
        noise_floor = PLAUSIBLE_MAXIMA[pollutant] / 1000
        return {
            "level": log(stats["mean"] + noise_floor),
            "peak": log(stats["high"] + noise_floor),
            "constant": when(stats["is_constant"], stats["high"]),
        }

    key_cols = ["station_id", "hour_ts", "hour_no"]
    time_window = Window.partitionBy(*SENSOR_KEY).orderBy("hour_no")
    sensor_window = Window.partitionBy(*SENSOR_KEY)
    context_window = time_window.rangeBetween(
        -_CONTEXT_WINDOW_HOURS, _CONTEXT_WINDOW_HOURS
    )
    peak = col("peak")
    is_contiguous = col("follows")
    is_repeat = is_contiguous & (col("constant") == lag("constant").over(time_window))
    rolling_median = get("around", ((size("around") - 1) / 2).cast("int"))
    median_step = median(F.abs("rise")).over(sensor_window)
    hour_of_day_window = Window.partitionBy(*SENSOR_KEY, pmod("hour_no", lit(24)))
    # These columns compress poorly and are only needed for spike candidates, so null them elsewhere.
    spike_cols = ("spike_score", "rise", "fall")
    is_candidate = col("spike_score") > _CORROBORATION_THRESHOLD
    # Repartition by station before the explode, to shuffle one row per hour rather than per pollutant.
    hourly_df = station_hours(live, *map(build_hourly_stats, POLLUTANTS)).repartition(
        "station_id"
    )
    return (
        explode_pollutants(hourly_df, key_cols, build_level_columns)
        .filter(col("level").isNotNull())
        .withColumns(
            {
                "pause": col("hour_no") - lag("hour_no").over(time_window),
                "rise": peak - lag(peak).over(time_window),
            }
        )
        .withColumns(
            {
                "follows": col("pause")
                <= _OUTAGE_INTERVALS * median("pause").over(sensor_window),
                "jump": greatest(
                    median_step * _SPIKE_STEP_MULTIPLIER, lit(_SPIKE_MIN_LOG_JUMP)
                ),
            }
        )
        .withColumn("rise", when(is_contiguous, col("rise") / col("jump")))
        .withColumns(
            {
                "around": sort_array(collect_list(peak).over(context_window)),
                "fall": -lead("rise").over(time_window),
                "repeats": coalesce(is_repeat, lit(False)),
            }
        )
        .withColumns(
            {
                "spike_score": (peak - rolling_median) / col("jump"),
                "serial": row_number().over(time_window),
                "unchanged_since": F.max(when(~col("repeats"), col("hour_ts"))).over(
                    time_window
                ),
            }
        )
        .withColumns({name: when(is_candidate, col(name)) for name in spike_cols})
        .withColumn("usual_level", avg(_level_unless_stuck()).over(hour_of_day_window))
        .drop("around", "jump", "pause", "peak", "follows")
    )


def _detect_spikes(hourly_df: DataFrame, max_hours: int) -> DataFrame:
    score = col("spike_score")
    time_window = Window.partitionBy(*SENSOR_KEY).orderBy("hour_no")
    station_scores = collect_list(score).over(
        Window.partitionBy("station_id", "hour_no")
    )
    is_isolated = (
        size(F.filter("at_station", lambda x: x > score * _CORROBORATION_THRESHOLD))
        == 1
    )
    return (
        hourly_df.filter(score > _CORROBORATION_THRESHOLD)
        .withColumn("at_station", station_scores)
        .filter(score > 1)
        .withColumns(
            {
                "alone": is_isolated,
                "episode": col("serial") - row_number().over(time_window),
            }
        )
        .groupBy(*SENSOR_KEY, "episode")
        .agg(
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            count("*").alias("n_hours"),
            F.max(score).alias("score"),
            bool_or("alone").alias("alone"),
            (F.max("hour_no") - F.min("hour_no") < max_hours).alias("brief"),
            (min_by("rise", "hour_no") > _ABRUPTNESS_RATIO).alias("comes_at_once"),
            (max_by("fall", "hour_no") > _ABRUPTNESS_RATIO).alias("goes_at_once"),
        )
        .filter("alone AND brief AND comes_at_once AND goes_at_once")
    )


def _detect_stuck_runs(hourly_df: DataFrame) -> DataFrame:
    value_key = [*SENSOR_KEY, "constant"]
    long_runs_df = materialize(
        hourly_df.filter("repeats")
        .groupBy(*value_key, col("unchanged_since").alias("first_hour"))
        .agg(F.max("hour_ts").alias("last_hour"), (count("*") + 1).alias("n_hours"))
        .filter(_is_long_run("first_hour", "last_hour"))
    )
    repeat_stats_df = (
        hourly_df.join(broadcast_if_small(long_runs_df), value_key, "left_semi")
        .groupBy(*value_key)
        .agg(count("*").alias("all_hours"), count_if("repeats").alias("all_repeats"))
    )
    n_repeats = col("n_hours") - 1
    repeat_probability = (col("all_repeats") - n_repeats + _PRIOR_REPEATS) / (
        col("all_hours") - col("n_hours") + _PRIOR_HOURS
    )
    score = n_repeats * log(repeat_probability) / math.log(_STUCK_PROBABILITY_THRESHOLD)
    return (
        long_runs_df.join(repeat_stats_df, value_key)
        .withColumn("score", score)
        .filter(col("score") > 1)
    )


def _is_long_run(start_col: str, end_col: str) -> Column:
    return (
        unix_seconds(end_col) - unix_seconds(start_col) >= (_MIN_STUCK_HOURS - 1) * HOUR
    )


def _level_unless_stuck() -> Column:
    return when(~_is_long_run("unchanged_since", "hour_ts"), col("level"))


def _detect_drifts(daily_df: DataFrame) -> DataFrame:
    time_window = Window.partitionBy(*SENSOR_KEY).orderBy("day_no")
    sensor_window = Window.partitionBy(*SENSOR_KEY)
    week_window = time_window.rangeBetween(-3, 3)
    residual = col("departure")
    weight = col("n_hours")
    weekly_mean = F.sum(residual * weight).over(week_window) / F.sum(weight).over(
        week_window
    )
    median_step = median("step").over(sensor_window)
    shifts_df = daily_df.withColumn(
        "step", F.abs(residual - lag(residual).over(time_window))
    ).withColumns(
        {
            "age": row_number().over(time_window),
            "shift": weekly_mean
            - percentile(residual, 0.5, weight).over(sensor_window),
            "tolerance": greatest(
                median_step * _DRIFT_STEP_MULTIPLIER, lit(_DRIFT_MIN_LOG_SHIFT)
            ),
        }
    )

    # A shift is real if another pollutant at the station moved over half as far in the same direction.
    shift = col("shift")
    station_shifts = collect_list(shift).over(
        Window.partitionBy("station_id", "day_no")
    )
    is_isolated = (
        size(F.filter("station_shifts", lambda x: x * shift > shift * shift / 2)) == 1
    )
    return (
        shifts_df.withColumn("station_shifts", station_shifts)
        .filter((F.abs(shift) > col("tolerance")) & is_isolated)
        .withColumn("episode", col("age") - row_number().over(time_window))
        .groupBy(*SENSOR_KEY, "episode")
        .agg(
            *_episode_extent_aggregates(),
            F.max(F.abs(shift) / col("tolerance")).alias("score"),
            count("*").alias("n_days"),
        )
        .filter(col("n_days") > _DRIFT_DAYS)
    )


def _episode_extent_aggregates() -> list[Column]:
    return [
        F.min("first_hour").alias("first_hour"),
        F.max("last_hour").alias("last_hour"),
        F.sum("n_hours").alias("n_hours"),
    ]


def _compute_daily_residuals(
    hourly_df: DataFrame, min_sensors: int, min_days: int
) -> DataFrame:
    """Return each sensor's daily level minus the network median, removing season and weather effects.

    Levels are relative to the sensor's mean for the hour of day, so that partial days are not
    biased. Hours in which a sensor has long been stuck are excluded from its level.
    """
    residual = col("departure")
    sensor_window = Window.partitionBy(*SENSOR_KEY)
    daily_df = materialize(
        hourly_df.withColumn("departure", _level_unless_stuck() - col("usual_level"))
        .groupBy(*SENSOR_KEY, floor(col("hour_no") / 24).alias("day_no"))
        .agg(
            avg(residual).alias("departure"),
            F.min("hour_ts").alias("first_hour"),
            F.max("hour_ts").alias("last_hour"),
            count("*").alias("n_hours"),
        )
        .withColumn("departure", residual - median(residual).over(sensor_window))
    )
    median_residual = percentile_approx(residual, 0.5, 1000)
    network_df = daily_df.groupBy("pollutant", "day_no").agg(
        when(count(residual) >= min_sensors, median_residual).alias("shared")
    )
    return (
        lookup_join(daily_df, network_df, ["pollutant", "day_no"])
        .withColumn("departure", residual - col("shared"))
        .withColumn("is_judged", count(residual).over(sensor_window) >= min_days)
    )
