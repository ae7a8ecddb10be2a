"""Percentile baselines per station and hour of day, used as alert limits."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    lit,
    percentile_approx,
    when,
)

from airlens.functions.numbers import round_half_up
from airlens.functions.times import hour_of_day
from airlens.operators.quantiles import (
    MAX_SORTED_ROWS,
    exact_quantiles,
    compute_partition_stats,
)
from airlens.operators.relational import filter_by_station, explode_pollutants
from airlens.operators.rollups import (
    STATION_KEY,
    find_skewed_stations,
    rounded_pollutant_aggs,
    is_station_in,
)
from airlens.operators.staging import union_reading_sources, winning_readings
from airlens.scratch import materialize
from airlens.standards import GUIDELINES, POLLUTANTS

_GROUP_KEY = (*STATION_KEY, "hour_of_day")
# Excludes the station name: duplicate readings may differ in name but must share a partition.
_PARTITION_KEY = ("station_id", "busy_hour")


class Baseline(NamedTuple):
    """A baseline DataFrame and an upper bound on its row count, known without evaluating it."""

    levels: DataFrame
    max_rows: int


def compute_percentile_baseline(
    readings: DataFrame, quantile: float = 0.75
) -> DataFrame:
    """Compute the exact quantile of each pollutant per station, name and UTC hour of day.

    The output columns are named ``p75_*`` regardless of ``quantile``.
    """
    return _format_baseline(
        exact_quantiles(_with_hour_of_day(readings), _GROUP_KEY, POLLUTANTS, quantile)
    )


def compute_baseline_from_sources(
    live: DataFrame,
    backfill: DataFrame,
    quantile: float = 0.75,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> Baseline:
    """Deduplicate staged readings and compute their percentile baseline in the same shuffle.

    Equivalent to ``compute_percentile_baseline`` on the deduplicated readings. Rows are counted and
    partitioned by station, since map-side aggregation per hour gains little when a task scans only
    a few hours of a large network. Only skewed stations are also partitioned by hour.
    """
    readings = _with_hour_of_day(union_reading_sources(live, backfill))
    counts_df = materialize(_count_station_readings(readings))
    skewed_ids = find_skewed_stations(counts_df, max_sorted_rows)
    is_skewed = lit(True) if skewed_ids is None else is_station_in(skewed_ids)
    readings = readings.withColumn("busy_hour", when(is_skewed, col("hour_of_day")))
    key, partition_key = (
        (_GROUP_KEY, _PARTITION_KEY[:1])
        if skewed_ids == []
        else ((*_GROUP_KEY, "busy_hour"), _PARTITION_KEY)
    )
    partition_stats = compute_partition_stats(readings.filter(is_skewed), partition_key)
    deduplicate = partial(winning_readings, partitioned_by=partition_key)
    quantiles_df = exact_quantiles(
        readings,
        key,
        POLLUTANTS,
        quantile,
        partition_stats,
        deduplicate,
        max_sorted_rows,
    )
    return Baseline(
        _format_baseline(quantiles_df), counts_df.agg(F.sum("n_groups")).first()[0] or 0
    )


def compute_approx_percentile_baseline(
    readings: DataFrame, quantile: float = 0.75, rank_error: float = 0.002
) -> DataFrame:
    """Approximate the baseline in one pass, with a relative rank error of at most ``rank_error``.

    The result is in long format, with one row per group and pollutant.
    """
    accuracy = round(1 / rank_error)
    grouped = _with_hour_of_day(readings).groupBy(*_GROUP_KEY)
    quantiles_df = grouped.agg(
        *(count(name).alias(f"n_{name}") for name in POLLUTANTS),
        *(
            percentile_approx(name, quantile, accuracy).alias(name)
            for name in POLLUTANTS
        ),
    )
    return explode_pollutants(
        quantiles_df,
        _GROUP_KEY,
        lambda name: {"n_values": col(f"n_{name}"), "p75": col(name)},
    ).filter(col("n_values") > 0)


def compute_station_limits(
    baseline: DataFrame, catalog: DataFrame | None = None, station_id: int | None = None
) -> DataFrame:
    """Average the hourly baseline into one limit per pollutant, for all stations or ``station_id``.

    Catalog stations with no history fall back to the health guidelines and are marked
    ``is_default``. A station that has history but lacks a sensor gets a null limit for it.
    """
    levels_df = baseline.withColumn("learned", lit(True))
    if catalog is not None:
        catalog_ids_df = catalog.select(col("objectid").alias("station_id"))
        levels_df = levels_df.unionByName(catalog_ids_df, allowMissingColumns=True)
    is_default = count("learned") == 0
    limit_cols = [
        when(is_default, GUIDELINES[name])
        .otherwise(round_half_up(f"avg(p75_{name})"))
        .alias(f"limit_{name}")
        for name in POLLUTANTS
    ]
    grouped = filter_by_station(levels_df, station_id).groupBy("station_id")
    return grouped.agg(*limit_cols, is_default.alias("is_default"))


def _count_station_readings(readings: DataFrame) -> DataFrame:
    """Count each station's readings (``count``) and distinct name and hour pairs (``n_groups``)."""
    hour_bit = call_function("shiftleft", lit(1), col("hour_of_day").cast("int"))
    name_counts_df = readings.groupBy(*STATION_KEY).agg(
        count("*").alias("count"), bit_count(bit_or(hour_bit)).alias("n_groups")
    )
    return name_counts_df.groupBy("station_id").agg(
        *(F.sum(c).alias(c) for c in ("count", "n_groups"))
    )


def _format_baseline(quantiles_df: DataFrame) -> DataFrame:
    return quantiles_df.select(
        *_GROUP_KEY,
        *rounded_pollutant_aggs("p75", "{}"),
        col("n_rows").alias("n_readings"),
    )


def _with_hour_of_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("hour_of_day", hour_of_day("ts"))
