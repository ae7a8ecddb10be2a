"""Rank stations by recent pollution levels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, desc_nulls_last, when

from airlens import schemas
from airlens.functions.labels import classify_by_scale
from airlens.functions.numbers import round_half_up
from airlens.functions.times import start_of_day_before
from airlens.operators.relational import join_null_safe, unpivot_pollutants
from airlens.operators.rollups import STATION_KEY, reading_count, rounded_pollutant_aggs
from airlens.scratch import materialize
from airlens.standards import CORE_POLLUTANTS, ZONE_POLLUTION_SCALE

_RANKED_POLLUTANTS = ("no2", "pm10", "pm25", "so2", "o3")


def compute_station_stats(
    live: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Compute means, maxima and counts per station and name since midnight ``days`` days ago."""
    recent = live.filter(col("ts") >= start_of_day_before(as_of, days))
    return recent.groupBy(*STATION_KEY).agg(
        *rounded_pollutant_aggs("avg", "avg({})"),
        *rounded_pollutant_aggs("max", "max({})", CORE_POLLUTANTS),
        reading_count(),
    )


def rank_stations(stats: DataFrame, missing_last: bool = False) -> DataFrame:
    """Add ranks, where 1 is the most polluted, and a zone class to the station statistics.

    Ties share a rank and leave a gap, as in SQL ``RANK``. A station with no sensor for a pollutant
    ranks first for that pollutant, or last if ``missing_last`` is set.
    """
    stats = materialize(stats)
    means = unpivot_pollutants(stats, STATION_KEY, _RANKED_POLLUTANTS, prefix="avg_")

    # Sort only the distinct two-decimal means. Their cardinality is bounded by the sensor range,
    # regardless of the number of stations.
    sort_order = desc_nulls_last("value") if missing_last else desc_nulls_first("value")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("pollutant").orderBy(sort_order)
    )
    rank_lookup = (
        means.groupBy("pollutant", "value")
        .count()
        .select(
            "pollutant", "value", (cumulative_count - col("count") + 1).alias("rank")
        )
    )

    def pivot_rank(name: str) -> Column:
        return F.max(when(col("pollutant") == name, col("rank"))).alias(f"rank_{name}")

    ranked_means = join_null_safe(means, rank_lookup, ["pollutant", "value"], "inner")
    ranks = ranked_means.groupBy(*STATION_KEY).agg(*map(pivot_rank, _RANKED_POLLUTANTS))
    return (
        join_null_safe(stats, ranks, STATION_KEY, "inner")
        .withColumn(
            "overall_rank", round_half_up("(rank_no2 + rank_pm10 + rank_pm25) / 3", 1)
        )
        .withColumn(
            "zone_class", classify_by_scale(col("overall_rank"), ZONE_POLLUTION_SCALE)
        )
        .selectExpr(*schemas.RANKING.names)
    )
