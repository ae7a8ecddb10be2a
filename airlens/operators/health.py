"""Air quality index (AQI) per station and hour, on the standard scale from 0 to 500."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, greatest, when

from airlens.functions.labels import classify_by_scale, first_match
from airlens.functions.numbers import FLOAT_TOLERANCE, total
from airlens.operators.rollups import station_hours
from airlens.standards import POLLUTANTS, Scale

# The concentrations at which each pollutant reaches these index values: the US EPA breakpoints
# (2024) in micrograms per cubic metre, or milligrams per cubic metre for CO.
INDEX_BREAKPOINTS = (0, 50, 100, 150, 200, 300, 500)
BREAKPOINTS = {
    "no2": (0, 100, 188, 677, 1220, 2348, 3852),
    "pm10": (0, 54, 154, 254, 354, 424, 604),
    "pm25": (0, 9.0, 35.4, 55.4, 125.4, 225.4, 325.4),
    "so2": (0, 92, 197, 485, 796, 1582, 2630),
    "o3": (0, 106, 137, 167, 206, 392, 1184),
    "co": (0, 5.0, 10.8, 14.2, 17.6, 34.8, 57.7),
}
HEALTH_SCALE = Scale(
    {
        50: "good",
        100: "moderate",
        150: "unhealthy for sensitive groups",
        200: "unhealthy",
        300: "very unhealthy",
    },
    "hazardous",
)


def health_index(readings: DataFrame) -> DataFrame:
    """Compute each pollutant's hourly sub-index, and their maximum as ``health_index``.

    Breakpoints are applied to hourly means, so this reflects current conditions and is not the
    official daily index. Negative values are sensor faults and are excluded from the means.
    ``n_pollutants`` is the number of pollutants with a non-null sub-index.
    """
    mean_aggs = (
        avg(when(col(name) >= 0, col(name))).alias(name) for name in POLLUTANTS
    )
    hourly_df = station_hours(readings, *mean_aggs)
    scored_df = hourly_df.withColumns(
        {f"index_{name}": _pollutant_index(name) for name in POLLUTANTS}
    )
    sub_indexes = {name: col(f"index_{name}") for name in POLLUTANTS}
    overall_index = col("health_index")
    main_pollutant = first_match(
        (index == overall_index, name) for name, index in sub_indexes.items()
    )
    return scored_df.withColumn("health_index", greatest(*sub_indexes.values())).select(
        "station_id",
        "hour_ts",
        overall_index,
        classify_by_scale(overall_index, HEALTH_SCALE, missing="no data").alias(
            "health_band"
        ),
        main_pollutant.alias("main_pollutant"),
        total(index.isNotNull().cast("int") for index in sub_indexes.values()).alias(
            "n_pollutants"
        ),
        *sub_indexes.values(),
    )


def _pollutant_index(pollutant: str) -> Column:
    value = col(pollutant)
    segments = []
    for (conc_low, index_low), (conc_high, index_high) in pairwise(
        zip(BREAKPOINTS[pollutant], INDEX_BREAKPOINTS)
    ):
        slope = (index_high - index_low) / (conc_high - conc_low)
        segments.append(
            (value <= conc_high, value * slope + (index_low - conc_low * slope))
        )
    interpolated = first_match([*segments, (value.isNotNull(), INDEX_BREAKPOINTS[-1])])
    return (interpolated + (0.5 + FLOAT_TOLERANCE)).cast("int")
