"""Station and network views for the public app and the operations dashboard."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from airlens.functions.geo import offset_position
from airlens.functions.labels import first_match, map_values
from airlens.functions.numbers import all_of, round_half_up, total
from airlens.functions.times import day_first_text, to_local_time
from airlens.operators.alerts import get_latest_alerts
from airlens.operators.baseline import compute_station_limits
from airlens.operators.relational import (
    first_per_key,
    filter_by_station,
    explode_pollutants,
    union_by_name,
    top_n,
)
from airlens.operators.rollups import STATION_KEY
from airlens.standards import GUIDELINES, LABELS, POLLUTANTS

# Pollutants that the app compares with a guideline, in display order.
DISPLAYED_POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2")
_GUIDELINE_TOLERANCE = 1e-6

# The radius of the map ring, in metres, for each time range.
RING_RADII = {"now": 700, "8h": 1000, "24h": 1300, "7d": 1700}

HEALTH_NOTES = {
    "NO2": "Nitrogen dioxide comes mostly from exhaust fumes and inflames the airways.",
    "PM10": "Coarse dust aggravates asthma and hay fever.",
    "PM2.5": "Fine dust reaches deep into the lungs; heart and lung patients should take care.",
    "SO2": "Sulphur dioxide tightens the airways, above all in people with asthma.",
    "O3": "Ozone builds up on sunny days and causes coughing and sore eyes.",
}
GENERAL_HEALTH_NOTE = "Polluted air is hardest on children, the elderly and the ill."


def station_list(df: DataFrame) -> DataFrame:
    """Return distinct station id and non-null name pairs in readings or a mart, sorted by name."""
    stations = (
        df.filter(col("station_name").isNotNull()).select(*STATION_KEY).distinct()
    )
    return stations.orderBy("station_name", asc_nulls_last("station_id"))


def latest_per_station(hourly: DataFrame, station_id: int | None = None) -> DataFrame:
    """Return the latest hourly row for each station, or for one station, regardless of age."""
    latest_first = [desc("hour_ts"), asc_nulls_last("station_name")]
    return first_per_key(
        filter_by_station(hourly, station_id), ["station_id"], latest_first
    )


def latest_hourly_metrics(hourly: DataFrame, n: int = 100) -> DataFrame:
    """Return the n latest hourly rows across the network, for n from 1 to 5000."""
    if not 1 <= n <= 5000:
        raise ValueError("n must be from 1 to 5000")
    return top_n(hourly, n, [desc("hour_ts"), *map(asc_nulls_last, STATION_KEY)])


def cleanest_stations(
    hourly: DataFrame, n: int = 3, min_measures: int = 0
) -> DataFrame:
    """Rank the n (1 to 10) cleanest named stations whose latest hour meets every guideline.

    The pollution index sums five means, treating nulls as zero, so a station with no working
    sensors gets a perfect score. Use ``min_measures`` to require that many non-null means.
    """
    if not 1 <= n <= 10:
        raise ValueError("n must be from 1 to 10")
    means = {
        name: col(f"avg_{name}") for name in GUIDELINES if name in DISPLAYED_POLLUTANTS
    }
    filled_means = {name: coalesce(mean, lit(0.0)) for name, mean in means.items()}
    eligible_df = latest_per_station(hourly).filter(
        col("station_name").isNotNull()
        & all_of(value <= GUIDELINES[name] for name, value in filled_means.items())
        & (
            total(mean.isNotNull().cast("int") for mean in means.values())
            >= min_measures
        )
    )
    summed_df = eligible_df.withColumn("sum_of_means", total(filled_means.values()))
    pollution_index = round_half_up("sum_of_means").alias("pollution_index")
    scored_df = summed_df.select(*STATION_KEY, *means.values(), pollution_index)
    return top_n(scored_df, n, ["pollution_index", "station_id"])


def latest_vs_limits(
    hourly: DataFrame, limits: DataFrame, station_id: int | None = None
) -> DataFrame:
    """Return each station's latest means and limits, with a status relative to the guideline."""
    latest_df = latest_per_station(hourly, station_id).join(
        limits, "station_id", "left"
    )
    comparison_df = explode_pollutants(
        latest_df,
        [*STATION_KEY, "hour_ts"],
        lambda name: {
            "position": lit(DISPLAYED_POLLUTANTS.index(name) + 1),
            "value": col(f"avg_{name}"),
            "station_limit": col(f"limit_{name}"),
            "guideline": lit(GUIDELINES[name]),
        },
        DISPLAYED_POLLUTANTS,
    )
    excess = col("value") - col("guideline")
    status = first_match(
        [(F.abs(excess) <= _GUIDELINE_TOLERANCE, "at"), (excess < 0, "below")], "above"
    )
    return comparison_df.filter(col("value").isNotNull()).withColumns(
        {"pollutant": map_values("pollutant", LABELS), "status": status}
    )


def station_alert_map(stations: DataFrame, alerts: DataFrame) -> DataFrame:
    """Flag each station dimension row whose station id has an alert, regardless of name."""
    alerted_stations = (
        alerts.select("station_id").distinct().withColumn("alerted", lit(True))
    )
    has_alert = col("alerted").isNotNull()
    return stations.join(alerted_stations, "station_id", "left").select(
        *STATION_KEY,
        "lat",
        "lon",
        has_alert.cast("int").alias("has_alert"),
        when(has_alert, "Con alerta").otherwise("Sin alerta").alias("alert_label"),
    )


def station_status(
    stations: DataFrame, alerts: DataFrame, station_id: int | None = None
) -> DataFrame:
    """Return each station's public status banner, using its most frequently reported name."""
    unique_stations = _select_most_frequent_name(
        filter_by_station(stations, station_id)
    )
    latest_alerts = get_latest_alerts(alerts, station_id).drop("station_name")
    has_alert = col("alert_ts").isNotNull()
    health_note = map_values("main_pollutant", HEALTH_NOTES, GENERAL_HEALTH_NOTE)
    return unique_stations.join(latest_alerts, "station_id", "left").select(
        *STATION_KEY,
        "lat",
        "lon",
        _alert_status(),
        "alert_ts",
        "main_pollutant",
        "severity",
        when(has_alert, health_note).alias("health_note"),
    )


def build_station_pages(
    requested_ids: DataFrame,
    stations: DataFrame,
    alerts: DataFrame,
    hourly: DataFrame,
    baseline: DataFrame,
) -> DataFrame:
    """Build the public app's station pages: status banner, advice, latest hour and limits.

    Returns one row per ``station_id`` that is requested or present in the marts. A station with no
    readings gets the ``clear`` status and the default limits.
    """
    detail_dfs = [
        _select_most_frequent_name(filter_by_station(stations, None)).drop(
            "n_readings"
        ),
        get_latest_alerts(alerts).drop("station_name"),
        latest_per_station(hourly).drop("station_name"),
    ]
    station_ids = union_by_name(
        df.select("station_id") for df in (requested_ids, stations, alerts, hourly)
    )
    pages = compute_station_limits(baseline, station_ids.toDF("objectid"))
    for detail_df in detail_dfs:
        pages = pages.join(detail_df, "station_id", "left")
    return pages.select(
        *STATION_KEY,
        "lat",
        "lon",
        _alert_status(),
        "alert_ts",
        "main_pollutant",
        "severity",
        "advice",
        "hour_ts",
        *(f"{prefix}_{name}" for prefix in ("avg", "limit") for name in POLLUTANTS),
        "is_default",
    )


def network_summary(
    live: DataFrame,
    stations: DataFrame,
    alerts: DataFrame,
    utc_offset: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Return one row with total, alerted and clear station counts and the latest reading time.

    The time is a day-first string at a fixed UTC offset, ignoring daylight saving time.
    """
    metrics = union_by_name(
        [
            stations.agg(count("*").alias("n_stations")),
            alerts.agg(count_distinct("station_id").alias("n_alerted")),
            live.agg(F.max("ts").alias("last_ts")),
        ]
    )
    last_update = to_local_time(F.max("last_ts"), "UTC") + lit(utc_offset)
    return metrics.agg(
        F.max("n_stations").alias("n_stations"),
        F.max("n_alerted").alias("n_alerted"),
        (F.max("n_stations") - F.max("n_alerted")).alias("n_clear"),
        day_first_text(last_update).alias("last_update"),
    )


def station_rings(
    stations: DataFrame, radii: Mapping[str, int] = RING_RADII, segments: int = 60
) -> DataFrame:
    """Generate the points of one closed ring per time range for each station with coordinates."""
    rings = array(
        *(
            struct(lit(time_range).alias("time_range"), lit(radius).alias("radius_m"))
            for time_range, radius in radii.items()
        )
    )
    points = (
        stations.dropna(subset=["lat", "lon"])
        .select(*STATION_KEY, "lat", "lon", inline(rings))
        .withColumn("point_no", explode(sequence(lit(0), lit(segments))))
    )
    # The last point reuses the first point's bearing so that the ring closes exactly.
    bearing = (col("point_no") % segments) * (2 * math.pi / segments)
    lat, lon = offset_position(col("lat"), col("lon"), col("radius_m"), bearing)
    return points.select(
        *STATION_KEY,
        "time_range",
        "radius_m",
        "point_no",
        lat.alias("ring_lat"),
        lon.alias("ring_lon"),
    )


def _select_most_frequent_name(stations: DataFrame) -> DataFrame:
    most_frequent_first = [desc("n_readings"), asc_nulls_last("station_name")]
    return first_per_key(stations, ["station_id"], most_frequent_first)


def _alert_status() -> Column:
    return when(col("alert_ts").isNull(), "clear").otherwise("bad air").alias("status")
