"""Detection, classification and formatting of alerts for readings above their station's baseline."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    format_string,
    greatest,
    least,
    lit,
    when,
)

from airlens import schemas
from airlens.functions import times
from airlens.functions.labels import first_match, map_values
from airlens.functions.numbers import any_of, format_fixed_point, round_half_up, total
from airlens.operators.relational import (
    first_per_key,
    fits_broadcast,
    filter_by_station,
    lookup_join,
    explode_pollutants,
    salted_join,
    top_n,
)
from airlens.operators.rollups import STATION_KEY
from airlens.scratch import materialize
from airlens.standards import LABELS, POLLUTANTS

# When several pollutants are flagged, the first in this order is the alert's main pollutant.
_MAIN_POLLUTANT_PRIORITY = ("no2", "pm25", "pm10", "so2", "o3", "co")

SEVERITY_DESCRIPTIONS = {
    1: "Mild: pollution is above its usual level.",
    2: "Moderate: two pollutants are above their usual level.",
    3: "Severe: three or more pollutants are above their usual level.",
}
SEVERITY_ADVICE = {
    1: "Limit long outdoor exercise.",
    2: "Cut intense exercise outdoors.",
    3: "Stay indoors if you can.",
}

_STATION_HOUR_KEY = ["station_id", "hour_of_day"]


def detect_alerts(
    live: DataFrame, baseline: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Return readings with a value strictly above the station's baseline for that hour of day.

    A reading is compared with the baseline for every name its station has had. A flag is null if
    the value or limit is null. Alerts never expire; use ``since`` to filter out older readings.
    ``live`` may be a streaming DataFrame. No join hint is added to the baseline, so micro-batches
    can reuse one prepared with ``broadcast_if_small``. For a full table, use ``rebuild_alerts``.
    """
    if since is not None:
        live = live.filter(col("ts") >= times.as_utc(since))
    return _filter_exceedances(
        _select_reading_values(live).join(
            _select_baseline_limits(baseline), _STATION_HOUR_KEY
        )
    )


def rebuild_alerts(
    live: DataFrame, baseline: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Compute ``detect_alerts`` over all stored readings, handling data skew across stations.

    The baseline's size is measured to choose between a broadcast join and a salted join, unless
    ``max_rows`` gives an upper bound on its row count.
    """
    limits_df = _select_baseline_limits(baseline)
    if fits_broadcast(limits_df, max_rows):
        return _filter_exceedances(
            _select_reading_values(live).join(broadcast(limits_df), _STATION_HOUR_KEY)
        )
    if max_rows is not None:
        # As with a broadcast, this avoids recomputing the baseline on later passes over the alerts.
        limits_df = materialize(limits_df)
    # Keep the hour out of the join key: it would scatter a station's readings and hurt compression.
    limits_df = limits_df.withColumnRenamed("hour_of_day", "limit_hour")
    joined_df = salted_join(
        _select_reading_values(live), limits_df, ["station_id"], in_key_order=True
    )
    return _filter_exceedances(
        joined_df.filter(col("hour_of_day") - col("limit_hour") == 0)
    )


def _select_reading_values(live: DataFrame) -> DataFrame:
    return live.withColumn("hour_of_day", times.hour_of_day("ts")).selectExpr(
        *STATION_KEY,
        "ts AS alert_ts",
        "hour_of_day",
        *(f"{p} AS value_{p}" for p in POLLUTANTS),
    )


def _select_baseline_limits(baseline: DataFrame) -> DataFrame:
    return baseline.selectExpr(
        *_STATION_HOUR_KEY,
        "station_name AS baseline_name",
        *(f"p75_{p} AS limit_{p}" for p in POLLUTANTS),
    )


def _filter_exceedances(joined_df: DataFrame) -> DataFrame:
    flagged_df = joined_df.selectExpr(
        "*", *(f"value_{p} > limit_{p} AS alert_{p}" for p in POLLUTANTS)
    )
    any_flag = " OR ".join(f"alert_{p}" for p in POLLUTANTS)
    return flagged_df.filter(any_flag).selectExpr(*schemas.ALERTS.names)


def classify_alert_severity(
    alerts: DataFrame, null_as_false: bool = False
) -> DataFrame:
    """Return each alert's main pollutant, severity from 1 to 3, and public health advice.

    Severity is the number of flagged pollutants, capped at 3. If any of the six flags is null,
    severity is 1, unless ``null_as_false`` is set to treat null flags as false.
    """
    flags = [col(f"alert_{name}").cast("int") for name in POLLUTANTS]
    if null_as_false:
        flags = [coalesce(flag, lit(0)) for flag in flags]
    main_pollutant = first_match(
        ((col(f"alert_{name}"), LABELS[name]) for name in _MAIN_POLLUTANT_PRIORITY),
        "Desconocido",
    )
    classified_df = alerts.select(
        *STATION_KEY,
        "alert_ts",
        "baseline_name",
        main_pollutant.alias("main_pollutant"),
        least(greatest(total(flags), lit(1)), lit(3)).alias("severity"),
    )
    return classified_df.withColumns(
        {
            "description": map_values("severity", SEVERITY_DESCRIPTIONS),
            "advice": map_values("severity", SEVERITY_ADVICE),
        }
    )


def get_latest_alerts(alerts: DataFrame, station_id: int | None = None) -> DataFrame:
    """Return the latest alert per station, regardless of age, with severity and advice.

    Pass ``station_id`` to restrict the result to one station.
    """
    latest_df = first_per_key(
        filter_by_station(alerts, station_id),
        ["station_id"],
        [desc("alert_ts"), asc_nulls_last("baseline_name")],
    )
    return classify_alert_severity(latest_df).drop("baseline_name")


def recent_alert_details(alerts: DataFrame, zone: str, n: int = 50) -> DataFrame:
    """Return the ``n`` latest alerts by local time, with labels like ``NO2: 41.3 (lim: 32.0)``."""

    def format_label(name: str) -> Column:
        value, limit = (
            format_fixed_point(round_half_up(f"{prefix}_{name}", 1), 1)
            for prefix in ("value", "limit")
        )
        text = format_string(f"{LABELS[name]}: %s (lim: %s)", value, limit)
        return when(col(f"alert_{name}"), text).alias(f"label_{name}")

    latest_df = top_n(
        alerts.withColumn("local_time", times.to_local_time("alert_ts", zone)),
        n,
        [
            desc("local_time"),
            desc("alert_ts"),
            "station_id",
            asc_nulls_last("baseline_name"),
        ],
    )
    return latest_df.select(
        "position",
        *STATION_KEY,
        "alert_ts",
        "local_time",
        *map(format_label, POLLUTANTS),
    )


def compute_alert_revisions(
    live: DataFrame, old_baseline: DataFrame, new_baseline: DataFrame
) -> DataFrame:
    """Return the flags on past readings that a baseline change has ``raised`` or ``withdrawn``.

    A value is flagged when it exceeds the lowest limit across all of its station's names.
    """
    versions_df = old_baseline.withColumn("version", lit("old")).unionByName(
        new_baseline.withColumn("version", lit("new"))
    )
    limits_df = versions_df.groupBy(*_STATION_HOUR_KEY).agg(
        *(
            F.min(when(col("version") == version, col(f"p75_{p}"))).alias(
                f"{version}_{p}"
            )
            for version in ("old", "new")
            for p in POLLUTANTS
        )
    )
    changed_limits_df = limits_df.filter(
        any_of(
            ~col(f"old_{name}").eqNullSafe(col(f"new_{name}")) for name in POLLUTANTS
        )
    )
    readings = live.withColumn("hour_of_day", times.hour_of_day("ts"))
    comparison_df = explode_pollutants(
        lookup_join(readings, changed_limits_df, _STATION_HOUR_KEY),
        ["station_id", col("ts").alias("alert_ts")],
        lambda name: {
            "value": col(name),
            "old_limit": col(f"old_{name}"),
            "new_limit": col(f"new_{name}"),
        },
    )
    was_flagged, is_flagged = (
        coalesce(col("value") > col(limit_col), lit(False))
        for limit_col in ("old_limit", "new_limit")
    )
    change = when(is_flagged, "raised").otherwise("withdrawn")
    return comparison_df.filter(was_flagged != is_flagged).withColumn("change", change)
