"""DuckDB reference SQL for the staging and mart queries."""

from airlens.queries.context import CITY
from airlens.queries.loading_sql import NEW_LIVE_ROWS
from airlens.queries.sql import NOW, for_each_pollutant, rounded, statistics, to_utc
from airlens.standards import CORE_POLLUTANTS

_FEED_TEXT_COLUMNS = """, calidad_am AS reported_quality, parametros AS parameters_text,
    mediciones AS measurements_text"""


def staged(
    raw_table: str, time: str = "fecha_carg", more: str = _FEED_TEXT_COLUMNS
) -> str:
    return f"""
SELECT id AS row_id, objectid AS station_id, nombre AS station_name, {to_utc(time)} AS ts,
    {for_each_pollutant("CASE WHEN isfinite(@) THEN @ END AS @")},
    direccion AS address, tipozona AS zone_type, tipoemisio AS emission_type, fiwareid AS device_id,
    {for_each_pollutant("try((geo_point_2d ->> '@')::DOUBLE) AS @", ["lat", "lon"])},
    {to_utc("ingested_at")} AS ingested_at{more}
FROM {raw_table} WHERE {time} IS NOT NULL
"""


STAGE_LIVE = staged("live_readings")
STAGE_BACKFILL = staged("backfill_readings")
STAGE_ARCHIVE = staged("archive_readings", "fecha_medicion", more="")
STAGED_ARRIVALS = staged(f"({NEW_LIVE_ROWS})")

ATTACH_STATION_METADATA = f"""
SELECT id, objectid, {to_utc("fecha_carg")} AS fecha_carg, {for_each_pollutant("@")}, c.* EXCLUDE (objectid)
FROM live_readings JOIN station_catalog c USING (objectid)
"""


def unified(live_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (row_id, parameters_text, measurements_text) FROM (
    SELECT *, '{CITY}' AS city, 'real' AS origin FROM ({live_sql})
    UNION ALL SELECT *, '{CITY}', 'simulated' FROM ({STAGE_BACKFILL}))
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY origin, row_id) = 1
"""


UNIFY_READINGS = unified(STAGE_LIVE)
UNIFIED_WITH_ARRIVALS = unified(f"{STAGE_LIVE} UNION ALL {STAGED_ARRIVALS}")


def hourly(readings: str) -> str:
    return f"""
SELECT station_id, station_name, date_trunc('hour', ts) AS hour_ts, {statistics("avg", "avg")},
    count(*) AS n_readings
FROM ({readings}) GROUP BY ALL
"""


def daily_rollup_sql(readings: str) -> str:
    return f"""
SELECT station_id, station_name, ts::DATE AS day, {statistics("avg", "avg", CORE_POLLUTANTS)},
    {statistics("peak", "max", ["no2", "pm10"])}, count(*) AS n_readings
FROM ({readings}) GROUP BY ALL
"""


def daily(readings: str) -> str:
    return f"""
WITH official AS (
    SELECT DISTINCT ON (station_id, ts::DATE) station_id, station_name, ts::DATE AS day,
        {statistics("avg", "", CORE_POLLUTANTS)}, {statistics("peak", "", ["no2", "pm10"])},
        1::BIGINT AS n_readings, 'historical_real' AS origin
    FROM ({STAGE_ARCHIVE}) ORDER BY row_id),
computed AS (
    SELECT DISTINCT ON (station_id, day) *, 'intermediate' AS origin
    FROM ({daily_rollup_sql(readings)}) ORDER BY station_name NULLS LAST)
SELECT * FROM official
UNION ALL
SELECT * FROM computed c ANTI JOIN official o
    ON c.station_id IS NOT DISTINCT FROM o.station_id AND c.day = o.day
"""


def weekly(readings: str) -> str:
    return f"""
SELECT * EXCLUDE (exact), CASE WHEN exact IS NULL THEN 'Sin Datos'
    WHEN exact <= 10 THEN 'Semana Buena' WHEN exact <= 15 THEN 'Semana Moderada'
    WHEN exact <= 25 THEN 'Semana Pobre' ELSE 'Semana Muy Contaminada' END AS week_class
FROM (
    SELECT station_id, station_name, date_trunc('week', ts)::TIMESTAMP AS week_start,
        date_trunc('week', ts) + INTERVAL 6 DAY AS week_end, week(ts)::INT AS week_no,
        year(ts)::INT AS year, {statistics("avg", "avg")},
        {statistics("max", "max", CORE_POLLUTANTS)}, {statistics("min", "min", CORE_POLLUTANTS)},
        count(*) AS n_readings, count(DISTINCT ts::DATE) AS days_with_data,
        avg(pm25)::DECIMAL(27, 9) AS exact
    FROM ({readings}) GROUP BY ALL)
"""


def baseline(readings: str) -> str:
    return f"""
SELECT station_id, station_name, hour(ts)::INT AS hour_of_day,
    {for_each_pollutant(rounded("quantile_cont(@, 0.75)") + " AS p75_@")}, count(*) AS n_readings
FROM ({readings}) GROUP BY ALL
"""


HOURLY_ROLLUP = hourly(UNIFY_READINGS)
DAILY_ROLLUP = daily_rollup_sql(UNIFY_READINGS)
RECONCILE_DAILY = daily(UNIFY_READINGS)
WEEKLY_ROLLUP = weekly(UNIFY_READINGS)
PERCENTILE_BASELINE = baseline(UNIFY_READINGS)


def alerts(readings: str) -> str:
    return f"""
SELECT r.station_id, r.station_name, ts AS alert_ts, b.station_name AS baseline_name, hour_of_day,
    {for_each_pollutant("@ AS value_@")}, {for_each_pollutant("p75_@ AS limit_@")}, {for_each_pollutant("@ > p75_@ AS alert_@")}
FROM ({readings}) r JOIN ({PERCENTILE_BASELINE}) b
    ON r.station_id = b.station_id AND hour(ts) = hour_of_day
WHERE {for_each_pollutant("@ > p75_@", joiner=" OR ")}
"""


CLASSIFY_READINGS = f"""
SELECT station_id, station_name, ts, date_trunc('hour', ts) AS hour_ts, ts::DATE AS day,
    hour(ts)::INT AS hour_of_day, dayofweek(ts)::INT AS day_of_week, {for_each_pollutant("@")}, reported_quality,
    CASE WHEN pm25 IS NULL THEN 'Sin Datos' WHEN pm25 <= 5 THEN 'Excelente'
        WHEN pm25 <= 10 THEN 'Buena' WHEN pm25 <= 15 THEN 'Moderada' WHEN pm25 <= 25 THEN 'Pobre'
        WHEN pm25 <= 35 THEN 'Muy Pobre' ELSE 'Peligrosa' END AS pm25_class,
    CASE WHEN no2 IS NULL THEN 'Sin Datos' WHEN no2 <= 10 THEN 'Excelente'
        WHEN no2 <= 25 THEN 'Buena' WHEN no2 <= 40 THEN 'Moderada' WHEN no2 <= 50 THEN 'Pobre'
        ELSE 'Peligrosa' END AS no2_class
FROM ({STAGE_LIVE})
"""

STATION_DIMENSION = f"""
SELECT station_id, station_name, max(lat) AS lat, max(lon) AS lon, min(ts) AS first_ts,
    max(ts) AS last_ts, count(*) AS n_readings, date_sub('day', min(ts), max(ts)) AS days_active
FROM ({UNIFY_READINGS}) GROUP BY ALL
"""

STATION_STATS = f"""
SELECT station_id, station_name, {statistics("avg", "avg")},
    {statistics("max", "max", CORE_POLLUTANTS)}, count(*) AS n_readings
FROM ({STAGE_LIVE}) WHERE ts >= {NOW}::DATE - 30 GROUP BY ALL
"""

_RANKED_POLLUTANTS = ("no2", "pm10", "pm25", "so2", "o3")
RANK_STATIONS = f"""
SELECT *, {rounded("(rank_no2 + rank_pm10 + rank_pm25) / 3", 1)} AS overall_rank,
    CASE WHEN overall_rank <= 3 THEN 'Zona Muy Contaminada'
        WHEN overall_rank <= 7 THEN 'Zona Contaminada'
        WHEN overall_rank <= 12 THEN 'Zona Moderada' ELSE 'Zona Limpia' END AS zone_class
FROM (
    SELECT *, {for_each_pollutant("rank() OVER (ORDER BY avg_@ DESC NULLS FIRST) AS rank_@", _RANKED_POLLUTANTS)}
    FROM ({STATION_STATS}))
"""

PUBLISH_MARTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
    FROM ({statement})"""
    for name, statement in {
        "unified": UNIFY_READINGS,
        "hourly": HOURLY_ROLLUP,
        "daily": RECONCILE_DAILY,
        "weekly": WEEKLY_ROLLUP,
        "detail": CLASSIFY_READINGS,
        "baseline": PERCENTILE_BASELINE,
        "alerts": alerts(STAGE_LIVE),
        "ranking": RANK_STATIONS,
        "stations": STATION_DIMENSION,
    }.items()
)

MERGE_HOURLY_INCREMENT = f"""
WITH earlier AS ({HOURLY_ROLLUP}), later AS ({hourly(UNIFIED_WITH_ARRIVALS)}),
differences AS (
    SELECT false AS is_new, * FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT true, * FROM (FROM later EXCEPT FROM earlier))
SELECT CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END
        AS action,
    station_id, station_name, hour_ts, {for_each_pollutant("max(avg_@) FILTER (is_new) AS avg_@")},
    max(n_readings) FILTER (is_new) AS n_readings
FROM differences GROUP BY station_id, station_name, hour_ts
"""
