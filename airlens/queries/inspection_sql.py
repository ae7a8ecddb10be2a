"""DuckDB reference SQL for the inspection queries on the raw live table."""

from airlens.queries.marts_sql import STAGE_LIVE
from airlens.queries.sql import NOW, for_each_pollutant, statistics, to_utc
from airlens.standards import CORE_POLLUTANTS

_POSITION_COLUMN = (
    "(row_number() OVER (ORDER BY fecha_carg DESC, objectid))::INT AS position"
)
_STATION_COLUMNS = "objectid AS station_id, nombre AS station_name"
_TS_COLUMN = f"{to_utc('fecha_carg')} AS ts"

LATEST_READINGS = f"""
SELECT {_POSITION_COLUMN}, {_STATION_COLUMNS}, direccion AS address, {for_each_pollutant("@")}, calidad_am AS reported_quality,
    {_TS_COLUMN}, {to_utc("ingested_at")} AS ingested_at
FROM live_readings QUALIFY position <= 10
"""

LATEST_READING_PER_NAME = f"""
SELECT {_STATION_COLUMNS}, direccion AS address, no2, pm10, pm25, {_TS_COLUMN} FROM live_readings
QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY fecha_carg DESC, objectid) = 1
"""

RECENT_DAILY_AVERAGES = f"""
SELECT ts::DATE AS day, station_name, {statistics("avg", "avg", CORE_POLLUTANTS)},
    {statistics("peak", "max", ["pm10"])}, count(*) AS n_readings
FROM ({STAGE_LIVE}) WHERE ts >= {NOW}::DATE - 7 GROUP BY ALL
"""

WORST_STATIONS = f"""
SELECT missing_last, (row_number() OVER (PARTITION BY missing_last ORDER BY
    (avg_pm25 IS NULL) = missing_last, avg_pm25 DESC, station_name, reported_quality))::INT
    AS position, * EXCLUDE (missing_last)
FROM (
    SELECT *, unnest([false, true]) AS missing_last FROM (
        SELECT station_name, reported_quality, {statistics("avg", "avg", CORE_POLLUTANTS)}
        FROM ({STAGE_LIVE}) WHERE ts >= {NOW} - INTERVAL 24 HOUR GROUP BY ALL))
QUALIFY position <= 5
"""

MISSING_SENSORS = f"""
SELECT {_POSITION_COLUMN}, {_STATION_COLUMNS}, {_TS_COLUMN},
    if(no2 IS NULL, 'NO2 ', '') || if(pm10 IS NULL, 'PM10 ', '') || if(pm25 IS NULL, 'PM2.5 ', '')
        AS missing
FROM live_readings WHERE missing <> '' QUALIFY position <= 20
"""

INGESTION_STATS = f"""
SELECT arrived::DATE AS ingestion_day, count(*) AS n_rows, count(DISTINCT nombre) AS n_names,
    min(arrived) AS first_ingested_at, max(arrived) AS last_ingested_at
FROM (SELECT nombre, {to_utc("ingested_at")} AS arrived FROM live_readings) GROUP BY ALL
"""

_RAW_COORDINATE_TEMPLATE = r"""CASE WHEN json_valid(geo_point_2d) AND try(geo_point_2d ->> '@') IS NOT NULL
    THEN trim(regexp_extract(geo_point_2d, '"@"\s*:\s*("[^"]*"|[^\s,}]+)', 1), '"') END AS @"""
STATION_COORDINATES = f"""
SELECT DISTINCT nombre AS station_name, direccion AS address, {for_each_pollutant(_RAW_COORDINATE_TEMPLATE, ["lon", "lat"])}
FROM live_readings WHERE geo_point_2d IS NOT NULL
"""
