"""DuckDB reference SQL for the dashboard queries."""

from airlens.operators.stations import GENERAL_HEALTH_NOTE, HEALTH_NOTES
from airlens.queries.alerts_sql import (
    CURRENT_ALERT,
    DETECT_ALERTS,
    RECENT_ALERT_DETAILS,
)
from airlens.queries.marts_sql import (
    HOURLY_ROLLUP,
    PERCENTILE_BASELINE,
    RECONCILE_DAILY,
    STAGE_LIVE,
    STATION_DIMENSION,
)
from airlens.queries.sql import NOW, case_lookup, for_each_pollutant, local, rounded
from airlens.standards import CORE_POLLUTANTS, GUIDELINES

STATION_LIST = f"""
SELECT station_id, station_name FROM ({STATION_DIMENSION}) WHERE station_name IS NOT NULL
ORDER BY station_name, station_id
"""

LATEST_PER_STATION = f"""
SELECT DISTINCT ON (station_id) * FROM ({HOURLY_ROLLUP}) WHERE station_id IS NOT NULL
ORDER BY hour_ts DESC, station_name NULLS LAST
"""

LATEST_HOURLY_METRICS = f"""
SELECT (row_number() OVER (
    ORDER BY hour_ts DESC, station_id NULLS LAST, station_name NULLS LAST))::INT AS position, *
FROM ({HOURLY_ROLLUP}) QUALIFY position <= 100
"""

_SCORED = ("no2", "pm10", "pm25", "so2", "o3")
_OVER_A_GUIDELINE = " OR ".join(f"avg_{name} > {GUIDELINES[name]}" for name in _SCORED)
CLEANEST_STATIONS = f"""
SELECT (row_number() OVER (ORDER BY pollution_index, station_id))::INT AS position, * FROM (
    SELECT station_id, station_name, {for_each_pollutant("avg_@", _SCORED)},
        {rounded(f"list_sum([0, {for_each_pollutant('avg_@', _SCORED)}])")} AS pollution_index
    FROM ({LATEST_PER_STATION})
    WHERE station_name IS NOT NULL AND ({_OVER_A_GUIDELINE}) IS NOT TRUE)
QUALIFY position <= 3
"""

LEARNED_LIMITS = f"""
SELECT station_id, {for_each_pollutant(rounded("avg(p75_@)") + " AS limit_@")}, false AS is_default
FROM ({PERCENTILE_BASELINE}) WHERE station_id IS NOT NULL GROUP BY station_id
"""

STATION_LIMITS = f"""
WITH learned AS ({LEARNED_LIMITS})
SELECT * FROM learned
UNION ALL
SELECT objectid, 25, 45, 15, 40, 100, 10, true FROM station_catalog
WHERE objectid NOT IN (SELECT station_id FROM learned)
"""

LATEST_VS_LIMITS = f"""
SELECT *, CASE WHEN abs(value - guideline) <= 1e-6 THEN 'at'
    WHEN value < guideline THEN 'below' ELSE 'above' END AS status
FROM (
    SELECT station_id, station_name, hour_ts,
        unnest(['PM2.5', 'PM10', 'NO2', 'O3', 'SO2']) AS pollutant,
        unnest([1, 2, 3, 4, 5]) AS position,
        unnest([avg_pm25, avg_pm10, avg_no2, avg_o3, avg_so2]) AS value,
        unnest([limit_pm25, limit_pm10, limit_no2, limit_o3, limit_so2]) AS station_limit,
        unnest([15, 45, 25, 100, 40])::DOUBLE AS guideline
    FROM ({LATEST_PER_STATION}) JOIN ({LEARNED_LIMITS}) USING (station_id))
WHERE value IS NOT NULL
"""

STATION_ALERT_MAP = f"""
SELECT *, if(has_alert = 1, 'Con alerta', 'Sin alerta') AS alert_label FROM (
    SELECT station_id, station_name, lat, lon,
        (station_id IN (SELECT station_id FROM ({DETECT_ALERTS})) IS TRUE)::INT AS has_alert
    FROM ({STATION_DIMENSION}))
"""

_HEALTH_NOTE = case_lookup("main_pollutant", HEALTH_NOTES, repr(GENERAL_HEALTH_NOTE))
STATION_STATUS = f"""
SELECT station_id, s.station_name, lat, lon, if(alert_ts IS NULL, 'clear', 'bad air') AS status,
    alert_ts, main_pollutant, severity, if(alert_ts IS NULL, NULL, {_HEALTH_NOTE}) AS health_note
FROM (
    SELECT DISTINCT ON (station_id) * FROM ({STATION_DIMENSION}) WHERE station_id IS NOT NULL
    ORDER BY n_readings DESC, station_name NULLS LAST) s
LEFT JOIN ({CURRENT_ALERT}) USING (station_id)
"""

STATION_RINGS = f"""
SELECT station_id, station_name, time_range, radius_m, point_no,
    lat + degrees(radius_m / 6378137 * cos(pi() * point_no / 30)) AS ring_lat,
    lon + degrees(radius_m / (6378137 * cos(radians(lat))) * sin(pi() * point_no / 30)) AS ring_lon
FROM (
    SELECT *, unnest(range(61))::INT AS point_no FROM (
        SELECT *, unnest(['now', '8h', '24h', '7d']) AS time_range,
            unnest([700, 1000, 1300, 1700]) AS radius_m
        FROM ({STATION_DIMENSION}) WHERE lat IS NOT NULL AND lon IS NOT NULL))
"""

NETWORK_SUMMARY = f"""
SELECT n_stations, n_alerted, n_stations - n_alerted AS n_clear, last_update FROM (
    SELECT (SELECT count(*) FROM ({STATION_DIMENSION})) AS n_stations,
        (SELECT count(DISTINCT station_id) FROM ({DETECT_ALERTS})) AS n_alerted,
        strftime(max(ts) + INTERVAL 2 HOUR, '%d/%m/%Y %H:%M') AS last_update
    FROM ({STAGE_LIVE}))
"""

HOURLY_SERIES = f"""
SELECT station_id, station_name, hour_ts, {local("hour_ts")} AS local_time, {for_each_pollutant("avg_@")}
FROM ({HOURLY_ROLLUP}) WHERE station_id IS NOT NULL AND hour_ts >= {NOW} - INTERVAL 7 DAY
"""

DAILY_MEANS = f"""
SELECT station_id, station_name, day, unnest([{for_each_pollutant("'@'", CORE_POLLUTANTS)}]) AS pollutant,
    unnest([{for_each_pollutant("avg_@", CORE_POLLUTANTS)}]) AS value
FROM ({RECONCILE_DAILY}) WHERE station_id IS NOT NULL
"""

DAILY_SERIES = (
    f"SELECT * FROM ({DAILY_MEANS}) WHERE day::TIMESTAMP >= {NOW} - INTERVAL 7 DAY"
)

SERIES_SUMMARY = f"""
SELECT grain, station_id, pollutant, count(value) AS n_points, avg(value) AS mean_value,
    max(value) AS max_value
FROM (
    SELECT 'hour' AS grain, station_id, unnest([{for_each_pollutant("'@'")}]) AS pollutant,
        unnest([{for_each_pollutant("avg_@")}]) AS value
    FROM ({HOURLY_SERIES})
    UNION ALL SELECT 'day', station_id, pollutant, value FROM ({DAILY_SERIES}))
GROUP BY ALL
"""

REFRESH_DASHBOARD = " UNION ALL ".join(
    f"SELECT '{name}' AS data_set, count(*) AS n_rows FROM ({statement})"
    for name, statement in {
        "network_summary": NETWORK_SUMMARY,
        "station_alert_map": STATION_ALERT_MAP,
        "recent_alert_details": RECENT_ALERT_DETAILS,
        "station_list": STATION_LIST,
        "hourly_series": HOURLY_SERIES,
        "daily_series": DAILY_SERIES,
        "series_summary": SERIES_SUMMARY,
    }.items()
)

SERVE_STATION_PAGES = f"""
SELECT station_id, s.station_name, lat, lon, coalesce(status, 'clear') AS status, s.alert_ts,
    s.main_pollutant, s.severity, advice, hour_ts, {for_each_pollutant("avg_@")}, {for_each_pollutant("limit_@")}, is_default
FROM ({STATION_LIMITS})
LEFT JOIN ({STATION_STATUS}) s USING (station_id)
LEFT JOIN ({CURRENT_ALERT}) USING (station_id)
LEFT JOIN ({LATEST_PER_STATION}) USING (station_id)
"""
