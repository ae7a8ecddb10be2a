"""DuckDB reference SQL for each stream's output table after all input is processed."""

from airlens.queries import marts_sql
from airlens.queries.alerts_sql import CONFIRMED_DELIVERIES, DISPATCH_ALERTS
from airlens.queries.sql import for_each_pollutant, to_utc

STREAM_HOURLY = marts_sql.hourly(marts_sql.STAGE_LIVE)

STREAM_LATEST_READING = f"""
SELECT DISTINCT ON (objectid) objectid AS station_id, nombre AS station_name,
    {to_utc("fecha_carg")} AS ts, {for_each_pollutant("@")}
FROM (FROM live_readings UNION ALL BY NAME FROM incoming_readings)
ORDER BY fecha_carg DESC, arrival_id NULLS FIRST
"""

_VALUE_COLUMNS = "avg_no2, avg_pm10, avg_pm25, n_readings"
STREAM_REFRESH_MARTS = f"""
WITH readings AS ({marts_sql.UNIFIED_WITH_ARRIVALS})
SELECT 'hour' AS grain, station_id, station_name, hour_ts AS period_start,
    year(hour_ts)::INT AS year, {_VALUE_COLUMNS}
FROM ({marts_sql.hourly("FROM readings")})
UNION ALL SELECT 'day', station_id, station_name, day::TIMESTAMP, year(day)::INT, {_VALUE_COLUMNS}
FROM ({marts_sql.daily("FROM readings")})
UNION ALL SELECT 'week', station_id, station_name, week_start, year, {_VALUE_COLUMNS}
FROM ({marts_sql.weekly("FROM readings")})
"""

STREAM_ALERTS = marts_sql.alerts(marts_sql.STAGED_ARRIVALS)

STREAM_OUTBOX = f"""
SELECT m.* EXCLUDE (display_name, unit, message), c.sent_at IS NOT NULL AS delivered, message
FROM ({DISPATCH_ALERTS}) m LEFT JOIN ({CONFIRMED_DELIVERIES}) c USING (station_id, alert_ts, pollutant)
"""
