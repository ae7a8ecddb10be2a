"""DuckDB reference SQL for the alert queries."""

from airlens.operators.alerts import SEVERITY_ADVICE, SEVERITY_DESCRIPTIONS
from airlens.queries import marts_sql
from airlens.queries.sql import case_lookup, for_each_pollutant, local, to_utc
from airlens.standards import DISPLAY_NAMES, LABELS, UNITS

DETECT_ALERTS = marts_sql.alerts(marts_sql.STAGE_LIVE)

ALERT_SEVERITY = f"""
SELECT station_id, station_name, alert_ts, baseline_name,
    CASE WHEN alert_no2 THEN 'NO2' WHEN alert_pm25 THEN 'PM2.5' WHEN alert_pm10 THEN 'PM10'
        WHEN alert_so2 THEN 'SO2' WHEN alert_o3 THEN 'O3' ELSE 'CO' END AS main_pollutant,
    least(coalesce({for_each_pollutant("alert_@::INT", joiner=" + ")}, 1), 3) AS severity,
    {case_lookup("severity", SEVERITY_DESCRIPTIONS)} AS description, {case_lookup("severity", SEVERITY_ADVICE)} AS advice
FROM ({DETECT_ALERTS})
"""

CURRENT_ALERT = f"""
SELECT DISTINCT ON (station_id) * EXCLUDE (baseline_name) FROM ({ALERT_SEVERITY})
ORDER BY alert_ts DESC, baseline_name NULLS LAST
"""

_POLLUTANT_DETAILS = ", ".join(
    f"""CASE WHEN alert_{name} THEN '{label}: ' || round(value_{name}::DECIMAL(27, 9), 1)
        || ' (lim: ' || round(limit_{name}::DECIMAL(27, 9), 1) || ')' END AS label_{name}"""
    for name, label in LABELS.items()
)
RECENT_ALERT_DETAILS = f"""
SELECT (row_number() OVER (
        ORDER BY local_time DESC, alert_ts DESC, station_id, baseline_name NULLS LAST))::INT
        AS position,
    station_id, station_name, alert_ts, local_time, {_POLLUTANT_DETAILS}
FROM (SELECT *, {local("alert_ts")} AS local_time FROM ({DETECT_ALERTS}))
QUALIFY position <= 50
"""

ALERT_ZONES = f"""
WITH RECURSIVE members AS (
    SELECT * FROM (
        SELECT DISTINCT date_trunc('hour', alert_ts) AS hour_ts, station_id FROM ({DETECT_ALERTS}))
    JOIN (
        SELECT station_id, radians(max(lat)) AS phi, radians(max(lon)) AS lam
        FROM ({marts_sql.STAGE_LIVE}) GROUP BY station_id) USING (station_id)
    WHERE phi IS NOT NULL AND lam IS NOT NULL),
links AS (
    SELECT hour_ts, a.station_id, b.station_id AS other
    FROM members a JOIN members b USING (hour_ts)
    WHERE sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2
        <= sin(1000 / 6378137) ^ 2),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.hour_ts, r.station_id, l.other
    FROM reached r JOIN links l ON l.hour_ts = r.hour_ts AND l.station_id = r.other)
SELECT hour_ts, station_id, min(other) AS zone_id, count(*) AS zone_size FROM reached GROUP BY ALL
"""


def _min_limits_sql(baseline_sql: str, limit_column: str) -> str:
    return f"""
UNPIVOT (SELECT station_id, hour_of_day, {for_each_pollutant("min(p75_@) AS @")} FROM ({baseline_sql}) GROUP BY ALL)
ON {for_each_pollutant("@")} INTO NAME pollutant VALUE {limit_column}
"""


ALERT_REVISIONS = f"""
SELECT station_id, ts AS alert_ts, pollutant, value, old_limit, new_limit,
    CASE WHEN value > new_limit THEN 'raised' ELSE 'withdrawn' END AS change
FROM (
    UNPIVOT (SELECT *, hour(ts) AS hour_of_day FROM ({marts_sql.STAGE_LIVE}))
    ON {for_each_pollutant("@")} INTO NAME pollutant VALUE value)
LEFT JOIN ({_min_limits_sql(marts_sql.PERCENTILE_BASELINE, "old_limit")})
    USING (station_id, hour_of_day, pollutant)
LEFT JOIN ({_min_limits_sql(marts_sql.baseline(marts_sql.UNIFIED_WITH_ARRIVALS), "new_limit")})
    USING (station_id, hour_of_day, pollutant)
WHERE (value > old_limit IS TRUE) <> (value > new_limit IS TRUE)
"""


def deliveries(table: str, sent_at_column: str, order_by: str) -> str:
    return f"""
SELECT DISTINCT ON (id_estacion, fecha_hora_alerta, parametro)
    id_estacion AS station_id, nombre_estacion AS station_name,
    {to_utc("fecha_hora_alerta")} AS alert_ts, parametro AS pollutant, valor AS value,
    limite AS limit_value, ciudad AS city, {to_utc(sent_at_column)} AS sent_at
FROM {table}
WHERE id_estacion IS NOT NULL AND fecha_hora_alerta IS NOT NULL AND parametro IS NOT NULL
ORDER BY {order_by}
"""


SENT_DELIVERIES = deliveries("alert_ledger", "fecha_envio", "id")
CONFIRMED_DELIVERIES = deliveries("delivery_receipts", "received_at", "receipt_id")

PENDING_ALERTS = f"SELECT * FROM ({DETECT_ALERTS}) ANTI JOIN ({SENT_DELIVERIES}) USING (station_id, alert_ts)"

_FLAGGED_POLLUTANTS = for_each_pollutant(
    """SELECT station_id, station_name, alert_ts, '@' AS pollutant, value_@ AS value,
    min(limit_@) AS limit_value FROM alerts WHERE alert_@ GROUP BY ALL""",
    joiner=" UNION ALL ",
)
UNDELIVERED_POLLUTANT_ALERTS = f"""
WITH alerts AS ({DETECT_ALERTS}), sent AS ({SENT_DELIVERIES})
SELECT f.*, EXISTS (
    FROM sent s WHERE s.station_id = f.station_id AND s.alert_ts = f.alert_ts) AS hidden
FROM ({_FLAGGED_POLLUTANTS}) f ANTI JOIN sent USING (station_id, alert_ts, pollutant)
"""

DISPATCH_ALERTS = f"""
SELECT * EXCLUDE (hidden), {case_lookup("pollutant", DISPLAY_NAMES)} AS display_name,
    {case_lookup("pollutant", UNITS)} AS unit,
    printf('%s at %s has reached %.2f %s while its usual limit for this hour is %.2f %s',
        display_name, station_name, value, unit, limit_value, unit) AS message
FROM ({UNDELIVERED_POLLUTANT_ALERTS}) WHERE NOT hidden
"""

RECORD_SENT_ALERTS = f"""
WITH sent AS ({SENT_DELIVERIES})
SELECT *, false AS inserted FROM sent
UNION ALL
SELECT *, true FROM ({CONFIRMED_DELIVERIES}) ANTI JOIN sent USING (station_id, alert_ts, pollutant)
"""

OUTBOX_BACKLOG = f"""
SELECT row_number() OVER (
        ORDER BY alert_ts DESC, station_id, list_position([{for_each_pollutant("'@'")}], pollutant)) AS position,
    * EXCLUDE (display_name, unit)
FROM ({DISPATCH_ALERTS}) ANTI JOIN ({CONFIRMED_DELIVERIES}) USING (station_id, alert_ts, pollutant)
"""

_LATENCY_STAGES = ("ingest", "notify", "total")
DELIVERY_LATENCY = f"""
SELECT id_estacion AS station_id, {to_utc("fecha_hora_alerta")}::DATE AS day, count(*) AS n_messages,
    count(*) - count(ingested) AS n_unmatched,
    {for_each_pollutant("avg(@) AS avg_@_seconds, max(@) AS max_@_seconds", _LATENCY_STAGES)},
    median(total) AS median_total_seconds
FROM (
    SELECT *, (ingested - epoch_us(fecha_hora_alerta)) / 1e6 AS ingest,
        (delivered - ingested) / 1e6 AS notify, ingest + notify AS total
    FROM (
        SELECT id_estacion, fecha_hora_alerta, parametro,
            epoch_us(min(coalesce(fecha_envio, received_at))) AS delivered
        FROM (FROM alert_ledger UNION ALL BY NAME FROM delivery_receipts)
        WHERE id_estacion IS NOT NULL AND fecha_hora_alerta IS NOT NULL AND parametro IS NOT NULL
        GROUP BY ALL)
    LEFT JOIN (
        SELECT objectid, fecha_carg, epoch_us(min(ingested_at)) AS ingested
        FROM live_readings GROUP BY ALL)
    ON objectid = id_estacion AND fecha_carg = fecha_hora_alerta)
GROUP BY ALL
"""
