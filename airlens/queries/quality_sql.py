"""DuckDB reference SQL for the data quality checks and pipeline monitoring queries."""

from airlens.queries.marts_sql import (
    CLASSIFY_READINGS,
    HOURLY_ROLLUP,
    RECONCILE_DAILY,
    STAGE_BACKFILL,
    STAGE_LIVE,
    STATION_DIMENSION,
    UNIFY_READINGS,
)
from airlens.queries.sql import NOW, for_each_pollutant, rounded, to_utc
from airlens.standards import REPORTED_AIR_QUALITY_LABELS


def _raw_table_sql(table: str, time: str) -> str:
    return f"""SELECT *, id AS row_id, objectid AS station_id, nombre AS station_name,
    {to_utc(time)} AS ts FROM {table}"""


_CHECKED_TABLES_CTE = f"""
WITH live AS ({_raw_table_sql("live_readings", "fecha_carg")}),
backfill AS ({_raw_table_sql("backfill_readings", "fecha_carg")}),
archive AS ({_raw_table_sql("archive_readings", "fecha_medicion")}),
hourly AS (SELECT *, NULL::BIGINT AS row_id, hour_ts AS ts FROM ({HOURLY_ROLLUP})),
daily AS (SELECT *, NULL::BIGINT AS row_id, day::TIMESTAMP AS ts FROM ({RECONCILE_DAILY})),
stations AS (
    SELECT *, NULL::TIMESTAMP AS ts FROM ({STATION_DIMENSION}) WHERE station_id IS NOT NULL),
detail AS ({CLASSIFY_READINGS})
"""

# Each rule is a (table, column, severity, query) tuple, where the query selects the failures.
_NOT_NULL_RULES = [
    (
        table,
        column,
        "error",
        f"SELECT row_id, station_id, station_name, ts FROM {table} WHERE {column} IS NULL",
    )
    for table, columns in {
        "live": "objectid fecha_carg ingested_at",
        "backfill": "objectid fecha_carg ingested_at",
        "archive": "objectid fecha_medicion ingested_at",
        "hourly": "hour_ts station_id station_name n_readings",
        "daily": "day station_id station_name n_readings",
    }.items()
    for column in columns.split()
]
_UNIQUE_RULES = [
    (
        table,
        "key",
        "error",
        f"SELECT station_id, ts, count(*) AS n_rows FROM {table} GROUP BY ALL HAVING n_rows > 1",
    )
    for table in ("live", "backfill", "hourly", "daily", "stations")
]
_PM25_CLASSES = (
    "Excelente",
    "Buena",
    "Moderada",
    "Pobre",
    "Muy Pobre",
    "Peligrosa",
    "Sin Datos",
)
_ACCEPTED_VALUE_RULES = [
    (
        table,
        column,
        "error",
        f"""SELECT {column} AS value, count(*) AS n_rows FROM {table}
        WHERE {column} NOT IN {accepted_values} GROUP BY ALL""",
    )
    for table, column, accepted_values in [
        ("live", "calidad_am", REPORTED_AIR_QUALITY_LABELS),
        ("backfill", "calidad_am", REPORTED_AIR_QUALITY_LABELS),
        ("detail", "pm25_class", _PM25_CLASSES),
    ]
]
_RELATIONSHIP_RULES = [
    (
        table,
        "station_id",
        "error",
        f"""SELECT station_id, station_name, ts FROM {table} ANTI JOIN stations USING (station_id)
        WHERE station_id IS NOT NULL""",
    )
    for table in ("hourly", "daily")
]
_RANGE_RULES = [
    (
        table,
        column,
        severity,
        f"""SELECT station_id, station_name, ts, {column}::DOUBLE AS value, '{severity}' AS severity
        FROM {table} WHERE {column} NOT BETWEEN {min_value} AND {max_value}""",
    )
    for table, column, min_value, max_value, severity in [
        ("daily", "avg_no2", 0, 500, "warn"),
        ("daily", "avg_pm10", 0, 600, "warn"),
        ("daily", "avg_pm25", 0, 500, "warn"),
        ("daily", "peak_no2", 0, 1000, "warn"),
        ("daily", "peak_pm10", 0, 1000, "warn"),
        ("daily", "n_readings", 1, 50, "warn"),
        ("hourly", "avg_no2", 0, 500, "warn"),
        ("hourly", "n_readings", 0, 20, "error"),
    ]
]


def _failures_sql(rules: list[tuple[str, str, str, str]], columns: str = "*") -> str:
    union_sql = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, * FROM ({query})"
        for table, column, _, query in rules
    )
    return f"{_CHECKED_TABLES_CTE} SELECT {columns} FROM ({union_sql})"


CHECK_NOT_NULL = _failures_sql(_NOT_NULL_RULES)
CHECK_UNIQUE_KEYS = _failures_sql(_UNIQUE_RULES, "* EXCLUDE (column_name)")
CHECK_ACCEPTED_VALUES = _failures_sql(_ACCEPTED_VALUE_RULES)
CHECK_RELATIONSHIPS = _failures_sql(_RELATIONSHIP_RULES, "* EXCLUDE (column_name)")
CHECK_RANGES = _failures_sql(_RANGE_RULES)

QUALITY_REPORT = _CHECKED_TABLES_CTE + " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, '{table}' AS table_name, '{column}' AS column_name,
        count(*) AS n_failures, '{severity}' AS severity,
        if(count(*) = 0, 'pass', '{severity}') AS status
    FROM ({query})"""
    for kind, rules in {
        "not_null": _NOT_NULL_RULES,
        "unique": _UNIQUE_RULES,
        "accepted_values": _ACCEPTED_VALUE_RULES,
        "relationship": _RELATIONSHIP_RULES,
        "range": _RANGE_RULES,
    }.items()
    for table, column, severity, query in rules
)

_LAST_INGESTION = f"{to_utc('max(ingested_at)')} AS last_ingested_at"
CHECK_FRESHNESS = f"""
SELECT *, (epoch_us({NOW}) - epoch_us(last_ingested_at)) / 1e6 AS age_seconds,
    CASE WHEN age_seconds <= 7200 THEN 'pass' WHEN age_seconds <= 21600 THEN 'warn' ELSE 'error' END
        AS status
FROM (
    SELECT 'live' AS table_name, objectid AS station_id, {_LAST_INGESTION}
    FROM live_readings GROUP BY objectid
    UNION ALL SELECT 'live', NULL, {_LAST_INGESTION} FROM live_readings
    UNION ALL SELECT 'backfill', NULL, {_LAST_INGESTION} FROM backfill_readings
    UNION ALL SELECT 'archive', NULL, {_LAST_INGESTION} FROM archive_readings)
"""

LAYER_COUNTS = f"""
SELECT 'raw' AS layer, count(*) AS n_rows, count(*) > 0 AS as_expected, {_LAST_INGESTION}
FROM live_readings
UNION ALL SELECT 'staged', count(*), count(*) = (SELECT count(*) FROM live_readings), NULL
FROM ({STAGE_LIVE})
UNION ALL SELECT 'unified', count(*), count(*) >= (SELECT count(*) FROM ({STAGE_LIVE})), NULL
FROM ({UNIFY_READINGS})
UNION ALL SELECT 'hourly', count(*), count(*) > 0, NULL FROM ({HOURLY_ROLLUP})
UNION ALL SELECT 'daily', count(*), count(*) > 0, NULL FROM ({RECONCILE_DAILY})
"""

REPORTING_GAPS = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 36e8 AS gap_hours,
    if(gap_hours > 6, 'error', 'warn') AS status
FROM (
    SELECT station_id, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_start,
        ts AS gap_end
    FROM ({STAGE_LIVE}))
WHERE gap_hours > 2
"""

STATION_NAME_HISTORY = f"""
SELECT station_id, station_name, (row_number() OVER versions)::INT AS version_no, address,
    valid_from, lead(valid_from) OVER versions AS valid_to, n_readings
FROM (
    SELECT station_id, station_name, address, island, min(ts) AS valid_from, count(*) AS n_readings
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts)
            - row_number() OVER (PARTITION BY station_id, station_name, address ORDER BY ts)
            AS island
        FROM ({STAGE_LIVE}))
    GROUP BY ALL)
WINDOW versions AS (PARTITION BY station_id ORDER BY valid_from)
"""

BACKFILL_ACCURACY = f"""
SELECT station_id, pollutant, count(*) AS n_pairs, {rounded("avg(miss)")} AS bias,
    {rounded("avg(abs(miss))")} AS mean_abs_error, {rounded("max(abs(miss))")} AS max_abs_error
FROM (
    UNPIVOT (
        SELECT station_id, {for_each_pollutant("b.@ - l.@ AS @")}
        FROM ({STAGE_LIVE}) l
        JOIN (SELECT DISTINCT ON (station_id, ts) * FROM ({STAGE_BACKFILL}) ORDER BY row_id) b
            USING (station_id, ts))
    ON {for_each_pollutant("@")} INTO NAME pollutant VALUE miss)
GROUP BY ALL
"""

CHECK_WAREHOUSE = f"""
WITH checks AS MATERIALIZED (
    SELECT kind, table_name, column_name, n_failures::DOUBLE AS observed, status
    FROM ({QUALITY_REPORT})
    UNION ALL SELECT 'layer_count', layer, NULL, n_rows, if(as_expected, 'pass', 'error')
    FROM ({LAYER_COUNTS})
    UNION ALL SELECT 'freshness', table_name, NULL, age_seconds, status
    FROM ({CHECK_FRESHNESS}) WHERE station_id IS NULL)
SELECT * FROM checks
UNION ALL SELECT 'overall', 'warehouse', NULL, count_if(status = 'error'),
    arg_max(status, list_position(['pass', 'warn', 'error'], status))
FROM checks WHERE kind <> 'freshness' OR table_name = 'live'
"""

SENSOR_AVAILABILITY = f"""
WITH readings AS (SELECT *, date_trunc('hour', ts) AS hour FROM ({STAGE_LIVE})),
span AS (
    SELECT station_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM readings GROUP BY station_id),
hours AS (
    UNPIVOT (
        SELECT station_id, hour, {for_each_pollutant("count(@) > 0 AS @")}
        FROM span LEFT JOIN readings USING (station_id, hour) GROUP BY ALL)
    ON {for_each_pollutant("@")} INTO NAME pollutant VALUE covered),
runs AS (
    SELECT station_id, pollutant, covered, island, count(*) AS n, max(hour) AS last_hour
    FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, pollutant ORDER BY hour)
            - row_number() OVER (PARTITION BY station_id, pollutant, covered ORDER BY hour)
            AS island
        FROM hours)
    GROUP BY ALL)
SELECT station_id, pollutant, sum(n)::BIGINT AS n_hours, sum(n * covered::INT)::BIGINT AS n_covered,
    n_covered / n_hours AS capture,
    if(n_covered > 0, count_if(NOT covered), NULL)::BIGINT AS n_outages,
    if(n_covered > 0, max(if(covered, 0, n)), NULL) AS longest_outage_hours,
    CASE WHEN n_covered = 0 THEN 'not_measured' WHEN arg_max(covered, last_hour) THEN 'working'
        ELSE 'down' END AS state
FROM runs GROUP BY station_id, pollutant
"""
