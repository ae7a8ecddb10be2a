"""DuckDB reference SQL for the compliance and trend reports."""

from airlens.queries.dashboard_sql import DAILY_MEANS
from airlens.queries.marts_sql import UNIFY_READINGS
from airlens.queries.sql import case_lookup, for_each_pollutant, rounded

HOURLY_VALUES = f"""
UNPIVOT (
    SELECT station_id, date_trunc('hour', ts) AS hour_ts, {for_each_pollutant("avg(@) AS @")}
    FROM ({UNIFY_READINGS}) WHERE station_id IS NOT NULL GROUP BY ALL)
ON {for_each_pollutant("@")} INTO NAME pollutant VALUE value
"""

EIGHT_HOUR_PEAKS = f"""
SELECT station_id, pollutant, hour_ts::DATE AS day, count(*) AS n_windows,
    {rounded("max(mean)")} AS peak_mean, peak_mean > if(pollutant = 'o3', 120, 10) AS exceeded
FROM (
    SELECT *, avg(value) OVER eight AS mean, count(*) OVER eight AS n
    FROM ({HOURLY_VALUES}) WHERE pollutant IN ('o3', 'co')
    WINDOW eight AS (PARTITION BY station_id, pollutant ORDER BY hour_ts
        RANGE BETWEEN INTERVAL 7 HOUR PRECEDING AND CURRENT ROW))
WHERE n >= 6 GROUP BY station_id, pollutant, day
"""

SUSTAINED_EXCEEDANCES = f"""
WITH high AS (
    SELECT *, lag(hour_ts) OVER (PARTITION BY station_id, pollutant ORDER BY hour_ts)
        IS DISTINCT FROM hour_ts - INTERVAL 1 HOUR AS begins
    FROM ({HOURLY_VALUES})
    WHERE {rounded("value")} > {case_lookup("pollutant", {"no2": 400, "so2": 500, "o3": 240})})
SELECT station_id, pollutant, first_hour, max(hour_ts) AS last_hour, count(*) AS n_hours,
    {rounded("max(value)")} AS peak_value
FROM (
    SELECT *, max(hour_ts) FILTER (begins)
        OVER (PARTITION BY station_id, pollutant ORDER BY hour_ts) AS first_hour
    FROM high)
GROUP BY station_id, pollutant, first_hour HAVING n_hours >= if(pollutant = 'o3', 1, 3)
"""


def _case_by_pollutant(no2: float, pm10: float, pm25: float) -> str:
    return case_lookup("pollutant", {"no2": no2, "pm10": pm10, "pm25": pm25})


ANNUAL_LIMIT_COMPLIANCE = f"""
SELECT station_id, year(day)::INT AS year, pollutant, count(*) AS n_days,
    {rounded("avg(value)")} AS annual_mean,
    count(*) FILTER (value > {_case_by_pollutant(25, 45, 15)}) AS days_over_guideline,
    annual_mean > {_case_by_pollutant(10, 15, 5)} AS over_annual_guideline,
    annual_mean > {_case_by_pollutant(40, 40, 25)} AS over_annual_limit,
    if(pollutant = 'pm10', count(*) FILTER (value > 50), NULL) AS days_over_limit,
    days_over_limit > 35 AS too_many_days
FROM ({DAILY_MEANS}) WHERE value IS NOT NULL GROUP BY station_id, year, pollutant
"""

MONTHLY_COMPARISON = f"""
WITH months AS (
    SELECT station_id, pollutant, date_trunc('month', day)::DATE AS month_start, count(*) AS n_days,
        {rounded("avg(value)")} AS month_mean
    FROM ({DAILY_MEANS}) WHERE value IS NOT NULL GROUP BY ALL)
SELECT m.*, a.month_mean AS previous_month_mean, b.month_mean AS previous_year_mean
FROM months m
LEFT JOIN months a ON a.station_id = m.station_id AND a.pollutant = m.pollutant
    AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.station_id = m.station_id AND b.pollutant = m.pollutant
    AND b.month_start = m.month_start - INTERVAL 1 YEAR
"""

LONG_TERM_TRENDS = f"""
SELECT station_id, pollutant, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
    avg(value) AS mean_value, regr_slope(value, day - DATE '2000-01-01') * 365.25 AS slope_per_year
FROM ({DAILY_MEANS}) WHERE value BETWEEN 0 AND {_case_by_pollutant(500, 600, 500)}
GROUP BY ALL HAVING n_days >= 365
"""
