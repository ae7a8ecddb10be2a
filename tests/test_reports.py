"""Tests for compliance reports and the health index, using hand-computed expected values."""

from collections import defaultdict
from datetime import date

import numpy as np

from airlens.operators import compliance, health, trends
from airlens.operators.rollups import daily_rollup
from airlens.queries import marts_sql, reports
from airlens.standards import POLLUTANTS
from tests.builders import at, reading, staged
from tests.compare import to_records, run_sql, values


def test_eight_hour_windows_require_six_values_and_span_midnight():
    readings = staged(
        [reading(1, hour, o3=121.0) for hour in (18, 19, 20, 22, 23, 25, 28)]
    )
    peaks = compliance.compute_eight_hour_peaks(readings)
    assert values(peaks, "day", "n_windows", "exceeded") == [
        (date(2026, 1, 6), 1, True)
    ]


def test_exceedance_episode_ends_on_missing_hour_or_value_at_threshold():
    no2 = {0: 401.0, 1: 401.0, 3: 401.0, 4: 450.0, 5: 401.0, 6: 400.004, 7: 401.0}
    rows = [reading(1, hour, no2=value) for hour, value in no2.items()] + [
        reading(1, 9, o3=241.0)
    ]
    episodes = compliance.find_sustained_exceedances(staged(rows))
    assert values(episodes, "pollutant", "first_hour", "n_hours", "peak_value") == [
        ("no2", at(3), 3, 450.0),
        ("o3", at(9), 1, 241.0),
    ]


def test_monthly_comparison_returns_null_for_missing_prior_month():
    no2_by_day = {
        "2025-01-15": 1.0,
        "2025-11-15": 2.0,
        "2026-01-15": 3.0,
        "2026-02-15": 4.0,
    }
    daily = daily_rollup(
        staged([reading(1, day, no2=value) for day, value in no2_by_day.items()])
    )
    comparison = trends.monthly_comparison(daily)
    assert values(
        comparison, "month_mean", "previous_month_mean", "previous_year_mean"
    )[2:] == [
        (3.0, None, 1.0),
        (4.0, 3.0, None),
    ]


def test_worst_pollutant_sets_the_health_index():
    rows = [
        reading(1, 0, pm25=9.0, no2=50.0),
        reading(1, 1, pm25=9.0, o3=152.0, co=-999.0),
        reading(1, 2, pm10=9999.0),
        reading(1, 3, no2=-999.0),
    ]
    index_df = health.health_index(staged(rows))
    assert values(
        index_df, "health_index", "health_band", "main_pollutant", "n_pollutants"
    ) == [
        (50, "good", "pm25", 2),
        (125, "unhealthy for sensitive groups", "o3", 2),
        (500, "hazardous", "pm10", 1),
        (None, "no data", None, 0),
    ]


def test_hourly_health_index_matches_numpy_interpolation(spark, awkward):
    readings_by_station_hour = defaultdict(list)
    for row in to_records(run_sql(marts_sql.UNIFY_READINGS, awkward)):
        if row["station_id"] is not None:
            hour = row["ts"].replace(minute=0, second=0, microsecond=0)
            readings_by_station_hour[row["station_id"], hour].append(row)
    for row in to_records(reports.health_index(spark, awkward)):
        readings = readings_by_station_hour.pop((row["station_id"], row["hour_ts"]))
        sub_indexes = [
            round(
                np.interp(
                    np.mean(valid), health.BREAKPOINTS[name], health.INDEX_BREAKPOINTS
                )
                + 1e-9
            )
            for name in POLLUTANTS
            if (
                valid := [
                    r[name] for r in readings if r[name] is not None and r[name] >= 0
                ]
            )
        ]
        assert row["health_index"] == max(sub_indexes, default=None)
    assert not readings_by_station_hour
