"""Tests for staging, rollups and ranking, using hand-computed expected values."""

import math

from airlens.operators import rollups
from airlens.operators.ranking import rank_stations, compute_station_stats
from airlens.operators.staging import unify_readings, with_coordinates
from tests.builders import AS_OF, create_staged_archive_df, at, point, reading, staged
from tests.compare import values


def test_live_row_takes_precedence_over_backfill_even_with_nulls():
    backfill = [
        reading(1, 10, no2=5.0),
        reading(1, 10.5, no2=7.0),
        reading(1, 10.5, no2=99.0),
    ]
    unified = unify_readings(
        staged([reading(1, 10)]), staged([*backfill, reading(1, None)])
    )
    assert values(unified, "origin", "no2") == [("real", None), ("simulated", 7.0)]
    assert values(rollups.hourly_rollup(unified), "avg_no2", "n_readings") == [(7.0, 2)]


def test_hourly_mean_skips_non_finite_values_and_rounds_half_up():
    rows = [
        reading(1, n / 10, no2=value) for n, value in enumerate([0.01, 0.06, math.inf])
    ]
    assert values(rollups.hourly_rollup(staged(rows)), "avg_no2", "n_readings") == [
        (0.04, 3)
    ]


def test_daily_mean_averages_readings_not_hourly_means():
    rows = [reading(1, 0, no2=10.0), reading(1, 0.5, no2=10.0), reading(1, 1, no2=40.0)]
    assert values(rollups.daily_rollup(staged(rows)), "avg_no2", "peak_no2") == [
        (20.0, 40.0)
    ]


def test_first_archive_row_takes_precedence_over_daily_rollup():
    live = [
        reading(1, 1, no2=10.0, pm10=1.0),
        reading(1, 2, no2=30.0),
        reading(1, 25, no2=8.0),
    ]
    archive = [reading(1, 0, no2=15.0), reading(1, 0, no2=16.0)]
    daily = rollups.reconcile_daily(staged(live), create_staged_archive_df(archive))
    assert values(daily, "origin", "avg_no2", "peak_no2", "avg_pm10", "n_readings") == [
        ("historical_real", 15.0, 15.0, None, 1),
        ("intermediate", 8.0, 8.0, None, 1),
    ]


def test_week_splits_at_year_boundary_unless_iso_years_are_enabled():
    readings = staged([reading(1, "2024-12-31"), reading(1, "2025-01-01")])
    columns = ("week_start", "week_no", "year", "days_with_data")
    monday = at("2024-12-30")
    split_rows = [(monday, 1, 2024, 1), (monday, 1, 2025, 1)]
    assert values(rollups.weekly_rollup(readings), *columns) == split_rows
    assert values(rollups.weekly_rollup(readings, True), *columns) == [
        (monday, 1, 2025, 2)
    ]


def test_week_class_uses_unrounded_mean():
    boundary_rows = [
        reading(2, n, pm25=value) for n, value in enumerate([8.3, 8.4, 13.3] * 9)
    ]
    weekly = rollups.weekly_rollup(staged([reading(1, 0, pm25=10.004), *boundary_rows]))
    assert values(weekly, "station_id", "avg_pm25", "week_class") == [
        (1, 10.0, "Semana Moderada"),
        (2, 10.0, "Semana Buena"),
    ]


def test_station_dimension_takes_max_of_each_coordinate_and_counts_full_days():
    rows = [
        reading(1, 23, geo_point_2d=point(2, 3)),
        reading(1, 49, geo_point_2d=point(1, 4)),
    ]
    stations = rollups.station_dimension(with_coordinates(staged(rows)))
    assert values(stations, "lat", "lon", "days_active") == [(2.0, 4.0, 1)]


def test_band_bounds_are_inclusive_and_sunday_is_day_zero():
    classes = {-1.0: "Excelente", 5.0: "Excelente", 5.01: "Buena", 35.01: "Peligrosa"}
    classes[None] = "Sin Datos"
    classified = rollups.classify_readings(
        staged([reading(1, "2024-01-07", pm25=v) for v in classes])
    )
    assert dict(values(classified, "pm25", "pm25_class")) == classes
    assert set(values(classified, "day_of_week")) == {0}


def test_ties_share_a_rank_and_null_means_rank_first_by_default():
    rows = [
        reading(s, 0, pm25=value) for s, value in enumerate([None, 20.0, 20.001, 10.0])
    ]
    stats = compute_station_stats(
        staged([*rows, reading(9, "2025-12-31T23:59", pm25=99.0)]), AS_OF
    )
    for nulls_last, expected_ranks in [(False, [1, 2, 2, 4]), (True, [4, 1, 1, 3])]:
        ranking = rank_stations(stats, nulls_last)
        assert values(ranking, "station_id", "rank_pm25") == list(
            enumerate(expected_ranks)
        )
