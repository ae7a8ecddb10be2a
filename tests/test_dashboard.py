"""Tests for the options and boundary conditions of the app and dashboard queries."""

import math
from datetime import UTC, date, datetime

import pytest

from airlens import schemas
from airlens.operators import series, stations
from airlens.operators.baseline import compute_station_limits
from airlens.operators.rollups import daily_rollup, hourly_rollup, station_dimension
from airlens.operators.staging import with_coordinates
from tests.builders import (
    AS_OF,
    at,
    create_df,
    make_baseline_row,
    point,
    reading,
    staged,
)
from tests.compare import values


def hourly(rows):
    return hourly_rollup(staged(rows))


def test_cleanest_stations_treats_null_averages_as_zero_unless_min_measures_is_set():
    rows = [reading(1, 0, no2=99.0), reading(1, 1), reading(2, 0, no2=25.0, co=99.0)]
    hourly_df = hourly([*rows, reading(3, 0, no2=25.01), reading(4, 0, nombre=None)])
    cleanest_df = stations.cleanest_stations(hourly_df)
    assert values(cleanest_df, "position", "station_id", "pollution_index") == [
        (1, 1, 0),
        (2, 2, 25),
    ]
    assert values(
        stations.cleanest_stations(hourly_df, n=1, min_measures=1), "station_id"
    ) == [2]


@pytest.mark.parametrize(
    ("query", "n"),
    [
        (stations.cleanest_stations, 0),
        (stations.cleanest_stations, 11),
        (stations.latest_hourly_metrics, 0),
        (stations.latest_hourly_metrics, 5001),
    ],
)
def test_out_of_range_n_raises_value_error(query, n):
    with pytest.raises(ValueError, match="n must be"):
        query(create_df([], schemas.HOURLY), n)


def test_latest_per_station_does_not_forward_fill_nulls():
    hourly_df = hourly([reading(1, 0, no2=5.0), reading(1, 1), reading(2, 9, no2=1.0)])
    assert values(stations.latest_per_station(hourly_df, 1), "hour_ts", "avg_no2") == [
        (at(1), None)
    ]


def test_status_uses_guideline_instead_of_station_limit():
    hourly_df = hourly([reading(1, 0, pm25=14.99, pm10=45.0, no2=25.01, co=1.0)])
    limits_df = compute_station_limits(
        create_df([make_baseline_row(1, 0, pm25=1.0, no2=99.0)], schemas.BASELINE)
    )
    comparison_df = stations.latest_vs_limits(hourly_df, limits_df)
    assert values(
        comparison_df, "position", "pollutant", "station_limit", "status"
    ) == [
        (1, "PM2.5", 1.0, "below"),
        (2, "PM10", None, "at"),
        (3, "NO2", 99.0, "above"),
    ]


def test_station_rings_are_closed_with_constant_radius():
    live_df = staged([reading(1, 0, geo_point_2d=point(60, 179.999))])
    stations_df = station_dimension(with_coordinates(live_df))
    ring = values(
        stations.station_rings(stations_df, {"now": 700}),
        "point_no",
        "ring_lat",
        "ring_lon",
    )
    assert len(ring) == 61 and ring[0][1:] == ring[-1][1:]
    for _, lat, lon in ring:
        distance_m = math.radians(math.hypot(lat - 60, (lon - 179.999) / 2)) * 6378137
        assert distance_m == pytest.approx(700)


@pytest.mark.parametrize(
    ("n_points", "period"), list(enumerate(series.PERIODS, start=1))
)
def test_hourly_series_filters_by_station_pollutant_and_period(n_points, period):
    hours = [
        "2026-01-31T12",
        "2026-01-31T11",
        "2026-01-30T12",
        "2026-01-24T12",
        "2025-01-31T13",
    ]
    hourly_df = hourly(
        [reading(s, hour) for s in (1, 2) for hour in [*hours, "2025-01-31T12"]]
    )
    series_df = series.hourly_series(
        hourly_df, AS_OF, "UTC", period, station_id=2, pollutants=["o3"]
    )
    assert series_df.columns[3:] == ["local_time", "avg_o3"]
    assert values(series_df, "station_id") == [2] * n_points


def test_daily_series_period_start_is_inclusive():
    daily_df = daily_rollup(
        staged([reading(1, "2026-01-24"), reading(1, "2026-01-25")])
    )
    for as_of, first_day in [(at("2026-01-31"), 24), (at("2026-01-31T00:00:01"), 25)]:
        assert values(series.daily_series(daily_df, as_of), "day")[0] == date(
            2026, 1, first_day
        )


def test_period_start_handles_leap_day_and_rejects_unknown_period():
    assert series.period_start(at("2024-02-29"), "1 year") == datetime(
        2023, 2, 28, tzinfo=UTC
    )
    with pytest.raises(ValueError, match="period must be"):
        series.period_start(AS_OF, "2 days")
