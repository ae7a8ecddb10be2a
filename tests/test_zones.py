"""Test alert zones against a brute-force comparison of all station pairs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from airlens.operators.zones import alert_zones
from tests.builders import at, point, reading, staged
from tests.compare import values

DEGREES_PER_KM = 1 / 111.3195


def compute_zones_brute_force(station_locations: dict, max_distance_m: float) -> dict:
    station_ids = np.array(sorted(station_locations))
    lat, lon = np.radians(
        [station_locations[station_id] for station_id in station_ids]
    ).T
    haversine = (
        np.sin((lat[:, None] - lat) / 2) ** 2
        + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    adjacency = haversine <= np.sin(max_distance_m / 2 / 6378137) ** 2
    zone_ids = station_ids
    while (
        (
            min_neighbor_zone_ids := np.where(adjacency, zone_ids, station_ids[-1]).min(
                axis=1
            )
        )
        != zone_ids
    ).any():
        zone_ids = min_neighbor_zone_ids
    return {
        station_id: (zone_id, (zone_ids == zone_id).sum())
        for station_id, zone_id in zip(station_ids, zone_ids)
    }


def check(locations: list, ring_radius_m=1000.0, **options):
    """Assert that `alert_zones` matches the brute-force result.

    All stations alert in the first hour, and a random sample of about 90% in the second.
    """
    rng = random.Random(5)
    rng.shuffle(locations)
    all_stations = dict(enumerate(locations))
    stations_by_hour = [
        all_stations,
        {s: location for s, location in all_stations.items() if rng.random() < 0.9},
    ]
    rows = [
        reading(station_id, hour, geo_point_2d=point(*location))
        for hour, alerting_stations in enumerate(stations_by_hour)
        for station_id, location in alerting_stations.items()
    ]
    live_df = staged([*rows, reading(-1, 0, geo_point_2d='{"lat": 12}')])
    alerts_df = live_df.select("station_id", col("ts").alias("alert_ts"))
    zones_df = alert_zones(alerts_df, live_df, ring_radius_m, **options)
    assert values(zones_df, "hour_ts", "station_id", "zone_id", "zone_size") == [
        (at(hour), station_id, *zone)
        for hour, alerting_stations in enumerate(stations_by_hour)
        for station_id, zone in compute_zones_brute_force(
            alerting_stations, 2 * ring_radius_m
        ).items()
    ]


def test_handles_long_chain_date_line_and_pole():
    chain = [(15 + n * 1.99 * DEGREES_PER_KM, 20.0) for n in range(600)]
    date_line = [(5.0, 179.995), (5.0, -179.995), (5.0, -179.97)]
    pole = [(89.995, lon) for lon in (0.0, 120.0, -120.0)]
    near_threshold = [
        (-30.0, 0.0),
        (-30 + 1.9999 * DEGREES_PER_KM, 0.0),
        (-30 + 4.0 * DEGREES_PER_KM, 0.0),
    ]
    check(chain + date_line + pole + near_threshold)


@pytest.mark.parametrize("max_compared_points", [1, 32])
def test_splitting_dense_cells_preserves_zones(max_compared_points):
    rng = random.Random(2)
    cluster_centers = [
        (12 + row * 2.35 * DEGREES_PER_KM, column * 2.4 * DEGREES_PER_KM)
        for row in range(3)
        for column in range(3)
    ]
    clustered_locations = [
        (
            lat + rng.uniform(-0.2, 0.2) * DEGREES_PER_KM,
            lon + rng.uniform(-0.2, 0.2) * DEGREES_PER_KM,
        )
        for lat, lon in cluster_centers
        for _ in range(45)
    ]
    check(
        clustered_locations + [cluster_centers[0]] * 200,
        max_compared_points=max_compared_points,
    )


def test_supports_custom_ring_radius():
    rng = random.Random(4)
    check(
        [
            (rng.uniform(0, 3) * DEGREES_PER_KM, rng.uniform(0, 3) * DEGREES_PER_KM)
            for _ in range(200)
        ],
        100.0,
    )
