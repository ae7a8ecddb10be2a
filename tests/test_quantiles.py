"""Test exact quantiles against NumPy and approximate quantiles against their rank error bounds."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.types import StructType

from airlens.operators.baseline import compute_baseline_from_sources
from airlens.operators.quantiles import exact_quantiles
from airlens.plans.marts import MartViews
from airlens.queries import marts, marts_sql, reports
from airlens.sources.snapshot import Snapshot
from airlens.standards import POLLUTANTS
from tests.builders import AS_OF, create_df
from tests.compare import assert_same_rows, to_records, run_sql


@pytest.mark.parametrize(
    ("quantile", "max_sorted_rows"),
    [(0.75, 10**6), (0.75, 50), (0.0, 50), (0.5, 0), (1.0, 50)],
)
def test_quantiles_are_exact_for_small_and_large_groups(quantile, max_sorted_rows):
    rng = random.Random(1)
    sizes = {"hot": 20_000, None: 1_001, "edge": 51, "small": 4, "single": 1}
    rows = [
        {
            "key": key,
            "smooth": rng.lognormvariate(0, 2),
            "coarse": float(rng.randrange(4)),
            "sparse": rng.random() if rng.random() < 0.001 else None,
        }
        for key, size in sizes.items()
        for _ in range(size)
    ]
    columns = ["smooth", "coarse", "sparse"]
    schema = StructType.fromDDL(
        "key string, smooth double, coarse double, sparse double"
    )

    def compute_expected(key, column):
        non_null = [
            row[column] for row in rows if row["key"] == key and row[column] is not None
        ]
        return float(np.quantile(non_null, quantile)) if non_null else None

    actual = exact_quantiles(
        create_df(rows, schema),
        ["key"],
        columns,
        quantile,
        max_sorted_rows=max_sorted_rows,
    )
    assert_same_rows(
        actual,
        [
            {"key": k, "n_rows": n} | {c: compute_expected(k, c) for c in columns}
            for k, n in sizes.items()
        ],
    )


def test_baseline_matches_sql_when_skewed_groups_are_split_across_tasks(spark, awkward):
    views = MartViews(Snapshot(spark, awkward), AS_OF)
    baseline = compute_baseline_from_sources(
        views.live, views.backfill, max_sorted_rows=4
    )
    expected = run_sql(marts_sql.PERCENTILE_BASELINE, awkward)
    assert_same_rows(baseline.levels, expected)
    assert baseline.max_rows >= expected.num_rows


def _is_within_rank_tolerance(estimate, sorted_values, quantile):
    n = len(sorted_values)
    min_rank = max(1, math.floor((quantile - 0.01) * n))
    max_rank = min(n, math.ceil((quantile + 0.01) * n) + 1)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def _group_readings_by(snapshot_dir, key):
    groups = defaultdict(list)
    for row in to_records(run_sql(marts_sql.UNIFY_READINGS, snapshot_dir)):
        for pollutant in POLLUTANTS:
            if row[pollutant] is not None:
                groups[(*key(row), pollutant)].append(row)
    return groups


def test_approximate_baseline_is_within_rank_tolerance(spark, any_snapshot):
    groups = _group_readings_by(
        any_snapshot,
        lambda row: (row["station_id"], row["station_name"], row["ts"].hour),
    )
    for row in to_records(marts.approx_percentile_baseline(spark, any_snapshot)):
        *key, n_values, p75 = row.values()
        sorted_values = sorted(
            reading[row["pollutant"]] for reading in groups.pop(tuple(key))
        )
        assert n_values == len(sorted_values)
        assert _is_within_rank_tolerance(p75, sorted_values, 0.75)
    assert not groups


def test_network_profile_is_within_error_bounds(spark, any_snapshot):
    groups = _group_readings_by(any_snapshot, lambda reading: (reading["ts"].date(),))
    for row in to_records(reports.approx_daily_network_profile(spark, any_snapshot)):
        readings = groups.pop((row["day"], row["pollutant"]))
        sorted_values = sorted(reading[row["pollutant"]] for reading in readings)
        station_ids = {reading["station_id"] for reading in readings} - {None}
        assert row["n_values"] == len(sorted_values)
        assert row["n_stations"] == pytest.approx(len(station_ids), rel=0.05, abs=2)
        assert _is_within_rank_tolerance(row["p50"], sorted_values, 0.5)
        assert _is_within_rank_tolerance(row["p95"], sorted_values, 0.95)
    assert not groups
