"""Tests that each data quality check detects its injected defect."""

import random
from itertools import groupby

import pytest
from pyspark.sql.types import StructType

from airlens.operators import monitoring
from airlens.operators.quality import (
    AcceptedValues,
    InRange,
    NotNull,
    Relationship,
    Unique,
    list_failures,
)
from airlens.operators.runs import find_consecutive_runs
from airlens.plans.audit import run_audit
from tests.builders import at, create_df, raw, reading, staged
from tests.compare import values


def test_each_rule_counts_its_failures_and_only_errors_fail_the_audit():
    rows = [reading(1, 0, no2=500.0), reading(1, 0, no2=501.0, calidad_am=None)]
    rows += [
        reading(None, 0, calidad_am=""),
        reading(None, 0, calidad_am=""),
        reading(2, 1),
    ]
    tables = {"live": raw(rows), "known": raw([reading(1, 0)])}
    warning_rule = InRange("live", "no2", 0, 500, severity="warn")
    rules = [
        warning_rule,
        NotNull("live", "objectid"),
        NotNull("live", "fecha_carg"),
        Unique("live", ("objectid", "fecha_carg")),
        AcceptedValues("live", "calidad_am", ("Limpio",)),
        Relationship("live", "objectid", parent="known"),
    ]
    result = run_audit(tables, rules)
    assert result.has_errors
    assert values(result.report, "kind", "n_failures", "status") == [
        ("accepted_values", 1, "error"),
        ("not_null", 0, "pass"),
        ("not_null", 2, "error"),
        ("range", 1, "warn"),
        ("relationship", 1, "error"),
        ("unique", 2, "error"),
    ]
    assert not run_audit(tables, [warning_rule]).has_errors
    failures = list_failures(tables, [warning_rule])
    assert values(failures, "station_id", "ts", "value") == [(1, at(0), 501)]


def test_missing_table_or_column_reports_error_without_blocking_other_rules():
    rules = [
        NotNull("live", "no2"),
        NotNull("live", "uv", severity="warn"),
        NotNull("gone", "id"),
    ]
    report = run_audit({"live": raw([reading(1, 0, no2=1.0)])}, rules).report
    assert values(report, "column_name", "n_failures", "status") == [
        ("id", None, "error"),
        ("no2", 0, "pass"),
        ("uv", None, "error"),
    ]


def test_freshness_thresholds_are_exclusive_and_empty_table_is_an_error():
    live = raw([reading(hours_old, 10 - hours_old) for hours_old in (-1, 2, 3, 6, 7)])
    report = monitoring.check_freshness({"live": live, "archive": raw([])}, at(10))
    assert values(report, "table_name", "station_id", "status") == [
        ("archive", None, "error"),
        ("live", -1, "pass"),
        ("live", 2, "pass"),
        ("live", 3, "warn"),
        ("live", 6, "warn"),
        ("live", 7, "error"),
        ("live", None, "pass"),
    ]


def test_only_gaps_longer_than_two_hours_are_reported():
    live = staged([reading(1, hour) for hour in (0.5, 2.5, 4.5001, 5, 11, 17.5)])
    assert values(monitoring.find_reporting_gaps(live), "gap_start", "status") == [
        (at(2.5), "warn"),
        (at(5), "warn"),
        (at(11), "error"),
    ]


@pytest.mark.parametrize("chance_of_change", [0.0, 0.004, 0.6])
def test_consecutive_runs_are_merged_across_partitions(setting, chance_of_change):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    rows, expected = [], []
    for key, size in {"busy": 3000, "quiet": 40, "single": 1}.items():
        states = ["a"]
        while len(states) < size:
            should_resample = rng.random() < chance_of_change
            states.append(
                rng.choice(["a", "b", None]) if should_resample else states[-1]
            )
        series = [
            {"key": key, "time": n // 3, "id": n, "state": s}
            for n, s in enumerate(states)
        ]
        runs = [list(run) for _, run in groupby(series, lambda row: row["state"])]
        next_times = [run[0]["time"] for run in runs[1:]] + [None]
        rows += series
        expected += [
            (
                key,
                n,
                run[0]["state"],
                run[0]["time"],
                run[-1]["time"],
                len(run),
                next_time,
            )
            for n, (run, next_time) in enumerate(zip(runs, next_times), start=1)
        ]
    rng.shuffle(rows)
    df = create_df(
        rows, StructType.fromDDL("key string, time int, id int, state string")
    )
    actual = find_consecutive_runs(df, "key", "time", "id", ["state"])
    assert values(actual, *actual.columns) == expected
