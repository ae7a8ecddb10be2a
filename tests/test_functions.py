import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airlens.functions import geo, numbers, parsing, times
from tests.builders import at, create_df
from tests.compare import to_records


def evaluate(function, inputs, data_type="string"):
    rows = [{"n": n, "x": x} for n, x in enumerate(inputs)]
    df = create_df(rows, StructType.fromDDL(f"n int, x {data_type}"))
    results = to_records(df.select("n", function(col("x")).alias("y")))
    return [row["y"] for row in sorted(results, key=lambda row: row["n"])]


def check(function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(function, cases, data_type))) == cases


def rounded(_):
    return numbers.round_half_up("x")


def test_round_half_up_rounds_ties_away_from_zero():
    cases = {
        (0.01 + 0.06) / 2: 0.04,
        2.675: 2.68,
        -1.005: -1.01,
        1.0049: 1.0,
        1e300: 1e300,
    }
    check(rounded, cases | {123456789.125: 123456789.13, None: None}, "double")


def test_round_half_up_does_not_return_negative_zero():
    assert math.copysign(1, evaluate(rounded, [-0.001], "double")[0]) == 1


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(-99900, 999900), min_size=1, max_size=8), min_size=40)
)
def test_rounded_means_match_exact_decimal_arithmetic(groups):
    means = [sum(cents / 100 for cents in group) / len(group) for group in groups]
    expected_cents = [
        (Decimal(sum(group)) / len(group)).quantize(1, ROUND_HALF_UP)
        for group in groups
    ]
    assert evaluate(rounded, means, "double") == [
        float(cents / 100) for cents in expected_cents
    ]


def test_nan_and_infinity_become_null():
    inputs = [math.nan, math.inf, -math.inf, -999.0]
    assert evaluate(lambda _: numbers.finite_or_null("x"), inputs, "double") == [
        None,
        None,
        None,
        -999.0,
    ]


def test_format_fixed_point_pads_decimal_places():
    cases = {1234.5: "1234.50", 0.2: "0.20", -3.0: "-3.00"}
    check(lambda x: numbers.format_fixed_point(x, 2), cases, "double")


def test_number_parsing_is_strict():
    invalid_cases = dict.fromkeys(["1,5", "1f", "0x10", "NaN", "inf", "1e999", "", "-"])
    check(parsing.parse_number, {"1.5": 1.5, "-.5": -0.5, "2e1": 20.0, **invalid_cases})
    integer_cases = {
        "12": 12,
        "12.0": 12,
        "1.2e1": 12,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    check(
        parsing.parse_whole_number,
        integer_cases | {"1.5": None, str(2**63): None} | invalid_cases,
    )


def test_parse_whole_number_checks_exact_digits_without_rounding():
    invalid_cases = dict.fromkeys(
        ["1e-30", "12.0000000000000000001", "1205e-2", "-0.5", "1e400"]
    )
    integer_cases = {
        "1200e-2": 12,
        "0.0e-40": 0,
        "-.5E1": -5,
        " 7. ": 7,
        "12." + "0" * 50: 12,
    }
    check(parsing.parse_whole_number, invalid_cases | integer_cases)


def test_parse_instant_accepts_basic_and_hour_only_iso_formats_but_rejects_mixed():
    equivalent_inputs = [
        "20260105T100000Z",
        "20260105T1000",
        "20260105T1130+0130",
        "2026-01-05T10Z",
    ]
    check(
        parsing.parse_instant,
        dict.fromkeys([*equivalent_inputs, "2026-01-05T10", "20260105T08-02"], at(10)),
    )
    check(parsing.parse_instant, {"20260105T100001,25": at("2026-01-05T10:00:01.25")})
    invalid_inputs = [
        "2026-01-05T1000",
        "20260105T10:00",
        "202601-05T10",
        "20260230T10",
        "20260105T100",
    ]
    check(parsing.parse_instant, dict.fromkeys(invalid_inputs))


def test_parse_instant_defaults_to_utc_without_offset():
    equivalent_times = [
        "10:00:00",
        "10:00",
        "10:00Z",
        "11:00:00+01:00",
        "06:30:00-0330",
        "12:00:00,000+02",
    ]
    check(
        parsing.parse_instant,
        {f"2026-01-05T{time_str}": at(10) for time_str in equivalent_times},
    )
    invalid_inputs = [
        "2026",
        "2026-01-05 10:00:00",
        "2025-02-29T10:00:00",
        "2026-01-05T10:00:00 CET",
    ]
    check(parsing.parse_instant, dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize(
    ("function", "moment", "expected"),
    [
        (times.hour_start, "1969-12-31T23:59:59.5", at("1969-12-31T23:00")),
        (times.hour_of_day, "1969-12-31T23:59:59.5", 23),
        (times.utc_day, "2026-01-01T00:00", date(2026, 1, 1)),
        (times.week_start, "2026-01-04T23:59", at("2025-12-29")),
    ],
)
def test_calendar_functions_use_utc(function, moment, expected):
    assert evaluate(function, [at(moment)], "timestamp") == [expected]


def test_local_time_repeats_an_hour_when_dst_ends():
    instants = [at("2024-10-27T00:30"), at("2024-10-27T01:30")]
    local_times = evaluate(
        lambda ts: times.to_local_time(ts, "Europe/Madrid"), instants, "timestamp"
    )
    assert local_times == [at("2024-10-27T02:30")] * 2


def test_day_first_text_preserves_time_in_session_timezone_dst_gap():
    check(
        times.day_first_text,
        {at("2026-03-08T02:30:59"): "08/03/2026 02:30"},
        "timestamp_ntz",
    )


def test_extracts_coordinates_as_numbers_and_raw_text():
    cases = {
        '{"lat": 12.50, "lon": -170}': (12.5, "12.50"),
        '{"lon":-170,"lat":-0.00001}': (-0.00001, "-0.00001"),
        '{"note": "lat 5\\"", "in": {"lat": 1}, "lat": 2E1}': (20.0, "2E1"),
        '{"lat": "12.50"}': (12.5, "12.50"),
        '{"lat": "north"}': (None, "north"),
        '{"lat": null}': (None, None),
        '{"lat": 012}': (None, None),
        '{"lat": 1, "lon"': (None, None),
        "{}": (None, None),
    }
    as_numbers = evaluate(lambda point: geo.extract_coordinate(point, "lat"), cases)
    as_text = evaluate(lambda point: geo.extract_coordinate_text(point, "lat"), cases)
    assert list(zip(as_numbers, as_text)) == list(cases.values())
