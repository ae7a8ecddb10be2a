"""Tests for baselines, alerts and notifications, using hand-computed expected values."""

from airlens import schemas
from airlens.operators import alerts, notifications
from airlens.operators.baseline import (
    compute_percentile_baseline,
    compute_station_limits,
)
from airlens.standards import POLLUTANTS
from tests.builders import (
    at,
    make_delivery,
    create_df,
    make_baseline_row,
    reading,
    staged,
    station,
)
from tests.compare import to_records, values

UNIFORM_POLLUTANT_LEVELS = dict.fromkeys(POLLUTANTS, 10.0)


def judged(readings, baseline_rows=None, **options):
    rows = baseline_rows or [
        make_baseline_row(s, 0, **UNIFORM_POLLUTANT_LEVELS) for s in (1, 2)
    ]
    return alerts.detect_alerts(
        staged(readings), create_df(rows, schemas.BASELINE), **options
    )


def test_only_values_strictly_above_interpolated_percentile_trigger_alerts():
    history = [
        reading(1, 24 * day, no2=v)
        for day, v in enumerate([10.0, 20.0, 30.0, 40.0, None])
    ]
    live_df = staged([*history, reading(2, 0, no2=10.0)])
    baseline_df = compute_percentile_baseline(live_df)
    assert values(baseline_df, "p75_no2", "p75_co", "n_readings") == [
        (10.0, None, 1),
        (32.5, None, 5),
    ]
    alerts_df = alerts.detect_alerts(live_df, baseline_df)
    assert values(alerts_df, "value_no2", "alert_no2", "alert_co") == [
        (40.0, True, None)
    ]


def test_since_filters_out_older_readings():
    readings = [reading(1, 0, no2=11.0), reading(1, 24, no2=11.0)]
    assert values(judged(readings, since=at(24)), "alert_ts") == [at(24)]


def test_null_alert_flag_lowers_severity_unless_null_as_false():
    three_exceedances = UNIFORM_POLLUTANT_LEVELS | {
        "pm10": 11.0,
        "pm25": 11.0,
        "o3": 11.0,
    }
    alerts_df = judged(
        [
            reading(1, 0, **three_exceedances),
            reading(2, 0, **three_exceedances | {"co": None}),
        ]
    )
    classified_df = alerts.classify_alert_severity(alerts_df)
    assert values(classified_df, "station_id", "main_pollutant", "severity") == [
        (1, "PM2.5", 3),
        (2, "PM2.5", 1),
    ]
    assert values(
        alerts.classify_alert_severity(alerts_df, null_as_false=True), "severity"
    ) == [3, 3]


def test_get_latest_alerts_filters_by_station():
    alerts_df = judged(
        [reading(1, 0, no2=11.0), reading(1, 24, co=11.0), reading(2, 48, o3=11.0)]
    )
    assert values(
        alerts.get_latest_alerts(alerts_df, 1), "alert_ts", "main_pollutant"
    ) == [(at(24), "CO")]
    assert alerts.get_latest_alerts(alerts_df, 3).isEmpty()


def test_labels_round_half_up_to_one_decimal():
    alerts_df = judged(
        [reading(1, 0, no2=1041.25, co=1.0)],
        [make_baseline_row(1, 0, no2=-0.04, co=2.0)],
    )
    details_df = alerts.recent_alert_details(alerts_df, "Europe/Madrid")
    assert values(details_df, "local_time", "label_no2", "label_co") == [
        (at(1), "NO2: 1041.3 (lim: 0.0)", None)
    ]


def test_renamed_station_alerts_under_each_name_but_gets_one_message():
    alerts_df = judged(
        [reading(1, 0, co=3.0)],
        [make_baseline_row(1, 0, "Old", co=2.0), make_baseline_row(1, 0, co=1.5)],
    )
    assert values(alerts_df, "baseline_name") == ["Old", None]
    (message,) = to_records(
        notifications.get_unsent_messages(alerts_df, create_df([], schemas.LEDGER))
    )
    assert message["limit_value"] == 1.5
    assert all(
        part in message["message"]
        for part in ("Station 1", "CO", "mg/m³", "3.00", "1.50")
    )


def test_sent_message_suppresses_other_pollutants_unless_tracked_by_pollutant():
    alerts_df = judged([reading(1, 0, no2=11.0, pm10=11.0), reading(2, 0, o3=11.0)])
    ledger_df = create_df([make_delivery(1, 0, "no2")], schemas.LEDGER)
    assert values(
        notifications.get_pending_alerts(alerts_df, ledger_df), "station_id"
    ) == [2]
    undelivered_df = notifications.get_undelivered_pollutant_alerts(
        alerts_df, ledger_df
    )
    assert values(undelivered_df, "pollutant", "hidden") == [
        ("o3", False),
        ("pm10", True),
    ]
    assert values(
        notifications.get_unsent_messages(alerts_df, ledger_df), "pollutant"
    ) == ["o3"]
    by_pollutant_df = notifications.get_unsent_messages(
        alerts_df, ledger_df, by_pollutant=True
    )
    assert values(by_pollutant_df, "pollutant") == ["o3", "pm10"]


def test_default_limits_apply_only_to_stations_without_history():
    baseline_df = create_df(
        [make_baseline_row(1, 0, no2=10.0), make_baseline_row(1, 1, "New", no2=20.0)],
        schemas.BASELINE,
    )
    limits_df = compute_station_limits(
        baseline_df, create_df([station(1), station(2)], schemas.STATION_CATALOG)
    )
    assert values(limits_df, "station_id", "limit_no2", "limit_co", "is_default") == [
        (1, 15.0, None, False),
        (2, 25.0, 10.0, True),
    ]


def test_revisions_use_lowest_limit_across_station_names():
    old_baseline = [make_baseline_row(1, 0, no2=10.0, pm10=20.0, o3=1.0)]
    new_baseline = [
        make_baseline_row(1, 0, no2=15.0, pm10=20.0, o3=2.0),
        make_baseline_row(1, 0, "New", pm10=14.0),
    ]
    revisions_df = alerts.compute_alert_revisions(
        staged([reading(1, 0, no2=15.0, pm10=15.0, o3=15.0)]),
        create_df(old_baseline, schemas.BASELINE),
        create_df(new_baseline, schemas.BASELINE),
    )
    assert values(revisions_df, "pollutant", "change") == [
        ("no2", "withdrawn"),
        ("pm10", "raised"),
    ]
