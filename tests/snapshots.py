"""Snapshot test data. All values, including the malformed text, are synthetic."""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from airlens import schemas
from airlens.standards import POLLUTANTS
from tests.builders import (
    at,
    make_delivery,
    make_feed_record,
    make_file_rows,
    point,
    reading,
    make_response,
    station,
    write_parquet,
)

SCHEMAS = {
    "station_catalog": schemas.STATION_CATALOG,
    "live_readings": schemas.RAW_READINGS,
    "backfill_readings": schemas.RAW_READINGS,
    "archive_readings": schemas.RAW_ARCHIVE,
    "incoming_readings": schemas.INCOMING_READINGS,
    "alert_ledger": schemas.LEDGER,
    "delivery_receipts": schemas.DELIVERY_RECEIPTS,
    "feed_responses": schemas.FEED_RESPONSES,
    "archive_files": schemas.PACKED_FILES,
    "backfill_files": schemas.PACKED_FILES,
}

# (feed record, expected validation error) pairs.
RECORD_VALIDATION_CASES = [
    (make_feed_record(), None),
    (make_feed_record("12", no2="1.5", pm10=3, pm25=None, o3=1e2, co="-.5e1"), None),
    (make_feed_record(13.0, nombre="", time="2026-01-05T11:00:00.25+01:00"), None),
    (make_feed_record(2**63 - 1, nombre="😀" * 255, time="2026-01-05T10:00"), None),
    (
        make_feed_record(
            14, geo_shape={"any": [1, None, {"ñ": "\n"}]}, mediciones='"{\\'
        ),
        None,
    ),
    (None, "not_object"),
    (7, "not_object"),
    ("{}", "not_object"),
    ([make_feed_record()], "not_object"),
    (make_feed_record(NO2=1), "unknown_field"),
    (make_feed_record(wind=None, without=["nombre"]), "unknown_field"),
    ({}, "missing_field"),
    (make_feed_record(calidad_am=None, direccion=5), "missing_field"),
    (make_feed_record(1.5), "bad_type"),
    (make_feed_record(True), "bad_type"),
    (make_feed_record(2**63), "bad_type"),
    (make_feed_record(no2="1,5"), "bad_type"),
    (make_feed_record(no2="1f"), "bad_type"),
    (make_feed_record(no2=""), "bad_type"),
    (make_feed_record(no2="NaN"), "bad_type"),
    (make_feed_record(no2=False), "bad_type"),
    (make_feed_record(no2=[1]), "bad_type"),
    (make_feed_record(direccion=57, nombre="x" * 256), "bad_type"),
    (make_feed_record(geo_shape="{}"), "bad_type"),
    (make_feed_record(geo_point_2d=[1, 2]), "bad_type"),
    (make_feed_record(time=20260105), "bad_type"),
    (make_feed_record(nombre="x" * 256, time="never"), "too_long"),
    (make_feed_record(tipozona="x" * 101), "too_long"),
    (make_feed_record(time="2026-02-30T10:00:00Z"), "bad_time"),
    (make_feed_record(time="2026-01-05T25:00:00"), "bad_time"),
    (make_feed_record(time="2026-01-05"), "bad_time"),
    (make_feed_record(time="2026-01-05T10:00:00Z\n"), "bad_time"),
    (make_feed_record(time=""), "bad_time"),
]

_VALID_BODY = json.dumps(
    {"results": [make_feed_record(3, "2026-01-31T13:00:00Z", no2=900)]}, indent=2
)
# (response body, expected outcome) pairs.
RESPONSE_BODY_CASES = [
    (None, "unreadable"),
    ("", "unreadable"),
    ("null", "unreadable"),
    ("<html>down</html>", "unreadable"),
    (_VALID_BODY[:-1], "unreadable"),
    (_VALID_BODY + "}", "unreadable"),
    (_VALID_BODY + "]", "unreadable"),
    (_VALID_BODY + ", {}", "unreadable"),
    (_VALID_BODY + _VALID_BODY, "unreadable"),
    (f"[{_VALID_BODY}]", "unreadable"),
    ("{'results': []}", "unreadable"),
    ("{}", "empty"),
    ('{"results": null}', "empty"),
    ('{"results": []}', "empty"),
    ('{"results": "[1]"}', "empty"),
    ('{"results": {"0": 1}}', "empty"),
    ('{"Results": [1]}', "empty"),
    (f" \n{_VALID_BODY}\n", "accepted"),
    (
        _VALID_BODY.replace('"objectid": 3', '"objectid": "x", "objectid": 5'),
        "accepted",
    ),
    (json.dumps({"results": [make_feed_record(4), 7]}), "rejected"),
]

# Archive file name -> (content, expected status), assuming a catalog of stations 1 to 12.
ARCHIVE_STATUS_CASES = {
    "1.csv": (
        "FECHA;PM2.5 (µg/m³);NO;NO2;Ozono;Veloc.\n01/02/2024;7,5;x;21; ;y\n",
        "loaded",
    ),
    "01.csv": (
        "NO2;Fecha;PM2,5\r\n-3;1/2/2024\r\n\r\n4;31/02/2024;1\r\n5;1/2/2024;2",
        "loaded",
    ),
    "2.csv": (
        "fecha;NO2 corregido;pm10\n30/1/2026;1;2\n2/2/24;1\n 3/2/2024;1\nTotal;9",
        "loaded",
    ),
    "3.CSV": ("fecha\n1/1/2024", "ignored"),
    "notes a+b%.txt": ("fecha", "ignored"),
    "3_copy.csv": ("fecha\n1/1/2024", "bad_name"),
    "3.5.csv": ("fecha\n1/1/2024", "bad_name"),
    "99.csv": ("", "unknown_station"),
    f"{'9' * 30}.csv": ("fecha\n1/1/2024", "unknown_station"),
    "4.csv": ("", "no_date_column"),
    "5.csv": ("\nfecha\n1/1/2024", "no_date_column"),
    "6.csv": ("fecha;NO2;NO2 max\n1/1/2024;x;2", "ambiguous_header"),
    "7.csv": ("fecha;NO2\n1/1/2024;1;", "bad_cell"),
    "8.csv": ("fecha;NO2\n1/1/2024;1\nTotal;avería", "bad_cell"),
    "9.csv": ("fecha;NO2\n1/1/2024;1.5", "bad_cell"),
    "10.csv": ("fecha;NO2\n1/1/2024;1\x85", "bad_cell"),
    "11.csv": ("fecha;NO2", "no_rows"),
    "12.csv": ("fecha;NO2\n1/1/2024 10:00;1\n1/1/0000;2\n", "no_rows"),
}
ARCHIVE_FILES = {
    name: text.encode("latin-1") for name, (text, _) in ARCHIVE_STATUS_CASES.items()
}

BACKFILL_FILES = {
    "b.csv": (
        b"no2,fecha_carg,objectid,extra\n"
        b"99,2026-01-30T11:00:00+01:00,1\n"
        b"5,2026-01-30 11:00:00,1.0,x,surplus\n"
        b"6,2026-01-30T11:00:00Z,1\n"
    ),
    "a.csv": (
        '\ufeffobjectid,"nombre",fecha_carg,no2,geo_point_2d\r\n'
        '1,"Plaza ""Ñ"", 3\\",2026-01-30T10:00:00Z,1.5,"{""lat"": 1, ""lon"": 2}"\r\n'
        "\r\n"
        '2, ,2026-01-30 10:00,s/d,"{""lat"": 1, ""lon"""\r\n'
        'E3,"",2026-01-30T10:00:00,1e1,{} x\r\n'
        "4, padded ,pending\r\n"
        "4, padded ,pending\r\n"
        ",,,,"
    ).encode(),
    "c.csv": b"objectid,nombre\n5,stray \xff byte",
    "d.csv": b"",
    "e.csv.bak": b"objectid\n6",
}


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables as a snapshot and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case tables for a small station network, with rows skewed toward one station.

    Timestamps cover the end of DST, the year boundary and the start of every trailing period.
    """
    rng = random.Random(7)
    start_times = [
        "2025-10-25T20:00",
        "2025-11-02T08:00",
        "2025-12-31T18:00",
        "2026-01-24T08:00",
    ]
    hours = [at(start) + timedelta(hours=h) for start in start_times for h in range(20)]
    hours += [at("2026-01-30T08:00") + timedelta(hours=h) for h in range(32)]
    station_names = {
        2: ["Río", "Río", "río ", "😀", "￮"],
        3: ["Shared"],
        4: ["Shared", ""],
    }
    geo_points = {
        5: ["{}", "not json", '{"lat": 12.50, "lon"'],
        6: [
            '{"lon": "-170.00", "alt": 3, "lat": 12.010}',
            '{"lat": null, "lon": 1e-5}',
        ],
    }
    edge_values = [
        None,
        None,
        math.nan,
        math.inf,
        -math.inf,
        -999.0,
        -0.04,
        0.0,
        5.0,
        15.0,
        25.0,
    ]

    def make_row(station_id, ts, **fields):
        max_value = 900 if station_id == 3 else 30
        for pollutant in POLLUTANTS:
            value = None if station_id == 7 else round(rng.uniform(0, max_value), 2)
            fields[pollutant] = (
                rng.choice(edge_values) if value and rng.random() < 0.12 else value
            )
        if station_id in station_names:
            fields.setdefault("nombre", rng.choice(station_names[station_id]))
        geo_point = rng.choice(
            geo_points.get(station_id, [point(12, -170 + (station_id or 0) / 60)])
        )
        quality = rng.choice(["Limpio", "Limpio", "Cargado", "limpio", ""])
        return reading(
            station_id, ts, geo_point_2d=geo_point, calidad_am=quality, **fields
        )

    live = [
        make_row(s, hour) for s in range(1, 8) for hour in hours if rng.random() < 0.85
    ]
    live += [
        make_row(
            1,
            rng.choice(hours[-30:])
            + timedelta(microseconds=rng.randrange(1, 3600 * 10**6)),
        )
        for _ in range(700)
    ]
    backfill = [
        make_row(rng.choice([None, 1, 2, 8]), rng.choice([None, *hours]), nombre=name)
        for name in [None, "Modelled", "Station 1"] * 120
    ]
    days = [at("2024-10-01") + timedelta(days=d) for d in range(488)]
    archive = [make_row(1, day) for day in days if rng.random() < 0.95]
    archive += [
        make_row(rng.choice([1, 2, 9]), rng.choice(days[-40:]), nombre=None)
        for _ in range(40)
    ]
    incoming_hours = [*hours, at("2026-02-02T00:00")]
    incoming = [
        make_row(rng.choice([1, 2, 8, 10]), rng.choice(incoming_hours))
        for _ in range(400)
    ]

    message_keys = {
        (r["objectid"], r["fecha_carg"], rng.choice([*POLLUTANTS, "NO2"])): None
        for r in rng.choices(live, k=400)
    }
    receipts = [
        make_delivery(*key, limite=rng.random())
        for key in rng.choices(list(message_keys), k=300)
    ]
    receipts += [
        make_delivery(None, 1, "no2"),
        make_delivery(1, None, "no2"),
        make_delivery(1, 1, None),
    ]

    bodies = [[record] for record, _ in RECORD_VALIDATION_CASES] + [
        body for body, _ in RESPONSE_BODY_CASES
    ]
    existing_ts = f"{live[0]['fecha_carg']:%FT%T}"
    bodies.append(
        [
            make_feed_record(1, existing_ts),
            make_feed_record(20, no2=1),
            make_feed_record(20, no2=2),
        ]
    )
    return {
        "station_catalog": [station(s) for s in range(1, 13)],
        "live_readings": live,
        "backfill_readings": backfill,
        "archive_readings": archive,
        "incoming_readings": incoming + incoming[:20],
        "alert_ledger": [make_delivery(*key) for key in list(message_keys)[:200]],
        "delivery_receipts": receipts + receipts[-20:],
        "feed_responses": [
            make_response(i, body, i // 2) for i, body in enumerate(bodies)
        ],
        "archive_files": make_file_rows(ARCHIVE_FILES),
        "backfill_files": make_file_rows(BACKFILL_FILES),
    }
