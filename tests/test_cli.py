"""End-to-end test that runs the CLI commands in their typical order."""

import json
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from airlens import cli, schemas
from tests.builders import (
    make_delivery,
    make_feed_record,
    write_landing_file,
    reading,
    station,
    write_files,
    write_parquet,
)
from tests.compare import values


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    common_args = [
        "--warehouse",
        warehouse.root.uri,
        "--as-of",
        "2026-01-07T12:00",
        "--city",
        "Zulmera",
    ]
    return lambda *args: cli.main([*common_args, *map(str, args)])


def test_end_to_end_from_bootstrap_to_retention(run, warehouse, tmp_path, capsys):
    catalog_path = tmp_path / "catalog.parquet"
    feeds_dir = tmp_path / "feeds"
    write_parquet(catalog_path, [station(1)], schemas.STATION_CATALOG)
    archive_dir = write_files(tmp_path / "daily", {"1.csv": b"fecha;NO2\n1/1/2026;7,5"})
    hourly_csv = b"objectid,nombre,fecha_carg,no2\n1,Station 1,2026-01-04 10:00:00,10"
    backfill_dir = write_files(tmp_path / "hourly", {"a.csv": hourly_csv})
    feed_records = [
        make_feed_record(1, f"2026-01-0{day}T10:00:00Z", no2=day * 10) for day in (5, 6)
    ]
    write_files(
        feeds_dir / "north", {"1.json": json.dumps({"results": feed_records}).encode()}
    )

    assert (
        run(
            "bootstrap",
            "--archive",
            archive_dir,
            "--backfill",
            backfill_dir,
            "--catalog",
            catalog_path,
        )
        == 0
    )
    run("ingest-feed", "--responses", feeds_dir)
    run("publish")
    run("dispatch")
    assert capsys.readouterr().out == "2 readings stored\n1 messages dispatched\n"
    assert values(warehouse.ledger.read(), "valor", "limite", "ciudad") == [
        (60, 55, "Zulmera")
    ]
    run("show", "daily", "--station", 1, "--rows", 1)
    assert re.findall(r"2026-01-\d+", capsys.readouterr().out) == ["2026-01-06"]
    run("page", 1, "--catalog", catalog_path)
    assert "bad air" in capsys.readouterr().out
    assert run("check") == 0
    assert run("--as-of", datetime.now(UTC) + timedelta(hours=7), "check") == 1

    run("export", "--output", tmp_path / "export")
    exported = "".join(
        path.read_text() for path in Path(tmp_path, "export").rglob("*.json")
    )
    assert len(exported.splitlines()) == 3

    landing_dir = tmp_path / "arrivals"
    mislabelled = reading(1, "2026-01-07T10", no2=99.0, calidad_am="?")
    write_landing_file(landing_dir, [mislabelled], schemas.INCOMING_READINGS)
    run("stream", "alerts", "--landing", landing_dir)
    assert values(warehouse.raised.read(), "value_no2") == [99]
    run("merge", "--incoming", landing_dir)
    assert values(warehouse.marts.daily.read(), "avg_no2") == [7.5, 10, 50, 60, 99]
    assert run("check") == 1

    write_landing_file(
        tmp_path / "receipts", [make_delivery(1, 0, "o3")], schemas.DELIVERY_RECEIPTS
    )
    run("record", "--receipts", tmp_path / "receipts")
    assert values(warehouse.ledger.read(), "parametro") == ["no2", "o3"]
    capsys.readouterr()
    run("backlog", "--receipts", tmp_path / "receipts")
    assert "has reached 60.00" in capsys.readouterr().out
    run("expire", "--keep-days", 2)
    assert values(warehouse.cold.read(), "no2") == [50]
