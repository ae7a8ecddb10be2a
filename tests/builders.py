"""Test data builders. All stations, names and values are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlens import schemas
from airlens.operators.staging import stage_archive, stage_readings

AS_OF = datetime(2026, 1, 31, 12, 30, tzinfo=UTC)
START = datetime(2026, 1, 5)

_id_counter = count(1)


def at(value: str | float | datetime | None) -> datetime | None:
    """Convert an ISO string, or an offset in hours from Monday 2026-01-05, to a UTC timestamp."""
    if isinstance(value, str):
        return datetime.fromisoformat(value)
    return START + timedelta(hours=value) if isinstance(value, (int, float)) else value


def point(lat, lon) -> str:
    return json.dumps({"lat": lat, "lon": lon})


def station(station_id, **overrides) -> dict:
    return {
        "objectid": station_id,
        "nombre": f"Station {station_id}",
        "direccion": f"Street {station_id}",
        "tipozona": "Casco",
        "tipoemisio": "Viario",
        "fiwareid": f"EQ-{station_id}",
        "geo_shape": "{}",
        "geo_point_2d": point(12.0, -170.0),
        **overrides,
    }


def reading(station_id, event_time, **overrides) -> dict:
    """Build a row compatible with the live, backfill, archive and incoming schemas."""
    row_id = next(_id_counter)
    timestamp = at(event_time)
    return {
        **station(station_id),
        "id": row_id,
        "arrival_id": row_id,
        "ingested_at": timestamp or START,
        "received_at": timestamp or START,
        "fecha_carg": timestamp,
        "fecha_medicion": timestamp,
        "calidad_am": "Limpio",
        **overrides,
    }


def make_delivery(station_id, alert_time, pollutant, **overrides) -> dict:
    """Build a row compatible with both the ledger and delivery receipt schemas."""
    row_id = next(_id_counter)
    return {
        "id": row_id,
        "receipt_id": row_id,
        "fecha_envio": START,
        "received_at": START,
        "id_estacion": station_id,
        "fecha_hora_alerta": at(alert_time),
        "parametro": pollutant,
        **overrides,
    }


def make_feed_record(
    station_id=1, time="2026-01-05T10:00:00Z", without=(), **overrides
) -> dict:
    record = {
        **station(station_id, geo_shape={}, geo_point_2d={"lat": 12.0, "lon": -170.5}),
        "calidad_am": "Limpio",
        "fecha_carg": time,
        **overrides,
    }
    return {name: value for name, value in record.items() if name not in without}


def make_response(response_id, body, fetched_at=0, feed="north") -> dict:
    """Build a feed response row. A list ``body`` is serialized as a valid JSON results payload."""
    payload = json.dumps({"results": body}) if isinstance(body, list) else body
    return {
        "response_id": response_id,
        "fetched_at": at(fetched_at),
        "feed": feed,
        "body": payload,
    }


def make_baseline_row(station_id, hour_of_day, name=None, **p75_levels) -> dict:
    """Build a baseline row with a ``p75_<pollutant>`` column for each given pollutant."""
    row = {"station_id": station_id, "station_name": name, "hour_of_day": hour_of_day}
    return row | {f"p75_{pollutant}": level for pollutant, level in p75_levels.items()}


def make_file_rows(files: dict[str, bytes]) -> list[dict]:
    return [{"file_name": name, "content": content} for name, content in files.items()]


def create_df(rows: list[dict], schema: StructType) -> DataFrame:
    return SparkSession.active().createDataFrame(_to_arrow_table(rows, schema), schema)


def raw(rows: list[dict]) -> DataFrame:
    return create_df(rows, schemas.RAW_READINGS)


def staged(rows: list[dict]) -> DataFrame:
    return stage_readings(raw(rows))


def create_staged_archive_df(rows: list[dict]) -> DataFrame:
    return stage_archive(create_df(rows, schemas.RAW_ARCHIVE))


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir(parents=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def write_landing_file(directory: Path, rows: list[dict], schema: StructType) -> None:
    """Write a Parquet file to a landing directory with a later mtime than the existing files."""
    directory.mkdir(exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / f"{file_index:03}.parquet"
    write_parquet(path, rows, schema)
    os.utime(path, (AS_OF.timestamp() + file_index,) * 2)


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
