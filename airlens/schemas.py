"""Schemas for inputs and stored tables. Raw tables keep the feed's Spanish column names."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from airlens.standards import CORE_POLLUTANTS, POLLUTANTS

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def _fields(kind: DataType, *names: str) -> list[StructField]:
    return [StructField(name, kind) for name in names]


def _measure_fields(
    prefix: str, pollutants=POLLUTANTS, kind: DataType = DOUBLE
) -> list[StructField]:
    return _fields(kind, *(prefix + pollutant for pollutant in pollutants))


def _build_schema(*field_groups: Iterable[StructField]) -> StructType:
    return StructType([field for group in field_groups for field in group])


# Inputs

FEED_RECORD = _build_schema(
    _fields(LONG, "objectid"),
    _fields(STRING, "nombre", "direccion", "tipozona", "parametros", "mediciones"),
    _fields(DOUBLE, "so2", "no2", "o3", "co", "pm10", "pm25"),
    _fields(STRING, "tipoemisio"),
    _fields(TIMESTAMP, "fecha_carg"),
    _fields(STRING, "calidad_am", "fiwareid", "geo_shape", "geo_point_2d"),
)
FEED_KEY = ("objectid", "fecha_carg")
GEO_FIELDS = ("geo_shape", "geo_point_2d")

FEED_RESPONSES = _build_schema(
    _fields(LONG, "response_id"),
    _fields(TIMESTAMP, "fetched_at"),
    _fields(STRING, "feed", "body"),
)
# response_id is only unique within a feed. path is the landed file's path, if there is one.
RESPONSE_KEY = ("response_id", "feed", "path")
INCOMING_READINGS = _build_schema(
    _fields(LONG, "arrival_id"), _fields(TIMESTAMP, "received_at"), FEED_RECORD
)
TRIAL_READINGS = _build_schema(
    _fields(LONG, "id", "objectid"),
    _fields(TIMESTAMP, "fecha_carg"),
    _measure_fields(""),
)
PACKED_FILES = _build_schema(
    _fields(STRING, "file_name"), _fields(BinaryType(), "content")
)

STATION_ATTRIBUTES = (
    "nombre",
    "direccion",
    "tipozona",
    "tipoemisio",
    "fiwareid",
    *GEO_FIELDS,
)
STATION_CATALOG = _build_schema(
    _fields(LONG, "objectid"), _fields(STRING, *STATION_ATTRIBUTES)
)

_DELIVERY_FIELDS = _build_schema(
    _fields(LONG, "id_estacion"),
    _fields(TIMESTAMP, "fecha_hora_alerta"),
    _fields(STRING, "nombre_estacion", "ciudad", "parametro"),
    _fields(DOUBLE, "valor", "limite"),
)
DELIVERY_RECEIPTS = _build_schema(
    _fields(LONG, "receipt_id"), _fields(TIMESTAMP, "received_at"), _DELIVERY_FIELDS
)

# Raw tables

_INGESTION_FIELDS = _build_schema(
    _fields(LONG, "id"), _fields(TIMESTAMP, "ingested_at")
)
RAW_READINGS = _build_schema(_INGESTION_FIELDS, FEED_RECORD)
# source_id is the response_id or arrival_id that the reading was ingested from.
RAW_LIVE = _build_schema(RAW_READINGS, _fields(LONG, "source_id"))
RAW_ARCHIVE = _build_schema(
    _INGESTION_FIELDS,
    STATION_CATALOG,
    _fields(TIMESTAMP, "fecha_medicion"),
    _measure_fields(""),
)

# Rejected input and validation results

REJECTED_RESPONSES = _build_schema(
    _fields(LONG, "response_id"),
    _fields(STRING, "feed", "path"),
    _fields(TIMESTAMP, "fetched_at"),
    _fields(INT, "position"),
    _fields(STRING, "reason"),
)
SCREENED_FILES = _build_schema(
    _fields(STRING, "file_name", "status"), _fields(LONG, "n_rows")
)
BAD_CELLS = _build_schema(
    _fields(STRING, "file_name"),
    _fields(LONG, "line_no"),
    _fields(STRING, "column_name", "cell"),
)

# Marts

_STATION_FIELDS = _build_schema(
    _fields(LONG, "station_id"), _fields(STRING, "station_name")
)
_READING_FIELDS = _build_schema(
    _STATION_FIELDS, _fields(TIMESTAMP, "ts"), _measure_fields("")
)
_COUNT_FIELDS = _fields(LONG, "n_readings")

UNIFIED = _build_schema(
    _READING_FIELDS,
    _fields(STRING, "address", "zone_type", "emission_type", "device_id"),
    _fields(DOUBLE, "lat", "lon"),
    _fields(TIMESTAMP, "ingested_at"),
    _fields(STRING, "reported_quality", "city", "origin"),
)
HOURLY = _build_schema(
    _STATION_FIELDS,
    _fields(TIMESTAMP, "hour_ts"),
    _measure_fields("avg_"),
    _COUNT_FIELDS,
)
DAILY = _build_schema(
    _STATION_FIELDS,
    _fields(DATE, "day"),
    _measure_fields("avg_", CORE_POLLUTANTS),
    _fields(DOUBLE, "peak_no2", "peak_pm10"),
    _COUNT_FIELDS,
    _fields(STRING, "origin"),
)
WEEKLY = _build_schema(
    _STATION_FIELDS,
    _fields(TIMESTAMP, "week_start", "week_end"),
    _fields(INT, "week_no", "year"),
    _measure_fields("avg_"),
    _measure_fields("max_", CORE_POLLUTANTS),
    _measure_fields("min_", CORE_POLLUTANTS),
    _COUNT_FIELDS,
    _fields(LONG, "days_with_data"),
    _fields(STRING, "week_class"),
)
DETAIL = _build_schema(
    _STATION_FIELDS,
    _fields(TIMESTAMP, "ts", "hour_ts"),
    _fields(DATE, "day"),
    _fields(INT, "hour_of_day", "day_of_week"),
    _measure_fields(""),
    _fields(STRING, "reported_quality", "pm25_class", "no2_class"),
)
BASELINE = _build_schema(
    _STATION_FIELDS, _fields(INT, "hour_of_day"), _measure_fields("p75_"), _COUNT_FIELDS
)
ALERTS = _build_schema(
    _STATION_FIELDS,
    _fields(TIMESTAMP, "alert_ts"),
    _fields(STRING, "baseline_name"),
    _fields(INT, "hour_of_day"),
    _measure_fields("value_"),
    _measure_fields("limit_"),
    _measure_fields("alert_", kind=BOOLEAN),
)
RANKING = _build_schema(
    _STATION_FIELDS,
    _measure_fields("avg_"),
    _measure_fields("max_", CORE_POLLUTANTS),
    _COUNT_FIELDS,
    _fields(LONG, "rank_no2", "rank_pm10", "rank_pm25", "rank_so2", "rank_o3"),
    _fields(DOUBLE, "overall_rank"),
    _fields(STRING, "zone_class"),
)
STATIONS = _build_schema(
    _STATION_FIELDS,
    _fields(DOUBLE, "lat", "lon"),
    _fields(TIMESTAMP, "first_ts", "last_ts"),
    _COUNT_FIELDS,
    _fields(LONG, "days_active"),
)

# Notifications

LEDGER = _build_schema(
    _fields(LONG, "id"), _fields(TIMESTAMP, "fecha_envio"), _DELIVERY_FIELDS
)
LEDGER_KEY = ("id_estacion", "fecha_hora_alerta", "parametro")
FLAGGED_POLLUTANT = _build_schema(
    _STATION_FIELDS,
    _fields(TIMESTAMP, "alert_ts"),
    _fields(STRING, "pollutant"),
    _fields(DOUBLE, "value", "limit_value"),
)
OUTBOX = _build_schema(
    FLAGGED_POLLUTANT, _fields(STRING, "display_name", "unit", "message")
)
MESSAGE_KEY = ("station_id", "alert_ts", "pollutant")

# Streaming state

LIVE_HOURLY = _build_schema(
    HOURLY,
    _measure_fields("sum_"),
    _measure_fields("n_", kind=LONG),
    _fields(STRING, "stream_id"),
    _fields(LONG, "batch_id"),
)
LATEST_READING = _build_schema(_READING_FIELDS, _fields(LONG, "arrival_id"))
EVALUATED_READINGS = _build_schema(
    _fields(LONG, "objectid"), _fields(TIMESTAMP, "fecha_carg")
)
