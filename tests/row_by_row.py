"""Row-by-row, pure-Python reference implementation of the loaders, used to verify Spark output."""

import csv
import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal, InvalidOperation
from itertools import groupby

from airlens.schemas import FEED_RECORD, GEO_FIELDS, STATION_ATTRIBUTES
from airlens.standards import POLLUTANTS

FIELDS = FEED_RECORD.names
OPTIONAL_FIELDS = {"parametros", "mediciones", *POLLUTANTS}
MAX_FIELD_LENGTHS = {
    "nombre": 255,
    "fiwareid": 255,
    "tipozona": 100,
    "tipoemisio": 100,
    "calidad_am": 100,
}


def normalize_json_fields(rows: list[dict]) -> list[dict]:
    """Return the rows with geo fields normalized so that equivalent JSON compares equal."""

    def normalize_json(text):
        return text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)

    return [
        row | {name: normalize_json(row[name]) for name in GEO_FIELDS} for row in rows
    ]


def _parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except (TypeError, ValueError):
        return None


def _parse_float(value):
    try:
        number = float(value) if type(value) in (int, float, str) else math.nan
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def _parse_int(value):
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        return None
    is_int64 = (
        number.is_finite() and number == int(number) and -(2**63) <= number < 2**63
    )
    return int(number) if is_int64 else None


def _parse_timestamp(text, separators):
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    if len(text) < 16 or text[10] not in separators:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _cast_field(name, value):
    if name == "objectid":
        return _parse_int(value)
    if name in POLLUTANTS:
        return _parse_float(value)
    if name in GEO_FIELDS:
        return json.dumps(value) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def record_error(record):
    if not isinstance(record, dict):
        return "not_object"
    if set(record) - set(FIELDS):
        return "unknown_field"
    if any(record.get(name) is None for name in set(FIELDS) - OPTIONAL_FIELDS):
        return "missing_field"
    if any(
        value is not None and _cast_field(name, value) is None
        for name, value in record.items()
    ):
        return "bad_type"
    if any(
        len(record[name]) > max_length for name, max_length in MAX_FIELD_LENGTHS.items()
    ):
        return "too_long"
    return None if _parse_timestamp(record["fecha_carg"], "T") else "bad_time"


def _parse_response_records(response):
    """Return the records in a response, or None if its body is not a valid JSON object."""
    (payload,) = _parse_json(response["body"]) or [None]
    if not isinstance(payload, dict):
        return None
    return payload["results"] if isinstance(payload.get("results"), list) else []


def record_verdicts(responses):
    return [
        {
            "response_id": response["response_id"],
            "position": position,
            "error": error,
            "accepted": not any(errors),
        }
        for response in responses
        for errors in [list(map(record_error, _parse_response_records(response) or []))]
        for position, error in enumerate(errors)
    ]


def response_outcomes(responses):
    rows = []
    for response in responses:
        records = _parse_response_records(response)
        n_invalid = sum(record_error(record) is not None for record in records or [])
        if records:
            outcome = "rejected" if n_invalid else "accepted"
        else:
            outcome = "unreadable" if records is None else "empty"
        row = {name: response[name] for name in ("response_id", "feed", "fetched_at")}
        rows.append(
            row
            | {"outcome": outcome, "n_records": len(records or []), "n_bad": n_invalid}
        )
    return rows


def feed_outages(responses):
    polls = sorted(
        response_outcomes(responses),
        key=lambda p: (p["feed"], p["fetched_at"], p["response_id"]),
    )
    outages = []
    for feed, feed_polls in groupby(polls, lambda poll: poll["feed"]):
        runs = [
            (failed, [poll["fetched_at"] for poll in run])
            for failed, run in groupby(
                feed_polls, lambda poll: poll["outcome"] != "accepted"
            )
        ]
        for (failed, times), (_, next_times) in zip(runs, [*runs[1:], (False, [None])]):
            if failed and times[-1] - times[0] > timedelta(hours=2):
                outage = {
                    "feed": feed,
                    "first_failed_at": times[0],
                    "last_failed_at": times[-1],
                }
                outages.append(
                    outage | {"n_failed": len(times), "recovered_at": next_times[0]}
                )
    return outages


def ingest_responses(responses, existing_rows):
    seen_keys = {(row["objectid"], row["fecha_carg"]) for row in existing_rows}
    rows = []
    for response in sorted(responses, key=lambda r: r["response_id"]):
        records = _parse_response_records(response) or []
        for record in [] if any(map(record_error, records)) else records:
            row = {name: _cast_field(name, record.get(name)) for name in FIELDS}
            row["fecha_carg"] = _parse_timestamp(row["fecha_carg"], "T")
            row |= {
                "response_id": response["response_id"],
                "ingested_at": response["fetched_at"],
            }
            if (row["objectid"], row["fecha_carg"]) not in seen_keys:
                seen_keys.add((row["objectid"], row["fecha_carg"]))
                rows.append(row)
    return rows


def _decode_lines(file, charset):
    return (
        re.split(r"\r?\n", file["content"].decode(charset, "replace"))
        if file["content"]
        else []
    )


def _map_header_to_column(header):
    text = header.lower()
    matches = {
        "fecha_medicion": "fecha" in text,
        "pm25": "pm2.5" in text or "pm2,5" in text,
        "pm10": "pm10" in text,
        "so2": "so2" in text,
        "co": "co" in text and "veloc" not in text,
        "no2": "no2" in text,
        "o3": "ozono" in text or "o3" in text,
    }
    return next((column for column, matched in matches.items() if matched), None)


def parse_archive_headers(files):
    return [
        {
            "file_name": file["file_name"],
            "position": i,
            "header": cell,
            "target": _map_header_to_column(cell),
        }
        for file in files
        for line in _decode_lines(file, "latin-1")[:1]
        for i, cell in enumerate(line.split(";"))
    ]


def _parse_archive_file(file, stations):
    stem, dot, suffix = file["file_name"].rpartition(".")
    header, *lines = [line.split(";") for line in _decode_lines(file, "latin-1")] or [
        []
    ]
    target_columns = list(map(_map_header_to_column, header))
    if dot + suffix != ".csv":
        return "ignored", []
    if not (stem.isascii() and stem.isdigit()):
        return "bad_name", []
    if int(stem) not in stations:
        return "unknown_station", []
    if "fecha_medicion" not in target_columns:
        return "no_date_column", []
    if any(column and target_columns.count(column) > 1 for column in target_columns):
        return "ambiguous_header", []
    rows = []
    for line in lines:
        cells = dict(zip(target_columns, line))
        measurements = {name: cells.get(name, "") for name in POLLUTANTS}
        is_parseable = all(
            re.fullmatch(r" ?|-?[0-9]+(,[0-9]+)?", cell)
            for cell in measurements.values()
        )
        if len(line) > len(header) or not is_parseable:
            return "bad_cell", []
        date_match = re.fullmatch(
            r"(\d{1,2})/(\d{1,2})/(\d{4})", cells.get("fecha_medicion", "")
        )
        try:
            measurement_date = datetime(*map(int, reversed(date_match.groups())))
        except (AttributeError, ValueError):
            continue
        row = {
            name: stations[int(stem)][name]
            for name in ("objectid", *STATION_ATTRIBUTES)
        }
        row |= {
            name: _parse_float(cell.replace(",", "."))
            for name, cell in measurements.items()
        }
        rows.append(row | {"fecha_medicion": measurement_date})
    return ("loaded" if rows else "no_rows"), rows


def load_archive(files, catalog):
    """Return the load status of each file and the loaded rows, in load order."""
    stations = {row["objectid"]: row for row in catalog}
    file_statuses, loaded_rows = [], []
    for file in sorted(files, key=lambda f: f["file_name"]):
        status, rows = _parse_archive_file(file, stations)
        file_statuses.append(
            {"file_name": file["file_name"], "status": status, "n_rows": len(rows)}
        )
        loaded_rows += rows
    return file_statuses, loaded_rows


def _parse_backfill_cell(name, cell):
    if name == "fecha_carg":
        return _parse_timestamp(cell, "T ")
    if name in GEO_FIELDS:
        return cell if _parse_json(cell) else None
    return _cast_field(name, cell)


def load_backfill(files):
    """Return the cells that fail to parse and the deduplicated rows, in load order."""
    invalid_cells = []
    loaded_rows = []
    seen_keys = set()
    for file in sorted(files, key=lambda f: f["file_name"]):
        lines = (
            _decode_lines(file, "utf-8-sig")
            if file["file_name"].endswith(".csv")
            else []
        )
        for line_no, line in enumerate(lines[1:], start=2):
            if not line.strip():
                continue
            cells = dict(zip(*(next(csv.reader([text])) for text in (lines[0], line))))
            cells = {
                name: cells[name]
                for name in FIELDS
                if cells.get(name, "") not in ("", " ")
            }
            row = dict.fromkeys(FIELDS) | {
                n: _parse_backfill_cell(n, cell) for n, cell in cells.items()
            }
            location = {"file_name": file["file_name"], "line_no": line_no}
            invalid_cells += [
                location | {"column_name": name, "cell": cell}
                for name, cell in cells.items()
                if row[name] is None
            ]
            key = (row["objectid"], row["fecha_carg"])
            if None in key or key not in seen_keys:
                seen_keys.add(key)
                loaded_rows.append(row)
    return invalid_cells, loaded_rows
