"""Tests for source file ingestion and JSON export."""

import json
import math

import pytest
from pyspark.sql.functions import col, concat, lit, repeat
from pyspark.sql.types import StructType

from airlens import schemas
from airlens.plans import history
from airlens.plans.ingest import ingest_feed
from airlens.queries import marts, marts_sql
from airlens.sources import feed
from airlens.sources.csv_folder import read_csv_folder
from airlens.sources.json_lines import read_json_lines, write_json_lines
from airlens.sources.warehouse import LAYERS
from tests import row_by_row
from tests.builders import (
    at,
    make_feed_record,
    create_df,
    make_file_rows,
    make_response,
    station,
    write_files,
)
from tests.compare import assert_same_rows, to_records, run_sql, values
from tests.snapshots import (
    ARCHIVE_FILES,
    ARCHIVE_STATUS_CASES,
    BACKFILL_FILES,
    RESPONSE_BODY_CASES,
    RECORD_VALIDATION_CASES,
)


def responses(bodies):
    return create_df(
        [make_response(n, body) for n, body in enumerate(bodies)],
        schemas.FEED_RESPONSES,
    )


def collect_sorted_by_id(table):
    rows = to_records(table.read().orderBy("id"))
    assert len({row.pop("id") for row in rows}) == len(rows)
    assert all(row.pop("ingested_at") for row in rows)
    return rows


def test_each_record_reports_its_first_validation_error():
    validated = feed.validate_responses(
        responses([[record for record, _ in RECORD_VALIDATION_CASES]])
    )
    assert values(
        feed.get_record_results(validated), "position", "error", "accepted"
    ) == [
        (position, error, False)
        for position, (_, error) in enumerate(RECORD_VALIDATION_CASES)
    ]


def test_each_response_body_has_expected_outcome():
    outcomes = feed.get_response_outcomes(
        feed.validate_responses(responses(dict(RESPONSE_BODY_CASES)))
    )
    assert values(outcomes, "response_id", "outcome") == [
        (response_id, outcome)
        for response_id, (_, outcome) in enumerate(RESPONSE_BODY_CASES)
    ]


def test_invalid_record_rejects_entire_response_only_in_atomic_mode(warehouse):
    responses_df = responses([[make_feed_record(1), make_feed_record(2, wind=3)]])
    tables = warehouse.live, warehouse.rejected_responses
    assert ingest_feed(responses_df, *tables).isEmpty()
    assert values(ingest_feed(responses_df, *tables, atomic=False), "objectid") == [1]
    rejected = warehouse.rejected_responses.read()
    assert values(rejected, "response_id", "position", "reason") == [
        (0, 1, "unknown_field")
    ]


def test_feed_and_response_id_are_parsed_from_file_path(spark, tmp_path):
    write_files(
        tmp_path / "north side", {"7.json": b'{\n"results": []\n}', "notes.txt": b"x"}
    )
    assert values(
        feed.read_responses(spark, str(tmp_path)), "response_id", "feed", "body"
    ) == [(7, "north side", '{\n"results": []\n}')]


def test_response_exceeding_variant_size_limit_is_accepted(spark):
    record = json.dumps(make_feed_record(mediciones="x" * 50_000))
    repeated = repeat(lit(record + ","), col("id").cast("int"))
    body = concat(lit('{"results": ['), repeated, lit(record + "]}"))
    df = spark.range(2799, 2800, numPartitions=64)
    validated = feed.validate_responses(
        df.withColumn("body", body).to(schemas.FEED_RESPONSES)
    )
    assert values(feed.get_response_outcomes(validated), "outcome", "n_records") == [
        ("accepted", 2800)
    ]


def test_each_response_file_is_loaded_or_rejected_independently(
    spark, warehouse, tmp_path
):
    def make_body(*args, **fields):
        return json.dumps({"results": [make_feed_record(*args, **fields)]}).encode()

    north_files = {
        "7.json": make_body(1),
        "poll-9.json": make_body(2),
        "_3.json": make_body(3, "20260105T100000Z"),
    }
    write_files(
        tmp_path / "feeds/north", north_files | {"8.json": b"", "late.json": b"{"}
    )
    write_files(tmp_path / "feeds/south", {"7.json": make_body(1e-30)})
    responses_df = feed.read_responses(spark, str(tmp_path / "feeds"))
    for _ in range(2):
        ingest_feed(responses_df, warehouse.live, warehouse.rejected_responses)
    stored = values(warehouse.live.read(), "objectid", "fecha_carg")
    assert stored == [(1, at(10)), (2, at(10)), (3, at(10))]
    assert values(
        warehouse.rejected_responses.read(), "path", "response_id", "reason"
    ) == [
        ("north/8.json", 8, "unreadable"),
        ("north/late.json", None, "unreadable"),
        ("south/7.json", 7, "bad_type"),
    ]


def test_same_response_id_in_different_feeds_is_validated_independently():
    rows = [
        make_response(7, [make_feed_record(1)]),
        make_response(7, [make_feed_record(2, wind=3)], feed="south"),
    ]
    validated = feed.validate_responses(create_df(rows, schemas.FEED_RESPONSES))
    assert values(feed.get_accepted_records(validated), "objectid") == [1]


def test_csv_files_with_underscore_or_dot_prefix_are_loaded(warehouse, tmp_path):
    names = ("b.csv", "_a.csv", ".c.csv")
    files = {
        name: b"objectid,fecha_carg\n%d,20260105T10Z" % n
        for n, name in enumerate(names)
    }
    folder = write_files(tmp_path / "hourly", files)
    history.load_hourly_backfill(folder, warehouse.backfill, warehouse.bad_cells)
    loaded = [
        (row["objectid"], row["fecha_carg"])
        for row in collect_sorted_by_id(warehouse.backfill)
    ]
    assert loaded == [(2, at(10)), (1, at(10)), (0, at(10))]


def test_archive_folder_loads_in_order_and_reports_skipped_files(warehouse, tmp_path):
    stations = [station(s) for s in range(1, 13)]
    folder = write_files(tmp_path / "daily", ARCHIVE_FILES)
    catalog = create_df(stations, schemas.STATION_CATALOG)
    assert history.load_daily_archive(
        folder, catalog, warehouse.archive, warehouse.skipped_files
    )
    assert dict(values(warehouse.skipped_files.read(), "file_name", "status")) == {
        name: status
        for name, (_, status) in ARCHIVE_STATUS_CASES.items()
        if status != "loaded"
    }
    loaded = collect_sorted_by_id(warehouse.archive)
    assert loaded == row_by_row.load_archive(make_file_rows(ARCHIVE_FILES), stations)[1]
    assert [(row["no2"], row["pm25"], row["co"]) for row in loaded] == [
        (-3, None, None),
        (5, 2, None),
        (21, 7.5, None),
        (None, None, 1),
    ]


def test_backfill_folder_loads_once_in_order_and_reports_bad_cells(warehouse, tmp_path):
    folder = write_files(tmp_path / "hourly", BACKFILL_FILES)
    tables = warehouse.backfill, warehouse.bad_cells
    assert history.load_hourly_backfill(folder, *tables)
    assert not history.load_hourly_backfill(str(tmp_path / "gone"), *tables)
    bad_cells, rows = row_by_row.load_backfill(make_file_rows(BACKFILL_FILES))
    assert collect_sorted_by_id(warehouse.backfill) == rows
    assert (rows[0]["nombre"], rows[0]["no2"]) == ('Plaza "Ñ", 3\\', 1.5)
    assert_same_rows(warehouse.bad_cells.read(), bad_cells)


def test_line_numbers_are_preserved_across_file_splits(spark, setting, tmp_path):
    content = "\n".join(map(str, range(1, 3001))).encode()
    folder = write_files(tmp_path / "files", {"big.csv": content, "small.csv": b"1\n2"})
    setting("spark.sql.files.maxPartitionBytes", "1000")
    files = read_csv_folder(spark, folder, "UTF-8")
    lines = values(files.lines, "file_name", "line_no", "line")
    assert lines == [
        *(("big.csv", n, str(n)) for n in range(2, 3001)),
        ("small.csv", 2, "2"),
    ]
    assert values(files.headers, "header") == ["1", "1"]


def test_hourly_json_export_round_trips(spark, any_snapshot):
    exported = marts.export_hourly_json(spark, any_snapshot).toArrow()
    expected = run_sql(marts_sql.HOURLY_ROLLUP, any_snapshot)
    assert_same_rows(exported.drop_columns("record"), expected)
    for row in to_records(exported):
        parsed = json.loads(row.pop("record"))
        assert parsed == row | {"hour_ts": f"{row['hour_ts']:%FT%T}.000Z"}


def test_export_overwrites_previous_output_and_writes_non_finite_numbers_as_null(
    spark, tmp_path
):
    schema = StructType.fromDDL("name string, x double")
    folder = str(tmp_path / "export")
    write_json_lines(create_df([{"name": "stale"}], schema), folder)
    write_json_lines(
        create_df([{"name": 'a\n"b\r', "x": math.nan}, {"x": math.inf}], schema), folder
    )
    assert values(read_json_lines(spark, folder, schema), "name", "record") == [
        ('a\n"b\r', r'{"name":"a\n\"b\r","x":null}'),
        (None, '{"name":null,"x":null}'),
    ]


def test_export_raises_if_folder_contains_unrelated_files(tmp_path):
    folder = write_files(tmp_path / "documents", {"notes.txt": b"keep me"})
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_json_lines(create_df([], schemas.HOURLY), folder)
    assert (tmp_path / "documents/notes.txt").read_bytes() == b"keep me"


def test_bootstrap_succeeds_with_empty_source_folders(warehouse, tmp_path):
    folder = write_files(tmp_path / "nothing", {})
    history.bootstrap_warehouse(
        warehouse, folder, folder, create_df([], schemas.STATION_CATALOG)
    )
    assert set(warehouse.root.names()) == {*LAYERS, "period", "station_buckets"}
    assert all(table.read().isEmpty() for table in warehouse.base_tables.values())
