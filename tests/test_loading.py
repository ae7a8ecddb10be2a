"""Tests that compare the loading queries with a row-by-row reference implementation."""

import pytest

from airlens.queries import alerts, alerts_sql, loading, marts_sql, quality, streams
from tests import row_by_row
from tests.background import started
from tests.compare import assert_same_rows, read_table, to_records, run_sql, values
from tests.row_by_row import normalize_json_fields
from tests.snapshots import write_snapshot

QUERIES = (
    loading.validate_feed_records,
    loading.feed_response_outcomes,
    quality.feed_outages,
    loading.rejected_responses,
    loading.ingest_feed,
    streams.stream_ingest,
    loading.map_archive_headers,
    loading.screen_archive_files,
    loading.load_daily_archive,
    loading.load_hourly_backfill,
    loading.backfill_bad_cells,
    loading.bootstrap_warehouse,
    loading.rebuild_from_sources,
    alerts.feed_to_notifications,
)


@pytest.fixture(scope="module")
def result(any_snapshot):
    with started(QUERIES, any_snapshot) as get_result:
        yield get_result


def _with_row_ids(rows):
    return [row | {"id": row_id} for row_id, row in enumerate(rows)]


def _load_expected_archive(snapshot_dir):
    files = read_table(snapshot_dir, "archive_files")
    catalog = read_table(snapshot_dir, "station_catalog")
    return row_by_row.load_archive(files, catalog)


def test_feed_validation_outcomes_and_outages_match_reference(result, any_snapshot):
    responses = read_table(any_snapshot, "feed_responses")
    for query, reference_fn in [
        (loading.validate_feed_records, row_by_row.record_verdicts),
        (loading.feed_response_outcomes, row_by_row.response_outcomes),
        (quality.feed_outages, row_by_row.feed_outages),
    ]:
        assert_same_rows(result(query), reference_fn(responses))


def test_rejected_responses_report_first_error(result, any_snapshot):
    responses = read_table(any_snapshot, "feed_responses")
    expected = {
        row["response_id"]: (row["response_id"], None, row["outcome"])
        for row in row_by_row.response_outcomes(responses)
        if row["outcome"] != "accepted"
    }
    for row in reversed(row_by_row.record_verdicts(responses)):
        if row["error"]:
            expected[row["response_id"]] = (
                row["response_id"],
                row["position"],
                row["error"],
            )
    rejected = result(loading.rejected_responses)
    assert values(rejected, "response_id", "position", "reason") == sorted(
        expected.values()
    )


def test_batch_and_stream_ingest_the_same_readings(result, any_snapshot):
    expected = row_by_row.ingest_responses(
        read_table(any_snapshot, "feed_responses"),
        read_table(any_snapshot, "live_readings"),
    )
    for query in (loading.ingest_feed, streams.stream_ingest):
        inserted = to_records(result(query))
        assert_same_rows(
            normalize_json_fields(inserted), normalize_json_fields(expected)
        )


def test_archive_headers_statuses_and_rows_match_reference(result, any_snapshot):
    headers = row_by_row.parse_archive_headers(
        read_table(any_snapshot, "archive_files")
    )
    file_statuses, rows = _load_expected_archive(any_snapshot)
    assert_same_rows(result(loading.map_archive_headers), headers)
    assert_same_rows(result(loading.screen_archive_files), file_statuses)
    assert_same_rows(result(loading.load_daily_archive), rows)


def test_backfill_rows_and_bad_cells_match_reference(result, any_snapshot):
    bad_cells, rows = row_by_row.load_backfill(
        read_table(any_snapshot, "backfill_files")
    )
    assert_same_rows(result(loading.load_hourly_backfill), rows)
    assert_same_rows(result(loading.backfill_bad_cells), bad_cells)


def test_bootstrap_is_idempotent(result, any_snapshot):
    row_counts = {
        "archive": len(_load_expected_archive(any_snapshot)[1]),
        "backfill": len(
            row_by_row.load_backfill(read_table(any_snapshot, "backfill_files"))[1]
        ),
        "ledger": 0,
        "live": 0,
    }
    report = result(loading.bootstrap_warehouse)
    assert values(report, *report.column_names) == [
        *((1, name, count, count) for name, count in row_counts.items()),
        *((2, name, 0, count) for name, count in row_counts.items()),
    ]


def test_rebuild_produces_daily_table_from_loaded_rows(result, any_snapshot, tmp_path):
    responses = read_table(any_snapshot, "feed_responses")
    loaded_snapshot = write_snapshot(
        tmp_path,
        live_readings=_with_row_ids(row_by_row.ingest_responses(responses, [])),
        backfill_readings=_with_row_ids(
            row_by_row.load_backfill(read_table(any_snapshot, "backfill_files"))[1]
        ),
        archive_readings=_with_row_ids(_load_expected_archive(any_snapshot)[1]),
    )
    expected = run_sql(marts_sql.RECONCILE_DAILY, loaded_snapshot)
    assert_same_rows(result(loading.rebuild_from_sources), expected)


def test_notification_cycle_dispatches_alerts_for_existing_and_new_readings(
    result, any_snapshot, tmp_path
):
    live = read_table(any_snapshot, "live_readings")
    inserted = row_by_row.ingest_responses(
        read_table(any_snapshot, "feed_responses"), live
    )
    updated_snapshot = write_snapshot(
        tmp_path,
        live_readings=_with_row_ids(live + inserted),
        backfill_readings=read_table(any_snapshot, "backfill_readings"),
        alert_ledger=read_table(any_snapshot, "alert_ledger"),
    )
    inserted_keys = {(row["objectid"], row["fecha_carg"]) for row in inserted}
    messages = run_sql(alerts_sql.DISPATCH_ALERTS, updated_snapshot).drop_columns(
        ["display_name", "unit"]
    )
    expected = [
        row | {"from_feed": (row["station_id"], row["alert_ts"]) in inserted_keys}
        for row in to_records(messages)
    ]
    assert_same_rows(result(alerts.feed_to_notifications), expected)
