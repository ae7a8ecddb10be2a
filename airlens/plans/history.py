"""One-time loads of the daily archive and hourly backfill, and the full warehouse rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from airlens.concurrency import run_concurrently
from airlens.operators.relational import skew_aware_join, with_running_total
from airlens.plans.ingest import ingest_feed
from airlens.plans.marts import publish_marts
from airlens.scratch import materialize
from airlens.sources import archive_csv, backfill_csv
from airlens.sources.csv_folder import read_csv_folder
from airlens.sources.table import Table
from airlens.sources.warehouse import Warehouse

# Loaded rows are wide and compress so well that tasks sized by shuffle bytes would be too large.
# A task may sort them twice: once to deduplicate, and once for the partitioned write.
ROWS_PER_TASK = 125_000


def load_daily_archive(
    input_dir: str, catalog: DataFrame, archive: Table, skipped_files: Table
) -> bool:
    """Load the daily CSV files into an empty archive table and record any skipped files.

    Return whether the load ran. If the archive already has rows, it is left unchanged and the
    input directory is not read.
    """

    def build_rows() -> DataFrame:
        files = read_csv_folder(catalog.sparkSession, input_dir, archive_csv.CHARSET)
        parsed = materialize(archive_csv.parse_lines(files))
        file_statuses = materialize(archive_csv.validate_files(files, parsed, catalog))
        skipped_files.replace(file_statuses.filter(col("status") != "loaded"))
        archive_rows = _add_ingestion_metadata(
            archive_csv.select_loadable_rows(parsed, file_statuses, catalog), parsed
        )
        return archive_rows.repartitionByRange(
            _compute_num_tasks(parsed), "fecha_medicion", "id"
        )

    return archive.load_once(build_rows, in_place=True)


def load_hourly_backfill(input_dir: str, backfill: Table, bad_cells: Table) -> bool:
    """Load the hourly CSV files into an empty backfill table and record any unparseable cells.

    Return whether the load ran. If the table already has rows, it is left unchanged and the input
    directory is not read.
    """

    def build_rows() -> DataFrame:
        files = read_csv_folder(
            backfill.location.spark, input_dir, backfill_csv.CHARSET
        )
        parsed = materialize(backfill_csv.parse_lines(files))
        bad_cells.replace(backfill_csv.bad_cells(parsed))
        return backfill_csv.loadable_rows(
            _add_ingestion_metadata(parsed, parsed), _compute_num_tasks(parsed)
        )

    return backfill.load_once(build_rows, in_place=True)


def bootstrap_warehouse(
    warehouse: Warehouse, archive_dir: str, backfill_dir: str, catalog: DataFrame
) -> None:
    """Create missing tables and load the archive and backfill once. Run this at every startup."""
    warehouse.create()
    run_concurrently(
        lambda: load_daily_archive(
            archive_dir, catalog, warehouse.archive, warehouse.skipped_files
        ),
        lambda: load_hourly_backfill(
            backfill_dir, warehouse.backfill, warehouse.bad_cells
        ),
    )


def rebuild_from_sources(
    warehouse: Warehouse,
    responses: DataFrame,
    archive_dir: str,
    backfill_dir: str,
    catalog: DataFrame,
    as_of: datetime,
    city: str | None = None,
) -> None:
    """Load the landed inputs and publish the marts. Safe to rerun after a failure at any stage."""
    warehouse.create()
    run_concurrently(
        lambda: bootstrap_warehouse(warehouse, archive_dir, backfill_dir, catalog),
        lambda: ingest_feed(responses, warehouse.live, warehouse.rejected_responses),
    )
    publish_marts(warehouse.raw(), warehouse, as_of, city)


def _compute_num_tasks(parsed: DataFrame) -> int:
    """Return the number of tasks needed to average fewer than ``ROWS_PER_TASK`` lines each."""
    return parsed.count() // ROWS_PER_TASK + 1


def _add_ingestion_metadata(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Add the ingestion time and a row id: the line number across all files, ordered by name."""
    line_counts = parsed.groupBy("file_name").agg(F.max("line_no").alias("n_lines"))
    line_counts = with_running_total(
        line_counts, "last_id", col("n_lines"), ["file_name"]
    )
    row_id = col("last_id") - col("n_lines") + col("line_no")
    return skew_aware_join(lines, line_counts, ["file_name"]).withColumns(
        {"id": row_id, "ingested_at": current_timestamp()}
    )
