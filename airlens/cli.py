"""The jobs as commands, for a scheduler or spark-submit to call."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airlens import schemas
from airlens.operators.notifications import get_outbox_backlog
from airlens.operators.presentation import PRIMARY_SORT_COLUMNS, sort_for_presentation
from airlens.plans import (
    audit,
    dashboard,
    history,
    increments,
    ingest,
    marts,
    notify,
    retention,
)
from airlens.scratch import scratch_scope
from airlens.session import build_session
from airlens.sources.feed import read_responses
from airlens.sources.json_lines import write_json_lines
from airlens.sources.table import PERIOD_STARTS
from airlens.sources.warehouse import Warehouse
from airlens.streaming import alerts as alert_streams
from airlens.streaming import readings as reading_streams
from airlens.streaming.landing import Landing

Args = argparse.Namespace


def bootstrap(warehouse: Warehouse, args: Args) -> None:
    """Create missing tables and load both histories once."""
    catalog = _read_parquet(warehouse, args.catalog, schemas.STATION_CATALOG)
    history.bootstrap_warehouse(warehouse, args.archive, args.backfill, catalog)


def rebuild(warehouse: Warehouse, args: Args) -> None:
    """Go from landed responses and CSV files to published marts."""
    responses = read_responses(warehouse.spark, args.responses)
    catalog = _read_parquet(warehouse, args.catalog, schemas.STATION_CATALOG)
    history.rebuild_from_sources(
        warehouse,
        responses,
        args.archive,
        args.backfill,
        catalog,
        args.as_of,
        args.city,
    )


def ingest_feed(warehouse: Warehouse, args: Args) -> None:
    """Validate landed responses and store their new readings."""
    responses = read_responses(warehouse.spark, args.responses)
    inserted = ingest.ingest_feed(
        responses, warehouse.live, warehouse.rejected_responses
    )
    print(f"{inserted.count()} readings stored")


def merge(warehouse: Warehouse, args: Args) -> None:
    """Store validated readings and revise the hourly, daily and weekly marts for them."""
    incoming = _read_parquet(warehouse, args.incoming, schemas.INCOMING_READINGS)
    increments.refresh_rollups(incoming, warehouse)


def publish(warehouse: Warehouse, args: Args) -> None:
    """Rebuild the unified readings and all marts."""
    marts.publish_marts(warehouse.raw(), warehouse, args.as_of, args.city)


def dispatch(warehouse: Warehouse, args: Args) -> None:
    """Put the messages of unsent alerts in the outbox and record them."""
    messages = notify.dispatch_alerts(
        warehouse.marts.alerts.read(),
        warehouse.ledger,
        warehouse.outbox,
        args.as_of,
        args.city,
    )
    print(f"{messages.count()} messages dispatched")


def cycle(warehouse: Warehouse, args: Args) -> None:
    """Ingest responses, rebuild the baseline and alerts, and dispatch."""
    responses = read_responses(warehouse.spark, args.responses)
    messages = notify.run_notification_cycle(
        responses, warehouse, args.as_of, args.city
    )
    print(f"{messages.count()} messages dispatched")


def record(warehouse: Warehouse, args: Args) -> None:
    """Enter delivery receipts in the ledger."""
    receipts = _read_parquet(warehouse, args.receipts, schemas.DELIVERY_RECEIPTS)
    recorded = notify.record_sent_alerts(
        receipts, warehouse.ledger, warehouse.refused_receipts
    )
    print(f"{recorded.count()} deliveries recorded")


def check(warehouse: Warehouse, args: Args) -> int:
    """Run the data tests, layer counts and freshness check; exit with status 1 on an error."""
    result = audit.check_warehouse(warehouse, args.as_of)
    result.report.orderBy("kind", "table_name", "column_name").show(
        result.report.count()
    )
    return int(result.has_errors)


def page(warehouse: Warehouse, args: Args) -> None:
    """Print the public app's page of one station."""
    catalog = _read_parquet(warehouse, args.catalog, schemas.STATION_CATALOG)
    pages = dashboard.serve_station_pages(warehouse.marts, catalog, [args.station])
    pages.show(truncate=False, vertical=True)


def backlog(warehouse: Warehouse, args: Args) -> None:
    """Print the undelivered messages that are next in line, newest alert first."""
    receipts = _read_parquet(warehouse, args.receipts, schemas.DELIVERY_RECEIPTS)
    get_outbox_backlog(warehouse.outbox.read(), receipts).show(
        args.rows, truncate=False
    )


def show(warehouse: Warehouse, args: Args) -> None:
    """Print the first rows of a published mart."""
    table = warehouse.marts.tables[args.mart]
    rows = table.read() if args.station is None else table.read_stations([args.station])
    sort_for_presentation(rows, args.mart).show(args.rows, truncate=False)


def refresh_dashboard(warehouse: Warehouse, args: Args) -> None:
    """Replace the dashboard's data sets from the published marts."""
    published = dashboard.DashboardMarts.published(warehouse, args.as_of)
    dashboard.refresh_dashboard(published, args.output, args.as_of, args.zone)


def export(warehouse: Warehouse, args: Args) -> None:
    """Write the hourly mart as JSON lines, replacing an earlier export."""
    write_json_lines(warehouse.marts.hourly.read(), args.output)


def expire(warehouse: Warehouse, args: Args) -> None:
    """Move old live readings to the cold table."""
    retention.expire_raw_readings(
        warehouse.live, warehouse.cold, args.as_of, args.keep_days
    )


def stream(warehouse: Warehouse, args: Args) -> None:
    """Run one of the streams over a landing folder of Parquet files."""
    if args.name == "outbox" and not args.receipts:
        raise SystemExit("the outbox stream needs --receipts")
    landing = Landing(args.landing, args.files_per_batch, args.interval)
    if args.name == "alerts":
        query = alert_streams.stream_alerts(
            landing, warehouse.marts.baseline.read(), warehouse
        )
    elif args.name == "outbox":
        baseline = warehouse.marts.baseline.read()
        receipts = Landing(args.receipts)
        query = alert_streams.stream_outbox(landing, baseline, receipts, warehouse)
    else:
        query = _READING_STREAMS[args.name](landing, warehouse)
    query.awaitTermination()


def _read_parquet(warehouse: Warehouse, path: str, schema: StructType) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(path)


_READING_STREAMS = {
    "ingest": reading_streams.stream_ingest,
    "marts": reading_streams.stream_refresh_marts,
    "hourly": reading_streams.stream_hourly,
    "latest": reading_streams.stream_latest_reading,
}
_PATHS = {
    "archive": "folder of daily CSV files, or a .parquet table of them",
    "backfill": "folder of hourly CSV files, or a .parquet table of them",
    "catalog": "Parquet table of the known stations",
    "responses": "folder of <feed>/<response id>.json files, or a .parquet table of responses",
    "incoming": "Parquet table of validated readings",
    "receipts": "Parquet table of delivery receipts",
    "landing": "folder in which the stream's Parquet files arrive",
    "output": "folder to write to",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airlens", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--period",
        choices=PERIOD_STARTS,
        help="span of a new warehouse's partitions (week)",
    )
    parser.add_argument(
        "--station-buckets",
        type=int,
        help="parts into which a new warehouse's marts are split (2)",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO 8601 time to take as the present",
    )
    parser.add_argument(
        "--city", help="city to note on unified readings and in the ledger"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job, *paths: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=_PATHS[path])
        return options

    command(bootstrap, "archive", "backfill", "catalog")
    command(rebuild, "responses", "archive", "backfill", "catalog")
    command(ingest_feed, "responses")
    command(merge, "incoming")
    command(publish)
    command(dispatch)
    command(cycle, "responses")
    command(record, "receipts")
    command(check)
    command(page, "catalog").add_argument("station", type=int)
    command(backlog, "receipts").add_argument("--rows", type=int, default=20)
    listing = command(show)
    listing.add_argument("mart", choices=PRIMARY_SORT_COLUMNS)
    listing.add_argument("--station", type=int)
    listing.add_argument("--rows", type=int, default=20)
    command(refresh_dashboard, "output").add_argument(
        "--zone", default="UTC", help="local zone"
    )
    command(export, "output")
    command(expire).add_argument("--keep-days", type=int, default=90)
    streams = command(stream, "landing")
    streams.add_argument("name", choices=[*_READING_STREAMS, "alerts", "outbox"])
    streams.add_argument("--receipts", help=_PATHS["receipts"])
    streams.add_argument("--files-per-batch", type=int)
    streams.add_argument(
        "--interval", help='such as "5 minutes"; without it, catch up and stop'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse, args.period, args.station_buckets)
    warehouse.create()
    with scratch_scope(spark):
        return args.job(warehouse, args) or 0
