"""The tables of one sensor network, organized in layers under a root folder."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from airlens import schemas
from airlens.location import Location
from airlens.session import limit_scan_partition_size
from airlens.sources.table import PERIOD_STARTS, Days, Table

LAYERS = ("raw", "staging", "intermediate", "marts", "alerts")

# Daily and weekly tables have far fewer rows per day, so they use coarser partitions.
_COARSER_PERIOD = {"day": "month", "week": "year", "month": "year", "year": "year"}
_DEFAULT_LAYOUT = {"period": "week", "station_buckets": "2"}
_STATION_KEY = ("station_id", "station_name")
_ALERT_KEY = ("station_id", "alert_ts", "baseline_name")


class RawTables(NamedTuple):
    """The three source tables from which all marts are derived."""

    live: DataFrame
    backfill: DataFrame
    archive: DataFrame


@dataclass(frozen=True)
class Marts:
    """One version of the unified readings and the eight marts."""

    unified: Table
    hourly: Table
    daily: Table
    weekly: Table
    detail: Table
    baseline: Table
    alerts: Table
    ranking: Table
    stations: Table
    version_note: Location

    @property
    def tables(self) -> dict[str, Table]:
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    @property
    def version(self) -> int:
        """The published version of these tables, or 0 if the publish has not completed."""
        return int(self.version_note.read_note() or 0)


class Warehouse:
    """Defines the location, schema, key and partitioning of every table.

    ``period`` is the partition granularity for readings, and ``station_buckets`` is the number of
    station hash buckets in the marts. Both are fixed when the warehouse is created. The defaults,
    a week and 2, suit a city; allow one bucket per ten thousand stations. ``inherited`` maps table
    paths such as ``raw/live`` to existing rows that those tables start with.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str | None = None,
        station_buckets: int | None = None,
        inherited: Mapping[str, DataFrame] | None = None,
    ):
        limit_scan_partition_size(spark)
        self.spark = spark
        self.root = Location(spark, root)
        self.period = self._layout("period", period)
        self.station_buckets = int(self._layout("station_buckets", station_buckets))
        if self.period not in PERIOD_STARTS:
            raise ValueError(f"period must be one of {', '.join(PERIOD_STARTS)}")
        self._inherited = inherited or {}
        table = self._table
        coarser = _COARSER_PERIOD[self.period]
        reading_key = schemas.FEED_KEY

        self.cold = table(
            "raw/cold", schemas.RAW_LIVE, ("id", *reading_key), "fecha_carg"
        )
        self.live = table(
            "raw/live", schemas.RAW_LIVE, reading_key, "fecha_carg", cold=self.cold
        )
        self.backfill = table(
            "raw/backfill", schemas.RAW_READINGS, reading_key, "fecha_carg"
        )
        self.archive = table(
            "raw/archive", schemas.RAW_ARCHIVE, ("id",), "fecha_medicion", coarser
        )

        self.rejected_responses = table(
            "staging/rejected_responses",
            schemas.REJECTED_RESPONSES,
            schemas.RESPONSE_KEY,
            "fetched_at",
        )
        self.skipped_files = table("staging/skipped_files", schemas.SCREENED_FILES)
        self.bad_cells = table("staging/bad_cells", schemas.BAD_CELLS)
        self.refused_receipts = table(
            "staging/refused_receipts", schemas.DELIVERY_RECEIPTS, ("receipt_id",)
        )

        self._versions = self._marts_in("a"), self._marts_in("b")
        self.live_hourly = self._mart(
            "marts/live_hourly",
            schemas.LIVE_HOURLY,
            (*_STATION_KEY, "hour_ts"),
            "hour_ts",
        )
        self.latest_reading = table(
            "marts/latest_reading", schemas.LATEST_READING, ("station_id",)
        )

        self.ledger = table(
            "alerts/ledger", schemas.LEDGER, schemas.LEDGER_KEY, "fecha_hora_alerta"
        )
        self.outbox = table(
            "alerts/outbox", schemas.OUTBOX, schemas.MESSAGE_KEY, "alert_ts"
        )
        self.receipts = table(
            "alerts/receipts", schemas.LEDGER, schemas.LEDGER_KEY, "fecha_hora_alerta"
        )
        self.raised = table("alerts/raised", schemas.ALERTS, _ALERT_KEY, "alert_ts")
        self.judged = table(
            "alerts/judged", schemas.EVALUATED_READINGS, reading_key, "fecha_carg"
        )

    @property
    def base_tables(self) -> dict[str, Table]:
        """The tables that cannot be derived from other tables, keyed by name."""
        return {
            name: getattr(self, name)
            for name in ("live", "archive", "backfill", "ledger")
        }

    @property
    def marts(self) -> Marts:
        """The most recently published marts. They remain readable during the next publish."""
        return max(self._versions, key=lambda marts: marts.version)

    @property
    def spare_marts(self) -> Marts:
        """The inactive set of marts, which the next publish writes to."""
        first, second = self._versions
        return second if self.marts is first else first

    def create(self) -> None:
        """Create any missing layers and base tables."""
        for name in _DEFAULT_LAYOUT:
            if not (self.root / name).read_note():
                (self.root / name).write_note(str(getattr(self, name)))
        for layer in LAYERS:
            (self.root / layer).make_folder()
        for table in self.base_tables.values():
            table.create()

    def raw(self, days: Days = None) -> RawTables:
        """Read the raw tables, including cold rows, pruned to the partitions of ``days`` if set."""
        return RawTables(
            self.live.read_with_cold(days),
            self.backfill.read(days),
            self.archive.read(days),
        )

    def checkpoint(self, stream_name: str) -> Location:
        """Return a stream's checkpoint location, which must stay with the tables it writes to."""
        return self.root / "streams" / stream_name / "checkpoint"

    def baseline_copy(self, stream_name: str) -> Table:
        """Return the table holding the baseline snapshot that a stream evaluates against."""
        return Table(self.root / "streams" / stream_name / "baseline", schemas.BASELINE)

    def _marts_in(self, folder: str) -> Marts:
        def mart(name: str, *args) -> Table:
            return self._mart(f"marts/{folder}/{name}", *args)

        coarser = _COARSER_PERIOD[self.period]
        reading_key = ("station_id", "ts")
        return Marts(
            self._table(
                f"intermediate/{folder}/unified", schemas.UNIFIED, reading_key, "ts"
            ),
            mart("hourly", schemas.HOURLY, (*_STATION_KEY, "hour_ts"), "hour_ts"),
            mart("daily", schemas.DAILY, ("station_id", "day"), "day", coarser),
            mart(
                "weekly",
                schemas.WEEKLY,
                (*_STATION_KEY, "week_start", "year"),
                "week_start",
                coarser,
            ),
            mart("detail", schemas.DETAIL, reading_key, "ts"),
            mart("baseline", schemas.BASELINE, (*_STATION_KEY, "hour_of_day")),
            mart("alerts", schemas.ALERTS, _ALERT_KEY, "alert_ts"),
            mart("ranking", schemas.RANKING, _STATION_KEY),
            mart("stations", schemas.STATIONS, _STATION_KEY),
            self.root / f"marts/{folder}/version",
        )

    def _table(
        self, path, schema, key=(), time_column=None, granularity=None, **options
    ) -> Table:
        period = granularity or self.period
        inherited = self._inherited.get(path)
        return Table(
            self.root / path, schema, key, time_column, period, inherited, **options
        )

    def _mart(self, *args) -> Table:
        return self._table(*args, station_buckets=self.station_buckets)

    def _layout(self, name: str, requested: str | int | None) -> str:
        """Resolve a layout setting. It must match the stored one, or jobs read wrong partitions."""
        stored = (self.root / name).read_note()
        resolved = str(requested or stored or _DEFAULT_LAYOUT[name])
        if stored and stored != resolved:
            raise ValueError(
                f"{self.root.uri} is partitioned by {stored} as its {name}"
            )
        return resolved
