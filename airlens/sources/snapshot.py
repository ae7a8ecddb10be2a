"""A read-only export of a network's tables and landed inputs, with one Parquet dataset each."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airlens import schemas
from airlens.scratch import scratch_path
from airlens.session import limit_scan_partition_size
from airlens.sources.warehouse import Warehouse

_WAREHOUSE_PATHS = {
    "live": "raw/live",
    "backfill": "raw/backfill",
    "archive": "raw/archive",
    "ledger": "alerts/ledger",
}


@dataclass(frozen=True)
class Snapshot:
    """Loads each dataset lazily on first access. Can be used in place of ``RawTables``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        limit_scan_partition_size(self.spark)

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    @cached_property
    def live(self) -> DataFrame:
        return self._read("live_readings", schemas.RAW_READINGS)

    @cached_property
    def backfill(self) -> DataFrame:
        return self._read("backfill_readings", schemas.RAW_READINGS)

    @cached_property
    def archive(self) -> DataFrame:
        return self._read("archive_readings", schemas.RAW_ARCHIVE)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._read("alert_ledger", schemas.LEDGER)

    @cached_property
    def catalog(self) -> DataFrame:
        return self._read("station_catalog", schemas.STATION_CATALOG)

    @cached_property
    def incoming(self) -> DataFrame:
        return self._read("incoming_readings", schemas.INCOMING_READINGS)

    @cached_property
    def responses(self) -> DataFrame:
        return self._read("feed_responses", schemas.FEED_RESPONSES)

    @cached_property
    def receipts(self) -> DataFrame:
        return self._read("delivery_receipts", schemas.DELIVERY_RECEIPTS)

    @cached_property
    def trial(self) -> DataFrame:
        return self._read("trial_readings", schemas.TRIAL_READINGS)

    def sandbox(self, *table_names: str) -> Warehouse:
        """Return a new warehouse in scratch space, with the named tables seeded from the snapshot.

        The tables inherit their rows, so nothing is copied and the snapshot is never modified.
        """
        inherited = {
            _WAREHOUSE_PATHS[name]: getattr(self, name) for name in table_names
        }
        return Warehouse(
            self.spark, scratch_path(self.spark, "warehouse"), inherited=inherited
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
