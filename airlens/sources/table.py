"""A single-writer Parquet table whose writes can be safely retried after a failure."""

import json
import random
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    trunc,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegerType, StructType

from airlens.functions.times import start_of_day, utc_day
from airlens.location import Location
from airlens.operators.relational import (
    MAX_BROADCAST_ROWS,
    ROWS_PER_TASK,
    join_null_safe,
    alias_columns,
    split_by_day,
    union_by_name,
)
from airlens.scratch import PARQUET_CODEC, materialize

PERIOD_STARTS: dict[str, Callable[[date], date]] = {
    "day": lambda day: day,
    "week": lambda day: day - timedelta(days=day.weekday()),
    "month": lambda day: day.replace(day=1),
    "year": lambda day: day.replace(month=1, day=1),
}

Days = Collection[date] | None
# Marker that is set while rows may exist in both a table and its cold table.
UNFINISHED_MOVE = "unfinished_move"


@dataclass(frozen=True, eq=False)
class Table:
    """A folder of Parquet files with a declared schema.

    With a ``time_column`` the files are partitioned by ``period``, and methods that take ``days``
    prune to the partitions containing those days. With ``station_buckets`` they are also
    partitioned by a hash of ``station_id`` and sorted by it, so reading or rewriting a single
    station is cheap.

    ``inherited`` rows are stored elsewhere and are read as part of the table without being copied;
    such a table is append-only. Rows moved to the ``cold`` table are excluded from regular reads,
    but their keys are still used for deduplication.

    By default a write shuffles rows by partition to avoid small files. ``in_place`` skips that
    shuffle, so each task writes one file per partition it has rows for. This suits bulk writes,
    especially of data roughly ordered by time. The stored rows are the same either way.
    """

    location: Location
    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = None
    period: str = "week"
    inherited: DataFrame | None = None
    station_buckets: int = 0
    cold: "Table | None" = None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.location.exists():
            placeholders = {"period": date(1970, 1, 1), "bucket": 0}
            partition = "/".join(
                f"{name}={placeholders[name]}" for name in self._partitioning
            )
            self._no_rows().write.mode("append").parquet(
                (self.location / partition).uri
            )

    def read(self, days: Days = None) -> DataFrame:
        """Read the rows stored at call time; later appends are not visible in the result."""
        if not self.time_column or days is None:
            return self._read(None)
        periods = self._periods(days)
        return self._read(col("period").isin(periods), min(periods, default=None))

    def read_with_cold(self, days: Days = None) -> DataFrame:
        """Read this table and its cold table, excluding duplicates left by an interrupted move."""
        rows = self.read(days)
        if self.cold is None or not self.cold.location.exists():
            return rows
        if self.note(UNFINISHED_MOVE).read_note():
            rows = self.cold.unseen(rows, days)
        return rows.unionByName(self.cold.read(days))

    def read_from(self, day: date) -> DataFrame:
        """Read the partition containing ``day`` and all later partitions."""
        (first_period,) = self._periods([day])
        return self._read(col("period") >= first_period, first_period)

    def read_stations(self, station_ids: Collection[int]) -> DataFrame:
        """Read the rows for a small set of stations, scanning only their buckets."""
        ids = [lit(station_id).cast("long") for station_id in station_ids]
        predicate = col("station_id").isin(*ids)
        if self.station_buckets:
            predicate &= col("bucket").isin(*map(self._bucket_of, ids))
        return self._read(predicate)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, named as returned by ``partitions_of``."""
        return self._read(self._partition_name().isin(*partitions))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions the rows belong to (at most periods times buckets)."""
        affected = rows.select(*alias_columns(self._partitioning)).distinct()
        return sorted(
            name for (name,) in affected.select(self._partition_name()).collect()
        )

    def note(self, name: str) -> Location:
        """Return a marker file next to the table, where a job records work to resume on restart."""
        return self._journal / name

    def days_of(self, rows: DataFrame) -> list[date]:
        """Collect the rows' distinct UTC dates. The result grows with date range, not row count."""
        days = rows.select(self._day_of_row().alias("day")).dropna().distinct()
        return [row.day for row in days.collect()]

    def unseen(self, rows: DataFrame, days: Days = None) -> DataFrame:
        """Return the rows whose key is not yet stored. ``days``, if given, must cover all rows."""
        self.recover()
        existing_keys = self.read_with_cold(days).select(*self.key)
        return join_null_safe(rows, existing_keys, self.key, "left_anti")

    def unseen_in_bulk(self, rows: DataFrame, days: Days = None) -> DataFrame:
        """Like ``unseen``, for large cheap-to-scan inputs. Shuffles only days with many stored keys."""
        if self.time_column not in self.key:
            return self.unseen(rows, days)
        self.recover()
        existing_keys = split_by_day(
            self.read_with_cold(days).select(*self.key), self.time_column
        )
        return existing_keys.join_to(rows, self.key, "left_anti", null_safe=True)

    def unseen_in_batch(
        self,
        rows: DataFrame,
        batch: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> DataFrame:
        """Like ``unseen``, for rows whose keys are non-null and all in a cheap-to-scan ``batch``.

        A few late rows can touch every partition of a long history. Their keys are broadcast, so
        those partitions are only scanned. Only partitions that receive many rows are shuffled.
        """
        self.recover()
        keys = batch.select(*self.key).dropna()
        period_counts = keys.groupBy(self._period_of_row()).count().collect()
        sparse, dense, n_rows = [], [], 0
        for period, count in sorted(period_counts, key=lambda row: row["count"]):
            n_rows += count
            (sparse if n_rows <= max_broadcast_rows else dense).append(period)
        sparse_keys = broadcast(keys.filter(self._period_of_row().isin(sparse)))
        matched = self.read_with_cold(sparse).join(
            sparse_keys, list(self.key), "left_semi"
        )
        existing_keys = matched.unionByName(self.read_with_cold(dense)).select(
            *self.key
        )
        return rows.join(existing_keys, list(self.key), "left_anti").select(
            *rows.columns
        )

    def insert(self, rows: DataFrame) -> DataFrame:
        """Append the rows and return them materialized, so callers do not recompute them.

        A large batch often falls into a single period, so it is repartitioned based on row count.
        """
        inserted = materialize(rows)
        n_tasks = inserted.count() // ROWS_PER_TASK + 1 if self.time_column else 1
        if n_tasks == 1:
            self.append(inserted)
        else:
            range_columns = dict.fromkeys([self.time_column, *self.key])
            self.append(
                inserted.repartitionByRange(n_tasks, *range_columns), in_place=True
            )
        return inserted

    def append(self, rows: DataFrame, in_place: bool = False) -> None:
        """Append the rows. Appending only ``unseen`` rows makes a job idempotent."""
        self.recover()
        # A killed job leaves its committed task output behind, and Hadoop's committer would publish
        # it with the next job that has the same attempt ID.
        options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().getrandbits(
                31
            )
        }
        self._write(self._laid_out(rows, in_place), self.location, "append", **options)

    def replace(self, rows: DataFrame, in_place: bool = False) -> None:
        """Overwrite the whole table. ``rows`` must not be read from this table."""
        self._refuse_if_inherited()
        if self._pending_revision.read_note():
            self._pending_revision.write_note("")
        self._write(self._laid_out(rows, in_place), self.location, "overwrite")

    def load_once(self, rows: Callable[[], DataFrame], in_place: bool = False) -> bool:
        """Load the table if it is empty or its load was interrupted. Return whether it loaded."""
        load_marker = self.note("unfinished_load")
        if not load_marker.read_note() and not self.read().isEmpty():
            return False
        df = rows()
        load_marker.write_note("started")
        self.replace(df, in_place)
        load_marker.write_note("")
        return True

    def revise(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        in_place: bool = False,
    ) -> None:
        """Rewrite the given partitions, or the whole table, by applying ``transform`` to the rows.

        The transformed rows must stay within these partitions. Overwriting Parquet is not atomic,
        so the new data is first staged next to the table, letting ``recover`` finish the write.
        """
        self._refuse_if_inherited()
        self.recover()
        if partitions is not None and not partitions:
            return
        rows = self.read() if partitions is None else self.read_partitions(partitions)
        self._write(
            self._laid_out(transform(rows), in_place), self._revised_rows, "overwrite"
        )
        self._pending_revision.write_note(
            json.dumps({"partitions": partitions and [*partitions]})
        )
        self.recover()

    def recover(self) -> None:
        """Apply the pending staged revision, if there is one."""
        pending = self._pending_revision.read_note()
        if not pending:
            return
        partitions = json.loads(pending)["partitions"]
        overwrite_mode = "static" if partitions is None else "dynamic"
        staged = self._scan(self._revised_rows)
        self._write(
            staged, self.location, "overwrite", partitionOverwriteMode=overwrite_mode
        )
        for partition in partitions or ():
            # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
            if not (self._revised_rows / partition).exists():
                self._no_rows().write.mode("overwrite").parquet(
                    (self.location / partition).uri
                )
        self._pending_revision.write_note("")

    @property
    def _journal(self) -> Location:
        return Location(self.location.spark, self.location.uri.rstrip("/") + ".journal")

    @property
    def _pending_revision(self) -> Location:
        return self._journal / "pending_revision"

    @property
    def _revised_rows(self) -> Location:
        return self._journal / "rows"

    @property
    def _partitioning(self) -> dict[str, Column]:
        by_time = {"period": self._period_of_row()} if self.time_column else {}
        return by_time | (
            {"bucket": self._bucket_of("station_id")} if self.station_buckets else {}
        )

    def _partition_name(self) -> Column:
        def path_segment(name: str) -> Column:
            value = coalesce(
                col(name).cast("string"), lit("__HIVE_DEFAULT_PARTITION__")
            )
            return concat(lit(f"{name}="), value)

        return concat_ws("/", *map(path_segment, self._partitioning))

    def _bucket_of(self, station_id: Column | str) -> Column:
        return pmod(xxhash64(station_id), lit(self.station_buckets)).cast("int")

    def _periods(self, days: Collection[date]) -> list[date]:
        return sorted({PERIOD_STARTS[self.period](day) for day in days})

    def _day_of_row(self) -> Column:
        time = col(self.time_column)
        return (
            time
            if self.schema[self.time_column].dataType == DateType()
            else utc_day(time)
        )

    def _period_of_row(self) -> Column:
        day = self._day_of_row()
        return day if self.period == "day" else trunc(day, self.period)

    def _read(
        self, predicate: Column | None, first_period: date | None = None
    ) -> DataFrame:
        dfs = [self._scan(self.location)] if self.location.exists() else []
        if self.inherited is not None:
            rows = self.inherited
            if first_period is not None:
                # Redundant, but unlike a filter on the period it lets Parquet skip row groups.
                rows = rows.filter(col(self.time_column) >= start_of_day(first_period))
            dfs.append(rows.withColumns(self._partitioning))
        if predicate is not None:
            dfs = [df.filter(predicate) for df in dfs]
        return union_by_name([self._no_rows(), *dfs]).selectExpr(*self.schema.names)

    def _refuse_if_inherited(self) -> None:
        if self.inherited is not None:
            raise ValueError(
                f"{self.location.uri} inherits rows, so it can only be appended to."
            )

    def _no_rows(self) -> DataFrame:
        nulls = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]
        return self.location.spark.range(0).selectExpr(*nulls).limit(0)

    def _scan(self, folder: Location) -> DataFrame:
        schema = StructType(list(self.schema))
        if self.time_column:
            schema.add("period", DateType())
        if self.station_buckets:
            schema.add("bucket", IntegerType())
        return folder.spark.read.schema(schema).parquet(folder.uri)

    def _laid_out(self, rows: DataFrame, in_place: bool) -> DataFrame:
        partitioning = self._partitioning
        rows = (
            rows.selectExpr(*self.schema.names)
            .to(self.schema)
            .withColumns(partitioning)
        )
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return (
            rows.hint("rebalance", *partitioning)
            if partitioning and not in_place
            else rows
        )

    def _write(self, rows: DataFrame, folder: Location, mode: str, **options) -> None:
        partition_cols = list(self._partitioning)
        if self.station_buckets:
            time_cols = [self.time_column] if self.time_column else []
            rows = rows.sortWithinPartitions(*partition_cols, "station_id", *time_cols)
        writer = (
            rows.write.mode(mode)
            .option("partitionOverwriteMode", "static")
            .options(**options)
        )
        writer.parquet(
            folder.uri, partitionBy=partition_cols or None, compression=PARQUET_CODEC
        )
