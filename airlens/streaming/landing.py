"""Consume a landing folder of Parquet files in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airlens.location import Location
from airlens.scratch import scratch_scope


@dataclass(frozen=True)
class Landing:
    """The input path, batch size and trigger of a file stream.

    Files are processed oldest first, at most ``files_per_batch`` at a time. With an ``interval``
    such as "5 minutes" the stream keeps running; otherwise it processes available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not Location(spark, self.path).is_file():
            return reader.parquet(self.path)
        # Spark streams only from a folder or a glob, so express a single file as a glob.
        folder, separator, name = self.path.rpartition("/")
        return reader.parquet(f"{folder}{separator}{{{name}}}")

    def consume(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], object],
        checkpoint: Location,
    ) -> StreamingQuery:
        """Start the query. ``handler`` must be idempotent, as the last batch may be replayed."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(stream.sparkSession):
                handler(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint.uri).start()
