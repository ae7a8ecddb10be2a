"""SparkSession setup tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed partitions from high-volume stations, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress so well that file sizes are misleading. Broadcast on runtime size only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # For the same reason, the default of 128 MB gives a task gigabytes of rows to sort and spill.
    _MAX_PARTITION_BYTES_KEY: "16MB",
    # Unlike the default INT96, this type has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Publishing generates more classes than the default codegen cache holds, forcing recompiles.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, so executors can skip that lookup on every compile.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "airlens",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_scan_partition_size(spark: SparkSession) -> None:
    """Cap the scan partition size so tasks can sort in memory, unless a size is already set."""
    if spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, SETTINGS[_MAX_PARTITION_BYTES_KEY])
