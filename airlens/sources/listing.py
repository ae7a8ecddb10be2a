"""List and read landed files on the executors.

Spark's built-in readers skip empty files and files whose names start with a dot or an underscore.
Loaders must account for every file, so they list through Arrow, which supports mounted folders,
HDFS and the common object stores.
"""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from airlens.operators.relational import union_by_name
from airlens.scratch import materialize

_ENTRY_SCHEMA = (
    "path string, file_name string, is_folder boolean, size long, modified timestamp"
)
_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Return each file's relative ``path``, ``file_name``, ``size`` and ``modified`` time."""
    filesystem = _get_filesystem(folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if infos := filesystem.get_file_info(fs.FileSelector(path)):
                yield pa.record_batch(
                    {
                        "path": [entry.path for entry in infos],
                        "file_name": [entry.base_name for entry in infos],
                        "is_folder": [not entry.is_file for entry in infos],
                        "size": [entry.size or 0 for entry in infos],
                        "modified": pa.array(
                            [e.mtime for e in infos], pa.timestamp("us", "UTC")
                        ),
                    }
                )

    folders = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    levels = []
    while not levels or (recursive and not folders.isEmpty()):
        levels.append(materialize(folders.mapInArrow(list_entries, _ENTRY_SCHEMA)))
        folders = (
            levels[-1]
            .filter("is_folder")
            .repartition(spark.sparkContext.defaultParallelism)
        )
    return union_by_name(levels).filter("NOT is_folder").drop("is_folder")


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's bytes to the output of ``list_files`` as a ``content`` column."""
    filesystem = _get_filesystem(folder)

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for path in (path for batch in batches for path in batch.to_pylist()):
            with filesystem.open_input_stream(path, compression=None) as stream:
                yield pa.array([stream.readall()], pa.binary())

    n_bytes = files.agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    repartitioned = files.repartition(n_bytes // _BYTES_PER_TASK + 1)
    return repartitioned.withColumn("content", arrow_udf(read_files, "binary")("path"))


def _get_filesystem(folder: str) -> fs.FileSystem:
    base_fs, root = fs.FileSystem.from_uri(
        folder if ":/" in folder else os.path.abspath(folder)
    )
    return fs.SubTreeFileSystem(root, base_fs)
