"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from airlens.location import Location

PARQUET_CODEC = "zstd"

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    folder = _scope.get() or _get_process_folder(_get_shared_folder(spark))
    return (folder / f"{prefix}-{uuid.uuid4().hex}").uri


def materialize(rows: DataFrame, max_file_rows: int | None = None) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage and read it back, truncating its lineage.

    The data is stored as Parquet, so downstream steps get column pruning and Spark picks join
    strategies from its actual size. Each task reads only a few files, so ``max_file_rows`` bounds
    the rows per task for highly compressible data.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    options = {"maxRecordsPerFile": max_file_rows} if max_file_rows else {}
    rows.write.options(**options).parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a temporary folder that is deleted on exit.

    DataFrames created in the block may be unreadable afterwards. Outside a scope, scratch data is
    kept until the process exits.
    """
    with _get_shared_folder(spark).temporary_folder() as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_shared_folder(spark: SparkSession) -> Location:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(_get_local_folder().name)
    return Location(spark, sc.getCheckpointDir())


@cache
def _get_process_folder(shared: Location) -> Location:
    return shared.folder_until_exit()


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder for local mode that is kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="airlens-", ignore_cleanup_errors=True)
