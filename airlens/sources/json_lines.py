"""Read and write tables as strict JSON Lines, for consumers outside Spark."""

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import StructType

from airlens.functions.numbers import finite_or_null
from airlens.location import Location

_EXPORT_FILE_PATTERNS = (
    "part-*.json",
    "part-*.json.gz",
    "_SUCCESS",
    "_temporary",
    ".*.crc",
)


def write_json_lines(df: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write the DataFrame as UTF-8 JSON Lines, overwriting any previous export.

    Null fields are included. JSON has no NaN or infinity, so these are also written as null.
    Timestamps are ISO 8601 in UTC. Raises ``FileExistsError`` if the folder holds non-export files.
    Keys make up most of each line, so ``gzip`` is recommended for large tables.
    """
    target = Location(df.sparkSession, folder)
    if target.count("*") > sum(map(target.count, _EXPORT_FILE_PATTERNS)):
        unexpected = (
            n
            for n in target.names()
            if not any(fnmatchcase(n, p) for p in _EXPORT_FILE_PATTERNS)
        )
        raise FileExistsError(
            f"{folder} holds {next(unexpected)}, which is not part of an export."
        )
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    sanitized = df.withColumns(
        {name: finite_or_null(f"`{name}`") for name in float_columns}
    )
    writer = sanitized.write.options(
        timeZone="UTC", compression="gzip" if gzip else "none"
    )
    writer.json(folder, mode="overwrite", ignoreNullFields=False)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Parse each line with the schema, keeping its raw text as ``record``. Fails on a mismatch."""
    values = from_json("value", schema, {"mode": "FAILFAST", "timeZone": "UTC"})
    lines = spark.read.text(folder).select(
        values.alias("values"), col("value").alias("record")
    )
    return lines.select("values.*", "record")
