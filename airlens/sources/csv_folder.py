"""Read a folder of CSV files in which each file has its own header.

Spark's CSV reader applies one header to all files, silently misaligning any file with a different
column order. Files are therefore read as text lines, to be joined with their own header.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    decode,
    floor,
    get,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)

from airlens import schemas
from airlens.operators.relational import target_partition_count
from airlens.scratch import materialize
from airlens.sources.listing import list_files, with_content

_LINES_PER_BLOCK = 256


class CsvFolder(NamedTuple):
    """The unparsed headers and data lines of a folder's CSV files.

    ``headers`` has file_name and header, which is null for an empty file. ``lines`` has file_name,
    line_no and line for every line after the header, which is line 1.
    """

    headers: DataFrame
    lines: DataFrame


def read_csv_folder(spark: SparkSession, folder: str, charset: str) -> CsvFolder:
    """Read CSV files, or a table of file_name and content if the path ends in ``.parquet``.

    Packing files into Parquet is the usual way to store many small files on object storage.
    """
    if is_packed(folder):
        return unpack_files(
            spark.read.schema(schemas.PACKED_FILES).parquet(folder), charset
        )
    return _read_loose_files(spark, folder, charset)


def unpack_files(files: DataFrame, charset: str) -> CsvFolder:
    """Split rows of file_name and content into headers and data lines on LF or CRLF."""
    text = _decode_content(col("content"), charset)
    header = when(length("content") > 0, split(text, r"\r?\n", 2)[0])
    lines = files.select(
        "file_name", posexplode(split(text, r"\r?\n")).alias("index", "line")
    )
    # Parsing a line costs far more than shuffling it, so repartition large files by block.
    block = floor(col("index") / _LINES_PER_BLOCK)
    return CsvFolder(
        files.select("file_name", header.alias("header")),
        lines.filter(col("index") > 0)
        .repartition(target_partition_count(files), "file_name", block)
        .select("file_name", (col("index").cast("long") + 1).alias("line_no"), "line"),
    )


def header_positions(columns: Iterable[str]) -> list[Column]:
    """Return each column's index in the header ``names`` array, for use by ``get_cell``."""
    return [
        (array_position("names", column) - 1).cast("int").alias(f"position_of_{column}")
        for column in columns
    ]


def get_cell(column: str) -> Column:
    """Return the column's value from ``cells``, or null if missing, empty or a single space."""
    cell = get("cells", col(f"position_of_{column}"))
    return when(~cell.isin("", " "), cell)


def is_packed(folder: str) -> bool:
    """Return whether the path is a Parquet table of packed files rather than a plain folder."""
    return folder.rstrip("/").endswith(".parquet")


def _decode_uri_path(path: Column) -> Column:
    """Percent-decode part of a file URI, preserving literal plus signs."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _read_loose_files(spark: SparkSession, folder: str, charset: str) -> CsvFolder:
    """Read files in parallel blocks, deriving line numbers from per-block line counts."""
    text = spark.read.text(folder, lineSep="\n")
    raw_lines = materialize(
        text.select(
            _decode_uri_path(col("_metadata.file_name")).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            regexp_replace(_decode_content(col("value"), charset), r"\r\z", "").alias(
                "line"
            ),
        )
    )
    block_stats = raw_lines.groupBy("file_name", "block").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = block_stats.withColumn("offset", last_line_no - col("last_serial"))
    lines = raw_lines.join(offsets, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("offset")).alias("line_no"), "line"
    )
    first_blocks = raw_lines.filter(col("block") == 0).groupBy("file_name")
    headers = first_blocks.agg(min_by("line", "serial").alias("header"))

    # Spark's reader skips empty and hidden files, so read those separately.
    skipped_files = list_files(spark, folder).join(headers, "file_name", "left_anti")
    skipped = unpack_files(materialize(with_content(skipped_files, folder)), charset)
    data_lines = lines.filter(col("line_no") > 1)
    return CsvFolder(
        headers.unionByName(skipped.headers), data_lines.unionByName(skipped.lines)
    )


def _decode_content(content: Column, charset: str) -> Column:
    if charset == "UTF-8":
        # Invalid bytes become replacement characters; decode() would fail the whole load.
        return make_valid_utf8(content.cast("string"))
    return decode(content.cast("binary"), charset)
