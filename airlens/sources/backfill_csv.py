"""Parse the modelled hourly backfill: UTF-8 CSV files with feed field names as headers.

These files are not validated upstream. Unparseable cells become null and their rows are kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline_outer,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from airlens import schemas
from airlens.functions import parsing
from airlens.functions.numbers import all_of
from airlens.operators.relational import skew_aware_join
from airlens.sources.csv_folder import CsvFolder, get_cell, header_positions
from airlens.standards import POLLUTANTS

CHARSET = "UTF-8"

_FIELDS = tuple(schemas.FEED_RECORD.names)
_PARSED_FIELDS = (*schemas.FEED_KEY, *POLLUTANTS, *schemas.GEO_FIELDS)
# Matches a cell and its trailing comma. Cells may be double-quoted, with inner quotes doubled.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_lines(files: CsvFolder) -> DataFrame:
    """Parse each non-blank line of the ``.csv`` files into feed fields and ``bad_cells``."""
    header = ltrim("header", lit(_BYTE_ORDER_MARK))
    layouts_df = (
        files.headers.filter(col("file_name").endswith(".csv"))
        .select("file_name", transform(_split_cells(header), _unquote).alias("names"))
        .select("file_name", *header_positions(_FIELDS))
    )
    non_blank_df = files.lines.filter(col("line").rlike(r"\S"))
    lines_df = skew_aware_join(non_blank_df, layouts_df, ["file_name"])
    text_df = lines_df.withColumn(
        "cells", transform(_split_cells(col("line")), _unquote)
    ).select(
        "file_name",
        "line_no",
        *(get_cell(name).alias(f"text_{name}") for name in _FIELDS),
    )

    def get_parse_error(name: str) -> Column:
        cell = col(f"text_{name}")
        details = struct(lit(name).alias("column_name"), cell.alias("cell"))
        return when(cell.isNotNull() & col(name).isNull(), details)

    return text_df.withColumns({name: _parse_field(name) for name in _FIELDS}).select(
        "file_name",
        "line_no",
        *_FIELDS,
        array_compact(array(*map(get_parse_error, _PARSED_FIELDS))).alias("bad_cells"),
    )


def bad_cells(parsed_df: DataFrame) -> DataFrame:
    """Return the file, line number, column and raw text of each cell that failed to parse."""
    # A non-outer explode would push a filter below the parsing and reparse each line many times.
    cells_df = parsed_df.select("file_name", "line_no", inline_outer("bad_cells"))
    return cells_df.filter(col("cell").isNotNull())


def loadable_rows(parsed_df: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the first row and all rows with a null key.

    Rows are range-partitioned by time, so each task deduplicates its own time range locally.
    """
    has_key = all_of(col(name).isNotNull() for name in schemas.FEED_KEY)
    # Rows with a null key are never duplicates, so salt them to avoid a skewed partition.
    salt = when(~has_key, xxhash64("file_name", "line_no"))
    partition_cols = ["fecha_carg", "objectid", "_scatter"]
    row_num = row_number().over(
        Window.partitionBy(*partition_cols).orderBy("file_name", "line_no")
    )
    return (
        parsed_df.drop("bad_cells")
        .withColumn("_scatter", salt)
        .repartitionByRange(num_partitions, *partition_cols)
        .withColumn("_place", row_num)
        .filter((col("_place") == 1) | ~has_key)
        .drop("_scatter", "_place")
    )


def _split_cells(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (length(cell) > 1)
    inner_text = cell.substr(lit(2), length(cell) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(cell)


def _parse_field(name: str) -> Column:
    text = col(f"text_{name}")
    if name == "objectid":
        return parsing.parse_whole_number(text)
    if name == "fecha_carg":
        return parsing.parse_instant(text, separators="T ")
    if name in schemas.GEO_FIELDS:
        return when(parsing.is_json(text), text)
    return parsing.parse_number(text) if name in POLLUTANTS else text
