"""Parse and validate the official daily archive: one CSV file per station, e.g. ``13.csv``.

Files are Latin-1 and semicolon-delimited, with decimal commas, day-first dates and no quoting.
Header names and order vary between files. A file that fails any check is skipped entirely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    bool_or,
    col,
    count,
    lit,
    lower,
    posexplode,
    size,
    split,
    substring_index,
    transform,
    when,
)

from airlens.functions.labels import first_match
from airlens.functions.numbers import any_of
from airlens.functions.parsing import parse_decimal_comma, parse_day_first_date
from airlens.functions.times import to_utc_midnight
from airlens.operators.relational import skew_aware_join
from airlens.operators.staging import attach_station_metadata
from airlens.sources.csv_folder import CsvFolder, get_cell, header_positions
from airlens.standards import POLLUTANTS

CHARSET = "ISO-8859-1"

# Regex that maps a lowercased header to each target column. The first match wins.
HEADER_PATTERNS = {
    "fecha_medicion": "fecha",
    "pm25": "pm2[.,]5",
    "pm10": "pm10",
    "so2": "so2",
    "co": "(?s)^(?!.*veloc).*co",
    "no2": "no2",
    "o3": "ozono|o3",
}


def map_headers(files: CsvFolder) -> DataFrame:
    """Return one row per file and header cell, with the ``target`` column it maps to, if any."""
    header_cells = posexplode(split("header", ";")).alias("position", "header")
    return files.headers.select("file_name", header_cells).withColumn(
        "target", _match_target_column(col("header"))
    )


def parse_lines(files: CsvFolder) -> DataFrame:
    """Parse each line's date and measures using its file's header, with a ``bad_cell`` flag."""
    layouts_df = files.headers.select(
        "file_name",
        transform(split("header", ";"), _match_target_column).alias("names"),
    ).select(
        "file_name", size("names").alias("width"), *header_positions(HEADER_PATTERNS)
    )
    lines_df = skew_aware_join(files.lines, layouts_df, ["file_name"])
    parsed_df = lines_df.withColumn("cells", split("line", ";")).withColumns(
        {
            "fecha_medicion": to_utc_midnight(
                parse_day_first_date(get_cell("fecha_medicion"))
            ),
            **{name: parse_decimal_comma(get_cell(name)) for name in POLLUTANTS},
        }
    )
    has_parse_error = any_of(
        get_cell(name).isNotNull() & col(name).isNull() for name in POLLUTANTS
    )
    has_bad_cell = has_parse_error | (size("cells") > col("width"))
    return parsed_df.select(
        "file_name", "line_no", *HEADER_PATTERNS, has_bad_cell.alias("bad_cell")
    )


def validate_files(
    files: CsvFolder, parsed_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return each file's ``status`` (loaded, or its first failed check) and loadable row count."""
    line_stats_df = parsed_df.groupBy("file_name").agg(
        bool_or("bad_cell").alias("bad_cell"), count("fecha_medicion").alias("n_dated")
    )
    targets = array_compact(transform(split("header", ";"), _match_target_column))
    file_info_df = (
        files.headers.select(
            "file_name", _station_id_from_file_name(), targets.alias("targets")
        )
        .join(
            catalog_df.select("objectid", lit(True).alias("known")), "objectid", "left"
        )
        .join(line_stats_df, "file_name", "left")
    )
    status = first_match(
        [
            (~col("file_name").endswith(".csv"), "ignored"),
            (~col("file_name").rlike(r"^\d+\.csv\z"), "bad_name"),
            (col("known").isNull(), "unknown_station"),
            (
                col("targets").isNull() | ~array_contains("targets", "fecha_medicion"),
                "no_date_column",
            ),
            (size(array_distinct("targets")) < size("targets"), "ambiguous_header"),
            (col("bad_cell"), "bad_cell"),
            (col("n_dated") > 0, "loaded"),
        ],
        "no_rows",
    )
    n_rows = when(col("status") == "loaded", col("n_dated")).otherwise(0)
    return file_info_df.withColumn("status", status).select(
        "file_name", "status", n_rows.alias("n_rows")
    )


def select_loadable_rows(
    parsed_df: DataFrame, file_status_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Return rows with a non-null date from valid files, joined with their station metadata."""
    valid_files_df = file_status_df.filter(col("status") == "loaded").select(
        "file_name", _station_id_from_file_name()
    )
    dated_df = parsed_df.filter(col("fecha_medicion").isNotNull())
    return skew_aware_join(
        dated_df, attach_station_metadata(valid_files_df, catalog_df), ["file_name"]
    )


def _match_target_column(header: Column) -> Column:
    lower_header = lower(header)
    return first_match(
        (lower_header.rlike(pattern), name) for name, pattern in HEADER_PATTERNS.items()
    )


def _station_id_from_file_name() -> Column:
    return substring_index("file_name", ".", 1).try_cast("long").alias("objectid")
