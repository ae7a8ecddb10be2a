"""Order-insensitive result comparison. Timestamps are normalized to naive UTC datetimes."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return pa.table(columns, names=arrow_table.column_names).to_pylist()


def values(table: DataFrame | pa.Table, *columns: str) -> list:
    """Return the selected columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in to_records(table.select(list(columns)))),
        key=_row_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def read_table(directory: str, name: str) -> list[dict]:
    return to_records(pq.read_table(f"{directory}/{name}.parquet"))


def run_sql(query: str, directory: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring order and floating-point rounding error."""
    actual_rows = _to_sorted_records(actual)
    expected_rows = _to_sorted_records(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for a, b in zip(actual_rows, expected_rows):
        rows_match = a == b or (
            a.keys() == b.keys() and all(_is_close(a[name], b[name]) for name in a)
        )
        assert rows_match, f"{a} instead of {b}"


def _to_sorted_records(table) -> list[dict]:
    """Sort records by non-float columns first, so that rounding error cannot change the order."""
    rows = table if isinstance(table, list) else to_records(table)
    float_columns = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }
    sort_columns = sorted(
        rows[0] if rows else (), key=lambda name: (name in float_columns, name)
    )
    return sorted(
        rows, key=lambda row: _row_sort_key(row[name] for name in sort_columns)
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row) -> tuple:
    def value_sort_key(value):
        if value is None or value != value:
            return (1 if value is None else 2, "", 0)
        return (
            0,
            type(value).__name__,
            round(value, 6) if isinstance(value, float) else value,
        )

    return tuple(map(value_sort_key, row))
