"""CASE WHEN expressions that map each row to a label or constant."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from airlens.standards import NO_DATA, Scale


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value paired with the first true condition, or ``default`` if none is true."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def map_values(column: str, mapping: Mapping, default: object = None) -> Column:
    """Look up the column's value in a small dictionary, falling back to ``default``."""
    key = col(column)
    return first_match(
        ((key == candidate, value) for candidate, value in mapping.items()), default
    )


def classify_by_scale(
    value: Column, scale: Scale, missing: str | None = NO_DATA, tolerance: float = 0.0
) -> Column:
    """Return the label of the lowest band that contains the value, or ``missing`` for null."""
    band_cases = [
        (value <= bound + tolerance, label) for bound, label in scale.bands.items()
    ]
    return first_match([(value.isNull(), missing), *band_cases], scale.highest)
