"""Arithmetic on measurements, which are decimal values stored as doubles.

``finite_or_null`` and ``round_half_up`` take SQL expression strings. Nearly every plan applies them
dozens of times, and a string needs one JVM call where a Column expression tree needs a hundred.
"""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, greatest, least, lit, when

from airlens.standards import PLAUSIBLE_MAXIMA

# Upper bound on the floating-point error of a sum of doubles, regardless of summation order.
# A result within this tolerance of a boundary is treated as equal to it.
FLOAT_TOLERANCE = 5e-10
_RELATIVE_TOLERANCE = 1e-15
# At or above this magnitude, a double's 15 significant digits leave no decimals to round off.
_MAX_ROUNDABLE_VALUE = 1e12


def finite_or_null(value: str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def plausible_or_null(value: Column, pollutant: str) -> Column:
    """Return the value, or null if it is outside the pollutant's plausible sensor range."""
    return when(value.between(0, PLAUSIBLE_MAXIMA[pollutant]), value)


def clamp_to_plausible_range(value: Column, pollutant: str) -> Column:
    """Clamp the value to the pollutant's plausible sensor range."""
    return greatest(least(value, lit(PLAUSIBLE_MAXIMA[pollutant])), lit(0.0))


def round_half_up(value: str, places: int = 2) -> Column:
    """Round to ``places`` decimals, with ties rounded away from zero.

    The mean of 0.01 and 0.06 is 0.034999... as a double, but must round to 0.04. Adding an epsilon
    offsets the floating-point error and is far cheaper than a cast to decimal and back.
    """
    scale = 10.0**places
    adjusted = f"({value}) * {scale * (1 + _RELATIVE_TOLERANCE)}D + signum({value}) * {FLOAT_TOLERANCE * scale}D"
    without_negative_zero = f"rint({adjusted}) / {scale}D + 0D"
    return expr(
        f"if(abs({value}) < {_MAX_ROUNDABLE_VALUE}D, {without_negative_zero}, {value})"
    )


def format_fixed_point(value: Column, places: int) -> Column:
    """Format the value with exactly ``places`` decimals and no thousands separators."""
    return call_function("format_number", value, lit("0." + "0" * places))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, terms)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, using SQL three-valued logic."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, using SQL three-valued logic."""
    return reduce(operator.and_, conditions)
