"""Shared fragments for the DuckDB reference SQL. Timestamps are timezone-naive UTC."""

from collections.abc import Iterable, Mapping

from airlens.queries.context import AS_OF, LOCAL_ZONE
from airlens.standards import POLLUTANTS

NOW = f"TIMESTAMP '{AS_OF:%Y-%m-%d %H:%M:%S}'"


def rounded(expression: str, scale: int = 2) -> str:
    """Round an expression using decimal arithmetic, with ties rounded away from zero."""
    return f"round(({expression})::DECIMAL(27, 9), {scale})::DOUBLE"


def for_each_pollutant(
    template: str, pollutants: Iterable[str] = POLLUTANTS, joiner: str = ", "
) -> str:
    """Substitute each pollutant name for ``@`` in the template and join the results."""
    return joiner.join(template.replace("@", name) for name in pollutants)


def statistics(
    prefix: str, agg_function: str, pollutants: Iterable[str] = POLLUTANTS
) -> str:
    """Build a select list with a rounded aggregate for each pollutant."""
    return for_each_pollutant(
        f"{rounded(f'{agg_function}(@)')} AS {prefix}_@", pollutants
    )


def case_lookup(expression: str, mapping: Mapping, default: str = "NULL") -> str:
    """Build a CASE expression that looks up the value of ``expression`` in ``mapping``."""
    when_clauses = " ".join(
        f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items()
    )
    return f"CASE {expression} {when_clauses} ELSE {default} END"


def to_utc(column: str) -> str:
    """Convert a stored timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def local(column: str) -> str:
    """Convert a UTC timestamp to local time."""
    return f"timezone('{LOCAL_ZONE}', timezone('UTC', {column}))"
