"""Declarative data quality checks: rule types, failing rows and a per-rule status report."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from airlens.functions.labels import first_match
from airlens.functions.numbers import any_of
from airlens.functions.times import to_utc_midnight
from airlens.operators.relational import union_by_name
from airlens.operators.staging import rename_raw_columns

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule(ABC):
    """A constraint on a column of a named table. ``severity`` is the status reported on failure."""

    kind: ClassVar[str]
    table: str
    column: str
    severity: str = field(default="error", kw_only=True)

    def __post_init__(self):
        if self.severity not in ("warn", "error"):
            raise ValueError("severity must be warn or error")

    @property
    def reads(self) -> dict[str, tuple[str, ...]]:
        """The columns that the rule requires, keyed by table name."""
        return {self.table: (self.column,)}

    def fits(self, tables: Tables) -> bool:
        """Return whether all the tables and columns that the rule requires exist."""
        return all(
            name in tables and set(columns) <= set(tables[name].columns)
            for name, columns in self.reads.items()
        )

    def tally(self) -> Column | None:
        """Return an aggregate that counts failures, or None if the rule cannot share a scan."""
        return None


@dataclass(frozen=True)
class RowRule(Rule):
    """A rule evaluated on each row independently."""

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def tally(self) -> Column:
        return count_if(self.broken())

    def offending_value(self) -> Column:
        return lit(None).cast("double")


@dataclass(frozen=True)
class TableRule(Rule):
    """A rule that compares rows with each other or with another table."""

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per failure."""

    def failure_counts(self, tables: Tables) -> DataFrame:
        """Return rows whose ``n`` column sums to the number of failures."""
        return self.violations(tables).select(lit(1).alias("n"))


@dataclass(frozen=True)
class NotNull(RowRule):
    """The column must not be null. Empty strings pass."""

    kind = "not_null"

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class InRange(RowRule):
    """The column must be within inclusive bounds. Nulls pass."""

    kind = "range"
    low: float
    high: float

    def broken(self) -> Column:
        return ~col(self.column).between(self.low, self.high)

    def offending_value(self) -> Column:
        return col(self.column).cast("double")


@dataclass(frozen=True)
class AcceptedValues(TableRule):
    """The column must be null or in ``values``. Each distinct invalid value is one failure."""

    kind = "accepted_values"
    values: tuple[str, ...]

    def violations(self, tables: Tables) -> DataFrame:
        value = col(self.column)
        invalid_rows = tables[self.table].filter(~value.isin(*self.values))
        return invalid_rows.groupBy(value.alias("value")).agg(
            count("*").alias("n_rows")
        )

    def tally(self) -> Column:
        value = col(self.column)
        return count_distinct(when(~value.isin(*self.values), value))


@dataclass(frozen=True)
class Unique(TableRule):
    """The key must be unique, treating nulls as equal. ``where`` is a SQL filter applied first."""

    kind = "unique"
    column: str = field(default="key", kw_only=True)
    key: tuple[str, ...]
    where: str = "true"

    @property
    def reads(self) -> dict[str, tuple[str, ...]]:
        return {self.table: self.key}

    def violations(self, tables: Tables) -> DataFrame:
        grouped = tables[self.table].filter(self.where).groupBy(*self.key)
        return grouped.agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)


@dataclass(frozen=True)
class Relationship(TableRule):
    """Referential integrity: each non-null value must exist in the same column of ``parent``."""

    kind = "relationship"
    parent: str

    @property
    def reads(self) -> dict[str, tuple[str, ...]]:
        return {self.table: (self.column,), self.parent: (self.column,)}

    def violations(self, tables: Tables) -> DataFrame:
        return self._orphans(tables[self.table], tables)

    def failure_counts(self, tables: Tables) -> DataFrame:
        value_counts = (
            tables[self.table].groupBy(self.column).agg(count("*").alias("n"))
        )
        return self._orphans(value_counts, tables)

    def _orphans(self, df: DataFrame, tables: Tables) -> DataFrame:
        child_rows = df.filter(col(self.column).isNotNull())
        return child_rows.join(
            tables[self.parent].select(self.column), self.column, "left_anti"
        )


def build_quality_report(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its failure count and status: pass, warn or error.

    A rule that references a missing table or column gets the error status and a null count.
    """

    def build_result(rule: Rule, n_failures: Column) -> Column:
        kind, table, column, severity = _rule_metadata_columns(rule)
        return struct(kind, table, column, n_failures.alias("n_failures"), severity)

    result_dfs, aggs_by_table = [], defaultdict(list)
    for rule in rules:
        if not rule.fits(tables):
            null_result = build_result(rule, lit(None).cast("long"))
            result_dfs.append(SparkSession.active().range(1).select(array(null_result)))
        elif (failure_count := rule.tally()) is not None:
            aggs_by_table[rule.table].append(build_result(rule, failure_count))
        else:
            result = build_result(rule, coalesce(F.sum("n"), lit(0)))
            result_dfs.append(rule.failure_counts(tables).agg(array(result)))
    result_dfs += [
        tables[name].agg(array(*aggs)) for name, aggs in aggs_by_table.items()
    ]
    report = union_by_name(df.toDF("verdicts") for df in result_dfs).select(
        inline("verdicts")
    )
    n_failures = col("n_failures")
    status = first_match(
        [(n_failures == 0, "pass"), (n_failures > 0, col("severity"))], "error"
    )
    return report.withColumn("status", status)


def list_failures(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per failure, identifying the rule and where it failed.

    All rules must be of the same kind. Each table's row ID, station, name and time columns are
    standardized to ``row_id``, ``station_id``, ``station_name`` and ``ts``, so that failures from
    different tables can be unioned.
    """
    if len({rule.kind for rule in rules}) != 1:
        raise ValueError("the rules must be of one kind")

    def build_failure(rule: RowRule) -> Column:
        details = struct(
            *_rule_metadata_columns(rule), rule.offending_value().alias("value")
        )
        return when(rule.broken(), details)

    failure_dfs = [
        tables[name]
        .filter(any_of(rule.broken() for rule in row_rules))
        .select("*", inline(array_compact(array(*map(build_failure, row_rules)))))
        for name, row_rules in _group_row_rules_by_table(rules).items()
    ]
    failure_dfs += [
        rule.violations(tables).select("*", *_rule_metadata_columns(rule))
        for rule in rules
        if isinstance(rule, TableRule)
    ]
    return union_by_name(map(_standardize_column_names, failure_dfs))


def _rule_metadata_columns(rule: Rule) -> list[Column]:
    return [
        lit(rule.kind).alias("kind"),
        lit(rule.table).alias("table_name"),
        lit(rule.column).alias("column_name"),
        lit(rule.severity).alias("severity"),
    ]


def _group_row_rules_by_table(rules: Iterable[Rule]) -> dict[str, list[RowRule]]:
    by_table = defaultdict(list)
    for rule in rules:
        if isinstance(rule, RowRule):
            by_table[rule.table].append(rule)
    return by_table


def _standardize_column_names(failures: DataFrame) -> DataFrame:
    renamed = rename_raw_columns(failures)
    if "ts" in renamed.columns:
        return renamed
    if "day" in renamed.columns:
        return renamed.withColumn("ts", to_utc_midnight("day"))
    return renamed.withColumnRenamed("hour_ts", "ts")
