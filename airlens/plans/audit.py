"""Data quality rules for the raw tables and marts, and the jobs that run them."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from airlens.functions.labels import first_match
from airlens.operators import monitoring
from airlens.operators.quality import (
    AcceptedValues,
    InRange,
    NotNull,
    Relationship,
    Rule,
    Tables,
    Unique,
    build_quality_report,
)
from airlens.operators.relational import union_by_name
from airlens.operators.staging import stage_readings
from airlens.scratch import materialize
from airlens.sources.warehouse import Warehouse
from airlens.standards import (
    CORE_POLLUTANTS,
    NO_DATA,
    PLAUSIBLE_MAXIMA,
    PM25_SCALE,
    REPORTED_AIR_QUALITY_LABELS,
)

_REQUIRED_COLUMNS = {
    "live": ("objectid", "fecha_carg", "ingested_at"),
    "backfill": ("objectid", "fecha_carg", "ingested_at"),
    "archive": ("objectid", "fecha_medicion", "ingested_at"),
    "hourly": ("hour_ts", "station_id", "station_name", "n_readings"),
    "daily": ("day", "station_id", "station_name", "n_readings"),
}
NOT_NULL_RULES = tuple(
    NotNull(table, column)
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns
)
UNIQUE_RULES = (
    Unique("live", ("objectid", "fecha_carg")),
    Unique("backfill", ("objectid", "fecha_carg")),
    Unique("hourly", ("station_id", "hour_ts")),
    Unique("daily", ("station_id", "day")),
    Unique("stations", ("station_id",), where="station_id IS NOT NULL"),
)
ACCEPTED_VALUE_RULES = (
    AcceptedValues("live", "calidad_am", REPORTED_AIR_QUALITY_LABELS),
    AcceptedValues("backfill", "calidad_am", REPORTED_AIR_QUALITY_LABELS),
    AcceptedValues(
        "detail",
        "pm25_class",
        (*PM25_SCALE.bands.values(), PM25_SCALE.highest, NO_DATA),
    ),
)
RELATIONSHIP_RULES = (
    Relationship("hourly", "station_id", parent="stations"),
    Relationship("daily", "station_id", parent="stations"),
)
RANGE_RULES = (
    *(
        InRange("daily", f"avg_{name}", 0, PLAUSIBLE_MAXIMA[name], severity="warn")
        for name in CORE_POLLUTANTS
    ),
    InRange("daily", "peak_no2", 0, 1000, severity="warn"),
    InRange("daily", "peak_pm10", 0, 1000, severity="warn"),
    InRange("daily", "n_readings", 1, 50, severity="warn"),
    InRange("hourly", "avg_no2", 0, PLAUSIBLE_MAXIMA["no2"], severity="warn"),
    InRange("hourly", "n_readings", 0, 20),
)
RULES = (
    NOT_NULL_RULES
    + UNIQUE_RULES
    + ACCEPTED_VALUE_RULES
    + RELATIONSHIP_RULES
    + RANGE_RULES
)


class AuditResult(NamedTuple):
    """A report with one status per rule, and whether any rule has error status."""

    report: DataFrame
    has_errors: bool


def run_audit(tables: Tables, rules: Sequence[Rule] = RULES) -> AuditResult:
    """Evaluate every rule. A failing rule does not prevent the others from running."""
    report = materialize(build_quality_report(tables, rules))
    return AuditResult(
        report, has_errors=not report.filter(col("status") == "error").isEmpty()
    )


def check_warehouse(warehouse: Warehouse, as_of: datetime) -> AuditResult:
    """Run quality, row count and freshness checks on the stored tables, with an overall status.

    Depending on the check, ``observed`` holds the failure count, the row count, the seconds since
    the last ingestion or, for the overall row, the error count. The archive and backfill are loaded
    only once, so their freshness does not affect the overall status. A stale live feed does.
    """
    raw = warehouse.raw()
    tables = raw._asdict() | {
        name: table.read() for name, table in warehouse.marts.tables.items()
    }
    rule_results = build_quality_report(tables, RULES).withColumnRenamed(
        "n_failures", "observed"
    )
    layer_counts = monitoring.reconcile_layer_counts(
        raw.live,
        stage_readings(raw.live),
        tables["unified"],
        tables["hourly"],
        tables["daily"],
    ).selectExpr(
        "'layer_count' AS kind",
        "layer AS table_name",
        "n_rows AS observed",
        "if(as_expected, 'pass', 'error') AS status",
    )
    freshness = monitoring.check_freshness(
        raw._asdict(), as_of, by_station=False
    ).selectExpr(
        "'freshness' AS kind", "table_name", "age_seconds AS observed", "status"
    )
    checks = materialize(
        union_by_name([rule_results.drop("severity"), layer_counts, freshness])
    )

    n_errors, n_warnings = (
        count_if(col("status") == status) for status in ("error", "warn")
    )
    overall = checks.filter("kind != 'freshness' OR table_name = 'live'").agg(
        lit("overall").alias("kind"),
        lit("warehouse").alias("table_name"),
        n_errors.alias("observed"),
        first_match([(n_errors > 0, "error"), (n_warnings > 0, "warn")], "pass").alias(
            "status"
        ),
    )
    return AuditResult(
        union_by_name([checks, overall]), has_errors=overall.first().status == "error"
    )
