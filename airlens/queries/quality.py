"""Data quality checks and pipeline monitoring queries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airlens.concurrency import run_concurrently
from airlens.operators import monitoring
from airlens.operators.quality import Rule, list_failures
from airlens.plans import audit
from airlens.plans.marts import MartViews, publish_marts
from airlens.queries.context import AS_OF, CITY, get_mart_views
from airlens.scratch import materialize
from airlens.sources import feed
from airlens.sources.snapshot import Snapshot
from airlens.sources.warehouse import RawTables

_ROW_ID_COLUMNS = ("station_id", "station_name", "ts")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each data quality rule on the raw tables and marts."""
    tables = _get_tables_for_rules(
        get_mart_views(spark, data_dir).unified_once(), audit.RULES
    )
    # Several rules read each of these tables, so materialize them too to avoid recomputation.
    shared_names = ("hourly", "daily", "stations")
    materialized_dfs = run_concurrently(
        *(partial(materialize, tables[name]) for name in shared_names)
    )
    return audit.run_audit(tables | dict(zip(shared_names, materialized_dfs))).report


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a published warehouse's data quality, layer counts, freshness and overall status."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.sandbox(*RawTables._fields)
    publish_marts(snapshot, warehouse, AS_OF, CITY)
    return audit.check_warehouse(warehouse, AS_OF).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and mart rows that have a null in a required column."""
    failures = _list_rule_failures(
        get_mart_views(spark, data_dir), audit.NOT_NULL_RULES
    )
    return failures.select("table_name", "column_name", "row_id", *_ROW_ID_COLUMNS)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw tables and marts."""
    failures = _list_rule_failures(get_mart_views(spark, data_dir), audit.UNIQUE_RULES)
    return failures.select("table_name", "station_id", "ts", "n_rows")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels that are not among the accepted values, with their row counts."""
    failures = _list_rule_failures(
        get_mart_views(spark, data_dir), audit.ACCEPTED_VALUE_RULES
    )
    return failures.select("table_name", "column_name", "value", "n_rows")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly and daily rows whose station is missing from the station dimension."""
    failures = _list_rule_failures(
        get_mart_views(spark, data_dir), audit.RELATIONSHIP_RULES
    )
    return failures.select("table_name", *_ROW_ID_COLUMNS)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range values and counts in the hourly and daily marts."""
    failures = _list_rule_failures(get_mart_views(spark, data_dir), audit.RANGE_RULES)
    return failures.select(
        "table_name", "column_name", *_ROW_ID_COLUMNS, "value", "severity"
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each raw table and each live station."""
    snapshot = Snapshot(spark, data_dir)
    raw_tables = {name: getattr(snapshot, name) for name in RawTables._fields}
    return monitoring.check_freshness(raw_tables, AS_OF)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each layer's row count against its expected count."""
    marts = get_mart_views(spark, data_dir)
    return monitoring.reconcile_layer_counts(
        marts.raw.live, marts.live, marts.unified, marts.hourly, marts.daily
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than two hours in which a feed delivered no usable data."""
    validated_responses = feed.validate_responses(Snapshot(spark, data_dir).responses)
    return monitoring.find_feed_outages(
        materialize(feed.get_response_outcomes(validated_responses))
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's live readings, classified by the freshness thresholds."""
    return monitoring.find_reporting_gaps(get_mart_views(spark, data_dir).live)


def sensor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's data capture rate, outages and state (working, down or not measured)."""
    return monitoring.compute_sensor_availability(get_mart_views(spark, data_dir).live)


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name and address history, which explains split rows in the marts."""
    return monitoring.build_station_name_history(get_mart_views(spark, data_dir).live)


def backfill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the modelled backfill, an input to the alert thresholds, with live readings."""
    marts = get_mart_views(spark, data_dir)
    return monitoring.compute_backfill_accuracy(marts.live, marts.backfill)


def _get_tables_for_rules(
    marts: MartViews, rules: Sequence[Rule]
) -> dict[str, DataFrame]:
    table_names = {name for rule in rules for name in rule.reads}
    return {
        name: getattr(marts.raw if name in RawTables._fields else marts, name)
        for name in table_names
    }


def _list_rule_failures(marts: MartViews, rules: Sequence[Rule]) -> DataFrame:
    return list_failures(_get_tables_for_rules(marts, rules), rules)
