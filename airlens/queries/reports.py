"""Reports on compliance, long-term trends and network-wide air quality."""

from pyspark.sql import DataFrame, SparkSession

from airlens.operators import compliance, health, rollups, trends
from airlens.queries.context import get_mart_views


def eight_hour_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily maximum eight-hour rolling mean of ozone and CO with legal thresholds."""
    return compliance.compute_eight_hour_peaks(get_mart_views(spark, data_dir).unified)


def sustained_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which NO2, SO2 or ozone exceeds its legal alert threshold."""
    candidate_views = get_mart_views(spark, data_dir).hours_with(
        compliance.exceeds_alert_threshold()
    )
    return compliance.find_sustained_exceedances(candidate_views.unified)


def annual_limit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each station's annual means and exceedance days against guidelines and legal limits."""
    return compliance.check_annual_limit_compliance(
        get_mart_views(spark, data_dir).daily
    )


def monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly means month over month and year over year."""
    return trends.monthly_comparison(get_mart_views(spark, data_dir).daily)


def long_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each station's daily means to show whether air quality is improving."""
    return trends.long_term_trends(get_mart_views(spark, data_dir).daily)


def health_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an index and health band per station and hour from all six pollutants."""
    return health.health_index(get_mart_views(spark, data_dir).unified)


def approx_daily_network_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network's coverage, median and upper percentile per day and pollutant."""
    return rollups.approx_daily_network_profile(get_mart_views(spark, data_dir).unified)
