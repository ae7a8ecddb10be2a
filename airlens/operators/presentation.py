"""Display sort order for each mart.

Marts are stored sorted by station within each file. A global sort requires a shuffle, so it is
applied only to the rows being displayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from airlens.operators.rollups import STATION_KEY

# Primary sort column (descending) per mart. The baseline is sorted by station and hour instead.
PRIMARY_SORT_COLUMNS = {
    "unified": "ts",
    "hourly": "hour_ts",
    "daily": "day",
    "weekly": "week_start",
    "detail": "ts",
    "baseline": None,
    "alerts": "alert_ts",
    "ranking": "avg_pm25",
    "stations": "n_readings",
}


def sort_for_presentation(df: DataFrame, mart: str) -> DataFrame:
    """Sort a mart's rows with the newest, most polluted or most active first, then by station."""
    station_order = [asc_nulls_last(name) for name in STATION_KEY]
    sort_col = PRIMARY_SORT_COLUMNS[mart]
    if sort_col is None:
        return df.orderBy(*station_order, "hour_of_day")
    return df.orderBy(desc_nulls_first(sort_col), *station_order)
