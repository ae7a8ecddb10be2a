"""UTC date and time helpers, based on epoch seconds to be independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

HOUR = 3600
DAY = 24 * HOUR


def time_bucket_index(ts: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's ``seconds``-wide bucket, counted from the epoch."""
    return floor(unix_seconds(ts) / seconds)


def hour_start(ts: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket_index(ts, HOUR) * HOUR)


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(time_bucket_index(ts, HOUR), lit(24)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def to_utc_midnight(day: Column | str) -> Column:
    """Convert a date to its timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY)


def week_start(ts: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC week (Monday)."""
    return to_utc_midnight(trunc(utc_day(ts), "week"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def to_local_time(ts: Column | str, zone: str) -> Column:
    """Convert the timestamp to wall-clock time in ``zone``, as a ``timestamp_ntz``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(ts), epoch)
    return convert_timezone(lit("UTC"), lit(zone), utc_ntz)


def day_first_text(clock: Column) -> Column:
    """Format a wall-clock time as a day-first string, such as ``05/01/2026 14:07``.

    Avoids ``date_format``, which converts via the session time zone and shifts times in a DST gap.
    """
    return regexp_replace(
        clock.cast("string"), r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$3/$2/$1 $4"
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time(), UTC)


def start_of_day_before(as_of: datetime, days: int) -> datetime:
    """Return midnight UTC on the date ``days`` days before ``as_of``."""
    return start_of_day(as_utc(as_of).date() - timedelta(days=days))
