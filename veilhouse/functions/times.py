"""UTC date arithmetic on epoch values, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of ``unix_micros``."""
    return duration // timedelta(microseconds=1)


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing ``instant``."""
    return floor(unix_seconds(instant) / width.total_seconds())


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month containing ``instant``."""
    return trunc(utc_day(instant), "month")
