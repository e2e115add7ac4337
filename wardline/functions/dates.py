"""UTC date arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, trunc, unix_micros

MICROSECOND = timedelta(microseconds=1)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    micros_per_day = lit(timedelta(days=1) // MICROSECOND)
    midnight = micros - pmod(micros, micros_per_day)
    return date_from_unix_date((midnight / micros_per_day).cast("int"))


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of a timestamp's week in UTC."""
    return trunc(utc_date(timestamp), "week")


def exceeds_delay(timestamp: Column, start: Column, delay: timedelta) -> Column:
    """Check whether the elapsed time from `start` to `timestamp` exceeds `delay`."""
    return unix_micros(timestamp) - unix_micros(start) > delay // MICROSECOND
