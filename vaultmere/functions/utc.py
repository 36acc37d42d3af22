"""UTC date, month and time bucket helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(pmod(unix_seconds(instant), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR)


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def utc_month_date(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month, as a date."""
    return trunc(utc_date(instant), "month")


def utc_month(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return utc_midnight(utc_month_date(instant))


def time_bucket_start(epoch_micros: Column, bucket_width: timedelta) -> Column:
    """Return the start of the time bucket containing `epoch_micros`, in epoch microseconds."""
    return epoch_micros - pmod(epoch_micros, to_micros(bucket_width))
