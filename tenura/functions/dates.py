"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds for use with `unix_micros`, which is unaffected by daylight saving time."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact elapsed duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on the given date as a constant, which allows predicate pushdown."""
    return F.timestamp_seconds(
        F.lit(int(datetime.combine(day, time(), UTC).timestamp()))
    )


def month_number(month: date) -> int:
    """Return a sequential index that increases by one per calendar month."""
    return month.year * 12 + month.month - 1


def utc_month_number(timestamp: Column | str) -> Column:
    """Return the `month_number` of a timestamp in UTC."""
    day = utc_date(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: int) -> date:
    """Return the first day of the month with the given `month_number`."""
    return date(month_index // 12, month_index % 12 + 1, 1)


def add_months(month: date, months: int) -> date:
    """Add `months` calendar months and return the first day of the resulting month."""
    return month_start(month_number(month) + months)
