"""Date, time and trip-gap expressions over epoch seconds, independent of the session time zone.

Device timestamps are unreliable and may be in the wrong unit, such as milliseconds or nanoseconds. A timestamp
outside the years 1 to 9999 still has a day number, hour and minute, but its date and date-derived keys are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    dayofmonth,
    from_utc_timestamp,
    lit,
    make_date,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from fleetgrain.functions.numbers import floor_div
from fleetgrain.schema import TRIP_GAP_S

HOUR_S = 3600
DAY_S = 86400
# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_RANGE_S = (-62_135_596_800, 253_402_300_799)


def is_valid_epoch(epoch_s: Column) -> Column:
    """Check whether a timestamp falls within the years 1 to 9999."""
    return epoch_s.between(*_EPOCH_RANGE_S)


def to_local_epoch_s(epoch_s: Column, time_zone: str = "UTC") -> Column:
    """Shift ``epoch_s`` by the UTC offset of ``time_zone``, so that reading it as UTC gives the local time."""
    if time_zone == "UTC":
        return epoch_s
    timestamp = timestamp_seconds(when(is_valid_epoch(epoch_s), epoch_s))
    return coalesce(unix_seconds(from_utc_timestamp(timestamp, time_zone)), epoch_s)


def day_number(epoch_s: Column) -> Column:
    """Return the UTC date as days since 1970-01-01."""
    return floor_div(epoch_s, DAY_S)


def utc_date(epoch_s: Column) -> Column:
    """Return the UTC date of a timestamp, or null if it is out of range."""
    return day_number_to_date(day_number(epoch_s))


def day_number_to_date(day: Column) -> Column:
    """Convert a :func:`day_number` to a date, or null if it is out of range."""
    return when(
        day.between(*(bound_s // DAY_S for bound_s in _EPOCH_RANGE_S)),
        date_from_unix_date(day.try_cast("int")),
    )


def utc_hour(epoch_s: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(epoch_s, lit(DAY_S)) / HOUR_S).cast("int")


def month_key(date: Column) -> Column:
    """Convert a date to a yyyyMM integer."""
    return F.year(date) * 100 + F.month(date)


def date_key(date: Column) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return month_key(date) * 100 + dayofmonth(date)


def date_key_to_epoch_s(key: Column) -> Column:
    """Convert a :func:`date_key` to epoch seconds at the start of that UTC day."""
    year, month, day = (
        part.cast("int")
        for part in (floor_div(key, 10000), floor_div(key, 100) % 100, key % 100)
    )
    return unix_date(make_date(year, month, day)).cast("bigint") * DAY_S


def time_parts(epoch_s: Column, time_zone: str = "UTC") -> dict[str, Column]:
    """Return the yyyyMMddHHmm key, yyyyMMdd key, hour and minute in ``time_zone``, keyed by column name."""
    local_s = to_local_epoch_s(epoch_s, time_zone)
    date = date_key(utc_date(local_s))
    hour = utc_hour(local_s)
    minute = (pmod(local_s, lit(HOUR_S)) / 60).cast("int")
    minute_key = date.cast("bigint") * 10000 + hour * 100 + minute
    return {
        "minute_key": minute_key,
        "date_key": date,
        "hour_of_day": hour,
        "minute_of_hour": minute,
    }


def ping_date_key() -> Column:
    """Return the UTC date of the ``epoch_s`` column as a yyyyMMdd integer."""
    return date_key(utc_date(col("epoch_s")))


def seconds_to_minutes(seconds: Column) -> Column:
    """Convert seconds to fractional minutes."""
    return seconds / 60.0


def driven_seconds(gap_s: Column, break_s: int = TRIP_GAP_S) -> Column:
    """Return the gap as driving time, or 0 if it is null or at least ``break_s`` seconds long."""
    return when(gap_s < break_s, gap_s).otherwise(0)
