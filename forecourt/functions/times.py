"""Parsing, formatting and truncation of wall-clock timestamps.

All timestamps are `timestamp_ntz`. Spark's `date_format` and `date_trunc` convert such values through the
session time zone, which shifts those that fall in a daylight-saving gap, so neither is used on them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_FEED_TIME = (
    r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} +[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CLOCK_TIME = r"\A([01]?[0-9]|2[0-3]):([0-5]?[0-9])\z"


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def to_micros(value: datetime) -> int:
    """Convert a naive datetime to microseconds since 1970-01-01 00:00:00."""
    return (value - _EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since 1970-01-01 00:00:00 to a naive datetime."""
    return _EPOCH + micros * _MICROSECOND


def parse_feed_time(text: Column) -> Column:
    """Parse a `d/M/yyyy H:m:s` timestamp with optional zero padding, returning null if it is invalid."""
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    time_part = F.substring_index(text, " ", -1)
    iso_text = F.concat_ws(" ", F.concat_ws("-", year, month, day), time_part)
    return F.when(text.rlike(_FEED_TIME), iso_text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_hour(text: Column) -> Column:
    """Extract the hour from an `hour:minute` string, returning null if the string is invalid."""
    return F.regexp_extract(text, _CLOCK_TIME, 1).try_cast("int")


def parse_minute(text: Column) -> Column:
    """Extract the minute from an `hour:minute` string, returning null if the string is invalid."""
    return F.regexp_extract(text, _CLOCK_TIME, 2).try_cast("int")


def iso_time_text(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return F.substring_index(time.cast("string"), ".", 1)


def feed_date_text(time: Column) -> Column:
    """Format a timestamp as `dd/MM/yyyy`."""
    parts = [
        F.lpad(F.dayofmonth(time), 2, "0"),
        F.lpad(F.month(time), 2, "0"),
        F.lpad(F.year(time), 4, "0"),
    ]
    return F.when(time.isNotNull(), F.concat_ws("/", *parts))


def feed_time_text(time: Column, twelve_hour: bool = False) -> Column:
    """Format a timestamp as `dd/MM/yyyy HH:mm:ss`, or as `dd/MM/yyyy hh:mm:ss AM` if `twelve_hour` is set."""
    if not twelve_hour:
        return F.concat(feed_date_text(time), F.substring(iso_time_text(time), -9, 9))
    hour = F.hour(time)
    am_pm = F.when(hour < 12, "AM").otherwise("PM")
    time_part = F.format_string(
        " %02d:%02d:%02d %s",
        (hour + 11) % 12 + 1,
        F.minute(time),
        F.second(time),
        am_pm,
    )
    return F.concat(feed_date_text(time), time_part)


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return F.to_date(day).cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(time) + F.make_dt_interval(hours=F.hour(time))


def week_end(day: Column) -> Column:
    """Return the week-ending Monday for a date, where weeks run from Tuesday to Monday."""
    return F.next_day(F.date_sub(day, 1), "MON")


def epoch_micros(time: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01 00:00:00."""
    # Casting an interval gives whole seconds, so scale it first. Use only the time of day to avoid overflow.
    micros_of_day = ((time - start_of_day(time)) * 1_000_000).cast("bigint")
    return F.unix_date(F.to_date(time)) * MICROS_PER_DAY + micros_of_day
