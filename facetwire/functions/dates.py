"""Date and time expressions, independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    length,
    lit,
    substring,
    timestamp_millis,
    try_to_timestamp,
    unix_date,
    unix_millis,
    weekday,
    when,
)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Position and format of the date part of an RSS timestamp such as "Tue, 05 Mar 2024 10:00:00 GMT".
PUB_DAY_START = 6
PUB_DAY_LENGTH = 11
PUB_DAY_FORMAT = "dd MMM yyyy"


def time_bucket(epoch_ms: str, width_ms: int) -> Column:
    """Return the index of the fixed-width bucket that contains a timestamp, counted from the epoch."""
    return floor(col(epoch_ms) / width_ms)


def utc_day(epoch_ms: str) -> Column:
    return date_from_unix_date(time_bucket(epoch_ms, DAY_MS).cast("int"))


def day_start_ms(day: Column | str) -> Column:
    """Return the start of a day (midnight UTC) in epoch milliseconds."""
    return unix_date(day).cast("bigint") * DAY_MS


def local_day(epoch_ms: str, time_zone: str) -> Column:
    """The calendar day that a time has in a zone such as Europe/Paris."""
    local_ms = unix_millis(from_utc_timestamp(timestamp_millis(epoch_ms), time_zone))
    return date_from_unix_date(floor(local_ms / DAY_MS).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def month_period(day: Column | str) -> Column:
    return date_format(day, "yyyy/MM")


def day_period(day: Column | str) -> Column:
    return date_format(day, "yyyy/MM/dd")


def is_undated(pub_date: Column) -> Column:
    """Return whether an RSS timestamp is null or ends before its date part would start."""
    return pub_date.isNull() | (length(pub_date) < PUB_DAY_START)


def publication_day(pub_date: Column) -> Column:
    """Parse the date from an RSS timestamp, ignoring its time zone. Return null if it cannot be parsed."""
    date_part = substring(pub_date, PUB_DAY_START, PUB_DAY_LENGTH)
    is_well_formed = date_part.rlike(r"\A\d\d [A-Za-z]{3} (?!0000)\d{4}\z")
    return when(
        is_well_formed, try_to_timestamp(date_part, lit(PUB_DAY_FORMAT)).cast("date")
    )
