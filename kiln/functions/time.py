"""Date and time expressions.

All of them stay inside the JVM (no Python UDFs), so they run in whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first 'd-M-yyyy H:m': one or two digit day, month, hour and minute,
# a four digit year and exactly one space.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"


def parse_day_first(text: Column) -> Column:
    """Parse day-first ``d-M-yyyy H:m`` text to ``timestamp_ntz``.

    Returns null for null text and for text that does not match the pattern
    or names an impossible date or time (31-02, 24:00, minute 60).  One
    pattern test gates the text; plain cuts at its separators then yield the
    five numbers, without another regular expression.
    """
    date, time = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    day, month = F.substring_index(date, "-", 1), F.substring_index(F.substring_index(date, "-", 2), "-", -1)
    numbers = [F.substring_index(date, "-", -1), month, day, F.substring_index(time, ":", 1), F.substring_index(time, ":", -1)]
    parsed = F.try_make_timestamp_ntz(*[n.try_cast("int") for n in numbers], F.lit(0))
    return F.when(text.rlike(DAY_FIRST_PATTERN), parsed)


def day_first_is_bad(text: Column) -> Column:
    """True when the text is present but is not a valid day-first timestamp."""
    return text.isNotNull() & parse_day_first(text).isNull()


def interval_micros(start: Column, end: Column) -> Column:
    """Signed whole microseconds from ``start`` to ``end`` (wall-clock values).

    The day-time interval is cast to an exact decimal of seconds, so there is
    no time-zone or daylight-saving shift and no truncation.
    """
    seconds = (end - start).cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def duration_seconds(start: Column, end: Column) -> Column:
    """Signed fractional seconds from ``start`` to ``end`` as ``decimal(20,6)``."""
    return (end - start).cast("decimal(20,6)")


def duration_hours(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end`` (90 minutes is 1.5)."""
    return interval_micros(start, end).cast("double") / F.lit(3_600_000_000.0)


def object_id_day(object_id: Column) -> Column:
    """UTC calendar date of the insert time encoded in a store id."""
    days = F.floor(object_id_seconds(object_id) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def object_id_seconds(object_id: Column) -> Column:
    """Seconds since the epoch encoded in the first 8 hex digits of a store id."""
    return F.conv(F.substring(object_id, 1, 8), 16, 10).cast("bigint")


def as_instant(wall_clock: Column) -> Column:
    """A ``timestamp_ntz`` as a ``timestamp`` of the same fields in UTC, whatever the session's
    time zone; watermarks need that type."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(interval_micros(epoch, wall_clock))
