"""Timestamp and duration functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchyard.functions.columns import array_literal
from batchyard.functions.numbers import floor_div, trunc_div
from batchyard.functions.text import is_full_match, split_part_or_null

WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
# Matches timestamps like 'Wed Apr 09 10:15:00 EDT 2025'.
TIMESTAMP_PATTERN = (
    rf"({'|'.join(WEEKDAYS)}) ({'|'.join(MONTHS)}) \d\d \d\d:\d\d:\d\d [^ ]+ \d{{4}}"
)


def month_number(month_name: Column) -> Column:
    """Map 'Jan' through 'Dec' to 1 through 12, and unrecognized names to 0."""
    return F.array_position(F.lit(MONTHS), month_name)


def build_timestamp_ntz(
    year: Column, month: Column, day: Column, clock: Column
) -> Column:
    """Build a ``timestamp_ntz`` from date parts and an 'HH:mm:ss' string, or null if invalid."""
    year, month, day = (part.try_cast("int") for part in (year, month, day))
    hour, minute, second = (
        F.substring(clock, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    timestamp_ntz = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when((year >= 1) & (second < 60), timestamp_ntz)


def utc_ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds((timestamp_ntz - epoch).cast("decimal(18,6)"))


def timestamp_to_utc_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def parse_timestamp_ntz(timestamp_str: Column) -> Column:
    """Parse a timestamp string without time zone conversion. Invalid input returns null."""
    timestamp_ntz = build_timestamp_ntz(
        year=F.right(timestamp_str, F.lit(4)),
        month=month_number(F.substring(timestamp_str, 5, 3)),
        day=F.substring(timestamp_str, 9, 2),
        clock=F.substring(timestamp_str, 12, 8),
    )
    return F.when(is_full_match(timestamp_str, TIMESTAMP_PATTERN), timestamp_ntz)


def extract_timezone(timestamp_str: Column) -> Column:
    """Extract the time zone abbreviation. It is ambiguous, so it is never used for conversion."""
    return split_part_or_null(timestamp_str, " ", 4)


def stamp_text(instant: Column) -> Column:
    """Format a timestamp like 'Wed Apr 09 10:15:00 UTC 2025', always in UTC.

    Avoids ``date_format``, which would apply the session time zone.
    """
    seconds = F.unix_seconds(instant)
    date = F.date_from_unix_date(floor_div(seconds, 86_400).cast("int"))
    zero_padded = array_literal(f"{number:02d}" for number in range(60))
    sec_of_day = F.pmod(seconds, F.lit(86_400))
    day, hour, minute, second = (
        F.get(zero_padded, number.cast("int"))
        for number in (
            F.day(date),
            trunc_div(sec_of_day, 3600),
            trunc_div(sec_of_day, 60) % 60,
            sec_of_day % 60,
        )
    )
    year = F.year(date).cast("string")
    year = F.lpad(year, F.greatest(F.length(year), F.lit(4)), F.lit("0"))
    time_str = F.concat_ws(":", hour, minute, second)
    timestamp_str = F.concat_ws(
        " ", F.dayname(date), F.monthname(date), day, time_str, F.lit("UTC"), year
    )
    return F.when(instant.isNotNull(), timestamp_str)


def duration_millis(start: Column, end: Column) -> Column:
    """Return elapsed whole milliseconds, or null if either input is null or ``end < start``."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, trunc_div(micros, 1000))
