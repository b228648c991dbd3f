"""Timestamp and duration expressions. All use UTC, regardless of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from changewarden.functions.text import ColumnOrName, concat_text
from changewarden.functions.values import case_when, integer_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_index(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the index of a timestamp's fixed-length time bucket, counted from the epoch."""
    micros = F.unix_micros(timestamp)
    return integer_divide(micros - F.pmod(micros, F.lit(period_micros)), period_micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, MICROS_PER_DAY).cast("int"))


def week_label(timestamp: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's week as a string, e.g. ``2025-03-03``."""
    return F.trunc(utc_date(timestamp), "week").cast("string")


def _format_to_seconds(timestamp: ColumnOrName) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp_ntz = epoch + F.expr("INTERVAL 1 SECOND") * F.unix_seconds(timestamp)
    return timestamp_ntz.cast("string")


def iso_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, truncated to seconds, e.g. ``2025-03-04T09:15:02Z``."""
    return concat_text(F.translate(_format_to_seconds(timestamp), " ", "T"), "Z")


def format_folder_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for use in a directory name, e.g. ``2025-03-04_09-15-02``."""
    return F.translate(_format_to_seconds(timestamp), " :", "_-")


def from_utc_wall_clock(timestamp_ntz: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC, with second precision."""
    return F.timestamp_seconds(F.unix_timestamp(timestamp_ntz))


def parse_utc(text: Column, fmt: str) -> Column:
    """Strictly parse a UTC timestamp in a numeric format; return null if malformed or invalid."""
    format_regex = re.sub("[yMdHms]", r"\\d", fmt.replace("'", ""))
    parsed = F.try_to_timestamp(concat_text(text, " +00"), F.lit(f"{fmt} X"))
    return F.when(text.rlike(rf"\A{format_regex}\z"), parsed)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, truncated to an integer."""
    return integer_divide(micros_between(start, end), 1000)


def duration_text(millis: Column) -> Column:
    """Format a truncated, human-readable duration: ``16ms``, ``26s``, ``2m`` or ``1m 12s``."""
    minutes = integer_divide(millis, 60_000)
    seconds = integer_divide(millis, 1000) % 60
    return case_when(
        [
            (millis < 1000, concat_text(millis, "ms")),
            (millis < 60_000, concat_text(seconds, "s")),
            (seconds == 0, concat_text(minutes, "m")),
        ],
        otherwise=concat_text(minutes, "m ", seconds, "s"),
    )
