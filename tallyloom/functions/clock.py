"""Duration and timestamp expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.numbers import parse_int

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


def parse_duration_parts(duration: ColumnOrName) -> tuple[Column, Column, Column]:
    """Parse hours, minutes and seconds from characters 1-2, 4-5 and 7-8. Invalid parts are null."""
    hours, minutes, seconds = (
        parse_int(F.substring(duration, pos, 2)) for pos in (1, 4, 7)
    )
    return hours, minutes, seconds


def duration_seconds(duration: ColumnOrName) -> Column:
    """Convert an ``HH:MM:SS`` string to seconds, or null if any part fails to parse.

    A duration is not a time of day, so there is no range check: ``25:61:61`` is 93,721 seconds.
    Separators and fractional seconds are ignored.
    """
    hours, minutes, seconds = parse_duration_parts(duration)
    return hours * SECONDS_PER_HOUR + minutes * 60 + seconds


def epoch_seconds(reading: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, dropping fractional seconds."""
    # Casting an interval truncates towards zero, so measure from a date before every timestamp.
    elapsed = as_column(reading) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("bigint") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH


def clock_reading(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def utc_day(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / SECONDS_PER_DAY).cast("int")
    )
