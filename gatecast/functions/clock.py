"""Expressions for unpadded ``hhmm`` time strings. Invalid values parse to null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lpad,
    overlay,
    regexp_substr,
    replace,
    when,
)

VALID_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def pad_clock(hhmm: Column) -> Column:
    """Left-pad strings of one to three characters with zeros to length four. Other values are unchanged."""
    return when(length(hhmm).between(1, 3), lpad(hhmm, 4, "0")).otherwise(hhmm)


def format_clock(hhmm: Column) -> Column:
    """Insert a colon between the hours and minutes."""
    return overlay(hhmm, lit(":"), 3, 0)


def parse_clock(clock: Column) -> Column:
    """Validate an ``HH:mm`` time, normalizing ``24:00`` to ``00:00``. Return null if it is invalid."""
    return regexp_substr(
        replace(clock, lit("24:00"), lit("00:00")), lit(VALID_TIME_PATTERN)
    )


def clock_time(hhmm: Column) -> Column:
    """Pad, format and validate an ``hhmm`` time: ``930`` becomes ``09:30`` and ``1275`` becomes null."""
    return parse_clock(format_clock(pad_clock(hhmm)))


def day_part(clock: Column) -> Column:
    """Bucket an ``HH:mm`` value by time of day. Upper bounds are inclusive, and null maps to Night."""
    return (
        when(clock <= "06:00", "Night")
        .when(clock <= "12:00", "Morning")
        .when(clock <= "17:00", "Afternoon")
        .when(clock <= "20:00", "Evening")
        .otherwise("Night")
    )
