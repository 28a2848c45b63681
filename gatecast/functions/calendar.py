"""Expressions that treat date parts as unordered categorical values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, str_to_map, try_element_at

# Weekday names in ISO order (1 to 7).
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(number: Column | str) -> Column:
    """Map the exact strings ``1`` through ``7`` to Monday through Sunday, and any other value to null."""
    map_entries = ",".join(
        f"{day}:{name}" for day, name in enumerate(WEEKDAYS, start=1)
    )
    return try_element_at(str_to_map(lit(map_entries)), number)


def date_key(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """Concatenate the date parts with slashes, e.g. ``2008/1/3``. Null parts are skipped."""
    return concat_ws("/", year, month, day)
