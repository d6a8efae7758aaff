"""Date and time expressions. Timestamp functions use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    year,
)

from martwright.functions.measures import integer_divide

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the months since year 0, for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, _MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        integer_divide(_floor_micros(timestamp, _MICROS_PER_DAY), _MICROS_PER_DAY).cast(
            "int"
        )
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds between two timestamps."""
    return integer_divide(unix_micros(end) - unix_micros(start), _MICROS_PER_SECOND)


def _floor_micros(timestamp: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(unit_micros))
