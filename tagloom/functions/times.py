"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    days = call_function(
        "div", _floor_micros(instant, MICROS_PER_DAY), lit(MICROS_PER_DAY)
    )
    return date_from_unix_date(days.cast("int"))


def utc_hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(instant, MICROS_PER_HOUR))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def _floor_micros(instant: Column, unit: int) -> Column:
    micros = unix_micros(instant)
    return micros - pmod(micros, lit(unit))
