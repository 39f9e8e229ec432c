"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_date,
    unix_micros,
)

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Truncate ``date`` to the first day of its month."""
    return trunc(date, "month")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), DAY_MICROS).cast("int")
    )


def minutes_after_day(date: Column | str, timestamp: Column | str) -> Column:
    """Return the minutes from the end of ``date`` (midnight UTC) to ``timestamp``, rounded down."""
    day_end_micros = (unix_date(date).cast("long") + 1) * DAY_MICROS
    return floor_div(unix_micros(timestamp) - day_end_micros, MINUTE_MICROS)
