"""Rates and scores. A null operand or zero divisor returns null, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, stddev_samp, try_divide, when

SPIKE_Z_SCORE = 2.0


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def fast_round(value: Column, decimals: int) -> Column:
    """Round a double like Spark's ``round``: HALF_UP on its shortest decimal representation.

    The decimal conversion is slow and only matters near a tie, so other values skip it.
    """
    scaled = value * 10**decimals
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e11)
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, nearest / 10**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def rate(
    count: Column | str, total: Column | str, per: int, decimals: int | None = None
) -> Column:
    """Return ``(count / total) * per``, rounded with ``fast_round`` if ``decimals`` is given."""
    value = try_divide(count, total) * per
    return value if decimals is None else fast_round(value, decimals)


def percent(count: Column | str, total: Column | str) -> Column:
    """Return a percentage rounded to the published precision of two decimal places."""
    return rate(count, total, 100, 2)


def per_100k(cases: Column | str, population: Column | str) -> Column:
    """Return the unrounded incidence per 100,000 people."""
    return rate(cases, population, 100_000)


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from ``previous``, rounded to two decimal places."""
    return percent(_to_column(current) - _to_column(previous), previous)


def stddev_or_null(value: Column | str) -> Column:
    """Return a group's sample standard deviation, or null if all its values are equal.

    Merging partial aggregates can produce a tiny nonzero deviation for equal values, which must
    not be used as a divisor.
    """
    return when(F.min(value) < F.max(value), stddev_samp(value))


def z_score(value: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """Return the z-score rounded to two decimal places. Thresholds apply after rounding."""
    return fast_round(try_divide(_to_column(value) - _to_column(mean), stddev), 2)


def to_hundredths(value: Column | str) -> Column:
    """Scale a two-decimal rate to a whole number so that sums are exact in any order."""
    return rint(_to_column(value) * 100)


def exact_sum(*counts: Column | str) -> Column:
    """Sum 64-bit counts row-wise, casting to decimal to avoid overflow."""
    first, *rest = (_to_column(count).cast("decimal(20,0)") for count in counts)
    return sum(rest, first)
