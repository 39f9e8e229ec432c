"""Search functions for array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    floor,
    get,
    lit,
    log2,
    sequence,
    when,
)


def count_at_most(sorted_array: Column | str, value: Column) -> Column:
    """Count the elements ``<= value`` in an ascending array using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + F.pow(2, exponent).cast("int")
        return when(get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    exponents = sequence(floor(log2(array_size(sorted_array) + 1)), lit(0), lit(-1))
    return aggregate(exponents, lit(0), advance)
