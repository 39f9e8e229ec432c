"""Normal distribution functions and confidence intervals."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import exp

Z_90 = 1.645


def normal_pdf(z: Column) -> Column:
    """Return the standard normal probability density at ``z``."""
    return exp(-z * z / 2) / math.sqrt(2 * math.pi)


def normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.00015 (Bowling et al., 2009)."""
    return 1 / (1 + exp(-z * (1.5976 + 0.07056 * z * z)))


def with_confidence_interval(
    name: str,
    estimate: Column,
    std_error: Column,
    back_transform: Callable[[Column], Column],
) -> list[Column]:
    """Return column ``name`` and its 90% confidence bounds, ``<name>_low`` and ``<name>_high``.

    ``estimate`` and ``std_error`` must be on a scale where the error is normally distributed.
    ``back_transform`` is a monotonically increasing function from that scale to the published one.
    """
    margin = std_error * Z_90
    columns = {
        name: estimate,
        f"{name}_low": estimate - margin,
        f"{name}_high": estimate + margin,
    }
    return [
        back_transform(value).alias(col_name) for col_name, value in columns.items()
    ]
