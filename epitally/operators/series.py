"""Process each location's daily series in NumPy, for algorithms window functions can't express."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    pandas_udf,
    sort_array,
    struct,
    unix_date,
)

# Fits use one square matrix per series; this roughly caps the total matrix elements per batch.
_MAX_BATCH_ELEMENTS = 300_000


def pack_series(series: DataFrame, location_col: str) -> DataFrame:
    """Collect ``build_daily_series`` output into one row of date-ordered arrays per location.

    Adds ``day``, each date as days since the Unix epoch. The date range bounds the array lengths.
    """
    with_day = series.withColumn("day", unix_date("report_date"))
    value_cols = ["day", *(name for name in series.columns if name != location_col)]
    packed = with_day.groupBy(location_col).agg(
        sort_array(collect_list(struct(*value_cols))).alias("_all")
    )
    # The inline generator builds the arrays once, rather than in every lambda that uses them.
    arrays = struct(*(col("_all")[name].alias(name) for name in value_cols))
    return packed.select(location_col, inline(array(arrays)))


def apply_per_series(
    function: Callable, result_type: str, *arrays: Column | str
) -> Column:
    """Call ``function`` with the NumPy arrays of each packed series; nulls are passed as NaN."""

    def apply(*batches: pd.Series) -> pd.Series:
        return pd.Series([function(*series) for series in zip(*batches)], dtype=object)

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it again for a filter.
    return pandas_udf(apply, result_type).asNondeterministic()(*arrays)


def apply_per_batch(
    function: Callable, result_type: str, *arrays: Column | str
) -> Column:
    """Call ``function`` on size-limited matrices of equal-length series, with one result per row.

    This vectorizes an iterative fit across many series. Rows whose first array is null get a null
    result.
    """

    def apply(*batches: pd.Series) -> pd.Series:
        results, non_null = {}, batches[0].dropna()
        for length, group in non_null.groupby(non_null.map(len)):
            batch_size = max(1, _MAX_BATCH_ELEMENTS // length**2)
            for start in range(0, len(group), batch_size):
                rows = group.index[start : start + batch_size]
                matrices = (
                    np.array(batch[rows].tolist(), dtype=float) for batch in batches
                )
                results.update(zip(rows, function(*matrices)))
        return pd.Series([results.get(row) for row in batches[0].index], dtype=object)

    return pandas_udf(apply, result_type).asNondeterministic()(*arrays)
