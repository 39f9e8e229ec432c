"""Per-location time series fits: isotonic regression, baseline, trend and change points."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    dayofmonth,
    exp,
    inline,
    log,
    posexplode,
    regr_intercept,
    regr_slope,
)

from epitally.functions.dates import month_start
from epitally.operators.latest import build_daily_series
from epitally.operators.series import pack_series, apply_per_series

# The lowest z-score that exceeds 2 when rounded to two decimal places.
_CLIP_THRESHOLD = 2.005


def never_falling(values: np.ndarray) -> np.ndarray:
    """Return the least-squares non-decreasing fit, using the pool adjacent violators algorithm."""
    if np.all(values[1:] >= values[:-1]):
        return values.astype(float)
    sums: list[float] = []
    sizes: list[int] = []
    for total in values.tolist():
        size = 1
        while sums and sums[-1] * size > total * sizes[-1]:
            total, size = total + sums.pop(), size + sizes.pop()
        sums.append(total)
        sizes.append(size)
    return np.repeat([total / size for total, size in zip(sums, sizes)], sizes)


def monotone_series_fit(county_daily: DataFrame) -> DataFrame:
    """Add ``fitted_confirmed``, the isotonic regression fit of each county's cumulative cases."""
    series = build_daily_series(county_daily, "county_id", "confirmed").dropna(
        subset=["confirmed"]
    )
    fitted = apply_per_series(never_falling, "array<double>", "confirmed")
    return (
        pack_series(series, "county_id")
        .withColumn("fitted_confirmed", fitted)
        .select(
            "county_id",
            inline(arrays_zip("report_date", "confirmed", "fitted_confirmed")),
        )
    )


def clip_spikes(values: np.ndarray) -> list[dict]:
    """Iteratively remove values with a z-score above 2 and summarize the remaining values."""
    inliers, rounds = np.sort(values), 0
    while inliers[0] < inliers[-1]:
        is_inlier = (inliers - inliers.mean()) / inliers.std(ddof=1) < _CLIP_THRESHOLD
        if is_inlier.all():
            break
        inliers, rounds = inliers[is_inlier], rounds + 1
    return [
        {
            "rounds": rounds,
            "spike_count": len(values) - len(inliers),
            "baseline_count": len(inliers),
            "baseline_mean": inliers.mean(),
            "baseline_max": inliers[-1],
        }
    ]


def clipped_spike_baseline(country_daily: DataFrame) -> DataFrame:
    """Compute each country's baseline of new cases, removing spikes by iterative sigma clipping."""
    series = build_daily_series(country_daily, "country", "new_cases").dropna(
        subset=["new_cases"]
    )
    baseline = apply_per_series(
        clip_spikes,
        "array<struct<rounds int, spike_count long, baseline_count long, baseline_mean double,"
        " baseline_max long>>",
        "new_cases",
    )
    packed = pack_series(series, "country").withColumn("baseline", baseline)
    return packed.select("country", inline("baseline"))


def growth_trend_fit(country_daily: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit an exponential trend to positive new cases per country and calendar month."""
    series = build_daily_series(country_daily, "country", "new_cases").filter(
        col("new_cases") > 0
    )
    regression_cols = log("new_cases"), dayofmonth("report_date") - 1
    monthly_fits = series.groupBy(
        "country", month_start("report_date").alias("month_start")
    ).agg(
        count("*").alias("day_count"),
        exp(regr_slope(*regression_cols)).alias("daily_factor"),
        exp(regr_intercept(*regression_cols)).alias("start_level"),
    )
    return monthly_fits.filter(col("day_count") >= min_days)


def find_optimal_segment_bounds(
    values: np.ndarray, min_length: int, penalty: float
) -> list[int]:
    """Return the segment bounds, from 0 to ``len(values)``, that minimize penalized squared error.

    Uses exact optimal partitioning. End points less than ``min_length`` apart can't depend on
    each other, so they are solved in batches of that size.
    """
    size = len(values)
    prefix_sums = np.concatenate([[0.0], np.cumsum(values - values.mean())])
    cost = np.concatenate([[0.0], np.full(size, np.inf)])
    last_start = np.zeros(size + 1, dtype=int)
    for first_end in range(min_length, size + 1, min_length):
        ends = np.arange(first_end, min(first_end + min_length, size + 1))
        lengths = ends[:, None] - np.arange(first_end)
        explained = (prefix_sums[ends, None] - prefix_sums[:first_end]) ** 2 / lengths
        candidates = np.where(
            lengths >= min_length, cost[:first_end] - explained, np.inf
        )
        last_start[ends], cost[ends] = (
            candidates.argmin(axis=1),
            candidates.min(axis=1) + penalty,
        )
    bounds = [size]
    while bounds[-1]:
        bounds.append(int(last_start[bounds[-1]]))
    return bounds[::-1]


def _fit_segments(new_cases: np.ndarray, min_length: int, penalty: float) -> list[dict]:
    bounds = find_optimal_segment_bounds(np.log1p(new_cases), min_length, penalty)
    return [
        {"start": start, "end": end, "mean": new_cases[start:end].mean()}
        for start, end in zip(bounds, bounds[1:])
    ]


def trend_change_points(
    country_daily: DataFrame, min_length: int = 7, penalty: float = 5.0
) -> DataFrame:
    """Segment each country's new cases into periods of constant level on a log scale."""
    series = build_daily_series(country_daily, "country", "new_cases").filter(
        col("new_cases") >= 0
    )
    segments = apply_per_series(
        partial(_fit_segments, min_length=min_length, penalty=penalty),
        "array<struct<start int, end int, mean double>>",
        "new_cases",
    )
    return (
        pack_series(series, "country")
        .withColumn("segments", segments)
        .select(
            "country", "report_date", posexplode("segments").alias("index", "segment")
        )
        .selectExpr(
            "country",
            "index + 1 AS segment_no",
            "report_date[segment.start] AS first_date",
            "report_date[segment.end - 1] AS last_date",
            "CAST(segment.end - segment.start AS BIGINT) AS day_count",
            "segment.mean AS mean_new_cases",
        )
    )
