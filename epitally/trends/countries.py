"""Country-level indicators on daily time series. Reports with a null country are excluded."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    get,
    inline,
    last,
    lead,
    sequence,
    shiftright,
    stddev_samp,
    transform,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from epitally.functions.arrays import count_at_most
from epitally.functions.rates import SPIKE_Z_SCORE, rate, z_score
from epitally.operators.latest import build_daily_series, last_row
from epitally.operators.series import pack_series, apply_per_series

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Correlations within this tolerance are treated as tied, and the shortest lag is chosen.
_CORRELATION_TOLERANCE = 1e-9


def rebuild_global_series(country_daily: DataFrame) -> DataFrame:
    """Build a global series for every calendar day, forward-filling each country's totals.

    Global totals are running sums of the deltas between each country's consecutive values, which
    avoids generating rows for a country's missing days.
    """
    total_cols = ("confirmed", "deaths", "recovered", "country_count")
    series = build_daily_series(
        country_daily, "country", "confirmed", "deaths", "recovered", "new_cases"
    )
    series = series.withColumn("country_count", (col("confirmed") > 0).cast("long"))
    preceding_window = Window.partitionBy("country").orderBy("report_date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    deltas = series.withColumns(
        {
            name: col(name) - zeroifnull(last(name, True).over(preceding_window))
            for name in total_cols
        }
    )
    daily = deltas.groupBy("report_date").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in (*total_cols, "new_cases")),
        count("*").alias("reporting_count"),
    )

    date_window = Window.orderBy("report_date")
    daily = daily.withColumns(
        {name: F.sum(name).over(date_window) for name in total_cols}
    )
    fill_end = coalesce(
        date_sub(lead("report_date").over(date_window), 1), "report_date"
    )
    daily = daily.withColumn("until", fill_end).withColumn(
        "day", explode(sequence("report_date", "until"))
    )

    def zero_fill_gaps(name: str) -> Column:
        return (
            when(col("day") == col("report_date"), col(name)).otherwise(0).alias(name)
        )

    return daily.select(
        col("day").alias("report_date"),
        "confirmed",
        "deaths",
        "recovered",
        (col("confirmed") - col("deaths") - col("recovered")).alias("active"),
        zero_fill_gaps("new_cases"),
        "country_count",
        zero_fill_gaps("reporting_count"),
    )


def rebuild_country_snapshot(country_daily: DataFrame) -> DataFrame:
    """Return each country's latest counts, compared with its last case total 7+ days earlier."""
    series = build_daily_series(
        country_daily, "country", "confirmed", "deaths", "recovered"
    )
    series = series.dropna(subset=["confirmed"])
    baseline_window = Window.partitionBy("country").orderBy(unix_date("report_date"))
    baseline_window = baseline_window.rangeBetween(Window.unboundedPreceding, -7)
    with_baseline = series.withColumns(
        {
            "active": col("confirmed") - col("deaths") - col("recovered"),
            "confirmed_last_week": last("confirmed").over(baseline_window),
        }
    )
    return (
        last_row(with_baseline, ["country"], ["report_date"])
        .withColumn("week_change", col("confirmed") - col("confirmed_last_week"))
        .withColumn(
            "week_pct_increase", rate("week_change", "confirmed_last_week", 100)
        )
    )


def country_spike_days(
    country_daily: DataFrame, threshold: float = SPIKE_Z_SCORE
) -> DataFrame:
    """Return the days on which the per-country z-score of new cases exceeds ``threshold``."""
    series = build_daily_series(country_daily, "country", "new_cases").dropna(
        subset=["new_cases"]
    )
    country_window = Window.partitionBy("country")
    return (
        series.withColumns(
            {
                "mean_new_cases": avg("new_cases").over(country_window),
                "std_new_cases": stddev_samp("new_cases").over(country_window),
            }
        )
        .withColumn("z_score", z_score("new_cases", "mean_new_cases", "std_new_cases"))
        .filter(col("z_score") > threshold)
    )


def country_weekly_trend(country_daily: DataFrame) -> DataFrame:
    """Compute a rolling mean of new cases over seven calendar days and its weekly growth factor."""
    country_window = Window.partitionBy("country").orderBy(unix_date("report_date"))
    this_week = country_window.rangeBetween(-6, 0)
    last_week = country_window.rangeBetween(-13, -7)
    rolling_means = build_daily_series(country_daily, "country", "new_cases").select(
        "country",
        "report_date",
        count("new_cases").over(this_week).cast("int").alias("days_reported"),
        avg("new_cases").over(this_week).alias("avg_7d"),
        avg("new_cases").over(last_week).alias("previous_avg_7d"),
    )
    growth = when(col("previous_avg_7d") > 0, try_divide("avg_7d", "previous_avg_7d"))
    return rolling_means.withColumn("growth_factor", growth)


def weekday_reporting_profile(country_daily: DataFrame) -> DataFrame:
    """Compute the ratio of each weekday's mean new cases to the country's overall mean."""
    series = build_daily_series(country_daily, "country", "new_cases").filter(
        col("new_cases") >= 0
    )

    def compute_factor(weekday: int) -> Column:
        weekday_cases = when(F.weekday("report_date") == weekday, col("new_cases"))
        return try_divide(avg(weekday_cases), avg("new_cases"))

    return series.groupBy("country").agg(
        count("*").alias("day_count"),
        avg("new_cases").alias("mean_new_cases"),
        *(
            compute_factor(weekday).alias(f"{name}_factor")
            for weekday, name in enumerate(WEEKDAYS)
        ),
    )


def _days_since_half(total: Column, earlier_days: Column) -> Column:
    """Return the days since cumulative cases were last at most half of ``total``.

    The suffix minima (``lowest_ahead``) are non-decreasing, which allows a binary search. Earlier
    days need a linear scan only if the series later drops to half of ``total`` or less.
    """
    half = shiftright(total, 1)
    prior_totals = F.slice("confirmed", 1, earlier_days)
    scan_index = array_max(transform(prior_totals, lambda x, i: when(x <= half, i)))
    half_index = when(col("lowest_ahead")[earlier_days] <= half, scan_index)
    half_index = half_index.otherwise(count_at_most("lowest_ahead", half) - 1)
    return col("day")[earlier_days] - get("day", half_index)


def doubling_time(country_daily: DataFrame) -> DataFrame:
    """For each day with cases, find the latest earlier day with at most half its case total."""
    series = build_daily_series(country_daily, "country", "confirmed").filter(
        col("confirmed") > 0
    )
    descending_window = Window.partitionBy("country").orderBy(desc("report_date"))
    series = series.withColumn(
        "lowest_ahead", F.min("confirmed").over(descending_window)
    )
    packed = pack_series(series, "country")
    packed = packed.withColumn(
        "doubling_days", transform("confirmed", _days_since_half)
    )
    daily = packed.select(
        "country", inline(arrays_zip("report_date", "confirmed", "doubling_days"))
    )
    half_date = date_sub("report_date", "doubling_days").alias("half_date")
    return daily.select(
        "country", "report_date", "confirmed", half_date, "doubling_days"
    )


def _find_best_lag(
    days: np.ndarray,
    new_cases: np.ndarray,
    deaths: np.ndarray,
    max_lag: int,
    min_pairs: int,
) -> list[dict]:
    """Find the lag with the highest correlation between new cases and new deaths.

    Vectorized over all lags: row ``k`` of each matrix holds the pairs for lag ``k``.
    """
    num_days = days[-1] - days[0] + 1
    dense_series = np.full((2, num_days + max_lag), np.nan)
    dense_series[:, days - days[0]] = new_cases, deaths
    cases = dense_series[0, :num_days]
    shifted_deaths = sliding_window_view(
        np.diff(dense_series[1], prepend=np.nan), num_days
    )
    valid_mask = ~np.isnan(cases + shifted_deaths)
    pair_counts = valid_mask.sum(axis=1)

    samples = np.where(valid_mask, np.broadcast_arrays(cases, shifted_deaths), 0.0)
    sums = samples.sum(axis=2)
    centred = (samples - (sums / np.maximum(pair_counts, 1))[:, :, None]) * valid_mask
    norm_products = np.sqrt((centred**2).sum(axis=2)).prod(axis=0)
    valid_lags = np.flatnonzero((pair_counts >= min_pairs) & (norm_products > 0))
    if not len(valid_lags):
        return []
    correlations = (centred[0] * centred[1]).sum(axis=1)[valid_lags] / norm_products[
        valid_lags
    ]
    best_index = np.argmax(correlations >= correlations.max() - _CORRELATION_TOLERANCE)
    case_sum, death_sum = sums[:, valid_lags[best_index]]
    return [
        {
            "lag_days": valid_lags[best_index],
            "correlation": correlations[best_index],
            "pair_count": pair_counts[valid_lags[best_index]],
            "lagged_death_pct": 100 * death_sum / case_sum if case_sum else None,
        }
    ]


def case_death_lag(
    country_daily: DataFrame, max_lag: int = 28, min_pairs: int = 30
) -> DataFrame:
    """Find the lag at which each country's new deaths correlate best with its new cases.

    ``lagged_death_pct`` is the case fatality rate over the days paired at that lag. A valid lag
    needs at least ``min_pairs`` pairs and non-zero variance in both series. Countries with no
    valid lag are omitted.
    """
    best_lag = apply_per_series(
        lambda *series: _find_best_lag(*series, max_lag, min_pairs),
        "array<struct<lag_days int, correlation double, pair_count long, lagged_death_pct double>>",
        "day",
        "new_cases",
        "deaths",
    )
    packed = pack_series(
        build_daily_series(country_daily, "country", "new_cases", "deaths"), "country"
    )
    return packed.withColumn("best", best_lag).select("country", inline("best"))
