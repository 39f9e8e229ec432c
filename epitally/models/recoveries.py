"""Estimate recoveries for countries that never reported them or have stopped.

A country's recoveries are modelled as a constant share of its lagged confirmed cases. The lag and
share are fitted on the days before the cutoff on which it reported recoveries. Countries without
enough training data fall back to the medians of the other countries.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    get,
    greatest,
    inline,
    last,
    least,
    lit,
    percentile_approx,
    sort_array,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from epitally.functions.arrays import count_at_most
from epitally.operators.latest import build_daily_series
from epitally.operators.series import pack_series, apply_per_series
from epitally.workspace import checkpoint

LAGS = np.arange(3, 43)
MIN_DAYS = 14

# Fallback for when no country has enough training data.
_DEFAULT_LAG_AND_SHARE = (18, 0.9)


def _fit_lag_and_share(
    days: np.ndarray, steady: np.ndarray, learnt: np.ndarray
) -> list[float] | None:
    """Return the lag and share that minimize absolute error, or None if there are too few days.

    ``steady`` holds smoothed case totals and ``learnt`` holds recoveries, with NaN on days excluded
    from training. For each lag, the optimal share is a weighted median of their ratios.
    """
    train_idx = np.flatnonzero(~np.isnan(learnt))
    if len(train_idx) < MIN_DAYS:
        return None
    lagged_cases = np.append(1e-9, steady)[
        np.searchsorted(days, days[train_idx] - LAGS[:, None], "right")
    ]
    ratios = learnt[train_idx] / lagged_cases
    order = np.argsort(ratios, axis=1)
    cumulative_weight = np.take_along_axis(lagged_cases, order, axis=1).cumsum(axis=1)
    median_idx = (cumulative_weight < cumulative_weight[:, -1:] / 2).sum(
        axis=1, keepdims=True
    )
    shares = np.take_along_axis(
        ratios, np.take_along_axis(order, median_idx, axis=1), axis=1
    )
    best_idx = abs(shares * lagged_cases - learnt[train_idx]).sum(axis=1).argmin()
    return [float(LAGS[best_idx]), float(shares[best_idx, 0])]


def estimate_recoveries(country_daily: DataFrame, cutoff: date) -> DataFrame:
    """Estimate recoveries for each day with cases from ``cutoff`` on, trained on earlier days only.

    ``scored`` marks days usable for evaluation: those whose reported recoveries increased over the
    previous week. ``last_share`` is the country's last recovered share before the cutoff.
    """
    series = build_daily_series(
        country_daily, "country", "confirmed", "deaths", "recovered"
    )
    country_window = Window.partitionBy("country").orderBy(unix_date("report_date"))
    confirmed = col("confirmed")
    recovered = col("recovered")
    before_cutoff = col("report_date") < cutoff
    recovered_week_ago = F.max(recovered).over(country_window.rangeBetween(-7, -7))
    is_rising = (
        (recovered_week_ago > 0) & (recovered > recovered_week_ago)
    ).eqNullSafe(True)
    # A trailing median of three totals removes single-day outliers without lookahead.
    recent_totals = (
        coalesce(F.lag(confirmed, offset).over(country_window), confirmed)
        for offset in range(3)
    )
    series = series.filter(confirmed > 0).withColumns(
        {
            "steady": sort_array(array(*recent_totals))[1].cast("double"),
            "learnt": when(
                before_cutoff & is_rising & (recovered <= confirmed),
                recovered.cast("double"),
            ),
            "scored": is_rising,
            "last_share": last(when(before_cutoff, recovered / confirmed), True).over(
                country_window
            ),
        }
    )
    fit = apply_per_series(
        _fit_lag_and_share, "array<double>", "day", "steady", "learnt"
    )
    countries = checkpoint(pack_series(series, "country").withColumn("fit", fit))
    medians = countries.agg(
        *(percentile_approx(col("fit")[i], 0.5) for i in (0, 1))
    ).first()
    lag, share = (
        coalesce(col("fit")[i], lit(medians[i] or _DEFAULT_LAG_AND_SHARE[i]))
        for i in (0, 1)
    )

    def with_prediction(day: Column) -> Column:
        lagged_idx = count_at_most("day", unix_date(day.report_date) - lag) - 1
        return day.withField("guess", share * zeroifnull(get("steady", lagged_idx)))

    output_cols = "report_date", "confirmed", "deaths", "recovered", "scored"
    test_days = F.filter(
        arrays_zip(*output_cols, "last_share"), lambda day: day.report_date >= cutoff
    )
    test_days = transform(test_days, with_prediction)
    estimate = least("guess", confirmed.cast("double"))
    active = greatest(confirmed - estimate - zeroifnull("deaths"), lit(0.0))
    return countries.select("country", inline(test_days)).select(
        "country",
        *output_cols,
        estimate.alias("estimated_recovered"),
        active.alias("estimated_active"),
        "last_share",
    )


def held_out_errors(estimates: DataFrame) -> dict[str, float | None]:
    """Return the recovered-share MAE on scored rows for the model and a forward-fill baseline."""
    errors = estimates.filter("scored").selectExpr(
        "avg(abs(estimated_recovered - recovered) / confirmed) AS model_error",
        "avg(abs(zeroifnull(last_share) - recovered / confirmed)) AS carried_error",
    )
    return errors.first().asDict()
