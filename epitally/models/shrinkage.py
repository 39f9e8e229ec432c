"""Empirical Bayes shrinkage of county case fatality rates towards a shared prior mean.

Deaths are binomial given cases, with rates drawn from a single beta distribution. The likelihood
depends only on the frequencies of the death, survivor and case counts, so Spark aggregates all
counties into three histograms of bounded size, from which the two parameters are estimated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    lit,
    log1p,
    posexplode,
    stddev_pop,
)

from epitally.operators.latest import SERIES_ORDER, get_latest_reports
from epitally.workspace import checkpoint

MEAN_BOUNDS = (1e-6, 0.999999)
WEIGHT_BOUNDS = (1.0, 1e6)

# Counts within about 0.1% of each other share a bin, which preserves their mean and variance.
_BINS_PER_LOG = 1000


def _digamma(values: np.ndarray | float) -> np.ndarray:
    shifted = values + 8
    inv_sq = shifted**-2.0
    series = inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq * (1 / 252 - inv_sq / 240)))
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (values + k) for k in range(8))
    )


def _find_maximum(
    derivative: Callable[[float], float], low: float, high: float
) -> float:
    """Find the argmax of a unimodal function between positive bounds by log-scale bisection."""
    if derivative(low) <= 0:
        return low
    while high / low > 1 + 1e-11:
        middle = (low * high) ** 0.5
        low, high = (middle, high) if derivative(middle) > 0 else (low, middle)
    return high


def fit_beta_binomial(counties: DataFrame) -> tuple[float, float]:
    """Return the maximum likelihood prior mean and weight given ``confirmed`` and ``deaths``."""
    counts = array("deaths", col("confirmed") - col("deaths"), "confirmed")
    bins = (
        counties.select(posexplode(counts.cast("array<double>")).alias("kind", "value"))
        .groupBy("kind", floor(log1p("value") * _BINS_PER_LOG))
        .agg(
            count("*").alias("n"),
            avg("value").alias("at"),
            stddev_pop("value").alias("sd"),
        )
        .toPandas()
    )
    histograms = (bins[bins.kind == kind].sort_values("at") for kind in range(3))
    points = [
        (np.r_[b["at"] - b.sd, b["at"] + b.sd], np.r_[b.n, b.n] / 2) for b in histograms
    ]

    def score_term(kind: int, pseudocount: float) -> float:
        values, frequencies = points[kind]
        return frequencies @ (_digamma(values + pseudocount) - _digamma(pseudocount))

    def fit_mean(weight: float) -> float:
        return _find_maximum(
            lambda m: score_term(0, m * weight) - score_term(1, (1 - m) * weight),
            *MEAN_BOUNDS,
        )

    def profile_gradient(weight: float) -> float:
        """Return the derivative of the profile log likelihood with respect to the log weight."""
        alpha = fit_mean(weight) * weight
        beta = weight - alpha
        return (
            alpha * score_term(0, alpha)
            + beta * score_term(1, beta)
            - weight * score_term(2, weight)
        )

    grid = np.geomspace(*WEIGHT_BOUNDS, 25)
    gradients = np.array(list(map(profile_gradient, grid)))
    best_idx = np.cumsum([0, *(gradients[:-1] + gradients[1:])]).argmax()
    weight = float(
        _find_maximum(
            profile_gradient, *grid.take([best_idx - 1, best_idx + 1], mode="clip")
        )
    )
    return fit_mean(weight), weight


def county_fatality_shrinkage(county_daily: DataFrame) -> DataFrame:
    """Return each county's latest valid counts and its posterior mean fatality rate.

    The prior adds ``prior_cases`` pseudo-observations at a rate of ``typical_death_pct``, so
    counties with few cases are shrunk the most.
    """
    valid_df = county_daily.filter("confirmed > 0 AND deaths BETWEEN 0 AND confirmed")
    reports = valid_df.select("county_id", *SERIES_ORDER, "confirmed", "deaths")
    counties = checkpoint(get_latest_reports(reports, "county_id").drop(*SERIES_ORDER))
    mean, weight = fit_beta_binomial(counties)
    posterior_mean = (col("deaths") + mean * weight) / (col("confirmed") + weight)
    return counties.withColumns(
        {
            "typical_death_pct": lit(100 * mean),
            "prior_cases": lit(weight),
            "shrunk_death_pct": 100 * posterior_mean,
        }
    )
