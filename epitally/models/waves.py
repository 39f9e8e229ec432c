"""Model each country's cumulative cases as Gaussian waves plus a constant background rate.

Errors accumulate in a cumulative total, so the model is fitted to weekly increments, using a
variance-stabilizing transform and extra weight on recent weeks. Waves are added greedily at the
largest residual for as long as the Akaike information criterion (AIC) improves. Confidence
intervals are derived from the approximate Hessian at the optimum.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    exp,
    explode_outer,
    lit,
    log,
    log1p,
    rint,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from epitally.functions.intervals import (
    normal_pdf,
    normal_cdf,
    with_confidence_interval,
)
from epitally.models.cleaning import FITTED, NO_RISE, TOO_SHORT, weekly_increments
from epitally.operators.series import apply_per_batch
from epitally.workspace import get_shuffle_partitions

MIN_WEEKS = 7

# A fit has converged once a step moves no parameter by more than this.
TOLERANCE = 1e-5

# Each curve is a parameter vector: the log of the weekly background, then for each wave its log
# size, its peak in weeks from the last report, and the log of its standard deviation in weeks.
_WAVE_BOUNDS = np.array([[-5.0, -1e4, np.log(0.6)], [45.0, 12.0, np.log(15.0)]])

# Weak priors on a wave's width and its share of all cases to date, which regularize incomplete
# waves. The *_STD values are the prior standard deviations of the parameters.
_PRIOR_WIDTH = 2.2
_PRIOR_SHARE = 0.3
_WAVE_PRIOR_STD = (1.5, 200.0, 0.35)
_BACKGROUND_PRIOR_STD = 3.0

# Noise is Poisson-like up to this many cases a week, and proportional to the count above it.
_COUNT_NOISE_RANGE = 100.0
_COUNT_NOISE = 0.25

# Gauss-Newton steps are stable but converge slowly, so later iterations use the exact Hessian.
_COARSE_STEPS = 25


def _stabilize_variance(cases: np.ndarray) -> np.ndarray:
    return np.sqrt(_COUNT_NOISE_RANGE) * np.arcsinh(
        np.sqrt((cases + 1) / _COUNT_NOISE_RANGE)
    )


def _stabilization_derivative(cases: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(4 * (cases + 1) * (1 + (cases + 1) / _COUNT_NOISE_RANGE))


def _evaluate_curves(
    params: np.ndarray, is_active: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each curve's weekly cases, newest first, and its variance-stabilized Jacobian."""
    num_weeks = is_active.shape[1]
    log_size, peak, log_width = (params[:, offset::3, None] for offset in (1, 2, 3))
    z = (-0.5 - np.arange(num_weeks) - peak) / np.exp(log_width)
    wave_cases = np.exp(log_size - log_width - np.minimum(z**2, 100) / 2) / np.sqrt(
        2 * np.pi
    )
    jacobian = np.empty((*params.shape, num_weeks))
    jacobian[:, 0] = np.exp(params[:, :1]) * is_active
    jacobian[:, 1::3] = wave_cases
    jacobian[:, 2::3] = wave_cases * z / np.exp(log_width)
    jacobian[:, 3::3] = wave_cases * (z**2 - 1)
    cases = jacobian[:, 0] + wave_cases.sum(axis=1)
    return cases, jacobian * _stabilization_derivative(cases)[:, None]


def _weighted_hessian(
    params: np.ndarray, cases: np.ndarray, jacobian: np.ndarray, weights: np.ndarray
):
    """Return the weighted sum of the Hessians of the variance-stabilized weekly cases."""
    concavity = (
        (1 + 2 * (cases + 1) / _COUNT_NOISE_RANGE)
        * 2
        * _stabilization_derivative(cases)
    )
    hessian = -(jacobian * (weights * concavity)[:, None]) @ jacobian.mT
    size_idx = np.arange(1, params.shape[1], 3)
    width = np.exp(params[:, size_idx + 2, None])
    z = (-0.5 - np.arange(cases.shape[1]) - params[:, size_idx + 1, None]) / width
    z_squared = z**2
    weighted_cases = jacobian[:, size_idx] * weights[:, None]
    d_peak = z / width
    d_width = z_squared - 1
    d_peak_width = z / width * (z_squared - 3)
    factors = [
        [np.ones_like(z), d_peak, d_width],
        [d_peak, d_width / width**2, d_peak_width],
        [d_width, d_peak_width, d_width**2 - 2 * z_squared],
    ]
    block_idx = size_idx[:, None] + np.arange(3)
    hessian[:, block_idx[:, :, None], block_idx[:, None]] += np.einsum(
        "ijrwt,rwt->rwij", factors, weighted_cases
    )
    return hessian


def _optimize(
    params: np.ndarray,
    cases: np.ndarray,
    weights: np.ndarray,
    is_active: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Levenberg-Marquardt and return the parameters, fitted weekly cases and covariance.

    A step that doesn't lower a row's cost is retried with more damping, so every row converges.
    """
    num_params = params.shape[1]
    total = cases.sum(axis=1)
    num_obs = (weights > 0).sum(axis=1)
    prior_mean = np.zeros_like(params)
    prior_mean[:, 0] = np.log(total / num_obs / 10)
    prior_mean[:, 1::3], prior_mean[:, 3::3] = np.log(total * _PRIOR_SHARE)[
        :, None
    ], np.log(_PRIOR_WIDTH)
    prior_precision = (
        np.array([_BACKGROUND_PRIOR_STD, *_WAVE_PRIOR_STD * (num_params // 3)]) ** -2
    )
    lower, upper = np.hstack(
        [[[-np.inf], [np.inf]], np.tile(_WAVE_BOUNDS, num_params // 3)]
    )
    observed = _stabilize_variance(cases)
    damping = np.full((len(params), 1, 1), 0.1)

    def estimate_precision(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        rss = (
            ((observed[rows] - _stabilize_variance(expected[rows])) * weights[rows])
            ** 2
        ).sum(axis=1)
        noise_variance = np.maximum(
            rss / np.maximum(num_obs[rows] - num_params, 1), _COUNT_NOISE
        )
        return weights[rows] ** 2 / noise_variance[:, None]

    def compute_cost(
        rows: np.ndarray, trial_params: np.ndarray, trial_cases: np.ndarray
    ) -> np.ndarray:
        rss = (
            precision * (observed[rows] - _stabilize_variance(trial_cases)) ** 2
        ).sum(axis=1)
        return rss + (prior_mean[rows] - trial_params) ** 2 @ prior_precision

    expected, jacobian = _evaluate_curves(params, is_active)
    all_rows = rows = np.arange(len(params))
    for iteration in count():
        precision, current_params = estimate_precision(rows, weights), params[rows]
        residuals = precision * (observed[rows] - _stabilize_variance(expected[rows]))
        neg_gradient = (jacobian[rows] @ residuals[:, :, None])[
            :, :, 0
        ] + prior_precision * (prior_mean[rows] - current_params)
        # Exclude parameters with an active bound constraint from the step.
        is_free = np.where(
            neg_gradient > 0, current_params < upper, current_params > lower
        )[:, :, None]
        hessian = jacobian[rows] * precision[:, None] @ jacobian[rows].mT + np.diag(
            prior_precision
        )
        damped_hessian = hessian * (1 + damping[rows] * np.eye(num_params))
        if iteration >= _COARSE_STEPS:
            damped_hessian -= _weighted_hessian(
                current_params, expected[rows], jacobian[rows], residuals
            )
        damped_hessian = np.where(
            is_free & is_free.mT, damped_hessian, np.eye(num_params)
        )
        step = np.linalg.solve(damped_hessian, neg_gradient[:, :, None] * is_free)[
            :, :, 0
        ]
        trial_params = np.clip(current_params + np.clip(step, -2, 2), lower, upper)
        trial_cases, trial_jacobian = _evaluate_curves(trial_params, is_active[rows])
        improved = compute_cost(rows, trial_params, trial_cases) < compute_cost(
            rows, current_params, expected[rows]
        )
        for current, trial in (
            (params, trial_params),
            (expected, trial_cases),
            (jacobian, trial_jacobian),
        ):
            current[rows[improved]] = trial[improved]
        damping[rows] = np.maximum(
            damping[rows] * np.where(improved, 1 / 3, 5)[:, None, None], 1e-6
        )
        rows = rows[abs(step).max(axis=1) > tolerance]
        if not len(rows):
            break
    # Recency weighting adds no information, so it must not narrow the confidence intervals.
    precision = estimate_precision(all_rows, np.sign(weights))
    return (
        params,
        expected,
        np.linalg.inv(
            jacobian * precision[:, None] @ jacobian.mT + np.diag(prior_precision)
        ),
    )


def _fit_waves(
    rises: np.ndarray, known: np.ndarray, tolerance: float
) -> list[list[np.ndarray]]:
    """Return the best-fit parameters, covariance and error for each row of weekly increments."""
    cases = rises / np.maximum(known, 1 / 7)
    weeks_ago = np.arange(rises.shape[1])
    total = cases.sum(axis=1, keepdims=True)
    # The background rate applies only from the onset of the outbreak.
    is_active = (total - cases.cumsum(axis=1) + cases > total / 300) | (
        weeks_ago < MIN_WEEKS
    )
    weights = np.sqrt(known) * (1 + 1.5 * np.exp(-weeks_ago / 3))

    params = np.log(total / len(weeks_ago) / 4)
    rows = np.arange(len(cases))
    expected = np.exp(params) * is_active
    best_aic = np.inf
    fits = {}
    while len(rows):
        observed = cases[rows]
        row_weights = weights[rows]
        num_obs = (known[rows] > 0).sum(axis=1)
        padded = np.pad(
            (_stabilize_variance(observed) - _stabilize_variance(expected))
            * row_weights,
            ((0, 0), (1, 1)),
            "edge",
        )
        peak_week = (padded[:, :-2] + padded[:, 1:-1] + padded[:, 2:]).argmax(
            axis=1, keepdims=True
        )
        amplitude = np.maximum(
            np.take_along_axis(observed - expected, peak_week, axis=1), 0.5
        )
        log_width = np.full(peak_week.shape, np.log(_PRIOR_WIDTH))
        new_wave = (
            np.log(amplitude * np.sqrt(2 * np.pi)) + log_width,
            -0.5 - peak_week,
            log_width,
        )
        initial_params = np.hstack([params, *new_wave])
        params, expected, covariance = _optimize(
            initial_params, observed, row_weights, is_active[rows], tolerance
        )

        residuals = (
            _stabilize_variance(observed) - _stabilize_variance(expected)
        ) * row_weights
        num_params = params.shape[1]
        noise_variance = np.maximum((residuals**2).sum(axis=1) / num_obs, _COUNT_NOISE)
        aic = num_obs * np.log(noise_variance) + 2 * num_params
        errors = (abs(observed - expected) * known[rows] / total[rows]).sum(
            axis=1, keepdims=True
        )
        improved = (aic < best_aic) & (
            np.isinf(best_aic) | (num_obs >= 1.5 * num_params)
        )
        for i in np.flatnonzero(improved):
            fits[rows[i]] = [params[i], covariance[i].ravel(), errors[i]]
        rows, best_aic = rows[improved], aic[improved]
        params = params[improved]
        expected = expected[improved]
    return [fits[row] for row in range(len(cases))]


def _explode_waves(fits: DataFrame) -> DataFrame:
    """Return one row per wave: parameters, remaining cases (``to_come``) and standard errors."""
    start_idx = col("first_parameter")
    num_params = size("curve")

    def get_covariance(row: int, column: int) -> Column:
        return col("covariance")[(start_idx + row) * num_params + start_idx + column]

    log_size, peak, log_width = (
        col("curve")[start_idx + offset] for offset in range(3)
    )
    start_indices = sequence(lit(1), num_params - 1, lit(3))
    waves = fits.withColumn("first_parameter", explode_outer(start_indices))
    waves = waves.withColumns(
        {"cases": exp(log_size), "peak": peak, "width": exp(log_width)}
    )
    cases = col("cases")
    peak = col("peak")
    width = col("width")
    waves = waves.withColumns(
        {
            "to_come": cases * normal_cdf(peak / width),
            "after_14_days": cases * normal_cdf((peak - 2) / width),
            "pace": cases * normal_pdf(peak / width) / width,
        }
    )
    gradient = dict(enumerate([col("to_come"), col("pace"), -col("pace") * peak]))
    variance = sum(
        gradient[i] * gradient[j] * get_covariance(i, j)
        for i in gradient
        for j in gradient
    )
    variances = {
        "size_error": get_covariance(0, 0),
        "peak_error": get_covariance(1, 1),
        "error": variance,
    }
    return waves.withColumns(
        {name: sqrt(F.abs(value)) for name, value in variances.items()}
    )


def wave_model_fit(country_daily: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Fit the wave model and return one row per country.

    Countries with no increase or fewer than ``MIN_WEEKS`` of data are not fitted, and ``status``
    gives the reason.

    ``peak_date`` and ``wave_size`` (final size) describe the current wave, which is the one with
    the most remaining cases. ``final_total`` is ``confirmed``, the cleaned total on ``last_date``,
    plus the remaining cases of all fitted waves. It excludes the background and waves that haven't
    begun. ``*_low`` and ``*_high`` bound 90% confidence intervals under the model, and
    ``fit_error`` is the absolute weekly error as a share of all cases.
    """
    too_short = datediff("last_date", "first_date") < 7 * MIN_WEEKS
    status = (
        when(~col("has_risen"), NO_RISE).when(too_short, TOO_SHORT).otherwise(FITTED)
    )
    increments = when(col("status") == FITTED, col("rises"))
    fit_waves = partial(_fit_waves, tolerance=tolerance)
    fit = apply_per_batch(fit_waves, "array<array<double>>", increments, "known")
    fits = (
        weekly_increments(country_daily, "confirmed")
        .repartition(get_shuffle_partitions(country_daily.sparkSession), "country")
        .withColumns({"status": status, "confirmed": col("latest_total")})
        .withColumn("fit", fit)
        .selectExpr(
            "*", "fit[0] AS curve", "fit[1] AS covariance", "fit[2][0] AS fit_error"
        )
        .withColumn("weekly_background", exp(col("curve")[0]))
    )
    countries = (
        _explode_waves(fits)
        .groupBy(
            "country",
            "status",
            "last_date",
            "confirmed",
            "weekly_background",
            "fit_error",
        )
        .agg(
            F.count("cases").cast("int").alias("wave_count"),
            F.max(struct("to_come", "peak", "peak_error", "cases", "size_error")).alias(
                "wave"
            ),
            F.sum("to_come").alias("to_come"),
            F.sum("after_14_days").alias("after_14_days"),
            F.sum(col("error") ** 2).alias("variance"),
        )
    )

    def to_date(weeks: Column) -> Column:
        return date_add("last_date", rint(weeks * 7).cast("int"))

    wave = col("wave")
    remaining = col("to_come")
    confirmed = col("confirmed")
    log_remaining = when(remaining == 0, -np.inf).otherwise(log(remaining))
    log_std_error = sqrt(log1p((col("variance") + remaining) / (remaining + 1) ** 2))
    cases_next_14_days = remaining - col("after_14_days") + 2 * col("weekly_background")
    return countries.select(
        "country",
        "last_date",
        "confirmed",
        "wave_count",
        "weekly_background",
        *with_confidence_interval("peak_date", wave.peak, wave.peak_error, to_date),
        *with_confidence_interval("wave_size", log(wave.cases), wave.size_error, exp),
        *with_confidence_interval(
            "final_total", log_remaining, log_std_error, lambda x: confirmed + exp(x)
        ),
        (confirmed + cases_next_14_days).alias("total_in_14_days"),
        "fit_error",
        "status",
    )
