"""Back-calculate daily infections from reported cases and deaths.

Cases and deaths are the same infection curve convolved with two delay distributions. Infections
are modelled with one knot per week and fitted to the weekly sums of both signals, which removes
day-of-week effects and batch reporting. Each signal's dispersion is estimated jointly, so a noisy
signal is downweighted. The reproduction number is derived from the growth rate (Wallinga and
Lipsitch, 2007), and the intervals from the curvature of the objective.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    exp,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from epitally.functions.intervals import with_confidence_interval
from epitally.models.cleaning import FITTED, NO_RISE, weekly_increments
from epitally.operators.series import apply_per_batch
from epitally.workspace import get_shuffle_partitions

# Prior standard deviations of weekly log growth, its weekly change, and the log fatality rate.
GROWTH_PRIOR_SCALE = 0.7
GROWTH_DRIFT = 0.2
_FATALITY_PRIOR_SCALE = 3.0

# Growth usually changes slowly but can shift abruptly, so its change has a Student's t prior.
_DRIFT_DEGREES_OF_FREEDOM = 3

# Weekly residuals are capped at this many standard deviations when estimating dispersion.
_OUTLIER_WEEK_THRESHOLD = 2.5

# A fit has converged once a step changes no log level by more than this.
TOLERANCE = 1e-4

# Iteration limit. No series is known to reach it; one that did would be marked as not converged.
_NONCONVERGENCE_STEPS = 10_000

# Long series are fitted in one-year windows, extended by an overlap on both sides.
_WINDOW_WEEKS = 52
_OVERLAP_WEEKS = 13

# Weekly outputs of the fit: log infections, their daily growth rate, and both standard errors.
_FITTED_FIELDS = ("level", "level_error", "growth", "growth_error")


@dataclass(frozen=True)
class GammaDelay:
    """A gamma-distributed delay in days."""

    mean: float
    deviation: float

    @property
    def shape(self) -> float:
        return (self.mean / self.deviation) ** 2

    def weights(self) -> np.ndarray:
        """Return the probability mass function, indexed by days of delay from 0."""
        days = np.arange(1, np.ceil(self.mean + 5 * self.deviation))
        log_density = (self.shape - 1) * np.log(days) - days * self.shape / self.mean
        density = np.exp(log_density - log_density.max())
        return np.concatenate([[0.0], density / density.sum()])

    def weekly_weights(self) -> np.ndarray:
        """Return the kernel mapping an end-of-week daily level to that and later weeks' counts."""
        return np.convolve(np.convolve(self.weights(), np.ones(7)), np.bartlett(15))[
            7::7
        ]


@dataclass(frozen=True)
class InfectionDelays:
    """Delay distributions from infection to case report, death and secondary infection."""

    to_report: GammaDelay = GammaDelay(8.0, 3.5)
    to_death: GammaDelay = GammaDelay(21.0, 8.0)
    to_next_infection: GammaDelay = GammaDelay(5.0, 2.0)


def _variances(combinations: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    return np.maximum((combinations @ covariance * combinations).sum(axis=-1), 0)


class _Deconvolution:
    """Fisher scoring for a penalized negative binomial model of weekly cases and deaths.

    Each row is one series. Its parameters are the log infection levels, newest first, followed by
    the log fatality rate.
    """

    def __init__(self, num_observations: int, course: InfectionDelays) -> None:
        week, self.is_death = np.divmod(np.arange(num_observations), 2)
        kernels = course.to_report.weekly_weights(), course.to_death.weekly_weights()
        self.blur = np.zeros((num_observations, week[-1] + max(map(len, kernels)) + 3))
        for row, start, signal in zip(self.blur, week, self.is_death):
            row[start : start + len(kernels[signal])] = kernels[signal]
        self.levels = np.eye(self.blur.shape[1])[:-1]
        growth = -np.diff(self.levels, axis=0)
        self.drift = np.diff(self.levels, 2, axis=0)
        self.steady = np.diag([*[1e-6] * len(self.levels), _FATALITY_PRIOR_SCALE**-2])
        self.steady += growth.T @ growth / GROWTH_PRIOR_SCALE**2

    def start(self, counts: np.ndarray, known: np.ndarray) -> np.ndarray:
        cases = counts[:, ::2]
        coverage = known[:, ::2] + 1e-9
        kernel = self.blur[::2] + 1e-9
        params = (
            (np.log((cases / coverage + 0.5) / 7) * coverage)
            @ kernel
            / (coverage @ kernel)
        )
        params[:, -1] = np.log(
            (counts[:, 1::2].sum(axis=1) + 0.5) / (cases.sum(axis=1) + 1)
        )
        return params

    def _scale(self, params: np.ndarray, known: np.ndarray) -> np.ndarray:
        return known * np.exp(self.is_death * params[:, -1:])

    def _expected(self, params: np.ndarray, known: np.ndarray) -> np.ndarray:
        return np.exp(params) @ self.blur.T * self._scale(params, known) + 1e-9

    def _cost(self, params, counts, known, dispersion) -> np.ndarray:
        overdispersion = dispersion * self._expected(params, known)
        loss = (
            counts * np.log1p(1 / overdispersion)
            + np.log1p(overdispersion) / dispersion
        )
        drift_penalty = np.log1p(
            (params @ self.drift.T / GROWTH_DRIFT) ** 2 / _DRIFT_DEGREES_OF_FREEDOM
        )
        penalty = (params @ self.steady * params).sum(axis=1)
        penalty += (_DRIFT_DEGREES_OF_FREEDOM + 1) * drift_penalty.sum(axis=1)
        return loss.sum(axis=1) + penalty / 2

    def step(
        self, params, counts, known, dispersion
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's descent step, parameter covariance and log dispersion adjustment."""
        expected = self._expected(params, known)
        jacobian = (
            self.blur * np.exp(params)[:, None] * self._scale(params, known)[:, :, None]
        )
        jacobian[:, :, -1] = self.is_death * expected
        weights = (known > 0) / (expected + dispersion * expected**2)
        residuals = counts - expected
        squared_drift = (params @ self.drift.T) ** 2
        drift_weights = (_DRIFT_DEGREES_OF_FREEDOM + 1) / (
            _DRIFT_DEGREES_OF_FREEDOM * GROWTH_DRIFT**2 + squared_drift
        )
        prior_precision = (
            self.steady + self.drift.T * drift_weights[:, None] @ self.drift
        )
        covariance = np.linalg.inv(
            jacobian.mT * weights[:, None] @ jacobian + prior_precision
        )
        score = (
            jacobian.mT @ (weights * residuals)[:, :, None]
            - prior_precision @ params[:, :, None]
        )
        delta = (covariance @ score)[:, :, 0]
        delta /= np.maximum(abs(delta).max(axis=1, keepdims=True), 1)
        max_cost = self._cost(params, counts, known, dispersion) * (1 + 1e-12)
        while (
            is_worse := self._cost(params + delta, counts, known, dispersion) > max_cost
        ).any():
            delta[is_worse] /= 2
        # Each signal's squared Pearson residuals should sum to its residual degrees of freedom.
        residual_dof = (known > 0) - weights * _variances(jacobian, covariance)
        chi2 = np.minimum(weights * residuals**2, _OUTLIER_WEEK_THRESHOLD**2)
        same_signal = 1.0 * (self.is_death[:, None] == self.is_death)
        return (
            delta,
            covariance,
            np.log((chi2 @ same_signal + 1) / (residual_dof @ same_signal + 1)),
        )


def _deconvolve(
    counts: np.ndarray, known: np.ndarray, course: InfectionDelays, tolerance: float
) -> list:
    """Return each row's ``_FITTED_FIELDS`` arrays, then an array holding 1 if the fit converged."""
    problem = _Deconvolution(counts.shape[1], course)
    params = problem.start(counts, known)
    dispersion = np.full(counts.shape, 0.02)
    covariance = np.empty((*params.shape, params.shape[1]))
    step_size = np.ones(counts.shape)
    prev_adjustment = np.zeros(counts.shape)
    active = np.arange(len(counts))
    for _ in range(_NONCONVERGENCE_STEPS):
        prev_dispersion = dispersion[active]
        delta, covariance[active], adjustment = problem.step(
            params[active], counts[active], known[active], prev_dispersion
        )
        params[active] += delta
        # Grow the dispersion step size while its direction holds, and halve it on a sign change.
        step_size[active] = np.minimum(
            step_size[active]
            * np.where(adjustment * prev_adjustment[active] < 0, 0.5, 1.1),
            4,
        )
        dispersion[active] = np.clip(
            prev_dispersion * np.exp(step_size[active] * adjustment), 1e-4, 1
        )
        prev_adjustment[active] = adjustment
        changes = np.hstack([delta, np.log(dispersion[active] / prev_dispersion)])
        active = active[abs(changes).max(axis=1) > tolerance]
        if not len(active):
            break

    estimates = []
    for combinations in (problem.levels, -np.gradient(problem.levels, axis=0) / 7):
        estimates += [
            params @ combinations.T,
            np.sqrt(_variances(combinations, covariance)),
        ]
    converged = 1.0 - np.isin(np.arange(len(counts)), active)[:, None]
    return list(map(list, zip(*estimates, converged)))


def infection_backcalculation(
    country_daily: DataFrame,
    course: InfectionDelays = InfectionDelays(),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Estimate daily infections and reproduction numbers up to each country's last case total.

    ``infections`` counts those that end up as confirmed cases, and ``*_low`` and ``*_high`` bound
    90% intervals. ``completeness`` is the fraction of a day's infections expected to be reported
    so far; where it is low, the estimates are extrapolated and the intervals widen. A country
    whose cases never increased gets one row with null estimates, flagged in ``status``.
    """
    days_ago = col("days_ago")
    window_index = col("stretch")
    week_offset = col("newest_week")

    def interpolate_daily(weekly: Column) -> Column:
        week = (days_ago / 7).cast("int") - week_offset
        fraction = days_ago % 7 / 7
        return weekly[week] * (1 - fraction) + weekly[week + 1] * fraction

    def slice_window(column_name: str) -> Column:
        num_weeks = (window_index + 1) * _WINDOW_WEEKS + _OVERLAP_WEEKS - week_offset
        return F.slice(column_name, 2 * week_offset + 1, 2 * num_weeks)

    def to_reproduction_number(growth: Column) -> Column:
        generation_interval = course.to_next_infection
        base = 1 + growth * generation_interval.mean / generation_interval.shape
        return F.pow(greatest(base, lit(0.0)), generation_interval.shape)

    deconvolve = partial(_deconvolve, course=course, tolerance=tolerance)
    span = datediff("last_date", "first_date")
    window_days = 7 * _WINDOW_WEEKS
    window_indices = sequence(lit(0), floor(span / window_days).cast("int"))
    day_offsets = sequence(
        window_index * window_days, least(span, (window_index + 1) * window_days - 1)
    )
    daily_fits = (
        weekly_increments(country_daily, "confirmed", "deaths")
        .withColumn("stretch", explode_outer(when(col("has_risen"), window_indices)))
        .withColumn(
            "newest_week",
            greatest(window_index * _WINDOW_WEEKS - _OVERLAP_WEEKS, lit(0)),
        )
        .withColumns({name: slice_window(name) for name in ("rises", "known")})
        .repartition(
            get_shuffle_partitions(country_daily.sparkSession), "country", "stretch"
        )
        .withColumn(
            "fit", apply_per_batch(deconvolve, "array<array<double>>", "rises", "known")
        )
        .withColumn("days_ago", explode_outer(day_offsets))
        .withColumns(
            {
                name: interpolate_daily(col("fit")[i])
                for i, name in enumerate(_FITTED_FIELDS)
            }
        )
    )
    delay_cdf = lit(np.cumsum(course.to_report.weights())[:-1].tolist())
    return daily_fits.select(
        "country",
        date_sub("last_date", days_ago).alias("infection_date"),
        *with_confidence_interval("infections", col("level"), col("level_error"), exp),
        *with_confidence_interval(
            "reproduction", col("growth"), col("growth_error"), to_reproduction_number
        ),
        when(days_ago >= 0, coalesce(get(delay_cdf, days_ago), lit(1.0))).alias(
            "completeness"
        ),
        when(col("has_risen"), FITTED).otherwise(NO_RISE).alias("status"),
        (col("fit")[len(_FITTED_FIELDS)][0] == 1).alias("converged"),
    ).withColumnRenamed("reproduction", "reproduction_number")
