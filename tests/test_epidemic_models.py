"""Tests for wave fitting and infection back-calculation on simulated and held-out data."""

from datetime import date, timedelta
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from epitally.models import infections, queries, waves
from epitally.models.cleaning import country_repaired_series
from epitally.models.infections import InfectionDelays, infection_backcalculation
from epitally.models.waves import wave_model_fit
from epitally.sources.schemas import COUNTRY_DAILY
from tests.brute_force import current_values
from tests.build import day, table
from tests.compare import collect_sorted_rows

COLUMNS = "country report_date confirmed deaths"
FITTED_FILTER = "status = 'fitted'"


def run_monotone_fit(spark, *series):
    rows = [
        (str(series_id), day(offset), total)
        for series_id, totals in enumerate(series)
        for offset, total in enumerate(totals)
    ]
    repaired_rows = collect_sorted_rows(
        country_repaired_series(table(spark, COUNTRY_DAILY, COLUMNS, rows))
    )
    return [
        [row[2] for row in repaired_rows if row[0] == str(series_id)]
        for series_id in range(len(series))
    ]


def test_cleaning_repairs_outliers_and_interpolates_batched_reports(spark):
    expected = {
        (10, 20, 20, 20, 50, None, 70): [10, 20, 30, 40, 50, 60, 70],
        (10, 20, 0, 40, 50, 600): [10, 20, 30, 40, 50, 600],
        (100, 110, 120, 1300, 0, 150, 160): [100, 110, 120, 130, 140, 150, 160],
        (100, 110, 120, 1300, 1400, 150, 160): [100, 110, 120, 130, 140, 150, 160],
        (10, 20, 300, 40, 50): [10, 20, 30, 40, 50],
        (10, 20, 30, 0, 0, 60, 70, 80): [10, 20, 30, 40, 50, 60, 70, 80],
        (*[5] * 20, 19, 19): [*[5] * 6, *range(5, 20), 19],
        (None, -4): [],
    }
    assert run_monotone_fit(spark, *expected) == list(expected.values())


def test_spike_on_latest_day_is_kept_and_flagged(spark):
    rows = [
        ("A", day(offset), total) for offset, total in enumerate([1, 1, 2, 2, 2, 2, 12])
    ]
    result = country_repaired_series(table(spark, COUNTRY_DAILY, COLUMNS, rows))
    assert result.count() == 7 and collect_sorted_rows(result.filter("doubtful")) == [
        ("A", day(6), 12, 10, True)
    ]


def test_cleaning_rescales_history_after_downward_revision(spark):
    assert run_monotone_fit(spark, (160, 180, 200, 100, 110, 120)) == [
        [80, 90, 100, 100, 110, 120]
    ]


def test_wave_fit_recovers_second_wave_with_adequate_interval_coverage(spark):
    rng = np.random.default_rng(5)
    days = np.arange(180)
    curve = [
        20_000 * NormalDist(60, 14).cdf(d) + 50_000 * NormalDist(170, 18).cdf(d)
        for d in days
    ]
    rows = []
    for country in range(40):
        totals = rng.poisson(
            np.diff(curve, prepend=0) * rng.gamma(50, 0.02, 180)
        ).cumsum()
        totals[100] *= 10
        rows += [
            (str(country), day(d), int(totals[d])) for d in range(180) if d % 31 != 7
        ]
    fits = wave_model_fit(table(spark, COUNTRY_DAILY, COLUMNS, rows)).toPandas()

    assert len(fits) == 40 and fits.wave_count.median() == 2
    assert abs(pd.to_timedelta(fits.peak_date - day(170)).dt.days).median() <= 2
    assert fits.wave_size.median() == pytest.approx(50_000, rel=0.05)
    for column, expected in {
        "peak_date": day(170),
        "wave_size": 50_000,
        "final_total": 70_000,
    }.items():
        assert (
            (fits[f"{column}_low"] <= expected) & (expected <= fits[f"{column}_high"])
        ).mean() >= 0.85


@pytest.mark.parametrize(
    "cut", [date(2024, 1, 24), date(2024, 2, 21), date(2024, 3, 20)], ids=str
)
def test_wave_projections_beat_constant_rate_baseline_on_held_out_weeks(
    spark, small_tables, cut
):
    history = COUNTRY_DAILY.load(spark, small_tables).filter(col("report_date") <= cut)
    fits = (
        wave_model_fit(history)
        .filter(col("last_date") == cut)
        .toPandas()
        .set_index("country")
    )
    daily = current_values(small_tables, "country_daily", "country", "confirmed")
    totals = daily.pivot(index="country", columns="report_date", values="value").loc[
        fits.index
    ]
    previous_cases = totals[cut] - totals[cut - timedelta(14)]
    actual_cases = totals[cut + timedelta(14)] - totals[cut]

    def median_absolute_log_error(predicted):
        return abs(
            np.log1p(predicted.clip(0)) - np.log1p(actual_cases.clip(0))
        ).median()

    assert len(fits) > 150
    assert median_absolute_log_error(
        fits.total_in_14_days - fits.confirmed
    ) < median_absolute_log_error(previous_cases)


def test_backcalculation_recovers_infections_and_reproduction_number(spark):
    rng = np.random.default_rng(6)
    delays = InfectionDelays()
    generation_weights = delays.to_next_infection.weights()
    true_rt = np.where(np.arange(170) < 80, 1.3, 0.8)
    true_infections = np.zeros(170)
    true_infections[5:15] = 40
    for t in range(15, 170):
        true_infections[t] = (
            true_rt[t] * np.convolve(true_infections, generation_weights)[t]
        )
    cases = rng.poisson(
        np.convolve(true_infections, delays.to_report.weights())[:170]
    ).cumsum()
    deaths = rng.poisson(
        np.convolve(true_infections, delays.to_death.weights())[:170] / 50
    ).cumsum()
    # Totals are not updated at weekends; Monday's report includes the backlog.
    as_of_days = [d - max(d % 7 - 4, 0) for d in range(170)]
    rows = [
        ("A", day(d), int(cases[as_of]), int(deaths[as_of]))
        for d, as_of in enumerate(as_of_days)
    ]
    result = infection_backcalculation(table(spark, COUNTRY_DAILY, COLUMNS, rows))
    result = result.orderBy("infection_date").toPandas()

    assert abs(result.infections - true_infections).sum() < 0.08 * true_infections.sum()
    assert abs(result.infections.idxmax() - true_infections.argmax()) <= 3
    assert result.reproduction_number[45:70].values == pytest.approx(1.3, abs=0.08)
    assert result.reproduction_number[105:140].values == pytest.approx(0.8, abs=0.08)
    assert (
        result.completeness[100] == pytest.approx(1) and result.completeness[167] < 0.1
    )


def test_edge_case_reports_give_finite_estimates_with_ordered_bounds(
    spark, awkward_tables
):
    fits = (
        queries.wave_model_fit(spark, awkward_tables).filter(FITTED_FILTER).toPandas()
    )
    totals = fits[
        ["confirmed", "final_total_low", "final_total", "final_total_high"]
    ].values
    assert len(fits) > 5 and np.isfinite(totals).all() and (np.diff(totals) >= 0).all()
    assert (
        (fits.peak_date_low <= fits.peak_date) & (fits.peak_date <= fits.peak_date_high)
    ).all()

    daily = (
        queries.infection_backcalculation(spark, awkward_tables)
        .filter(FITTED_FILTER)
        .toPandas()
    )
    assert not daily.duplicated(["country", "infection_date"]).any()
    assert np.isfinite(daily.infections).all() and (daily.infections >= 0).all()
    rt_estimates = (
        daily[["reproduction_low", "reproduction_number", "reproduction_high"]]
        .dropna()
        .values
    )
    assert len(rt_estimates) > 100 and (np.diff(rt_estimates) > 0).all()


def test_models_handle_flat_null_and_short_series(spark):
    rows = [
        ("Once", day(0), 5, 1),
        ("Unknown", day(0), None, None),
        ("Unknown", day(60), None, 3),
    ]
    rows += [("Flat", day(d), 9, None) for d in range(0, 70, 7)]
    rows += [("Young", day(d), 10 * d, None) for d in range(4)]
    reports = table(spark, COUNTRY_DAILY, COLUMNS, rows)
    unfitted_rows = [
        (country, "no_rise", None) for country in ("Flat", "Once", "Unknown")
    ]
    fits = collect_sorted_rows(
        wave_model_fit(reports), "country", "status", "final_total"
    )
    assert fits == [*unfitted_rows, ("Young", "too_short", None)]
    daily = collect_sorted_rows(
        infection_backcalculation(reports), "country", "status", "infections"
    )
    assert daily == [
        *unfitted_rows,
        *[("Young", "fitted", pytest.approx(10, rel=0.01))] * 4,
    ]


def test_wave_count_is_not_capped(spark):
    curve = [
        sum(9000 * NormalDist(50 + 90 * k, 12).cdf(d) for k in range(7))
        for d in range(640)
    ]
    rows = [("A", day(d), round(total) + d) for d, total in enumerate(curve)]
    assert (
        wave_model_fit(table(spark, COUNTRY_DAILY, COLUMNS, rows)).first().wave_count
        == 7
    )


def test_long_series_from_mistyped_year_is_fitted_in_segments(spark):
    rows = [
        ("A", day(-36_500), 1, 0),
        *(("A", day(d), 50 * d + 1, d) for d in range(800)),
    ]
    result = infection_backcalculation(table(spark, COUNTRY_DAILY, COLUMNS, rows))
    result = result.orderBy("infection_date").toPandas()
    assert len(result) == 37_300 and result.converged.all()
    assert result.infections[-700:].values == pytest.approx(50, rel=0.01)


def test_tighter_tolerance_changes_estimates_by_at_most_one_percent(
    spark, small_tables
):
    reports = COUNTRY_DAILY.load(spark, small_tables)
    country_count = reports.select("country").dropna().distinct().count()
    for fit, tolerance, sort_columns, estimate_columns in (
        (
            wave_model_fit,
            waves.TOLERANCE,
            [],
            ["wave_count", "wave_size", "final_total"],
        ),
        (
            infection_backcalculation,
            infections.TOLERANCE,
            ["infection_date"],
            ["infections"],
        ),
    ):
        default_fit, tight_fit = (
            fit(reports, tolerance=tol)
            .toPandas()
            .sort_values(["country", *sort_columns])
            for tol in (tolerance, tolerance / 10)
        )
        assert default_fit.country.nunique() == country_count
        np.testing.assert_allclose(
            default_fit[estimate_columns], tight_fit[estimate_columns], rtol=0.01
        )
    assert default_fit.converged.dropna().all()
