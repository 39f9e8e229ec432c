"""Fit, accuracy and data leakage tests for fatality shrinkage, nowcasts and recovery estimates."""

from datetime import date, datetime, timezone
from itertools import product
from math import lgamma

import pytest
from pyspark.sql.functions import col, when

from epitally.models import queries
from epitally.models.nowcast import late_report_nowcast, nowcast_errors
from epitally.models.recoveries import estimate_recoveries, held_out_errors
from epitally.models.shrinkage import county_fatality_shrinkage, fit_beta_binomial
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_PROFILE,
    COUNTY_DAILY,
    TABLES,
)
from tests.awkward import write_table
from tests.build import day, create_df, hour, table
from tests.compare import assert_same_table, collect_sorted_rows


def log_likelihood(counties, mean, concentration):
    def log_rising_factorial(x, n):
        return lgamma(x + n) - lgamma(x)

    return sum(
        log_rising_factorial(mean * concentration, deaths)
        + log_rising_factorial((1 - mean) * concentration, cases - deaths)
        - log_rising_factorial(concentration, cases)
        for cases, deaths in counties
    )


def test_fitted_prior_maximises_likelihood(spark, small_tables):
    result = queries.county_fatality_shrinkage(spark, small_tables)
    ((mean_pct, concentration),) = set(
        collect_sorted_rows(result, "typical_death_pct", "prior_cases")
    )
    counties = collect_sorted_rows(result, "confirmed", "deaths")
    factors = (0.1, 0.999, 1, 1.001, 10)
    best_scales = max(
        product(factors, factors),
        key=lambda scales: log_likelihood(
            counties, mean_pct / 100 * scales[0], concentration * scales[1]
        ),
    )
    assert best_scales == (1, 1)


@pytest.mark.parametrize(
    ("counties", "prior"),
    [
        ([(1000, 20)] * 5, (0.02, 1e6)),
        ([(50, 0), (50, 50)], (0.5, 1)),
        ([(9, 0)], (1e-6, 1)),
    ],
)
def test_fitted_prior_is_clamped_to_bounds(spark, counties, prior):
    result = fit_beta_binomial(
        create_df(spark, "confirmed long, deaths long", counties)
    )
    assert result == pytest.approx(prior, rel=1e-3)


def test_shrinkage_prevents_single_case_county_from_ranking_highest(spark):
    rows = [(n, day(0), 1000, 10 * n) for n in range(1, 6)]
    rows += [
        (0, day(0), 1, 1),
        (0, day(1), 2, 3),
        (0, day(2), 2, None),
        (9, day(0), 0, 0),
    ]
    result = county_fatality_shrinkage(
        table(spark, COUNTY_DAILY, "county_id report_date confirmed deaths", rows)
    )
    assert [
        row[1] for row in collect_sorted_rows(result, "shrunk_death_pct", "county_id")
    ] == [1, 2, 3, 0, 4, 5]


def test_nowcast_imputes_late_reports_from_history(spark):
    delays = {2: 48, 6: 100}
    rows = [("A", day(n), hour(24 * n + delays.get(n, 47.99)), 10) for n in range(8)]
    rows += [("B", day(6), hour(170), -4), ("Unlisted", day(9), hour(0), 1)]
    reports = table(
        spark, COUNTRY_DAILY, "country report_date received_at new_cases", rows
    )
    profile = table(spark, COUNTRY_PROFILE, "country", [("A",), ("B",)])
    expected = [
        (None, day(n), 10 * (n not in delays), 10, 10 * (n != 2)) for n in range(8)
    ]
    assert collect_sorted_rows(late_report_nowcast(reports, profile)) == expected


def test_nowcast_beats_known_cases_baseline_without_leakage(spark, medium_tables):
    reports, profile = (
        table_def.load(spark, medium_tables)
        for table_def in (COUNTRY_DAILY, COUNTRY_PROFILE)
    )
    result = late_report_nowcast(reports, profile)
    errors = nowcast_errors(result)
    assert errors["nowcast_error"] < 0.75 * errors["known_error"]

    as_of_reports = reports.filter(
        col("received_at") < datetime(2024, 2, 3, tzinfo=timezone.utc)
    )
    as_of_nowcast, full_nowcast = (
        df.filter(col("report_date") <= date(2024, 2, 1)).drop("final_cases")
        for df in (late_report_nowcast(as_of_reports, profile), result)
    )
    assert_same_table(
        *(
            df.filter("known_cases > 0").toArrow()
            for df in (as_of_nowcast, full_nowcast)
        )
    )


def test_recovery_estimates_use_per_country_lag_and_rate(spark):
    def cumulative_cases(n):
        return 10 * max(n + 1, 0) ** 2

    rows = [
        (
            "Counts",
            day(n),
            cumulative_cases(n),
            None,
            cumulative_cases(n - 12) * 8 // 10,
        )
        for n in range(70)
    ]
    rows += [("Silent", day(n), cumulative_cases(n), 5, None) for n in range(70)]
    reports = table(
        spark, COUNTRY_DAILY, "country report_date confirmed deaths recovered", rows
    )
    result = estimate_recoveries(reports, day(69))
    assert collect_sorted_rows(
        result, "country", "scored", "estimated_recovered", "estimated_active"
    ) == [
        ("Counts", True, 26_912, 22_088),
        ("Silent", False, 26_912, 22_083),
    ]


def test_recovery_estimates_beat_carry_forward_baseline_without_leakage(
    spark, small_tables
):
    reports = COUNTRY_DAILY.load(spark, small_tables)
    cutoff = queries.TEST_START_WEEK
    result = estimate_recoveries(reports, cutoff)
    errors = held_out_errors(result)
    assert errors["model_error"] < 0.5 * errors["carried_error"]

    date_filter = col("report_date") <= date(2024, 3, 10)
    train_recovered = when(reports.report_date < cutoff, reports.recovered)
    masked_reports = reports.withColumn("recovered", train_recovered)
    masked_result = estimate_recoveries(masked_reports.filter(date_filter), cutoff)
    columns = "country", "report_date", "estimated_recovered"
    assert collect_sorted_rows(masked_result, *columns) == collect_sorted_rows(
        result.filter(date_filter), *columns
    )


@pytest.mark.parametrize(
    ("query", "sound"),
    [
        (queries.county_fatality_shrinkage, "shrunk_death_pct BETWEEN 0 AND 100"),
        (queries.late_report_nowcast, "nowcast_cases BETWEEN known_cases AND 1e30"),
        (queries.unreported_recoveries, "estimated_recovered BETWEEN 0 AND confirmed"),
    ],
)
def test_queries_handle_edge_case_and_empty_tables(
    spark, awkward_tables, tmp_path, as_if_huge, query, sound
):
    assert set(collect_sorted_rows(query(spark, awkward_tables).selectExpr(sound))) == {
        (True,)
    }
    for table_def in TABLES:
        write_table(tmp_path, table_def, [])
    assert query(spark, str(tmp_path)).count() == 0
