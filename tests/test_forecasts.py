"""Held-out accuracy and target leakage tests for the forecasting and imputation models."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from epitally.models import forecasts, imputation, queries
from epitally.models.linear import LinearModel
from epitally.sources.schemas import COUNTRY_PROFILE, COUNTY_DAILY, COUNTY_PROFILE
from tests.build import day, table
from tests.compare import query_duckdb, assert_same_table, collect_sorted_rows

CUTOFF = queries.TEST_START_WEEK

TESTED_WEEKS_SQL = """
    WITH levels AS (
        SELECT county_id, date_trunc('week', report_date)::DATE AS week, max(confirmed) AS total
        FROM county_daily WHERE confirmed IS NOT NULL GROUP BY ALL)
    SELECT a.county_id, a.week AS week_start,
           greatest(b.total - c.total, 0) AS previous_cases,
           greatest(a.total - b.total, 0) AS week_cases
    FROM levels a
    JOIN levels b ON b.county_id = a.county_id AND b.week = a.week - 7
    JOIN levels c ON c.county_id = a.county_id AND c.week = a.week - 14
    WHERE a.week >= '2024-02-26' AND a.week + 6 <= (SELECT max(report_date) FROM county_daily)
"""
LOW_INCIDENCE_WEEKS_SQL = f"""
    SELECT county_id, week_start, week_cases * 1000 >= population AS surged
    FROM ({TESTED_WEEKS_SQL}) JOIN county_profile USING (county_id)
    WHERE previous_cases * 1000 < population
"""


def mean_absolute_log_error(predicted, actual):
    return abs(np.log1p(predicted) - np.log1p(actual)).mean()


def test_edge_case_reports_give_valid_forecasts_for_every_test_week(
    spark, awkward_tables
):
    cases = queries.county_case_forecast(spark, awkward_tables).toArrow()
    assert_same_table(
        cases.drop("predicted_cases"), query_duckdb(awkward_tables, TESTED_WEEKS_SQL)
    )
    assert all(0 <= value < np.inf for value in cases["predicted_cases"].to_pylist())
    surges = queries.county_surge_warning(spark, awkward_tables).toArrow()
    assert_same_table(
        surges.drop("surge_probability"),
        query_duckdb(awkward_tables, LOW_INCIDENCE_WEEKS_SQL),
    )
    assert all(0 <= value <= 1 for value in surges["surge_probability"].to_pylist())


def test_case_forecast_beats_naive_baseline_without_leakage(spark, small_tables):
    reports = COUNTY_DAILY.load(spark, small_tables)
    backtest = forecasts.backtest_case_forecast(reports, CUTOFF)
    result = backtest.predictions.toPandas()
    predictions = result.predicted_cases, result.previous_cases
    errors = [
        mean_absolute_log_error(predicted, result.week_cases)
        for predicted in predictions
    ]
    assert list(backtest.scores.values()) == pytest.approx(errors)
    assert errors[0] <= 0.9 * errors[1]

    perturbed_cases = when(col("report_date") >= CUTOFF, 3).otherwise(1) * col(
        "confirmed"
    )
    perturbed_backtest = forecasts.backtest_case_forecast(
        reports.withColumn("confirmed", perturbed_cases), CUTOFF
    )
    first_week_predictions = [
        run.predictions.filter(col("week_start") == CUTOFF).drop("week_cases").toArrow()
        for run in (backtest, perturbed_backtest)
    ]
    assert_same_table(*first_week_predictions)


def test_surge_warning_meets_roc_auc_threshold(spark, small_tables):
    tables = COUNTY_DAILY.load(spark, small_tables), COUNTY_PROFILE.load(
        spark, small_tables
    )
    backtest = forecasts.backtest_surge_warning(*tables, CUTOFF)
    result = backtest.predictions.toPandas()
    probabilities = result.surge_probability.values
    roc_auc = (
        probabilities[result.surged][:, None] > probabilities[~result.surged]
    ).mean()
    assert roc_auc >= 0.8
    assert backtest.scores["roc_area"] == pytest.approx(roc_auc, abs=0.005)


def test_forecast_falls_back_to_previous_week_without_training_data(spark):
    rows = [(1, day(7 * week + 6), total) for week, total in enumerate([10, 30, 70])]
    reports = table(spark, COUNTY_DAILY, "county_id report_date confirmed", rows)
    result = collect_sorted_rows(
        forecasts.backtest_case_forecast(reports, day(0)).predictions
    )
    assert result == [(1, day(14), 20, 40, pytest.approx(20))]


def test_saved_models_forecast_current_week(spark, tmp_path):
    rows = [
        (county, day(d), county * d) for county in (1, 500) for d in (6, 13, 20, 22)
    ]
    reports = table(spark, COUNTY_DAILY, "county_id report_date confirmed", rows)
    profile = table(
        spark, COUNTY_PROFILE, "county_id population", [(1, 90_000), (500, 90_000)]
    )
    LinearModel(np.log(2), {"cases_1": 1.0}).save(spark, str(tmp_path / "cases.json"))
    doubling_model = LinearModel.load(spark, str(tmp_path / "cases.json"))
    outlook = forecasts.coming_week_outlook(
        reports, profile, doubling_model, LinearModel(0.0, {})
    )
    assert collect_sorted_rows(outlook) == [
        (1, day(21), 7, pytest.approx(15), 0.5),
        (500, day(21), 3500, pytest.approx(7001), None),
    ]


def test_outlook_beats_naive_baseline_on_held_out_week(spark, small_tables):
    reports = COUNTY_DAILY.load(spark, small_tables)
    profile = COUNTY_PROFILE.load(spark, small_tables)
    history = reports.filter(col("report_date") < date(2024, 3, 27))
    outlook = forecasts.coming_week_outlook(history, profile).toPandas()
    assert set(outlook.week_start) == {date(2024, 3, 25)}
    joined = outlook.merge(query_duckdb(small_tables, TESTED_WEEKS_SQL).to_pandas())
    assert len(joined) > 0.9 * len(outlook)
    actual = joined.week_cases
    assert mean_absolute_log_error(
        joined.predicted_cases, actual
    ) < mean_absolute_log_error(joined.previous_cases, actual)


def test_death_estimates_beat_pooled_fatality_baseline_without_leakage(
    spark, small_tables
):
    profile = COUNTRY_PROFILE.load(spark, small_tables)
    estimates = imputation.estimate_deaths(profile)
    result = estimates.toPandas()
    train = result[result.row_use == "train"]
    test = result[result.row_use == "test"]
    baseline = test.total_cases * train.total_deaths.sum() / train.total_cases.sum()
    errors = [
        mean_absolute_log_error(predicted, test.total_deaths)
        for predicted in (test.estimated_deaths, baseline)
    ]
    assert list(imputation.held_out_errors(estimates).values()) == pytest.approx(errors)
    assert errors[0] <= 0.8 * errors[1]

    masked_profile = profile.withColumn(
        "total_deaths", expr("if(population % 5 = 0, 0, total_deaths)")
    )
    columns = "country", "estimated_deaths"
    masked_estimates = imputation.estimate_deaths(masked_profile)
    assert_same_table(
        masked_estimates.select(*columns).toArrow(),
        estimates.select(*columns).toArrow(),
    )


def test_death_estimates_are_capped_at_total_cases(spark):
    rows = [
        ("A", None, 11, 2, 900),
        ("B", "Unseen", 10, 7, 1),
        ("C", None, 10, 5, -1),
        ("D", None, 11, 1, None),
        ("No people", None, 0, 5, 1),
        ("No cases", None, 11, None, 1),
    ]
    columns = "country continent population total_cases total_deaths"
    result = imputation.missing_deaths_imputation(
        table(spark, COUNTRY_PROFILE, columns, rows)
    )
    assert collect_sorted_rows(result, "country", "row_use", "estimated_deaths") == [
        ("A", "train", 2),
        ("B", "test", 7),
        ("C", "missing", 5),
        ("D", "missing", 1),
    ]
