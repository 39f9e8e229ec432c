"""Fit each model to the tables in a data folder, saving model artifacts to a scratch folder."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.models import (
    cleaning,
    commands,
    curves,
    forecasts,
    imputation,
    infections,
    nowcast,
    recoveries,
    series_fits,
    shrinkage,
    waves,
)
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_PROFILE,
    COUNTY_DAILY,
    COUNTY_PROFILE,
)
from epitally.workspace import make_scratch_folder

log = logging.getLogger(__name__)

TEST_START_WEEK = date(2024, 2, 26)


def monotone_series_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's cumulative cases with their isotonic regression fit."""
    return series_fits.monotone_series_fit(COUNTY_DAILY.load(spark, data_dir))


def clipped_spike_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's baseline of new cases after removing spikes."""
    return series_fits.clipped_spike_baseline(COUNTRY_DAILY.load(spark, data_dir))


def growth_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily growth factor of new cases per country and month."""
    return series_fits.growth_trend_fit(COUNTRY_DAILY.load(spark, data_dir))


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each country's new cases into periods of constant level."""
    return series_fits.trend_change_points(COUNTRY_DAILY.load(spark, data_dir))


def similar_country_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbours by its curve of weekly new cases."""
    return curves.similar_country_curves(COUNTRY_DAILY.load(spark, data_dir))


def curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each country's outbreak curve to one of five clusters and save the centroids."""
    reports = COUNTRY_DAILY.load(spark, data_dir)
    return commands.cluster_curves(spark, reports, make_scratch_folder(spark, "models"))


def county_case_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_START_WEEK
) -> DataFrame:
    """Fit and save the weekly case model, and return its forecasts for the held-out weeks."""
    reports = COUNTY_DAILY.load(spark, data_dir)
    model_dir = make_scratch_folder(spark, "models")
    return commands.train_case_forecast(spark, reports, cutoff.isoformat(), model_dir)


def county_surge_warning(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_START_WEEK
) -> DataFrame:
    """Fit and save the surge model, and return its warnings for the held-out weeks."""
    reports = COUNTY_DAILY.load(spark, data_dir)
    profile = COUNTY_PROFILE.load(spark, data_dir)
    model_dir = make_scratch_folder(spark, "models")
    return commands.train_surge_warning(
        spark, reports, profile, cutoff.isoformat(), model_dir
    )


def county_week_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's cases and surge probability for the current week."""
    return forecasts.coming_week_outlook(
        COUNTY_DAILY.load(spark, data_dir), COUNTY_PROFILE.load(spark, data_dir)
    )


def missing_deaths_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total deaths per country, including countries that do not report them."""
    return imputation.missing_deaths_imputation(COUNTRY_PROFILE.load(spark, data_dir))


def country_repaired_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each country's daily cases for reporting errors, gaps, batches and revisions."""
    return cleaning.country_repaired_series(COUNTRY_DAILY.load(spark, data_dir))


def wave_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the peak date and final size of each country's current wave, with intervals."""
    return waves.wave_model_fit(COUNTRY_DAILY.load(spark, data_dir))


def infection_backcalculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's infections and reproduction number by infection date."""
    return infections.infection_backcalculation(COUNTRY_DAILY.load(spark, data_dir))


def county_fatality_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's case fatality rate, shrinking small samples towards the prior mean."""
    return shrinkage.county_fatality_shrinkage(COUNTY_DAILY.load(spark, data_dir))


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each continent's daily new cases, adjusting for late-arriving reports."""
    reports = COUNTRY_DAILY.load(spark, data_dir)
    profile = COUNTRY_PROFILE.load(spark, data_dir)
    nowcasts = nowcast.late_report_nowcast(reports, profile)
    log.info("nowcast, mean absolute log error: %s", nowcast.nowcast_errors(nowcasts))
    return nowcasts


def unreported_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's recoveries and active cases in the held-out weeks from its cases."""
    reports = COUNTRY_DAILY.load(spark, data_dir)
    estimates = recoveries.estimate_recoveries(reports, TEST_START_WEEK)
    log.info(
        "recovered shares, mean absolute error: %s",
        recoveries.held_out_errors(estimates),
    )
    return estimates.drop("last_share")
