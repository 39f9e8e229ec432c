"""Load tables from a data directory and compute the surveillance indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_PROFILE,
    COUNTY_DAILY,
    COUNTY_PROFILE,
)
from epitally.trends import counties, countries, regions, states


def rebuild_global_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily global totals from the country panel, forward-filling missing reports."""
    return countries.rebuild_global_series(COUNTRY_DAILY.load(spark, data_dir))


def rebuild_country_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the country snapshot from the panel, with the latest counts and weekly change."""
    return countries.rebuild_country_snapshot(COUNTRY_DAILY.load(spark, data_dir))


def country_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the per-country z-score of new cases exceeds the spike threshold."""
    return countries.country_spike_days(COUNTRY_DAILY.load(spark, data_dir))


def country_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's mean new cases over seven calendar days and weekly growth factor."""
    return countries.country_weekly_trend(COUNTRY_DAILY.load(spark, data_dir))


def weekday_reporting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's day-of-week reporting factors."""
    return countries.weekday_reporting_profile(COUNTRY_DAILY.load(spark, data_dir))


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the doubling time of cumulative cases, in days, per country and date."""
    return countries.doubling_time(COUNTRY_DAILY.load(spark, data_dir))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's case-to-death lag and its case fatality rate at that lag."""
    return countries.case_death_lag(COUNTRY_DAILY.load(spark, data_dir))


def geo_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly incidence at every aggregation level of continent and health region."""
    return regions.geo_rate_cube(
        COUNTRY_DAILY.load(spark, data_dir), COUNTRY_PROFILE.load(spark, data_dir)
    )


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's three current rates and their ranks within its continent."""
    return regions.country_scorecard(
        COUNTRY_DAILY.load(spark, data_dir), COUNTRY_PROFILE.load(spark, data_dir)
    )


def aligned_outbreak_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continent's typical outbreak curve, aligning countries at their 100th case."""
    return regions.aligned_outbreak_curves(
        COUNTRY_DAILY.load(spark, data_dir), COUNTRY_PROFILE.load(spark, data_dir)
    )


def county_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of totals and new cases for each county."""
    return counties.county_calendar_fill(COUNTY_DAILY.load(spark, data_dir))


def county_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day incidence per county and day, alongside the state's incidence."""
    return counties.county_incidence(
        COUNTY_DAILY.load(spark, data_dir), COUNTY_PROFILE.load(spark, data_dir)
    )


def county_monthly_death_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth in each county's cumulative deaths."""
    return counties.county_monthly_death_growth(COUNTY_DAILY.load(spark, data_dir))


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive high-incidence weeks for each county."""
    return counties.outbreak_waves(
        COUNTY_DAILY.load(spark, data_dir), COUNTY_PROFILE.load(spark, data_dir)
    )


def current_totals_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current totals from the national level down to each county."""
    return states.current_totals_drilldown(COUNTY_DAILY.load(spark, data_dir))


def state_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end state totals, both point-in-time and including all late reports."""
    return states.state_totals_as_known(COUNTY_DAILY.load(spark, data_dir))


def weekly_top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten counties per state and week, with their ranks from the previous week."""
    return states.weekly_top_counties(
        COUNTY_DAILY.load(spark, data_dir), COUNTY_PROFILE.load(spark, data_dir)
    )


def state_case_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of cases across counties for each state and day."""
    return states.state_case_concentration(COUNTY_DAILY.load(spark, data_dir))
