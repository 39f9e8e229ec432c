"""Enrich the country panel with the country profile."""

from __future__ import annotations

from pyspark.sql import SparkSession

from epitally.jobs.output import JobOutput, publish_with_reports
from epitally.plans.panel import case_days, population_join, profile_join
from epitally.sources.inputs import Source, open_table
from epitally.sources.schemas import COUNTRY_DAILY, COUNTRY_PROFILE


def run(
    spark: SparkSession, country_daily: Source, country_profile: Source, analytics: str
) -> JobOutput:
    """Join each report to its full profile, and write the case-days and population join reports."""
    panel_df = open_table(spark, country_daily, COUNTRY_DAILY)
    profile_df = open_table(spark, country_profile, COUNTRY_PROFILE)
    reports = {
        "case_days": case_days(panel_df),
        "population_join": population_join(panel_df, profile_df),
    }
    _, published_reports = publish_with_reports(spark, analytics, {}, reports)
    return JobOutput(profile_join(panel_df, profile_df), reports=published_reports)
