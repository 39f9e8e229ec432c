"""Run the data quality reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.quality import audit, corrections, reconciliation, timeliness
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_LATEST,
    COUNTRY_PROFILE,
    COUNTY_DAILY,
    COUNTY_PROFILE,
    COUNTY_REVISIONS,
)


def panel_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, restatements, gaps and null, decreasing or invalid totals per country."""
    return audit.panel_quality_audit(COUNTRY_DAILY.load(spark, data_dir))


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each country's daily totals with its validity interval."""
    return audit.report_version_history(COUNTRY_DAILY.load(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare country name coverage and case totals across the three sources."""
    return reconciliation.source_reconciliation(
        COUNTRY_DAILY.load(spark, data_dir),
        COUNTRY_LATEST.load(spark, data_dir),
        COUNTRY_PROFILE.load(spark, data_dir),
    )


def country_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match panel names to profile names, allowing up to two edits after normalization."""
    return reconciliation.country_name_matching(
        COUNTRY_DAILY.load(spark, data_dir), COUNTRY_PROFILE.load(spark, data_dir)
    )


def matched_continent_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continent's current case fatality rate after fuzzy matching country names."""
    return reconciliation.matched_continent_fatality(
        COUNTRY_DAILY.load(spark, data_dir), COUNTRY_PROFILE.load(spark, data_dir)
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency, size and latency of county corrections for each state."""
    tables = (COUNTY_DAILY, COUNTY_REVISIONS, COUNTY_PROFILE)
    return corrections.revision_impact(
        *(table.load(spark, data_dir) for table in tables)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's reporting gaps and flag those that are ongoing."""
    return timeliness.reporting_gaps(COUNTY_DAILY.load(spark, data_dir))


def reporting_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of county reporting delay for each state."""
    return timeliness.reporting_delay_profile(COUNTY_DAILY.load(spark, data_dir))
