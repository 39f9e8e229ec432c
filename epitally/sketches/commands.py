"""Persist county sketches and query them later without rescanning the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.sketches import estimates
from epitally.sources.files import join_path
from epitally.sources.inputs import Source, open_table
from epitally.sources.parquet import read_dataset, replace_dataset
from epitally.sources.schemas import COUNTY_DAILY

COUNTY_SUMMARIES = "affected_counties"


def summarize_counties(
    spark: SparkSession, county_daily: Source, summaries: str
) -> DataFrame:
    """Write a sketch of the counties with cases per state and day, and return count estimates."""
    reports = open_table(
        spark, county_daily, COUNTY_DAILY.needing("county_id", "report_date")
    )
    sketches = estimates.affected_county_summaries(reports)
    return estimates.affected_counties(
        replace_dataset(sketches, join_path(summaries, COUNTY_SUMMARIES))
    )


def count_affected_counties(spark: SparkSession, summaries: str) -> DataFrame:
    """Estimate the number of counties with cases per area and period from stored sketches."""
    return estimates.affected_counties(
        read_dataset(spark, join_path(summaries, COUNTY_SUMMARIES))
    )
