"""Run the approximate queries on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.sketches import commands, estimates
from epitally.sources.schemas import COUNTRY_DAILY, COUNTY_DAILY
from epitally.workspace import make_scratch_folder


def approx_affected_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per state and day, then use only those to estimate counties with cases."""
    reports = COUNTY_DAILY.load(spark, data_dir)
    return commands.summarize_counties(
        spark, reports, make_scratch_folder(spark, "summaries")
    )


def approx_fatality_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the county case fatality rate."""
    return estimates.fatality_quantiles(COUNTY_DAILY.load(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the state, county and country names that occur in at least 1% of their table's rows."""
    county_heavy_hitters = estimates.find_heavy_hitters(
        COUNTY_DAILY.load(spark, data_dir), ["province_state", "county"]
    )
    return county_heavy_hitters.union(
        estimates.find_heavy_hitters(COUNTRY_DAILY.load(spark, data_dir), ["country"])
    )
