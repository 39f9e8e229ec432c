"""Run the standard reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.skew import record_counts, skew_summary
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_LATEST,
    COUNTRY_PROFILE,
    COUNTY_DAILY,
    GLOBAL_DAILY,
    SNAPSHOT_LINES,
)


def state_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count county records per state, in descending order of count."""
    return record_counts(COUNTY_DAILY.load(spark, data_dir), "province_state")


def country_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per country, in descending order of count."""
    return record_counts(COUNTRY_DAILY.load(spark, data_dir), "country")


def skew_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of maximum to mean group size for the state and country keys."""
    state_skew = skew_summary(state_record_counts(spark, data_dir), "province_state")
    return state_skew.unionByName(
        skew_summary(country_record_counts(spark, data_dir), "country")
    )
