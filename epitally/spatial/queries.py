"""Spatial queries over the tables in a data folder, using a 15 km neighbour radius."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.sources.schemas import COUNTY_DAILY, COUNTY_PROFILE
from epitally.spatial import outbreaks
from epitally.spatial.neighbours import find_neighbourhoods


def neighbourhood_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly county incidence, pooled with neighbours to smooth small-population rates."""
    reports = COUNTY_DAILY.load(spark, data_dir)
    profile = COUNTY_PROFILE.load(spark, data_dir)
    return outbreaks.neighbourhood_incidence(
        reports, profile, find_neighbourhoods(profile)
    )


def incidence_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly Moran's I, which measures how spatially clustered cases are."""
    reports = COUNTY_DAILY.load(spark, data_dir)
    profile = COUNTY_PROFILE.load(spark, data_dir)
    return outbreaks.incidence_autocorrelation(
        reports, profile, find_neighbourhoods(profile)
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's connected clusters of high-incidence counties."""
    reports = COUNTY_DAILY.load(spark, data_dir)
    profile = COUNTY_PROFILE.load(spark, data_dir)
    return outbreaks.hotspot_clusters(reports, profile, find_neighbourhoods(profile))


def spread_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace a possible transmission path from each county back to a local origin."""
    reports = COUNTY_DAILY.load(spark, data_dir)
    profile = COUNTY_PROFILE.load(spark, data_dir)
    return outbreaks.spread_chains(reports, find_neighbourhoods(profile))
