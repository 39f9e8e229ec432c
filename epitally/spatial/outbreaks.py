"""Spatially smoothed incidence, spatial autocorrelation, hotspot clusters and spread chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    lit,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
)

from epitally.functions.rates import per_100k
from epitally.operators.graphs import connected_components, find_roots
from epitally.operators.joins import lookup_join
from epitally.spatial.neighbours import Neighbourhoods
from epitally.trends.counties import (
    is_high_incidence,
    get_populated_counties,
    weekly_cases,
)
from epitally.workspace import checkpoint

_COUNTY_WEEK_KEY = ["county_id", "week_start"]


def neighbourhood_incidence(
    county_daily: DataFrame, county_profile: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Compute weekly incidence over each county and its neighbours that reported that week."""
    county_weeks = checkpoint(
        weekly_cases(county_daily).join(
            get_populated_counties(county_profile), "county_id"
        )
    )
    metrics = {
        "area_counties": lit(1),
        "area_cases": col("week_cases"),
        "area_population": col("population"),
    }
    area_totals = (
        neighbourhoods.gather(county_weeks, "week_start", F.sum, **metrics)
        .groupBy(*_COUNTY_WEEK_KEY)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return (
        county_weeks.join(area_totals, _COUNTY_WEEK_KEY, "left")
        .withColumns(
            {
                name: coalesce(name, county_value)
                for name, county_value in metrics.items()
            }
        )
        .withColumn("area_incidence", per_100k("area_cases", "area_population"))
        .drop("population")
    )


def incidence_autocorrelation(
    county_daily: DataFrame, county_profile: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Compute weekly spatial autocorrelation (Moran's I) of log incidence in geolocated counties.

    Values near 0 mean scattered cases; values near 1 mean clusters that regional measures can
    target. The result is null for weeks with no neighbour pairs or with uniform incidence.
    """
    county_weeks = weekly_cases(county_daily).join(
        get_populated_counties(county_profile), "county_id"
    )
    log_incidence = log1p(per_100k("week_cases", "population"))
    county_weeks = checkpoint(
        county_weeks.select(*_COUNTY_WEEK_KEY, log_incidence.alias("level"))
    )
    area_totals = (
        neighbourhoods.gather(
            county_weeks, "week_start", F.sum, size=lit(1), sum=col("level")
        )
        .groupBy(*_COUNTY_WEEK_KEY)
        .agg((F.sum("size") - 1).alias("neighbours"), F.sum("sum").alias("area_sum"))
    )
    level = col("level")
    neighbour_count = col("neighbours")
    mean = avg(level)
    total_weight = F.sum(neighbour_count)
    cross_products = F.sum(level * (col("area_sum") - level)) - 2 * mean * F.sum(
        level * neighbour_count
    )
    covariance = try_divide(cross_products, total_weight) + mean * mean
    variance = when(F.min(level) < F.max(level), var_pop(level))
    return (
        county_weeks.join(area_totals, _COUNTY_WEEK_KEY)
        .groupBy("week_start")
        .agg(
            count("*").alias("county_count"),
            (total_weight / 2).cast("long").alias("pair_count"),
            try_divide(covariance, variance).alias("morans_i"),
        )
    )


def hotspot_clusters(
    county_daily: DataFrame, county_profile: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Cluster each week's high-incidence counties into connected components of neighbours."""
    county_weeks = weekly_cases(county_daily).join(
        get_populated_counties(county_profile), "county_id"
    )
    hotspots = checkpoint(county_weeks.filter(is_high_incidence()).drop("population"))
    # The neighbour relation is symmetric, so edges to a lower id are enough for connectivity.
    edges = (
        neighbourhoods.gather(hotspots, "week_start", F.min, b=col("county_id"))
        .filter(col("county_id") > col("b"))
        .join(hotspots, _COUNTY_WEEK_KEY, "left_semi")
        .selectExpr(
            "unix_date(week_start) AS scope",
            "county_id AS a",
            "b",
            "region AS locality",
        )
    )
    components = connected_components(edges).selectExpr(
        "node AS county_id", "date_from_unix_date(scope) AS week_start", "component"
    )
    cluster_key = ["week_start", "cluster_id"]
    cluster_id = coalesce("component", "county_id").alias("cluster_id")
    counties = hotspots.join(components, _COUNTY_WEEK_KEY, "left")
    counties = checkpoint(
        counties.select("week_start", "county_id", "week_cases", cluster_id)
    )
    cluster_totals = counties.groupBy(*cluster_key).agg(
        count("*").alias("cluster_size"), F.sum("week_cases").alias("cluster_cases")
    )
    return lookup_join(counties, cluster_totals, cluster_key)


def spread_chains(county_daily: DataFrame, neighbourhoods: Neighbourhoods) -> DataFrame:
    """Link each county to the neighbour with the latest earlier onset, and trace it to an origin."""
    reports_by_county = county_daily.filter(col("confirmed") > 0).groupBy("county_id")
    onsets = checkpoint(reports_by_county.agg(F.min("report_date").alias("onset_date")))
    sources = (
        neighbourhoods.gather(onsets, "onset_date", F.min, source_id=col("county_id"))
        .withColumnRenamed("onset_date", "source_onset")
        .join(onsets, "county_id")
        .withColumn("head_start", datediff("onset_date", "source_onset"))
        .filter(col("head_start") > 0)
        .groupBy("county_id")
        .agg(F.min(struct("head_start", "source_id"))["source_id"].alias("source_id"))
    )
    counties = checkpoint(onsets.join(sources, "county_id", "left"))
    origins = find_roots(
        counties.selectExpr("county_id AS node", "source_id AS parent")
    )
    origins = origins.toDF("county_id", "origin_id", "hops")
    origins = lookup_join(
        origins, onsets.toDF("origin_id", "origin_onset"), ["origin_id"]
    )
    return (
        counties.join(origins, "county_id")
        .withColumn("days_from_origin", datediff("onset_date", "origin_onset"))
        .drop("origin_onset")
    )
