"""Country comparisons within and across continents and WHO regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, grouping_id, lit, when

from epitally.functions.dates import week_start
from epitally.functions.rates import per_100k, percent, rate
from epitally.operators.latest import (
    SERIES_ORDER,
    build_daily_series,
    get_latest_reports,
)
from epitally.operators.windows import over_groups

SCORECARD_RANKS = {
    "death_rank": "death_pct",
    "recovery_rank": "recovery_pct",
    "infection_rank": "confirmed_per_1000",
}
CURVE_QUARTILES = {"q1_per_1000": 0.25, "median_per_1000": 0.5, "q3_per_1000": 0.75}


def geo_rate_cube(country_daily: DataFrame, country_profile: DataFrame) -> DataFrame:
    """Aggregate weekly new cases and incidence by continent, by WHO region, by both and globally.

    A group's population includes only the countries that reported in that week.
    """
    series = build_daily_series(country_daily, "country", "new_cases").dropna(
        subset=["new_cases"]
    )
    weekly = series.groupBy(
        "country", week_start("report_date").alias("week_start")
    ).agg(F.sum("new_cases").alias("new_cases"), lit(1).alias("country_count"))
    profiles = country_profile.filter(col("population") > 0)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("country_count", "population", "new_cases")
    ]
    keys = ["week_start", "continent", "who_region"]
    # Grouping sets replicate their input rows, so pre-aggregate to the finest grouping first.
    pre_aggregated = weekly.join(profiles, "country").groupBy(*keys).agg(*sum_exprs)
    geo_levels = array(*map(lit, ("both", "continent", "who_region", "world")))
    cube = pre_aggregated.groupingSets(
        [
            keys,
            ["week_start", "continent"],
            ["week_start", "who_region"],
            ["week_start"],
        ],
        *keys,
    ).agg(*sum_exprs, geo_levels[grouping_id().cast("int")].alias("geo_level"))
    return cube.select(
        "week_start",
        "geo_level",
        "continent",
        "who_region",
        "country_count",
        "population",
        "new_cases",
        per_100k("new_cases", "population").alias("cases_per_100k"),
    )


def country_scorecard(
    country_daily: DataFrame, country_profile: DataFrame
) -> DataFrame:
    """Rank countries within each continent by the rates in their latest report with cases."""
    reports = country_daily.filter(col("confirmed") > 0).select(
        "country", *SERIES_ORDER, "confirmed", "deaths", "recovered"
    )
    profiles = country_profile.select("country", "continent", "population")
    rates = (
        get_latest_reports(reports, "country")
        .join(profiles, "country")
        .select(
            "country",
            "continent",
            "report_date",
            percent("deaths", "confirmed").alias("death_pct"),
            percent("recovered", "confirmed").alias("recovery_pct"),
            rate("confirmed", "population", 1000, 2).alias("confirmed_per_1000"),
        )
    )
    return over_groups(
        rates,
        ["continent"],
        lambda df, groups: groups.ranks(df, SCORECARD_RANKS),
        sized_by=profiles.select("continent"),
    )


def aligned_outbreak_curves(
    country_daily: DataFrame, country_profile: DataFrame, min_cases: int = 100
) -> DataFrame:
    """Compute quartiles of cases per 1,000 by continent and days since reaching ``min_cases``."""
    series = build_daily_series(country_daily, "country", "confirmed").dropna(
        subset=["confirmed"]
    )
    qualifying_date = when(col("confirmed") >= min_cases, col("report_date"))
    outbreak_start = F.min(qualifying_date).over(Window.partitionBy("country"))
    profiles = country_profile.filter(col("population") > 0)
    rates = (
        series.withColumn("outbreak_day", datediff("report_date", outbreak_start))
        .filter(col("outbreak_day") >= 0)
        .join(profiles, "country")
        .select(
            "continent",
            "outbreak_day",
            rate("confirmed", "population", 1000).alias("rate"),
        )
    )
    curves = over_groups(
        rates,
        ["continent", "outbreak_day"],
        lambda df, groups: groups.quantiles(df, "rate", CURVE_QUARTILES),
        sized_by=profiles.select("continent"),
    )
    return curves.withColumnRenamed("value_count", "country_count")
