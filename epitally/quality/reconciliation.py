"""Reconcile country names and totals across sources, and match spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    every,
    greatest,
    least,
    lit,
    size,
    some,
    struct,
    when,
)

from epitally.functions.names import normalize_name
from epitally.functions.rates import percent
from epitally.operators.latest import SERIES_ORDER, get_latest_reports
from epitally.operators.spelling import find_fuzzy_matches
from epitally.workspace import checkpoint


def source_reconciliation(
    country_daily: DataFrame, country_latest: DataFrame, country_profile: DataFrame
) -> DataFrame:
    """Return source coverage, per-source case totals and their ``spread`` for each exact name.

    Where ``in_profile`` is false, ``panel_rows`` counts the reports that an exact join would drop.
    """
    sortable_total = when(
        col("confirmed").isNotNull(), struct(*SERIES_ORDER, "confirmed")
    )
    panel = country_daily.groupBy("country").agg(
        count("*").alias("panel_rows"),
        F.max(sortable_total)["confirmed"].alias("panel_confirmed"),
    )
    snapshot = country_latest.select(
        "country",
        lit(True).alias("in_snapshot"),
        col("confirmed").alias("snapshot_confirmed"),
    )
    profile = country_profile.select(
        "country",
        lit(True).alias("in_profile"),
        col("total_cases").alias("profile_confirmed"),
    )
    total_cols = ["panel_confirmed", "snapshot_confirmed", "profile_confirmed"]
    is_comparable = size(array_compact(array(*total_cols))) >= 2
    spread = when(is_comparable, greatest(*total_cols) - least(*total_cols))
    return (
        panel.join(snapshot, "country", "full")
        .join(profile, "country", "full")
        .dropna(subset=["country"])
        .fillna({"panel_rows": 0, "in_snapshot": False, "in_profile": False})
        .select("country", "panel_rows", "in_snapshot", "in_profile", *total_cols)
        .withColumn("spread", spread)
    )


def country_name_matching(
    country_daily: DataFrame, country_profile: DataFrame
) -> DataFrame:
    """Return the best-matching profile name and the match type for each panel name.

    ``match_kind`` is ``exact``, ``normalized`` (equal ignoring case, accents and punctuation),
    ``fuzzy`` (edit distance 1 or 2 after normalization) or ``none``. Candidates are ranked by edit
    distance, with ties broken by name.
    """
    panel_names = country_daily.selectExpr("country", "true AS asked", "false AS known")
    profile_names = country_profile.selectExpr(
        "country", "false AS asked", "true AS known"
    )
    names = checkpoint(
        panel_names.union(profile_names)
        .dropna(subset=["country"])
        .groupBy("country")
        .agg(some("asked").alias("asked"), some("known").alias("known"))
        .withColumn("plain", normalize_name("country"))
    )
    nonempty_names = names.filter(col("plain") != "")
    name_lookup = (
        nonempty_names.filter("known")
        .groupBy("plain")
        .agg(F.min("country").alias("same_plain"))
    )
    unmatched_names = nonempty_names.filter("asked").join(
        name_lookup, "plain", "left_anti"
    )
    best_fuzzy_matches = (
        find_fuzzy_matches(
            unmatched_names.select("plain").distinct(), name_lookup.select("plain")
        )
        .join(name_lookup.toDF("known_word", "name"), "known_word")
        .groupBy(col("word").alias("plain"))
        .agg(F.min(struct("edits", "name")).alias("near"))
    )
    match_kind = (
        when(col("known"), "exact")
        .when(col("same_plain").isNotNull(), "normalized")
        .when(col("near").isNotNull(), "fuzzy")
        .otherwise("none")
    )
    direct_match = when(col("known"), col("country")).otherwise(col("same_plain"))
    return (
        names.filter("asked")
        .join(name_lookup, "plain", "left")
        .join(best_fuzzy_matches, "plain", "left")
        .select(
            "country",
            coalesce(direct_match, "near.name").alias("profile_country"),
            match_kind.alias("match_kind"),
            when(direct_match.isNotNull(), 0)
            .otherwise(col("near.edits"))
            .alias("edit_distance"),
        )
    )


def matched_continent_fatality(
    country_daily: DataFrame, country_profile: DataFrame
) -> DataFrame:
    """Compute each continent's current fatality rate, including countries an exact join drops.

    Spellings that match the same profile name are treated as one country, using its latest report
    with both totals non-null. ``rescued_count`` counts the countries with only inexact matches.
    """
    report_cols = [*SERIES_ORDER, "confirmed", "deaths"]
    reports = country_daily.dropna(subset=["country", "confirmed", "deaths"])
    latest_reports = checkpoint(
        get_latest_reports(reports.select("country", *report_cols), "country")
    )
    countries = (
        latest_reports.join(
            country_name_matching(latest_reports, country_profile), "country"
        )
        .groupBy(col("profile_country").alias("country"))
        .agg(
            F.max(struct(*report_cols)).alias("newest"),
            every(col("match_kind") != "exact").alias("rescued"),
        )
    )
    by_continent = countries.join(country_profile, "country").groupBy("continent")
    return by_continent.agg(
        count("*").alias("country_count"),
        count_if("rescued").alias("rescued_count"),
        F.sum("newest.confirmed").alias("confirmed"),
        F.sum("newest.deaths").alias("deaths"),
    ).withColumn("death_pct", percent("deaths", "confirmed"))
