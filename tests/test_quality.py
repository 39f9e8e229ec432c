"""Tests for country name matching, using examples and brute-force reference results."""

import unicodedata
from collections import Counter

from epitally.operators.latest import SERIES_ORDER
from epitally.quality import queries
from epitally.quality.reconciliation import (
    country_name_matching,
    matched_continent_fatality,
)
from epitally.sources.schemas import COUNTRY_DAILY, COUNTRY_PROFILE
from tests.brute_force import edit_distance
from tests.build import day, create_df, table
from tests.compare import query_duckdb, collect_sorted_rows


def test_name_matching_classifies_each_match_type(spark):
    profile_names = [
        "Côte d'Or",
        "COTE DOR",
        "Marland",
        "Harland",
        "Borlund",
        "**",
        "X",
    ]
    expected = [
        ("*", None, "none", None),
        ("**", "**", "exact", 0),
        ("Barland", "Harland", "fuzzy", 1),
        ("Côte d'Or", "Côte d'Or", "exact", 0),
        ("Elsewhere", None, "none", None),
        ("YZ", "X", "fuzzy", 2),
        ("cote-dor ", "COTE DOR", "normalized", 0),
    ]
    input_df = create_df(
        spark, "country string", [(None,), *(row[:1] for row in expected * 2)]
    )
    actual = country_name_matching(
        input_df, create_df(spark, "country string", zip(profile_names))
    )
    assert collect_sorted_rows(actual) == expected


def test_name_matching_agrees_with_brute_force(spark, small_tables):
    def get_country_names(table_name):
        countries = query_duckdb(
            small_tables, f"SELECT DISTINCT country FROM {table_name}"
        )
        return countries["country"].drop_null().to_pylist()

    def normalize(name):
        return "".join(filter(str.isalnum, unicodedata.normalize("NFKD", name).lower()))

    candidates = get_country_names("country_profile")

    def find_best_match(name):
        if name in candidates:
            return name, name, "exact", 0
        distance, best = min(
            (edit_distance(normalize(name), normalize(c)), c) for c in candidates
        )
        if distance > 2:
            return name, None, "none", None
        return name, best, "fuzzy" if distance else "normalized", distance

    expected = sorted(map(find_best_match, get_country_names("country_daily")))
    assert {kind for _, _, kind, _ in expected} == {
        "exact",
        "normalized",
        "fuzzy",
        "none",
    }
    assert (
        collect_sorted_rows(queries.country_name_matching(spark, small_tables))
        == expected
    )


def test_continent_fatality_deduplicates_country_name_variants(spark):
    rows = [
        *[("Marland", day(0), 10, 1)] * 2,
        ("MARLAND ", day(1), 20, 1),
        ("Marland", day(2), 99, None),
        ("Borlunt", day(0), 12, 0),
        ("Adrift", day(0), 0, 0),
        ("Elsewhere", day(0), 7, 7),
        (None, day(0), 7, 7),
    ]
    reports_df = table(
        spark, COUNTRY_DAILY, "country report_date confirmed deaths", rows
    )
    countries = [
        ("Marland", "North"),
        ("Borlund", "North"),
        ("Adrift", None),
        ("Silent", "South"),
    ]
    profile_df = table(spark, COUNTRY_PROFILE, "country continent", countries)
    actual = collect_sorted_rows(matched_continent_fatality(reports_df, profile_df))
    assert actual == [(None, 1, 0, 0, 0, None), ("North", 2, 1, 32, 1, 3.13)]


def test_continent_totals_match_brute_force(spark, awkward_tables):
    matches_df = queries.country_name_matching(spark, awkward_tables)
    matches = dict(collect_sorted_rows(matches_df, "country", "profile_country"))
    continents = dict(
        collect_sorted_rows(
            COUNTRY_PROFILE.load(spark, awkward_tables), "country", "continent"
        )
    )
    reports_df = COUNTRY_DAILY.load(spark, awkward_tables)
    sorted_rows = collect_sorted_rows(
        reports_df, *SERIES_ORDER, "country", "confirmed", "deaths"
    )
    latest_confirmed = {
        matches[country]: confirmed
        for *_, country, confirmed, deaths in sorted_rows
        if None not in (matches.get(country), confirmed, deaths)
    }
    expected = Counter()
    for country, confirmed in latest_confirmed.items():
        expected[continents[country]] += confirmed
    actual = queries.matched_continent_fatality(spark, awkward_tables)
    assert dict(collect_sorted_rows(actual, "continent", "confirmed")) == expected
