"""Tests for neighbourhoods of co-located or densely clustered counties."""

import random

import pytest

from epitally.catalog import equivalent_sql
from epitally.sources.schemas import COUNTY_DAILY, COUNTY_PROFILE
from epitally.spatial import outbreaks, queries
from epitally.spatial.neighbours import find_neighbourhoods
from tests.awkward import write_table
from tests.build import day
from tests.compare import query_duckdb, assert_same_table


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Generate co-located counties inside a dense cluster that crosses the antimeridian."""
    rng = random.Random(4)
    data_dir = tmp_path_factory.mktemp("crowded")
    coordinates = [
        (rng.gauss(60, 0.2), rng.gauss(0, 0.4) % 360 - 180) for _ in range(500)
    ]
    counties = [
        {"county_id": county_id, "population": 1000, "lat": lat, "lon": lon}
        for county_id, (lat, lon) in enumerate(coordinates + [(60.05, 179.9)] * 250)
    ]
    reports = [
        {
            "county_id": county["county_id"],
            "report_date": day(offset),
            "confirmed": confirmed,
        }
        for county in counties
        for offset, confirmed in [
            (0, 0),
            (rng.randrange(7, 14), rng.choices([0, 3], [6, 1])[0]),
        ]
    ]
    write_table(data_dir, COUNTY_PROFILE, counties)
    write_table(data_dir, COUNTY_DAILY, reports)
    profile_df = COUNTY_PROFILE.load(spark, str(data_dir))
    return (
        str(data_dir),
        COUNTY_DAILY.load(spark, str(data_dir)),
        profile_df,
        find_neighbourhoods(profile_df),
    )


def test_spatial_queries_match_all_pairs_sql_on_dense_cluster(crowded):
    data_dir, reports_df, profile_df, neighbourhoods = crowded
    inputs = reports_df, profile_df, neighbourhoods
    results = {
        queries.neighbourhood_incidence: outbreaks.neighbourhood_incidence(*inputs),
        queries.incidence_autocorrelation: outbreaks.incidence_autocorrelation(*inputs),
        queries.hotspot_clusters: outbreaks.hotspot_clusters(*inputs),
        queries.spread_chains: outbreaks.spread_chains(reports_df, neighbourhoods),
    }
    for query, result in results.items():
        assert_same_table(
            result.toArrow(), query_duckdb(data_dir, equivalent_sql(query))
        )


def test_colocated_counties_form_one_block_instead_of_all_pairs(spark):
    counties_df = spark.range(5000).selectExpr(
        "id AS county_id", "12 + id * 1e-9 AS lat", "34D AS lon"
    )
    assert find_neighbourhoods(counties_df).reach.count() == 5000
