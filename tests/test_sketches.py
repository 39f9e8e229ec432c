"""Tests that compare sketch estimates with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from epitally.sketches import estimates, queries
from tests.compare import query_duckdb, assert_same_table, collect_sorted_rows

EXACT_COUNTIES_SQL = """
    SELECT if(grouping(province_state) = 0, 'state', 'nation') AS geo_level, province_state,
           period_kind, period_start, count(DISTINCT county_id) AS county_estimate
    FROM (
        SELECT *, unnest(['week', 'month', 'all']) AS period_kind,
               unnest([date_trunc('week', report_date), date_trunc('month', report_date),
                       NULL])::DATE AS period_start
        FROM county_daily WHERE confirmed > 0)
    GROUP BY period_kind, period_start, ROLLUP (province_state)
"""


def test_county_count_is_exact_at_low_cardinality(spark, awkward_tables):
    actual = queries.approx_affected_counties(spark, awkward_tables)
    assert_same_table(
        actual.toArrow(), query_duckdb(awkward_tables, EXACT_COUNTIES_SQL)
    )


def test_compact_sketches_estimate_county_count_at_high_cardinality(spark):
    reports_df = spark.range(300_000).selectExpr(
        "id % 200000 AS county_id",
        "'Big' AS province_state",
        "DATE '2024-01-31' + int(id div 150000) AS report_date",
        "1 AS confirmed",
    )
    sketches_df = estimates.affected_county_summaries(reports_df)
    assert sketches_df.agg(F.max(length("counties"))).first()[0] < 40_000
    actual = collect_sorted_rows(estimates.affected_counties(sketches_df))
    for _, _, period_kind, _, estimate in actual:
        assert estimate == pytest.approx(
            150_000 if period_kind == "month" else 200_000, rel=0.05
        )
    duplicated_df = estimates.affected_county_summaries(
        reports_df.union(reports_df).repartition(5)
    )
    assert collect_sorted_rows(estimates.affected_counties(duplicated_df)) == actual


def assert_quantiles_within_tolerance(actual, rates):
    assert len(actual) == rates.report_date.nunique()
    for date, count, *quantiles in actual:
        sorted_rates = np.sort(rates.rate[rates.report_date == date])
        assert count == len(sorted_rates) and quantiles == sorted(quantiles)
        for probability, value in zip(estimates.FATALITY_QUANTILES.values(), quantiles):
            ranks = np.flatnonzero(sorted_rates == value) + 1
            assert abs(ranks - probability * count).min() <= 0.005 * count + 1


def test_quantiles_are_within_tolerance_on_edge_cases(spark, awkward_tables):
    sql = """
        SELECT report_date, deaths / confirmed * 100 AS rate
        FROM county_daily WHERE confirmed > 0 AND deaths IS NOT NULL
    """
    actual = collect_sorted_rows(
        queries.approx_fatality_quantiles(spark, awkward_tables)
    )
    assert_quantiles_within_tolerance(
        actual, query_duckdb(awkward_tables, sql).to_pandas()
    )


def test_quantiles_are_within_tolerance_with_many_rows_per_date(spark):
    reports_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "DATE '2024-01-01' AS report_date", "id + 1 AS confirmed", "id % 977 AS deaths"
    )
    rates_df = reports_df.selectExpr("report_date", "deaths / confirmed * 100 AS rate")
    actual = collect_sorted_rows(estimates.fatality_quantiles(reports_df))
    assert_quantiles_within_tolerance(actual, rates_df.toArrow().to_pandas())


def test_finds_heavy_hitters_among_many_infrequent_keys(spark):
    position = "id * 7919 % 200000"
    keys_df = spark.range(0, 200_000, 1, 16).selectExpr(
        f"""CASE WHEN {position} < 60000 THEN 'third' WHEN {position} < 62000 THEN 'just heavy'
                 WHEN {position} < 64000 THEN NULL WHEN {position} < 64999 THEN 'just light'
                 ELSE string(id) END AS key""",
        "string(id) AS unique",
    )
    actual = collect_sorted_rows(
        estimates.find_heavy_hitters(keys_df, ["key", "unique"])
    )
    expected = {None: 2000, "just heavy": 2000, "third": 60_000}
    assert actual == [
        ("key", value, pytest.approx(count, abs=400), 200_000)
        for value, count in expected.items()
    ]


def test_heavy_hitters_match_exact_counts_on_edge_cases(spark, awkward_tables):
    actual = collect_sorted_rows(queries.approx_heavy_keys(spark, awkward_tables))
    estimated = {(key, value): row_count for key, value, row_count, _ in actual}
    table_prefixes = {
        "province_state": "county",
        "county": "county",
        "country": "country",
    }
    for key, prefix in table_prefixes.items():
        exact = query_duckdb(
            awkward_tables, f"SELECT {key}, count(*) FROM {prefix}_daily GROUP BY 1"
        )
        values, counts = exact.to_pydict().values()
        for value, count in zip(values, counts):
            assert (
                estimated.get((key, value), 0 if count >= 0.01 * sum(counts) else count)
                == count
            )
