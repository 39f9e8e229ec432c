"""Check that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import pytest

from epitally.catalog import equivalent_sql, named_queries
from tests.compare import query_duckdb, assert_same_table, get_physical_plan

QUERIES_WITH_SQL = [
    pytest.param(q, id=name) for name, q in named_queries().items() if equivalent_sql(q)
]

# Joins without a join key compare all row pairs, and row-at-a-time Python UDFs are slow.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_matches_sql(spark, query, data_dir):
    result = query(spark, data_dir)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_same_table(result.toArrow(), query_duckdb(data_dir, equivalent_sql(query)))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_tables(spark, query, tiny_tables):
    assert_matches_sql(spark, query, tiny_tables)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_skewed_edge_case_tables(
    spark, query, awkward_tables, as_if_huge, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(spark, query, awkward_tables)
