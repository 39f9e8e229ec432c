"""Tests for the standard reports on hand-computed examples and for their query plans."""

import pytest

from epitally.plans import queries
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_LATEST,
    COUNTRY_PROFILE,
    GLOBAL_DAILY,
)
from epitally.trends.queries import doubling_time
from tests.build import day, table
from tests.compare import get_physical_plan, collect_sorted_rows


@pytest.fixture
def reports(spark):
    """Return daily country reports that cover the edge cases.

    Includes a zero divisor, a rounding tie, both thresholds, a date gap, a tied peak,
    a decrease and a null.
    """
    rows = [
        ("Alpha", day(0), 0, 0, 0),
        ("Alpha", day(1), 32, 1, 8),
        ("Alpha", day(2), 1000, 101, 500),
        ("Alpha", day(21), 2000, 101, 500),
        ("Beta", day(0), 1500, 100, 300),
        ("Beta", day(1), 1600, 200, 240),
        ("Gamma", day(1), 10, 1, None),
    ]
    return table(
        spark, COUNTRY_DAILY, "country report_date confirmed deaths recovered", rows
    )


def column(df, column_name, order="report_id"):
    return [value for _, value in collect_sorted_rows(df, order, column_name)]


def new_cases(spark, *values):
    rows = [(day(offset), value) for offset, value in enumerate(values)]
    return table(spark, GLOBAL_DAILY, "report_date new_cases", rows)


def test_doubling_time_uses_no_python_udfs(spark, tiny_tables):
    assert "Python" not in get_physical_plan(doubling_time(spark, tiny_tables))
