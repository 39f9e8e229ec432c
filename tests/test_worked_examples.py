"""Test trend and quality queries against hand-computed results, covering ties, nulls and date gaps.

Unless a table sets received_at, all its reports share one timestamp, so deduplication of same-day
reports keeps the row with the highest report_id.
"""

import pytest

from epitally.catalog import named_queries
from epitally.sources.schemas import TABLES
from tests.awkward import write_table
from tests.build import day, hour

COUNTRY_COLUMNS = "country report_date confirmed deaths recovered new_cases"
COUNTRIES = [
    ("A", day(0), 999, 9, 9, 99),
    ("A", day(0), 100, 2, 10, 10),
    ("A", day(1), None, 3, None, None),
    ("A", day(8), 200, 8, 50, 30),
    ("B", day(1), 400, 16, None, 0),
    (None, day(2), 7, 7, 7, 7),
]
COUNTY_COLUMNS = "county_id report_date province_state confirmed deaths"
COUNTIES = [
    (1, day(0), "S", 999, 9),
    (1, day(0), "S", 10, 1),
    (1, day(7), "S", 30, None),
    (2, day(0), "S", 30, 2),
    (2, day(7), "S", 50, 4),
    (2, day(9), "S", None, 5),
    (3, day(7), None, 20, 0),
]
DEFAULT_TABLES = {
    "country_daily": (COUNTRY_COLUMNS, COUNTRIES),
    "country_profile": (
        "country continent who_region population total_cases",
        [
            ("A", "North", "East", 1000, 250),
            ("B", "North", None, 4000),
            ("C", None, None, 0, 5),
        ],
    ),
    "county_daily": (COUNTY_COLUMNS, COUNTIES),
    "county_profile": (
        "county_id province_state population",
        [(1, "S", 1000), (2, "S", 4000), (3,)],
    ),
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a query's sorted rows; keyword args override DEFAULT_TABLES."""

    def assert_query_result(query_name, expected, **overrides):
        for table in TABLES:
            columns, rows = {**DEFAULT_TABLES, **overrides}.get(table.name, ("", []))
            dicts = [dict(zip(columns.split(), row)) for row in rows]
            data = [
                {"report_id": n, "received_at": hour(0)} | row
                for n, row in enumerate(dicts)
            ]
            write_table(tmp_path, table, data)
        actual = named_queries()[query_name](spark, str(tmp_path)).toArrow().to_pylist()
        actual.sort(
            key=lambda row: [(value is not None, value) for value in row.values()]
        )
        approx = [
            [pytest.approx(v) if isinstance(v, float) else v for v in r]
            for r in expected
        ]
        assert [list(row.values()) for row in actual] == approx

    return assert_query_result


def test_rebuild_global_series(check):
    expected = [
        (day(0), 100, 2, 10, 88, 10, 1, 1),
        (day(1), 500, 19, 10, 471, 0, 2, 2),
        *((day(n), 500, 19, 10, 471, 0, 2, 0) for n in range(2, 8)),
        (day(8), 600, 24, 50, 526, 30, 2, 1),
    ]
    check("rebuild_global_series", expected)


def test_rebuild_country_snapshot(check):
    expected = [
        ("A", day(8), 200, 8, 50, 142, 100, 100, 100.0),
        ("B", day(1), 400, 16, None, None, None, None, None),
    ]
    check("rebuild_country_snapshot", expected)


def test_country_spike_days(check):
    rows = [
        ("A", day(0), 50),
        *((country, day(2 * n), 0) for country in "AB" for n in range(8)),
    ]
    rows += [("A", day(20), 9), ("A", day(21), None)]
    reports = "country report_date new_cases", rows
    check(
        "country_spike_days", [("A", day(20), 9, 1.0, 3.0, 2.67)], country_daily=reports
    )


def test_country_weekly_trend(check):
    expected = [
        ("A", day(0), 1, 10.0, None, None),
        ("A", day(1), 1, 10.0, None, None),
        ("A", day(8), 1, 30.0, 10.0, 3.0),
        ("B", day(1), 1, 0.0, None, None),
    ]
    check("country_weekly_trend", expected)


def test_weekday_reporting_profile(check):
    expected = [("A", 2, 20.0, 0.5, 1.5, *[None] * 5), ("B", 1, 0.0, *[None] * 7)]
    check("weekday_reporting_profile", expected)


def test_doubling_time(check):
    totals = [(0, 1), (0, 10), (1, 10), (2, None), (5, 20), (6, 4), (7, 0), (9, 19)]
    expected = [
        ("A", day(0), 10, None, None),
        ("A", day(1), 10, None, None),
        ("A", day(5), 20, day(1), 4),
        ("A", day(6), 4, None, None),
        ("A", day(9), 19, day(6), 3),
    ]
    reports = COUNTRY_COLUMNS, [("A", day(n), total) for n, total in totals]
    check("doubling_time", expected, country_daily=reports)


def test_case_death_lag(check):
    # Cases repeat every eleven days, so lags of 3 and 14 days fit equally well.
    cases = [10 * (n * n % 11) if n != 5 else None for n in range(50)]
    deaths = [sum((k - 3) ** 2 % 11 for k in range(n + 1)) for n in range(50)]
    rows = [("A", day(n), cases[n], deaths[n]) for n in range(50) if n != 20]
    reports = "country report_date new_cases deaths", rows
    check("case_death_lag", [("A", 3, 1.0, 43, 10.0)], country_daily=reports)


def test_geo_rate_cube(check):
    expected = [
        (day(0), "both", "North", None, 1, 4000, 0, 0.0),
        (day(0), "both", "North", "East", 1, 1000, 10, 1000.0),
        (day(0), "continent", "North", None, 2, 5000, 10, 200.0),
        (day(0), "who_region", None, None, 1, 4000, 0, 0.0),
        (day(0), "who_region", None, "East", 1, 1000, 10, 1000.0),
        (day(0), "world", None, None, 2, 5000, 10, 200.0),
        (day(7), "both", "North", "East", 1, 1000, 30, 3000.0),
        (day(7), "continent", "North", None, 1, 1000, 30, 3000.0),
        (day(7), "who_region", None, "East", 1, 1000, 30, 3000.0),
        (day(7), "world", None, None, 1, 1000, 30, 3000.0),
    ]
    check("geo_rate_cube", expected)


def test_country_scorecard(check):
    expected = [
        ("A", "North", day(8), 4.0, 25.0, 200.0, 1, 1, 1),
        ("B", "North", day(1), 4.0, None, 100.0, 1, None, 2),
    ]
    check("country_scorecard", expected)


def test_aligned_outbreak_curves(check):
    expected = [
        ("North", 0, 2, 100.0, 100.0, 100.0),
        ("North", 8, 2, 250.0, 300.0, 350.0),
    ]
    reports = COUNTRY_COLUMNS, [*COUNTRIES, ("B", day(0), 99), ("B", day(9), 1600)]
    check("aligned_outbreak_curves", expected, country_daily=reports)


def test_county_calendar_fill(check):
    expected = [
        (1, day(0), True, 10, 1, None, None),
        *((1, day(n), False, 10, 1, 0, 0) for n in range(1, 7)),
        (1, day(7), True, 30, 1, 20, 0),
        *((1, day(n), False, 30, 1, 0, 0) for n in (8, 9)),
        (2, day(0), True, 30, 2, None, None),
        *((2, day(n), False, 30, 2, 0, 0) for n in range(1, 7)),
        (2, day(7), True, 50, 4, 20, 2),
        (2, day(8), False, 50, 4, 0, 0),
        (2, day(9), True, 50, 5, 0, 1),
        (3, day(7), True, 20, 0, None, None),
        *((3, day(n), False, 20, 0, 0, 0) for n in (8, 9)),
    ]
    check("county_calendar_fill", expected)


def test_county_incidence(check):
    expected = [(1, day(7), "S", 20, 2000.0, 800.0), (2, day(7), "S", 20, 500.0, 800.0)]
    check("county_incidence", expected)


def test_county_monthly_death_growth(check):
    rows = [
        (1, day(n), deaths)
        for n, deaths in [(3, 32), (3, 8), (60, 33), (91, None), (121, 40)]
    ]
    expected = [
        (1, day(0), 32, None, None),
        (1, day(60), 33, 32, 3.13),
        (1, day(91), None, 33, None),
        (1, day(121), 40, None, None),
    ]
    reports = "county_id report_date deaths", rows
    check("county_monthly_death_growth", expected, county_daily=reports)


def test_outbreak_waves(check):
    totals = {0: 0, 1: 4, 2: 24, 3: 44, 4: 47, 6: 100, 7: None, 8: 200, 9: 215}
    reports = COUNTY_COLUMNS, [
        (2, day(7 * week + 2), "S", total) for week, total in totals.items()
    ]
    expected = [
        (2, 1, day(7), day(21), 3, 44, day(14), 20),
        (2, 2, day(63), day(63), 1, 15, day(63), 15),
    ]
    check("outbreak_waves", expected, county_daily=reports)


def test_current_totals_drilldown(check):
    expected = [
        ("county", None, 3, 1, 20, 0, 0.0, 1.0),
        ("county", "S", 1, 1, 30, None, None, 0.375),
        ("county", "S", 2, 1, 50, 4, 8.0, 0.625),
        ("nation", None, None, 3, 100, 4, 4.0, None),
        ("state", None, None, 1, 20, 0, 0.0, 0.2),
        ("state", "S", None, 2, 80, 4, 5.0, 0.8),
    ]
    check("current_totals_drilldown", expected)


def test_state_totals_as_known(check):
    rows = [
        (1, day(29), "S", 10, hour(743)),
        (1, day(29), "S", 11, hour(743)),
        (1, day(30), "S", 20, hour(744)),
        (2, day(30), None, 5, hour(800)),
        (1, day(40), "S", None, hour(990)),
        (1, day(60), "T", 30, hour(1460)),
    ]
    expected = [
        (day(30), None, 0, 0, 1, 5),
        (day(30), "S", 1, 11, 1, 20),
        (day(90), None, 1, 5, 1, 5),
        (day(90), "T", 1, 30, 1, 30),
    ]
    reports = "county_id report_date province_state confirmed received_at", rows
    check("state_totals_as_known", expected, county_daily=reports)


def test_weekly_top_counties(check):
    expected = [
        ("S", day(7), 1, 20, 1, None, 0.5),
        ("S", day(7), 2, 20, 2, None, 0.5),
        ("S", day(14), 2, 10, 1, 2, 1.0),
    ]
    reports = COUNTY_COLUMNS, [
        *COUNTIES[1:],
        (2, day(14), "S", 60),
        (1, day(21), "S", 90),
    ]
    check("weekly_top_counties", expected, county_daily=reports)


def test_state_case_concentration(check):
    expected = [
        (None, day(7), 1, 20, 1.0, 1, 0.0),
        ("S", day(0), 2, 40, 0.75, 1, 0.25),
        ("S", day(7), 2, 80, 0.625, 1, 0.125),
    ]
    check("state_case_concentration", expected)


def test_panel_quality_audit(check):
    rows = [
        (1, "A", day(0), 10, 0, 0),
        *[(2, "A", day(0), 100, 1, 1)] * 2,
        (3, "A", day(1), None, 1, 1),
        (4, "A", day(4), 50, 40, 20),
        (5, None, day(0), 2, 1, 1),
    ]
    expected = [(None, 1, 0, 0, 0, 0, 0, 0), ("A", 5, 1, 1, 2, 1, 1, 1)]
    check(
        "panel_quality_audit",
        expected,
        country_daily=(f"report_id {COUNTRY_COLUMNS}", rows),
    )


def test_report_version_history(check):
    versions = [
        (0, 1, 5, None),
        (0, 2, 5, None),
        (0, 3, 6, None),
        (0, 3, 6, 1),
        (3, 80, 9, 1),
    ]
    rows = [
        ("A", day(n), hour(received_hour), *counts)
        for n, received_hour, *counts in versions
    ]
    expected = [
        ("A", day(0), 1, 5, None, None, hour(1), hour(3)),
        ("A", day(0), 2, 6, None, None, hour(3), hour(3)),
        ("A", day(0), 3, 6, 1, None, hour(3), None),
        ("A", day(3), 1, 9, 1, None, hour(80), None),
    ]
    reports = "country report_date received_at confirmed deaths", rows
    check("report_version_history", expected, country_daily=reports)


def test_source_reconciliation(check):
    expected = [
        ("A", 4, True, True, 200, 190, 250, 60),
        ("B", 1, False, True, 400, None, None, None),
        ("C", 0, False, True, None, None, 5, None),
        ("a", 0, True, False, None, 1, None, None),
    ]
    snapshot = "country confirmed", [("A", 190), ("a", 1)]
    check("source_reconciliation", expected, country_latest=snapshot)


def test_revision_impact(check):
    rows = [
        (1, 1, day(0), "set", 99, hour(48)),
        (2, 1, day(0), "SET", 13, hour(48)),
        (3, 2, day(0), "set", 25, hour(96)),
        (4, 2, day(3), "set", 40, hour(96)),
        (5, 2, day(7), "withdraw", None, hour(192)),
        (6, 3, day(7), None, 1, hour(192)),
    ]
    revisions = (
        "revision_id county_id report_date change_kind confirmed issued_at",
        rows,
    )
    check(
        "revision_impact",
        [("S", day(0), 2, 1, 1, -2, 8, 2.0)],
        county_revisions=revisions,
    )


def test_reporting_gaps(check):
    expected = [
        (1, day(1), day(6), 6, False),
        (1, day(8), day(9), 2, True),
        (2, day(1), day(6), 6, False),
        (2, day(8), day(8), 1, False),
        (3, day(8), day(9), 2, True),
    ]
    check("reporting_gaps", expected)


def test_reporting_delay_profile(check):
    rows = [
        (1, day(0), "S", hour(25)),
        (1, day(0), "T", hour(25)),
        (1, day(5), "S", hour(168)),
        (2, day(0), "S", hour(23.99)),
        (3, day(0), None, hour(24)),
    ]
    expected = [(None, 1, 0, 0, 0, 0, 0), ("S", 3, 60, 1440, 1440, 1440, 1)]
    reports = "county_id report_date province_state received_at", rows
    check("reporting_delay_profile", expected, county_daily=reports)


def test_growth_trend_fit(check):
    rows = [("A", day(0), 77), ("A", day(3), None), ("A", day(6), 0), ("A", day(31), 5)]
    rows += [("A", day(n), 3 * 2**n) for n in (0, 1, 2, 4, 5, 8, 9)]
    reports = "country report_date new_cases", rows
    check("growth_trend_fit", [("A", day(0), 7, 2.0, 3.0)], country_daily=reports)
