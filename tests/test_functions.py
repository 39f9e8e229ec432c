"""Edge case tests for column expressions."""

import csv
import io
from datetime import date
from statistics import NormalDist

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size, struct

from epitally.functions.dates import minutes_after_day, utc_date, week_start
from epitally.functions.intervals import normal_cdf
from epitally.functions.names import normalize_name
from epitally.functions.rates import exact_sum, percent, fast_round
from epitally.functions.text import csv_fields, is_well_quoted, parse
from tests.build import day, create_df, hour


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in create_df(spark, schema, rows).select(expression).collect()
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_percent_rounds_half_away_from_zero_and_divides_safely(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rows = [(1, 32), (-1, 32), (23, 4000), (5, 0), (None, 3), (3, None), (7, 2)]
    result = evaluate(spark, "a long, b long", rows, percent("a", "b"))
    assert result == [3.13, -3.13, 0.58, None, None, None, 350.0]


@pytest.mark.parametrize("places", [2, 4])
def test_fast_round_matches_builtin_round(spark, places):
    ratios = spark.range(400_000).selectExpr(
        "(id % 401 - 200) / (id div 401 * 4 + 4) * 100 AS x"
    )
    extremes = [
        -1e-9,
        1e-320,
        1e9 + 0.005,
        123456789012345.67,
        1e308,
        float("inf"),
        float("nan"),
    ]
    df = ratios.union(create_df(spark, "x double", zip([None, *extremes])))
    actual = fast_round(col("x"), places)
    expected = F.round("x", places)
    assert df.filter(
        ~actual.cast("string").eqNullSafe(expected.cast("string"))
    ).isEmpty()


def test_normal_cdf_approximates_exact_values(spark):
    z_scores = [-1e6, *(step / 10 for step in range(-60, 61)), 1e6]
    result = evaluate(spark, "z double", zip(z_scores), normal_cdf(col("z")))
    assert result == pytest.approx(list(map(NormalDist().cdf, z_scores)), abs=1.5e-4)


def test_exact_sum_does_not_overflow(spark):
    max_long = 2**63 - 1
    assert evaluate(spark, "a long", [(max_long,)], exact_sum("a", "a", "a")) == [
        3 * max_long
    ]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "bigint",
            {"+12": 12, "-0012": -12, str(-(2**63)): -(2**63), str(2**63): None},
        ),
        (
            "bigint",
            dict.fromkeys([" 12", "12 ", "12\n", "12.0", "1,234", "١٢", "-", ""]),
        ),
        ("double", {"1.5": 1.5, ".5": 0.5, "7.": 7.0, "-1e3": -1000.0, "9" * 20: 1e20}),
        (
            "double",
            dict.fromkeys(["inf", "NaN", "Infinity", "1d", "0x10", " 1", ".", "1e"]),
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "2024-02-30": None, "2024-2-3": None},
        ),
        ("date", dict.fromkeys(["04/12/24", "2024", "2024-02-03 ", "0000-01-01"])),
    ],
)
def test_parse_accepts_only_strict_formats(spark, data_type, expected):
    result = evaluate(spark, "t string", zip(expected), parse(col("t"), data_type))
    assert dict(zip(expected, result)) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a é,"\\'), min_size=1), min_size=20))
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    line = col("line")
    expression = struct(csv_fields(line), is_well_quoted(line))
    result = evaluate(
        spark, "line string", zip(buffer.getvalue().splitlines()), expression
    )
    assert result == [(record, True) for record in records]


def test_malformed_quoting_is_detected(spark):
    # Synthetic test data: deliberately corrupted lines.
    malformed_lines = ['"open,1', 'a"b,1', '"a"b,1', ' "a",1', '"a"",1']
    assert not any(
        evaluate(
            spark, "line string", zip(malformed_lines), is_well_quoted(col("line"))
        )
    )


def test_long_csv_lines_are_parsed_without_truncation(spark):
    text = '"' + 'x"",' * 50_000 + '"' + ",1" * 50_000
    line = col("line")
    expression = struct(
        is_well_quoted(line), size(csv_fields(line)), length(csv_fields(line)[0])
    )
    assert evaluate(spark, "line string", [(text,)], expression) == [
        (True, 50_001, 150_000)
    ]


def test_date_functions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    rows = [(day(6), hour(7 * 24 - 0.001)), (day(7), hour(8 * 24 + 1))]
    expression = struct(week_start("d"), utc_date("t"), minutes_after_day("d", "t"))
    result = evaluate(spark, "d date, t timestamp", rows, expression)
    assert result == [(day(0), day(6), -1), (day(7), day(8), 60)]


def test_normalize_name_keeps_only_alphanumeric_characters(spark):
    names = ["Côte d'Or*", "CÔTE-DOR ", "Ｆｉｊｉ ½", "Йемен", "***", None]
    result = evaluate(spark, "name string", zip(names), normalize_name("name"))
    assert result == ["cotedor", "cotedor", "fiji12", "иемен", "", None]
