"""Tests for publishing jobs: results from CSV inputs and Parquet output encoding."""

import re

import pyarrow.parquet as pq
import pytest
from epitally.jobs import profile_join
from epitally.sources.csv_files import write_csv
from epitally.sources.parquet import publish
from epitally.sources.schemas import COUNTRY_DAILY, SNAPSHOT_LINES
from tests.awkward import write_table
from tests.compare import collect_sorted_rows, get_parquet_mtimes

PANEL_CSV = """Date,Country/Region,Confirmed,Deaths,Recovered,WHO Region
2021-01-30,Alpha,2000,101,8,Far Coast
2021-01-31,Alpha,4000,100,9,Far Coast
2021-01-31,Beta,10,9,0,Basin
"""
PROFILE_CSV = """Country/Region,Continent,Population,TotalCases,TotalDeaths,ActiveCases,WHO Region
Alpha,North,5000,10,1,2,FarCoast
"""


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "panel.csv").write_text(PANEL_CSV)
    (tmp_path / "profile.csv").write_text(PROFILE_CSV)
    return str(tmp_path / "panel.csv"), str(tmp_path / "profile.csv")


def test_profile_join_keeps_both_columns_on_name_collision(spark, raw, tmp_path):
    output = profile_join.run(spark, *raw, str(tmp_path / "out"))
    regions = collect_sorted_rows(output.result, "who_region", "profile_who_region")
    assert regions == [("Far Coast", "FarCoast")] * 2
    assert collect_sorted_rows(output.reports["case_days"]) == [
        ("Alpha", 6000, 2),
        ("Beta", 10, 1),
    ]
    assert output.reports["population_join"].columns[-1] == "population"


def test_high_cardinality_names_are_dictionary_encoded(spark, tmp_path):
    panel = spark.range(0, 300_000, 1, 1).selectExpr(
        "md5(string(id % 30000)) AS country"
    )
    publish(spark, str(tmp_path), {"panel": panel})
    (part_file,) = get_parquet_mtimes(tmp_path)
    assert pq.read_metadata(part_file).row_group(0).column(0).has_dictionary_page
    assert part_file.stat().st_size < 5 * 300_000
