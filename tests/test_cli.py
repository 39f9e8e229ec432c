"""End-to-end CLI tests covering argument parsing, console output and persisted results."""

import re

import pytest

from epitally import cli
from epitally.sources.schemas import COUNTY_DAILY, COUNTY_PROFILE
from tests.build import day, table
from tests.compare import collect_sorted_rows


@pytest.fixture
def counties(tmp_path):
    path = tmp_path / "counties.csv"
    path.write_text("Province_State,Confirmed,Deaths\nOhm,30,2\nOhm,12,\nVolt,5,1\n")
    return str(path)


@pytest.mark.parametrize("command", ["job", "stream", "query"])
def test_help_lists_choices(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert "state" in capsys.readouterr().out


def test_job_writes_and_prints_reports(spark, counties, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "job",
            "state-drilldown",
            "--county-daily",
            counties,
            "--analytics",
            output_dir,
        ]
    )
    assert "1.33" in capsys.readouterr().out
    stored_df = spark.read.parquet(f"{output_dir}/state_level_aggregation")
    assert collect_sorted_rows(stored_df) == [("Ohm", 42, 2), ("Volt", 5, 1)]


def test_missing_column_exits_with_error_message(spark, counties, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "job",
                "load-county-reports",
                "--county-daily",
                counties,
                "--table",
                output_dir,
            ]
        )
    assert exc_info.value.code == 1 and "county_id" in capsys.readouterr().err


def test_sql_and_preview_commands(spark, counties, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "sql",
            "SELECT sum(deaths) AS n FROM c",
            "--view",
            f"c={counties}",
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [(3,)]
    cli.main(["preview", counties, "--rows", "1"])
    assert "Province_State" in capsys.readouterr().out


def test_stream_processes_available_input_files(spark, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    columns = "county_id report_date province_state confirmed"
    table(spark, COUNTY_DAILY, columns, [(1, day(0), "Ohm", 4711)]).write.parquet(
        input_dir
    )
    cli.main(
        ["stream", "state-board", "--county-daily", input_dir, "--location", job_dir]
    )
    assert "4711" in capsys.readouterr().out


def test_persists_models_and_summaries_for_later_commands(
    spark, tiny_tables, tmp_path, capsys
):
    daily_args = "--county-daily", COUNTY_DAILY.location(tiny_tables)
    profile_args = "--county-profile", COUNTY_PROFILE.location(tiny_tables)
    model_args = ("--models", str(tmp_path))
    summary_args = ("--summaries", str(tmp_path))
    with pytest.raises(SystemExit):
        cli.main(
            ["job", "forecast-coming-week", *daily_args, *profile_args, *model_args]
        )
    cli.main(
        [
            "job",
            "train-case-forecast",
            *daily_args,
            "--cutoff",
            "2024-03-04",
            *model_args,
        ]
    )
    cli.main(
        [
            "job",
            "train-surge-warning",
            *daily_args,
            *profile_args,
            "--cutoff",
            "2024-03-04",
            *model_args,
        ]
    )
    cli.main(["job", "summarize-counties", *daily_args, *summary_args])
    assert "no model at" in capsys.readouterr().err
    assert "roc_area" in (tmp_path / "surge_model_scores.json").read_text()
    cli.main(["job", "forecast-coming-week", *daily_args, *profile_args, *model_args])
    assert "2024-04-08" in capsys.readouterr().out
    cli.main(["job", "count-affected-counties", *summary_args])
    assert "county_estimate" in capsys.readouterr().out
