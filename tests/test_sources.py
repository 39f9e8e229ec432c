"""Tests for readers, writers, stored tables and the shared scratch directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from epitally import workspace
from epitally.catalog import named_queries
from epitally.operators.latest import last_row
from epitally.sources import csv_files
from epitally.sources.inputs import MissingInputError, open_table
from epitally.sources.lines import read_lines, filter_record_lines, restore_files
from epitally.sources.parquet import fan_out, replace_dataset
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_LATEST,
    COUNTY_DAILY,
    GLOBAL_DAILY,
    SNAPSHOT_LINES,
)
from tests.awkward import write_table
from tests.build import day, create_df, lines
from tests.compare import assert_same_table, get_physical_plan, collect_sorted_rows

VERSIONS_SCHEMA = "key long, version long, part int"


def write(path: Path, *text_lines: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(text_lines) + "\n")
    return str(path)


def test_invalid_number_is_string_when_inferred_and_null_when_typed(spark, tmp_path):
    header = ",".join(field.header for field in COUNTRY_LATEST.fields)
    path = write(
        tmp_path / "a.csv", header, "A ,1,,,,,,,,,1.5", "B,4000000000,,,,,,,,,inf"
    )
    columns = "country", "confirmed", "deaths_per_100_recovered"
    typed_df = csv_files.read_typed(spark, path, COUNTRY_LATEST)
    inferred_df = csv_files.read_inferred(spark, path, COUNTRY_LATEST)
    assert collect_sorted_rows(typed_df, *columns) == [
        ("A ", 1, 1.5),
        ("B", 4_000_000_000, None),
    ]
    assert collect_sorted_rows(inferred_df, *columns) == [
        ("A ", 1, "1.5"),
        ("B", 4_000_000_000, "inf"),
    ]


def test_resolves_columns_by_header_and_keeps_extra_columns(spark, tmp_path):
    path = write(
        tmp_path / "a.csv", "DEATHS,No. of beds,Province_State,Confirmed", "2,7,Ohm,30"
    )
    (row,) = open_table(spark, path, COUNTY_DAILY).collect()
    assert (row.province_state, row.confirmed, row.deaths) == ("Ohm", 30, 2)
    assert (row.county_id, row.no_of_beds) == (None, "7")


def test_missing_inputs_and_columns_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no files"):
        open_table(spark, str(tmp_path / "absent"), GLOBAL_DAILY)
    with pytest.raises(MissingInputError, match="deaths, new_cases"):
        open_table(spark, write(tmp_path / "a.csv", "Date,Confirmed"), GLOBAL_DAILY)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    write(tmp_path / "a.csv", "Province_State,Confirmed,Deaths", "Ohm,30,2")
    write(tmp_path / "b.csv", "Province_State,Deaths,Confirmed", "Ohm,2,30")
    with pytest.raises((PySparkException, Py4JJavaError)):
        open_table(spark, str(tmp_path), COUNTY_DAILY).collect()


@pytest.mark.parametrize(
    "declared", [COUNTRY_DAILY, COUNTRY_LATEST], ids=lambda table: table.name
)
def test_csv_export_round_trips(spark, tmp_path, awkward_tables, declared):
    source_df = declared.load(spark, awkward_tables)
    path = str(tmp_path / "export")
    csv_files.write_csv(source_df, path, declared)
    reloaded_df = open_table(spark, path, declared)
    assert_same_table(reloaded_df.toArrow(), source_df.toArrow())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_only_multiline_csv_files_are_read_unsplit(
    spark, tmp_path, configure, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    records_by_file = {
        "plain.csv": ['"Ohm",1,0'] * 1000,
        "odd.csv": ['"Two\n2,lines",2,0', '"",3,0', ",4,0"],
    }
    for name, rows in records_by_file.items():
        (tmp_path / name).write_text(
            line_end.join(["Province_State,Confirmed,Deaths", *rows, ""])
        )
    rows = open_table(spark, str(tmp_path), COUNTY_DAILY).withColumn(
        "task", spark_partition_id()
    )
    actual = collect_sorted_rows(
        rows.filter("confirmed > 1"), "province_state", "confirmed", "deaths"
    )
    assert (
        actual == [(None, 4, 0), ("", 3, 0), ("Two\n2,lines", 2, 0)]
        and rows.count() == 1003
    )
    assert len(set(collect_sorted_rows(rows.filter("confirmed = 1"), "task"))) >= 5


@pytest.mark.parametrize("times", [1, 2])
def test_rejects_unterminated_quote(spark, tmp_path, times):
    # Synthetic test data: deliberately malformed records and a valid mid-field quote.
    header = "Province_State,Confirmed,Deaths"
    records = ['"Ohm,1,0', "Volt,2,0"] * times
    with pytest.raises(csv_files.BrokenRecordError, match="a.csv"):
        open_table(spark, write(tmp_path / "a.csv", header, *records), COUNTY_DAILY)
    valid_df = open_table(
        spark, write(tmp_path / "b.csv", header, 'O"hm,1,0'), COUNTY_DAILY
    )
    assert collect_sorted_rows(valid_df, "province_state") == [('O"hm',)]


@pytest.mark.parametrize(
    ("query", "counts"),
    [
        ("snapshot_csv_read", [None, None, None, "Confirmed", "Confirmed", "7"]),
    ],
)
def test_every_snapshot_record_line_produces_a_row(spark, tmp_path, query, counts):
    # Synthetic test data: lines that CSV parsers skip or reject.
    header = "Country/Region,Confirmed"
    raw_lines = [
        header,
        "\t",
        "",
        "   ",
        " \t ",
        "\x01",
        header,
        header,
        "Wide" + ",7" * 21_000,
    ]
    name = "_" + "n" * 300 + "/*.csv"
    rows = [
        dict(file_name=name, line_no=n, line_text=text)
        for n, text in enumerate(raw_lines, 1)
    ]
    write_table(tmp_path, SNAPSHOT_LINES, rows)
    actual = collect_sorted_rows(
        named_queries()[query](spark, str(tmp_path)), "country", "confirmed"
    )
    assert actual == list(
        zip(["\x01", "\t", " \t ", *["Country/Region"] * 2, "Wide"], counts)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    write(tmp_path / "long.txt", *map(str, range(1, 1001)))
    write(tmp_path / "short.txt", "1", "2")
    actual = collect_sorted_rows(
        read_lines(spark, str(tmp_path)), "line_no", "line_text"
    )
    assert actual == sorted(
        (line_no, str(line_no)) for line_no in [*range(1, 1001), 1, 2]
    )


def test_detects_headers_without_line_numbers(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    write(tmp_path / "long.txt", "5", *"0123456789" * 200)
    write(tmp_path / "short.txt", "7", "5", "7")
    records_df = filter_record_lines(read_lines(spark, str(tmp_path), numbered=False))
    counts = dict(collect_sorted_rows(records_df.groupBy("line_text").count()))
    assert counts == {**dict.fromkeys("0123456789", 200), "5": 1}


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    unrelated_file = Path(write(tmp_path / "notes.txt", "keep"))
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_dataset(spark.range(1), str(tmp_path))
    assert list(tmp_path.iterdir()) == [unrelated_file]


@pytest.mark.parametrize("name", ["a.txt", "notes.txt", "q.csv", "zebra"])
def test_detects_unrelated_file_among_many_part_files(spark, tmp_path, name):
    for i in range(400):
        (tmp_path / (name if i == 200 else f"part-{i:05}")).touch()
    with pytest.raises(FileExistsError, match=name):
        replace_dataset(spark.range(1), str(tmp_path))


def test_restores_large_file_as_part_files_with_headers(spark, tmp_path, as_if_huge):
    archive_df = lines(spark, {"a.csv": ["n", *"123456789"], "blank.csv": ["", "0"]})
    output_dir = restore_files(archive_df, str(tmp_path / "raw"))
    parts = sorted(
        path.read_text().split() for path in Path(output_dir).glob("*/part-*")
    )
    assert parts == [["0"], ["n", *"12"], ["n", *"3456"], ["n", *"789"]]
    records_df = csv_files.read_by_position(spark, output_dir, COUNTRY_LATEST)
    assert collect_sorted_rows(records_df, "country") == list(zip("0123456789"))


def test_partitioned_dataset_has_one_file_per_date_and_is_pruned(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    output_dir = str(tmp_path / "days")
    replace_dataset(create_df(spark, "d date, n long", [(day(9), 0)]), output_dir, "d")
    source_df = create_df(spark, "d date, n long", [(day(n % 3), n) for n in range(60)])
    stored_df = replace_dataset(source_df, output_dir, "d")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(source_df)
    assert len(list(Path(output_dir).glob("*/*.parquet"))) == 3
    assert "PartitionFilters: [isnotnull(d" in get_physical_plan(
        stored_df.filter(col("d") == day(1))
    )


def test_fan_out_reuses_cached_source_and_unpersists_it(spark, tmp_path):
    source_df, plans = spark.range(10), []

    def build_report(df):
        plans.append(get_physical_plan(df.filter("id > 6")))
        return df.filter("id > 6")

    datasets = fan_out(source_df, str(tmp_path), {"a": build_report, "b": build_report})
    assert all("InMemoryTableScan" in plan for plan in plans)
    assert not source_df.storageLevel.useMemory
    assert [df.count() for df in datasets.values()] == [3, 3]


def upsert(target, *rows):
    target.merge(
        create_df(target.spark, VERSIONS_SCHEMA, rows),
        ["key"],
        partial(last_row, order=["version"]),
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_root_falls_back_to_warehouse_dir_in_local_mode(spark, tmp_path):
    paths = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: paths[-1],
        setCheckpointDir=paths.append,
        master="local[2]",
    )
    conf = {"spark.sql.warehouse.dir": f"file:{tmp_path}"}
    session = SimpleNamespace(
        sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert workspace.get_shared_root(session) == f"file:{next(tmp_path.iterdir())}"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.make_scratch_folder(spark, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())
