"""Tests for ingestion output, idempotent replays and out-of-order batches."""

from datetime import date

import pytest

from epitally.ingest.commands import publish_figures, refresh_figures
from epitally.ingest.country_panel import CountryPanel, monthly_batches
from epitally.ingest.county_panel import CorrectedCountyPanel
from epitally.ingest.refresh import DailyCountyDataset
from epitally.ingest.validation import validate_snapshots
from epitally.sources.schemas import COUNTRY_DAILY, COUNTY_DAILY, COUNTY_REVISIONS
from tests.build import day, hour, lines, table
from tests.compare import collect_sorted_rows, count_written_rows

# Synthetic test data: one valid line and one for each validation failure.
INPUT_CSV = """DEATHS,Country/Region,date,Confirmed
1,"A, ""B"" C",2024-04-10,30
1,"Open,2024-04-10,30
1,A,2024-02-30,30
1,,2024-04-10,30
-1,A,2024-04-11,30
"""


def test_invalid_line_is_quarantined_once_with_all_failed_rules(spark, tmp_path):
    # Synthetic test data: deliberately corrupted snapshot lines.
    max_long = 2**63 - 1
    prefixes = [
        'A"x,6,1,2,3',
        "A,6,1,2,3",
        "A,,n/a,-1,3",
        f"B,1,{max_long},{max_long},3",
        ",6,1,2,3",
    ]
    snapshot = lines(
        spark, {"a.csv": ["header", *(prefix + "," * 10 for prefix in prefixes)]}
    )
    assert validate_snapshots(spark, snapshot, str(tmp_path)).count() == 7
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "line_no", "broken_rules"
    ) == [
        (2, ["malformed"]),
        (4, ["repeated_country", "missing_count", "bad_count", "negative_count"]),
        (5, ["unbalanced"]),
        (6, ["no_country"]),
    ]


def test_country_batches_can_be_replayed_in_any_order(spark, tmp_path):
    rows = [
        ("A", day(0), hour(30), 10),
        ("A", day(1), hour(743.999), 20),
        ("A", day(0), hour(744), None),
        (None, day(0), hour(744), 7),
    ]
    reports = table(
        spark, COUNTRY_DAILY, "country report_date received_at confirmed", rows
    )
    january, february = monthly_batches(reports)
    assert (january[0], january[1].count()) == ("2024-01", 2)
    panel = CountryPanel(spark, str(tmp_path))
    for name, batch in (february, january, february):
        panel.load(name, batch)
    assert collect_sorted_rows(panel.current(), "report_date", "confirmed") == [
        (day(0), None),
        (day(1), 20),
    ]
    assert collect_sorted_rows(panel.rejected(), "batch", "confirmed") == [
        ("2024-02", 7)
    ]


def test_revisions_apply_regardless_of_report_arrival_order(spark, tmp_path):
    rows = [(1, day(offset), 100, 10) for offset in range(3)]
    reports = table(spark, COUNTY_DAILY, "county_id report_date confirmed deaths", rows)
    columns = "revision_id county_id report_date change_kind confirmed deaths issued_at"
    first_batch = [
        (1, 1, day(0), "set", 1, 1, hour(1)),
        (2, 1, day(1), "WITHDRAW", None, None, hour(1)),
    ]
    second_batch = [
        (3, 1, day(0), "set", 70, None, hour(2)),
        (4, 1, day(5), "Set", None, 2, hour(2)),
        *[(5, 1, day(2), "review", 0, 0, hour(2))] * 2,
    ]
    panel = CorrectedCountyPanel(spark, str(tmp_path))
    panel.apply_revisions(table(spark, COUNTY_REVISIONS, columns, first_batch))
    panel.load_reports(reports)
    for _ in range(2):
        panel.apply_revisions(table(spark, COUNTY_REVISIONS, columns, second_batch))
    assert collect_sorted_rows(panel.current()) == [
        (1, day(0), 70, 10, "updated", 3),
        (1, day(2), 100, 10, "kept", None),
        (1, day(5), None, 2, "inserted", 4),
    ]
    assert collect_sorted_rows(panel.quarantine.read(), "revision_id") == [(5,)]


def test_upsert_of_one_late_row_writes_only_one_row(spark, small_tables, tmp_path):
    country_panel = CountryPanel(spark, str(tmp_path / "countries"))
    country_panel.load("history", COUNTRY_DAILY.load(spark, small_tables))
    late_df = table(spark, COUNTRY_DAILY, "country report_date", [("A", day(0))])
    assert (
        count_written_rows(tmp_path, lambda: country_panel.load("late", late_df)) == 1
    )

    county_panel = CorrectedCountyPanel(spark, str(tmp_path / "counties"))
    county_panel.load_reports(COUNTY_DAILY.load(spark, small_tables))
    late_df = table(
        spark,
        COUNTY_REVISIONS,
        "county_id report_date change_kind",
        [(1, day(0), "set")],
    )
    assert (
        count_written_rows(tmp_path, lambda: county_panel.apply_revisions(late_df)) == 1
    )


def test_refresh_rewrites_only_affected_date_partitions(spark, tmp_path):
    columns = "report_id county_id report_date received_at confirmed"
    initial_rows = [(1, 1, day(0), hour(30), 5), (2, 1, day(1), hour(50), 6)]
    late_rows = [
        (3, 1, day(1), hour(90), 7),
        (4, 2, day(1), hour(90), 1),
        (5, 1, day(2), hour(90), 8),
    ]
    dataset = DailyCountyDataset(spark, str(tmp_path / "days"))
    dataset.publish(table(spark, COUNTY_DAILY, columns, initial_rows))

    def get_first_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("days/*=2024-01-01/*")
        }

    initial_mtimes = get_first_partition_mtimes()
    assert collect_sorted_rows(
        dataset.refresh(table(spark, COUNTY_DAILY, columns, late_rows))
    ) == [
        (day(0), 1, 1, 0, 5, False),
        (day(1), 1, 2, 1, 8, True),
        (day(2), 0, 1, 0, 8, True),
    ]
    dataset.publish(table(spark, COUNTY_DAILY, columns, late_rows))
    assert initial_mtimes and get_first_partition_mtimes() == initial_mtimes
    stored = spark.read.parquet(str(tmp_path / "days"))
    assert collect_sorted_rows(stored, "report_id") == list(zip([1, 3, 4, 5]))
