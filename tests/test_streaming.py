"""Tests for streaming jobs: state across micro-batches, failure recovery and out-of-order data."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnull, lit, rand

from epitally.catalog import equivalent_sql, named_queries
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_PROFILE,
    COUNTY_DAILY,
    COUNTY_REVISIONS,
)
from epitally.streaming import matching, queries
from epitally.streaming.alerts import SilenceAlerts, SpikeAlerts
from epitally.streaming.base import StreamJob
from epitally.streaming.boards import ContinentWindows, GlobalFatalityBoard, StateBoard
from epitally.streaming.feeds import backfill, replay, watch_table, watch_text
from epitally.streaming.intake import ReportIngest, SnapshotUpsert
from epitally.streaming.matching import RevisionMatch
from tests.build import day, hour, table
from tests.compare import (
    query_duckdb,
    assert_same_table,
    spy_on,
    collect_sorted_rows,
    count_shuffled_rows,
    count_written_rows,
)

STREAMING_QUERIES = {
    name: q for name, q in named_queries().items() if q.__module__ == queries.__name__
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to a table's input directory and returns its stream."""

    def append_and_read_stream(table_def, columns="", rows=()):
        input_dir = str(tmp_path / table_def.name)
        table(spark, table_def, columns, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        return watch_table(spark, input_dir, table_def)

    return append_and_read_stream


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr("epitally.sources.logs.COMPACT_FROM_RUNS", 3)
    failures = []

    def replay_with_failures(job, data_dir):
        feeds = [
            (table_def.load(spark, data_dir), table_def.arrival)
            for table_def in job.inputs
        ]
        original_process = job.process

        def process_and_inject_failure(batch_df, batch_id):
            original_process(batch_df, batch_id)
            if batch_id == 1 + 2 * len(failures):
                raise OSError("stopped")

        def restart_on_failure(*streams):
            try:
                StreamJob.catch_up(job, *streams)
            except StreamingQueryException as error:
                failures.append(str(error))
                StreamJob.catch_up(job, *streams)

        job.process, job.catch_up = process_and_inject_failure, restart_on_failure
        if not isinstance(job, SpikeAlerts):
            feeds = [(df.withColumn("lot", rand(1)), "lot") for df, _ in feeds]
        return replay(job, feeds, deliveries=4)

    monkeypatch.setattr(queries, "backfill", replay_with_failures)
    actual = STREAMING_QUERIES[name](spark, awkward_tables).toArrow()
    assert len(failures) == 2 and all("stopped" in failure for failure in failures)
    assert_same_table(
        actual, query_duckdb(awkward_tables, equivalent_sql(STREAMING_QUERIES[name]))
    )


@pytest.mark.parametrize(
    "job_type",
    [
        SnapshotUpsert,
        ReportIngest,
        GlobalFatalityBoard,
        ContinentWindows,
        StateBoard,
        SpikeAlerts,
        SilenceAlerts,
        RevisionMatch,
    ],
)
def test_single_row_batch_after_bulk_load_has_low_write_amplification(
    spark, tmp_path, job_type
):
    def generate_df(table_def, id_range):
        """Generate rows for 3,000 locations on one report date, with updates 100 hours apart."""
        exprs = {
            "bigint": "id",
            "double": "0",
            "date": "date'2024-01-01'",
            "string": "id % 3000",
            "timestamp": "timestamp_seconds(least(id div 3000, 1) * 360000 + id)",
            "county_id": "id % 3000",
            "line_text": "concat(id % 3000, repeat(',1', 14))",
        }
        cast = "CAST({} AS {field.data_type}) AS {field.name}".format
        columns = (
            cast(exprs.get(f.name, exprs[f.data_type]), field=f)
            for f in table_def.fields
        )
        return spark.range(*id_range).selectExpr(*columns)

    static_dfs = [
        generate_df(COUNTRY_PROFILE, (0, 3000)).withColumn("continent", lit("North"))
    ]
    job = job_type(
        spark, str(tmp_path / "job"), *static_dfs * (job_type is ContinentWindows)
    )

    def ingest(*id_range):
        for table_def in job.inputs:
            generate_df(table_def, id_range).write.mode("append").parquet(
                str(tmp_path / table_def.name)
            )
        job.catch_up(
            *(watch_table(spark, str(tmp_path / t.name), t) for t in job.inputs)
        )

    assert count_written_rows(tmp_path / "job", lambda: ingest(0, 6000)) >= 3000
    assert 0 < count_written_rows(tmp_path / "job", lambda: ingest(6000, 6001)) <= 10


def test_backfill_streams_multi_file_table_in_place(spark, awkward_tables, tmp_path):
    for table_def in (COUNTY_DAILY, COUNTY_REVISIONS):
        df = table_def.load(spark, awkward_tables).repartition(6)
        df.write.parquet(table_def.location(str(tmp_path)))
    actual = backfill(RevisionMatch(spark, str(tmp_path / "job")), str(tmp_path))
    batch_logs = list((tmp_path / "job" / "checkpoint" / "sources" / "1").glob("[0-9]"))
    assert len(batch_logs) == 3 and all(
        str(tmp_path) in log.read_text() for log in batch_logs
    )
    expected = query_duckdb(
        awkward_tables, equivalent_sql(queries.stream_revision_match)
    )
    assert_same_table(actual.toArrow(), expected)


def test_late_snapshot_does_not_overwrite_newer_records(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    empty_fields = "," * 10
    input_dir.mkdir()
    job = SnapshotUpsert(spark, str(tmp_path / "job"))
    # Synthetic test data: snapshots with a deliberately invalid field and a truncated line.
    (input_dir / "week_2.csv").write_text(
        f"header\nA,20,n/a,,1{empty_fields}\ntoo,short\n"
    )
    job.catch_up(watch_text(spark, str(input_dir)))
    (input_dir / "week_1.csv").write_text(
        f"header\nA,10,1,1,1{empty_fields}\n\nB,5,1,2,2{empty_fields}\n"
    )
    os.utime(input_dir / "week_1.csv", (hour(0).timestamp(),) * 2)
    job.catch_up(watch_text(spark, str(input_dir)))
    actual = collect_sorted_rows(job.result().drop("file_name"))
    assert actual == [("A", 20, 0, 0, 1, 2), ("B", 5, 1, 2, 2, 4)]
    assert collect_sorted_rows(job.quarantine.read(), "line_no", "line_text") == [
        (3, "too,short")
    ]


def test_report_is_late_after_seventh_day(spark, tmp_path, deliver):
    job = ReportIngest(spark, str(tmp_path / "job"))
    rows = [(day(0), hour(191.999), 5), (day(0), hour(192), 7)]
    job.catch_up(deliver(COUNTY_DAILY, "report_date received_at confirmed", rows))
    assert collect_sorted_rows(job.result()) == [(day(0), 1, 1, 5)]
    assert job.timely.read().columns == COUNTY_DAILY.columns


def test_restatement_retracts_previous_values(spark, tmp_path, deliver):
    job = GlobalFatalityBoard(spark, str(tmp_path / "job"))
    columns = "country report_date received_at confirmed deaths"
    assert job.result().count() == 0
    job.catch_up(deliver(COUNTRY_DAILY, columns, [("A", day(0), hour(30), 32, 1)]))
    assert collect_sorted_rows(job.result()) == [(day(0), 1, 32, 1, 3.13)]
    job.catch_up(deliver(COUNTRY_DAILY, columns, [("A", day(0), hour(9000), 40, None)]))
    assert collect_sorted_rows(job.result()) == [(day(0), 1, 40, None, None)]


def test_reassigned_county_is_removed_from_previous_state(spark, tmp_path, deliver):
    job = StateBoard(spark, str(tmp_path / "job"))
    columns = "county_id report_date province_state confirmed"
    job.catch_up(deliver(COUNTY_DAILY, columns, [(1, day(1), "Old", 5)]))
    assert collect_sorted_rows(job.result(), "province_state", "confirmed") == [
        ("Old", 5)
    ]
    job.catch_up(
        deliver(COUNTY_DAILY, columns, [(1, day(2), "New", 6), (1, day(0), "Old", 9)])
    )
    assert collect_sorted_rows(job.result(), "province_state", "confirmed") == [
        ("New", 6)
    ]


def test_duplicate_reports_do_not_duplicate_spike_alerts(spark, tmp_path, deliver):
    job = SpikeAlerts(spark, str(tmp_path / "job"))
    rows = [("A", day(n), hour(n), 90 if n in (10, 45) else n % 2) for n in range(50)]
    for _ in range(2):
        job.catch_up(
            deliver(COUNTRY_DAILY, "country report_date received_at new_cases", rows)
        )
    assert collect_sorted_rows(job.result(), "report_id", "history_count") == [
        (10, 10),
        (45, 28),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "report_id") == list(
        zip(range(22))
    )


def test_silence_alert_stays_open_until_reporting_resumes(spark, tmp_path, deliver):
    job = SilenceAlerts(spark, str(tmp_path / "job"))

    def ingest_and_get_alerts(*rows):
        job.catch_up(deliver(COUNTY_DAILY, "county_id received_at", rows))
        return collect_sorted_rows(
            job.result().select("county_id", isnull("resumed_at"))
        )

    assert ingest_and_get_alerts((1, hour(0)), (2, hour(72))) == []
    assert ingest_and_get_alerts((2, hour(73))) == [(1, True)]
    assert ingest_and_get_alerts((1, hour(80))) == [(1, False)]


def test_late_report_is_matched_to_its_revision(spark, tmp_path, deliver):
    job = RevisionMatch(spark, str(tmp_path / "job"))
    columns = "revision_id county_id report_date issued_at confirmed"
    revisions_df = deliver(COUNTY_REVISIONS, columns, [(7, 1, day(0), hour(400), 50)])
    job.catch_up(revisions_df, deliver(COUNTY_DAILY))
    assert collect_sorted_rows(job.result(), "revision_id", "confirmed_change") == [
        (7, None)
    ]
    rows = [
        (1, day(0), hour(offset), 20 + i)
        for i, offset in enumerate([63.9, 64, 400, 400.1])
    ]
    reports_df = deliver(
        COUNTY_DAILY, "county_id report_date received_at confirmed", rows
    )
    job.catch_up(revisions_df, reports_df)
    assert collect_sorted_rows(job.result(), "revision_id", "confirmed_change") == [
        (7, 28),
        (7, 29),
    ]


def test_reports_without_revisions_are_not_shuffled(
    spark, tmp_path, deliver, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    join_calls = spy_on(monkeypatch, matching, "lookup_join")
    job = RevisionMatch(spark, str(tmp_path / "job"))
    revisions = [(n, 100 * n, day(0), hour(1)) for n in range(20)]
    job.catch_up(
        deliver(
            COUNTY_REVISIONS, "revision_id county_id report_date issued_at", revisions
        ),
        deliver(
            COUNTY_DAILY, "county_id report_date", [(n, day(0)) for n in range(2000)]
        ),
    )
    assert collect_sorted_rows(job.result(), "revision_id", "report_id") == [
        (n, 100 * n) for n in range(20)
    ]
    ((_, joined_df),) = join_calls
    assert 20 <= count_shuffled_rows(joined_df) < 200
