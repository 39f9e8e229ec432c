"""Backfill each streaming job from a data directory, writing output to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.sources.schemas import COUNTRY_PROFILE
from epitally.streaming.alerts import SilenceAlerts, SpikeAlerts
from epitally.streaming.boards import ContinentWindows, GlobalFatalityBoard, StateBoard
from epitally.streaming.feeds import backfill
from epitally.streaming.intake import ReportIngest, SnapshotUpsert
from epitally.streaming.matching import RevisionMatch
from epitally.workspace import make_scratch_folder


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each country's counts from the latest snapshot as lines arrive."""
    job = SnapshotUpsert(spark, make_scratch_folder(spark, "snapshot-upsert"))
    return backfill(job, data_dir)


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated county reports, storing late ones separately, and count them by date."""
    job = ReportIngest(spark, make_scratch_folder(spark, "report-ingest"))
    return backfill(job, data_dir)


def stream_global_death_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily global case fatality rate, updating it as restatements arrive."""
    job = GlobalFatalityBoard(spark, make_scratch_folder(spark, "global-fatality"))
    return backfill(job, data_dir)


def stream_continent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new cases per continent over sliding seven-day windows, applying restatements."""
    profile = COUNTRY_PROFILE.load(spark, data_dir)
    job = ContinentWindows(
        spark, make_scratch_folder(spark, "continent-windows"), profile
    )
    return backfill(job, data_dir)


def stream_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current totals per state, updating them as county reports arrive."""
    job = StateBoard(spark, make_scratch_folder(spark, "state-board"))
    return backfill(job, data_dir)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each country report that spikes relative to the previous 28 received."""
    job = SpikeAlerts(spark, make_scratch_folder(spark, "spike-alerts"))
    return backfill(job, data_dir)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each county reporting gap over 72 hours, closing it when reports resume."""
    job = SilenceAlerts(spark, make_scratch_folder(spark, "silence-alerts"))
    return backfill(job, data_dir)


def stream_revision_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each revision to the reports it corrects from the preceding two weeks."""
    job = RevisionMatch(spark, make_scratch_folder(spark, "revision-match"))
    return backfill(job, data_dir)
