"""Run each ingestion job on the tables in a data directory, writing to a scratch directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.ingest.country_panel import CountryPanel, monthly_batches
from epitally.ingest.county_panel import CorrectedCountyPanel
from epitally.ingest.refresh import DailyCountyDataset
from epitally.ingest.validation import validate_snapshots
from epitally.sources.files import join_path
from epitally.sources.schemas import (
    COUNTRY_DAILY,
    COUNTY_DAILY,
    COUNTY_REVISIONS,
    PANEL_LINES,
    SNAPSHOT_LINES,
)
from epitally.workspace import make_scratch_folder

FIRST_PUBLISHED_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)


def snapshot_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid snapshot lines and return one row per line and failed rule."""
    quarantine_path = join_path(make_scratch_folder(spark, "validation"), "quarantine")
    return validate_snapshots(
        spark, SNAPSHOT_LINES.load(spark, data_dir), quarantine_path
    )


def country_panel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert country reports in monthly batches and return the resulting panel."""
    panel = CountryPanel(spark, make_scratch_folder(spark, "country-panel"))
    for batch_name, batch_df in monthly_batches(COUNTRY_DAILY.load(spark, data_dir)):
        panel.load(batch_name, batch_df)
    return panel.current()


def county_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load county reports, merge official revisions and return the non-withdrawn rows."""
    panel = CorrectedCountyPanel(spark, make_scratch_folder(spark, "county-panel"))
    panel.load_reports(COUNTY_DAILY.load(spark, data_dir))
    panel.apply_revisions(COUNTY_REVISIONS.load(spark, data_dir))
    return panel.current()


def late_partition_refresh(
    spark: SparkSession, data_dir: str, published_at: datetime = FIRST_PUBLISHED_AT
) -> DataFrame:
    """Publish county reports received before a cutoff, upsert the rest and summarize changes."""
    dataset = DailyCountyDataset(
        spark, join_path(make_scratch_folder(spark, "county-days"), "reports")
    )
    reports_df = COUNTY_DAILY.load(spark, data_dir)
    is_before_cutoff = col("received_at") < published_at
    dataset.publish(reports_df.filter(is_before_cutoff))
    return dataset.refresh(reports_df.filter(~is_before_cutoff))
