"""Path-based entry points for schedulers and the CLI. Each runs a single ingestion step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.ingest.country_panel import CountryPanel
from epitally.ingest.county_panel import CorrectedCountyPanel
from epitally.ingest.figures import PublishedFigures
from epitally.ingest.refresh import DailyCountyDataset
from epitally.sources.inputs import Source, open_lines, open_table
from epitally.sources.schemas import COUNTRY_DAILY, COUNTY_DAILY, COUNTY_REVISIONS

_COUNTRY_REPORTS = COUNTRY_DAILY.needing("report_id", "received_at")
_COUNTY_REPORTS = COUNTY_DAILY.needing(
    "report_id", "received_at", "county_id", "report_date"
)


def upsert_country_reports(
    spark: SparkSession, country_daily: Source, batch_name: str, table: str
) -> DataFrame:
    """Upsert a batch of country reports into the country panel."""
    panel = CountryPanel(spark, table)
    panel.load(batch_name, open_table(spark, country_daily, _COUNTRY_REPORTS))
    return panel.current()


def load_county_reports(
    spark: SparkSession, county_daily: Source, table: str
) -> DataFrame:
    """Upsert county reports into the corrected county panel."""
    panel = CorrectedCountyPanel(spark, table)
    panel.load_reports(open_table(spark, county_daily, _COUNTY_REPORTS))
    return panel.current()


def merge_county_revisions(
    spark: SparkSession, county_revisions: Source, table: str
) -> DataFrame:
    """Merge official revisions into the corrected county panel."""
    panel = CorrectedCountyPanel(spark, table)
    panel.apply_revisions(open_table(spark, county_revisions, COUNTY_REVISIONS))
    return panel.current()


def refresh_county_dates(
    spark: SparkSession, county_daily: Source, dataset: str
) -> DataFrame:
    """Upsert county reports into the dataset, rewriting only the affected date partitions."""
    reports_df = open_table(spark, county_daily, _COUNTY_REPORTS)
    return DailyCountyDataset(spark, dataset).refresh(reports_df)


def publish_figures(
    spark: SparkSession, country_daily: Source, figures: str
) -> DataFrame:
    """Publish the initial daily fatality and recovery metrics, which later deliveries update."""
    published = PublishedFigures(spark, figures)
    published.publish(open_table(spark, country_daily, COUNTRY_DAILY))
    return published.current()


def refresh_figures(spark: SparkSession, deliveries: Source, figures: str) -> DataFrame:
    """Update the published metrics from daily CSV deliveries."""
    published = PublishedFigures(spark, figures)
    published.apply(open_lines(spark, deliveries, with_ids=True))
    return published.current()
