"""Persistent county panel with official revisions applied."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from epitally.functions.dates import month_start
from epitally.functions.text import ascii_lower
from epitally.sources import files
from epitally.sources.logs import BatchLog
from epitally.sources.schemas import COUNTY_REVISIONS
from epitally.sources.stored import PartitionedDataset
from epitally.workspace import run_concurrently

# The latest revision for a county and date takes precedence; revision_id breaks ties.
ISSUE_ORDER = ("issued_at", "revision_id")

_COUNTY_DAY_KEY = ("county_id", "report_date")
_REPORT = (
    "struct<received_at timestamp, report_id bigint, confirmed bigint, deaths bigint>"
)
_REVISION = (
    "struct<issued_at timestamp, revision_id bigint, withdraws boolean,"
    " confirmed bigint, deaths bigint>"
)
_SCHEMA = f"county_id bigint, report_date date, report {_REPORT}, revision {_REVISION}"


def withdraws() -> Column:
    """Return true for ``withdraw`` revisions, false for ``set`` and null for any other kind."""
    change_kind = ascii_lower(col("change_kind"))
    return when(change_kind == "withdraw", True).when(change_kind == "set", False)


def _to_panel_rows(df: DataFrame, report: Column, revision: Column) -> DataFrame:
    return df.select(
        "county_id",
        "report_date",
        report.cast(_REPORT).alias("report"),
        revision.cast(_REVISION).alias("revision"),
    )


def _get_latest_records(evidence: DataFrame) -> DataFrame:
    return evidence.groupBy(*_COUNTY_DAY_KEY).agg(
        F.max("report").alias("report"), F.max("revision").alias("revision")
    )


class CorrectedCountyPanel:
    """The corrected counts for each county and date, stored under ``location``.

    Each row holds the latest report and latest revision, and withdrawals are kept as tombstones.
    Merges are therefore idempotent and order-independent, and a late-arriving report can't
    restore a withdrawn row. A merge writes only the keys present in its input.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        table_path = files.join_path(location, "days")
        self.table = BatchLog(
            spark,
            table_path,
            _SCHEMA,
            resolve=_get_latest_records,
            cluster_by="report_date",
        )
        self.quarantine = PartitionedDataset(
            spark,
            files.join_path(location, "quarantine"),
            f"{COUNTY_REVISIONS.ddl}, report_month date",
            "report_month",
        )

    def load_reports(self, county_daily: DataFrame) -> None:
        """Upsert daily county reports."""
        report = struct("received_at", "report_id", "confirmed", "deaths")
        self.table.append(_to_panel_rows(county_daily, report, lit(None)))

    def apply_revisions(self, df: DataFrame) -> None:
        """Merge ``set`` and ``withdraw`` revisions, and quarantine any other kind."""
        is_valid = withdraws().isNotNull()
        revision = struct(*ISSUE_ORDER, withdraws(), "confirmed", "deaths")
        valid_df = _to_panel_rows(df.filter(is_valid), lit(None), revision)
        invalid_df = df.filter(~is_valid).withColumn(
            "report_month", month_start("report_date")
        )
        run_concurrently(
            self.spark,
            {
                "merge": partial(self.table.append, valid_df),
                "quarantine": partial(
                    self.quarantine.append_new, invalid_df, ["revision_id"]
                ),
            },
        )

    def current(self) -> DataFrame:
        """Return non-withdrawn rows, each labeled ``kept``, ``updated`` or ``inserted``."""
        outcome = when(isnull("revision"), "kept").when(isnull("report"), "inserted")
        active_df = self.table.read().filter(
            ~col("revision.withdraws").eqNullSafe(True)
        )
        return active_df.select(
            *_COUNTY_DAY_KEY,
            coalesce("revision.confirmed", "report.confirmed").alias("confirmed"),
            coalesce("revision.deaths", "report.deaths").alias("deaths"),
            outcome.otherwise("updated").alias("outcome"),
            "revision.revision_id",
        )
