"""Persistent table of the latest report for each country and date."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from epitally.functions.dates import month_start, utc_date
from epitally.operators.latest import last_arrival
from epitally.sources import files
from epitally.sources.logs import BatchLog
from epitally.sources.parquet import read_if_present, replace_dataset
from epitally.sources.schemas import COUNTRY_DAILY
from epitally.workspace import run_concurrently


class CountryPanel:
    """The latest report for each country and date, stored under ``location``.

    Loads are idempotent and order-independent. Each batch appends its latest reports without
    rewriting existing files. Use ``table.compact()`` to avoid deduplicating at read time.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.quarantine = files.join_path(location, "quarantine")
        self.table = BatchLog(
            spark,
            files.join_path(location, "current"),
            COUNTRY_DAILY.ddl,
            resolve=partial(last_arrival, keys=["country", "report_date"]),
            cluster_by="report_date",
        )

    def load(self, batch_name: str, reports_df: DataFrame) -> None:
        """Upsert a batch. Reports with a null country are quarantined under ``batch_name``."""
        if not re.fullmatch(r"[\w.-]+", batch_name):
            raise ValueError(f"batch name {batch_name!r} can't name a folder")
        reports_df = reports_df.select(*COUNTRY_DAILY.columns)
        has_country = col("country").isNotNull()
        quarantine_path = files.join_path(self.quarantine, f"batch={batch_name}")
        run_concurrently(
            self.spark,
            {
                "upsert": partial(self.table.append, reports_df.filter(has_country)),
                "quarantine": partial(
                    replace_dataset, reports_df.filter(~has_country), quarantine_path
                ),
            },
        )

    def current(self) -> DataFrame:
        """Return the latest report for each country and date."""
        return self.table.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined reports, with their source batch name in ``batch``."""
        return read_if_present(
            self.spark, self.quarantine, f"{COUNTRY_DAILY.ddl}, batch string"
        )


def monthly_batches(reports_df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Split a backlog into named batches, one per UTC month of arrival, earliest first.

    Each batch is a range filter on ``received_at``, so Parquet can skip other months' row groups.
    """
    arrival = unix_micros("received_at")
    by_month = reports_df.groupBy(month_start(utc_date("received_at")))
    for month, first, last in sorted(
        by_month.agg(F.min(arrival), F.max(arrival)).collect()
    ):
        bounds = (timestamp_micros(lit(micros)) for micros in (first, last))
        yield f"{month:%Y-%m}", reports_df.filter(col("received_at").between(*bounds))
