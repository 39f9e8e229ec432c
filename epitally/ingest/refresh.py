"""Date-partitioned county dataset that rewrites only the partitions affected by late reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from epitally.operators.latest import last_arrival
from epitally.sources.schemas import COUNTY_DAILY
from epitally.sources.stored import PartitionedDataset
from epitally.workspace import checkpoint


class DailyCountyDataset:
    """The latest report for each county and date, as a plain Parquet dataset at ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.dataset = PartitionedDataset(
            spark, location, COUNTY_DAILY.ddl, "report_date"
        )

    def publish(self, reports_df: DataFrame) -> None:
        """Upsert ``reports_df``, leaving date partitions with no incoming reports untouched."""
        self.dataset.merge(
            reports_df.select(*COUNTY_DAILY.columns), ["county_id"], last_arrival
        )

    def refresh(self, reports_df: DataFrame) -> DataFrame:
        """Call ``publish`` and return a per-date change summary computed from the stored rows."""
        self.dataset.recover()
        dates = reports_df.select("report_date").distinct().collect()
        is_rewritten = col("report_date").isin([date for (date,) in dates])
        before_df = self.dataset.read()
        counts_df = checkpoint(
            before_df.groupBy("report_date").agg(count("*").alias("rows_before"))
        )
        affected_df = checkpoint(
            before_df.filter(is_rewritten).select("report_date", "report_id")
        )

        self.publish(reports_df)

        after_df = self.dataset.read()
        replaced_counts_df = (
            affected_df.join(after_df.filter(is_rewritten), "report_id", "left_anti")
            .groupBy("report_date")
            .agg(count("*").alias("rows_replaced"))
        )
        return (
            after_df.groupBy("report_date")
            .agg(
                count("*").alias("rows_after"),
                F.sum("confirmed").alias("total_confirmed"),
            )
            .join(counts_df, "report_date", "left")
            .join(replaced_counts_df, "report_date", "left")
            .select(
                "report_date",
                "rows_before",
                "rows_after",
                "rows_replaced",
                "total_confirmed",
            )
            .fillna(0, subset=["rows_before", "rows_replaced"])
            .withColumn("rewritten", is_rewritten)
        )
