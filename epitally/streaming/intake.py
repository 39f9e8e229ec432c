"""Streaming ingestion of snapshots and county reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit

from epitally.functions.dates import month_start, utc_date
from epitally.ingest.validation import split_snapshot_lines
from epitally.operators.latest import ARRIVAL_ORDER, last_row
from epitally.plans.snapshot import CORE_COUNTS, fill_null_counts
from epitally.sources.lines import LINE_COLUMNS, LINE_KEY, number_lines
from epitally.sources.logs import BatchLog
from epitally.sources.schemas import COUNTY_DAILY, SNAPSHOT_LINES
from epitally.sources.stored import PartitionedDataset
from epitally.streaming.base import StreamJob
from epitally.workspace import checkpoint, run_concurrently

_SNAPSHOT_HEADER_START = "Country/Region,"


class SnapshotUpsert(StreamJob):
    """Upsert each country's counts from the latest snapshot by file name, not by arrival time.

    The input is a stream of numbered lines or the output of ``watch_text``. Each batch appends
    its latest record per country to the table without rewriting existing rows.
    """

    inputs = (SNAPSHOT_LINES,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        counts_ddl = ", ".join(f"{name} bigint" for name in CORE_COUNTS)
        schema = f"country string, {counts_ddl}, file_name string, line_no bigint"
        deduplicate = partial(last_row, keys=["country"], order=LINE_KEY)
        self.table = BatchLog(
            spark, self.path("countries"), schema, deduplicate, "country"
        )
        self.quarantine = BatchLog(
            spark,
            self.path("quarantine"),
            "file_name string, line_no bigint, line_text string",
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch if "line_no" in batch.columns else number_lines(batch)
        is_header = (col("line_no") == 1) | col("line_text").startswith(
            _SNAPSHOT_HEADER_START
        )
        records = checkpoint(split_snapshot_lines(lines.filter(~is_header)))
        has_country = col("country").isNotNull()
        updates = fill_null_counts(records.filter(has_country))
        updates = self.table.resolve(updates.select("country", *CORE_COUNTS, *LINE_KEY))
        rejected_lines = records.filter(~has_country).select(*LINE_COLUMNS)
        run_concurrently(
            self.spark,
            {
                "upsert": partial(self.table.write, batch_id, updates),
                "quarantine": partial(self.quarantine.write, batch_id, rejected_lines),
            },
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ReportIngest(StreamJob):
    """Deduplicate and store county reports, separating those more than ``late_days`` late.

    On-time reports are partitioned by report date and late ones by arrival month. A duplicate has
    the same date and arrival time as its original, so only the batch's own partitions and arrival
    time range are scanned, however long ago the original was ingested.
    """

    inputs = (COUNTY_DAILY,)

    def __init__(self, spark: SparkSession, location: str, late_days: int = 7) -> None:
        super().__init__(spark, location)
        self.late_days = late_days
        schema = COUNTY_DAILY.ddl
        self.timely = PartitionedDataset(
            spark, self.path("reports"), schema, "report_date"
        )
        self.late = PartitionedDataset(
            spark, self.path("late"), f"{schema}, arrival_month date", "arrival_month"
        )

    def prepare(self, county_daily: DataFrame) -> DataFrame:
        return county_daily.select(*COUNTY_DAILY.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrival_date = utc_date("received_at")
        is_late = datediff(arrival_date, "report_date") > self.late_days
        timely = batch.filter(~is_late)
        late = checkpoint(
            batch.filter(is_late).withColumn("arrival_month", month_start(arrival_date))
        )
        run_concurrently(
            self.spark,
            {
                "timely": partial(
                    self.timely.append_new, timely, ARRIVAL_ORDER, same_folder=True
                ),
                "late": partial(
                    self.late.append_new, late, ARRIVAL_ORDER, same_folder=True
                ),
            },
        )

    def result(self) -> DataFrame:
        timely = self.timely.read().select(
            "report_date", "confirmed", lit(False).alias("late")
        )
        late = self.late.read().select("report_date", lit(None), lit(True))
        return (
            timely.union(late)
            .groupBy("report_date")
            .agg(
                count_if(~col("late")).alias("stored_count"),
                count_if("late").alias("late_count"),
                F.sum("confirmed").alias("stored_confirmed"),
            )
        )
