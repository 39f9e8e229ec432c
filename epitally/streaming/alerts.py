"""Alerts for spikes in new cases and for inactive feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    lead,
    lit,
    stddev_samp,
    struct,
    timestamp_micros,
    unix_micros,
)

from epitally.functions.dates import HOUR_MICROS, floor_div
from epitally.functions.rates import SPIKE_Z_SCORE, z_score
from epitally.operators.joins import lookup_join
from epitally.operators.latest import ARRIVAL_ORDER, SERIES_ORDER, last_row
from epitally.operators.ranking import top_k_per_group
from epitally.operators.windows import Groups, over_groups
from epitally.sources import files
from epitally.sources.logs import BatchLog
from epitally.sources.schemas import COUNTRY_DAILY, COUNTY_DAILY
from epitally.streaming.base import StreamJob
from epitally.workspace import checkpoint, run_concurrently

_MIN_TIME_SENTINEL = -(2**62)


class SpikeAlerts(StreamJob):
    """Alert on high new-case z-scores relative to a country's previous ``history_size`` reports.

    Batches must be in arrival order. State holds only each country's latest reports, and a batch
    reads and updates state only for the countries it contains. A report older than the retained
    history could be either a duplicate or out of order, so it is written to ``quarantine``.
    """

    inputs = (COUNTRY_DAILY.only("country", *SERIES_ORDER, "new_cases"),)
    needs_order = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        history_size: int = 28,
        min_history: int = 7,
        threshold: float = SPIKE_Z_SCORE,
    ) -> None:
        super().__init__(spark, location)
        self.history = history_size
        self.min_history = min_history
        self.threshold = threshold
        report_schema = (
            "report_id bigint, country string, report_date date, new_cases bigint"
        )
        input_schema = f"{report_schema}, received_at timestamp"
        self.recent = BatchLog(
            spark, self.path("recent"), input_schema, self._newest, "country"
        )
        self.quarantine = BatchLog(spark, self.path("quarantine"), input_schema)
        self.alerts = BatchLog(
            spark,
            self.path("alerts"),
            f"{report_schema}, history_count bigint, history_mean double, z_score double",
        )

    def prepare(self, country_daily: DataFrame) -> DataFrame:
        return country_daily.select(*self.inputs[0].columns).dropna(
            subset=["country", "new_cases"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        recent_reports = self._newest(
            self.recent.matching(batch_id, batch_df.select("country").distinct())
        )
        recent_reports = checkpoint(recent_reports)
        arrival_key = struct(*ARRIVAL_ORDER)
        cutoffs = recent_reports.filter(col("sort_position") == self.history)
        cutoffs = cutoffs.select("country", arrival_key.alias("horizon"))
        incoming_reports = lookup_join(batch_df, cutoffs, ["country"], "left")
        is_late = coalesce(arrival_key < col("horizon"), lit(False))
        reports = incoming_reports.filter(~is_late).select(
            *batch_df.columns, lit(True).alias("unseen")
        )
        reports = reports.union(recent_reports.select(*batch_df.columns, lit(False)))
        reports = checkpoint(over_groups(reports, ["country"], self._with_history))
        state_updates = self._newest(reports.filter("unseen").select(*batch_df.columns))
        run_concurrently(
            self.spark,
            {
                "alerts": partial(self.alerts.write, batch_id, self._spikes(reports)),
                "recent": partial(self.recent.write, batch_id, state_updates),
                "quarantine": partial(
                    self.quarantine.write, batch_id, incoming_reports.filter(is_late)
                ),
            },
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _newest(self, reports: DataFrame) -> DataFrame:
        return top_k_per_group(
            reports, ["country"], list(map(desc, ARRIVAL_ORDER)), self.history
        )

    def _with_history(self, reports: DataFrame, country_groups: Groups) -> DataFrame:
        def build_history_stats(window: WindowSpec) -> dict[str, Column]:
            history_window = window.rowsBetween(-self.history, -1)
            return {
                "history_count": count("*").over(history_window),
                "history_mean": avg("new_cases").over(history_window),
                "deviation": stddev_samp("new_cases").over(history_window),
            }

        grouped_reports = country_groups.gather(reports).groupBy(
            *reports.drop("unseen").columns
        )
        deduplicated = grouped_reports.agg(every("unseen").alias("unseen"))
        return country_groups.trailing(
            deduplicated, ARRIVAL_ORDER, self.history, build_history_stats
        )

    def _spikes(self, reports: DataFrame) -> DataFrame:
        return (
            reports.filter(col("unseen") & (col("history_count") >= self.min_history))
            .withColumn("z_score", z_score("new_cases", "history_mean", "deviation"))
            .filter(col("z_score") > self.threshold)
            .drop("received_at", "unseen", "deviation")
        )


class SilenceAlerts(StreamJob):
    """Alert on gaps longer than ``hours`` in a county's feed. Alerts stay open until it resumes.

    Each batch is sessionized and its sessions are logged. Only counties that are in the batch or
    have just timed out are re-evaluated, and only changed alerts are written. Timeouts use event
    time (the latest arrival from any county), never wall-clock time. An out-of-order batch can
    raise alerts that later batches retract.
    """

    inputs = (COUNTY_DAILY.only("county_id", "received_at"),)
    needs_order = True

    def __init__(self, spark: SparkSession, location: str, hours: int = 72) -> None:
        super().__init__(spark, location)
        self.patience = hours * HOUR_MICROS
        session_schema = "county_id bigint, first_heard bigint, last_heard bigint"
        self.spells = BatchLog(
            spark, self.path("spells"), session_schema, self._joined, "county_id"
        )
        self.alerts = BatchLog(
            spark,
            self.path("alerts"),
            "county_id bigint, silent_since timestamp, resumed_at timestamp, stands boolean,"
            " batch bigint",
            resolve=lambda df: last_row(
                df, ["county_id", "silent_since"], ["batch", "stands"]
            ),
        )

    def prepare(self, county_daily: DataFrame) -> DataFrame:
        return county_daily.select(
            "county_id", unix_micros("received_at").alias("heard")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # No gap within a timeout-sized bucket can exceed the timeout, so its min and max suffice.
        buckets = batch_df.groupBy(
            "county_id", floor_div(col("heard"), self.patience).alias("slot")
        )
        intervals = buckets.agg(
            F.min("heard").alias("first_heard"), F.max("heard").alias("last_heard")
        )
        new_sessions = self.spells.write(batch_id, self._joined(intervals))
        previous_time, current_time = self._advance_clock(
            batch_id, new_sessions.agg(F.max("last_heard")).first()[0]
        )

        is_expiring = col("last_heard").between(
            previous_time - self.patience, current_time - self.patience
        )
        affected_counties = new_sessions.union(
            self.spells.before(batch_id).filter(is_expiring)
        ).select("county_id")
        previous_sessions = self.spells.matching(
            batch_id, checkpoint(affected_counties.distinct())
        )
        previous_alerts = self._silences(
            self._joined(previous_sessions), previous_time
        ).withColumn("stands", lit(False))
        current_alerts = self._silences(
            self._joined(previous_sessions.union(new_sessions)), current_time
        ).withColumn("stands", lit(True))
        grouped_alerts = previous_alerts.union(current_alerts).groupBy(
            "county_id", "silent_since", "resumed_at"
        )
        changed_alerts = grouped_alerts.agg(
            count("*").alias("sides"), F.max("stands").alias("stands")
        )
        changed_alerts = changed_alerts.filter("sides = 1").withColumn(
            "batch", lit(batch_id)
        )
        self.alerts.write(batch_id, self.alerts.resolve(changed_alerts))

    def result(self) -> DataFrame:
        return self.alerts.read().filter("stands").drop("stands", "batch")

    def _advance_clock(
        self, batch_id: int, latest_arrival: int | None
    ) -> tuple[int, int]:
        """Advance event time and return its old and new values. Retries read the same old value."""
        previous_time = int(
            files.read_text_file(self.spark, self.path(f"clock-{batch_id % 2}"))
            or _MIN_TIME_SENTINEL
        )
        current_time = (
            previous_time
            if latest_arrival is None
            else max(previous_time, latest_arrival)
        )
        files.write_note(
            self.spark, self.path(f"clock-{(batch_id + 1) % 2}"), str(current_time)
        )
        return previous_time, current_time

    def _joined(self, intervals: DataFrame) -> DataFrame:
        county_window = Window.partitionBy("county_id").orderBy("first_heard")
        previous_end = F.max("last_heard").over(
            county_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "resumes", col("first_heard") - previous_end > self.patience
            )
            .withColumn("spell", count_if("resumes").over(county_window))
            .groupBy("county_id", "spell")
            .agg(
                F.min("first_heard").alias("first_heard"),
                F.max("last_heard").alias("last_heard"),
            )
            .drop("spell")
        )

    def _silences(self, sessions: DataFrame, event_time: int) -> DataFrame:
        next_start = lead("first_heard").over(
            Window.partitionBy("county_id").orderBy("first_heard")
        )
        return (
            sessions.withColumn("resumed", next_start)
            .filter(
                coalesce("resumed", lit(event_time)) - col("last_heard") > self.patience
            )
            .select(
                "county_id",
                timestamp_micros("last_heard").alias("silent_since"),
                timestamp_micros("resumed").alias("resumed_at"),
            )
        )
