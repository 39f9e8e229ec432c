"""Join a stream of revisions to the stream of county reports they correct."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    explode,
    lit,
    struct,
    unix_micros,
)

from epitally.functions.dates import HOUR_MICROS, floor_div
from epitally.operators.joins import lookup_join
from epitally.operators.latest import last_row
from epitally.sources.logs import BatchLog
from epitally.sources.schemas import COUNTY_DAILY, COUNTY_REVISIONS
from epitally.streaming.base import StreamJob
from epitally.workspace import checkpoint, run_concurrently

_COUNTY_DAY_KEY = ["county_id", "report_date"]
_EVENT_SCHEMA = "id bigint, county_id bigint, report_date date, at bigint, confirmed bigint, deaths bigint"
_MATCH_SCHEMA = (
    "revision_id bigint, report_id bigint, county_id bigint, report_date date,"
    " confirmed_change bigint, deaths_change bigint"
)


class RevisionMatch(StreamJob):
    """Join each revision to reports for its county and day received in the preceding ``hours``.

    Spark's stream-stream outer join requires a watermark, which would drop late matches. Instead,
    both sides are logged and each match is written by the batch in which its second side arrives.
    A revision is reported as unmatched only until a match is found.
    """

    inputs = (
        COUNTY_REVISIONS.only(
            "revision_id", "issued_at", *_COUNTY_DAY_KEY, "confirmed", "deaths"
        ),
        COUNTY_DAILY.only(
            "report_id", "received_at", *_COUNTY_DAY_KEY, "confirmed", "deaths"
        ),
    )

    def __init__(self, spark: SparkSession, location: str, hours: int = 336) -> None:
        super().__init__(spark, location)
        self.reach = hours * HOUR_MICROS
        self.revisions = BatchLog(
            spark, self.path("revisions"), _EVENT_SCHEMA, cluster_by="at"
        )
        self.reports = BatchLog(
            spark, self.path("reports"), _EVENT_SCHEMA, cluster_by="at"
        )
        self.matches = BatchLog(spark, self.path("matches"), _MATCH_SCHEMA)
        self.unmatched = BatchLog(
            spark,
            self.path("unmatched"),
            "revision_id bigint, county_id bigint, report_date date, matched boolean",
            resolve=partial(last_row, keys=["revision_id"], order=["matched"]),
        )

    def prepare(
        self, county_revisions: DataFrame, county_daily: DataFrame
    ) -> DataFrame:
        def to_events(
            df: DataFrame, id_col: str, time_col: str, is_revision: bool
        ) -> DataFrame:
            return df.select(
                col(id_col).alias("id"),
                *_COUNTY_DAY_KEY,
                unix_micros(time_col).alias("at"),
                "confirmed",
                "deaths",
                lit(is_revision).alias("is_revision"),
            )

        return to_events(county_revisions, "revision_id", "issued_at", True).union(
            to_events(county_daily, "report_id", "received_at", False)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Older rows cannot duplicate or match this batch, so Parquet predicate pushdown skips them.
        min_time = batch.agg(F.min("at")).first()[0] or 0
        old_revisions = self.revisions.before(batch_id).filter(col("at") >= min_time)
        old_reports = self.reports.before(batch_id).filter(
            col("at") >= min_time - self.reach
        )
        revisions = batch.filter("is_revision").drop("is_revision").distinct()
        revisions = revisions.join(old_revisions, "id", "left_anti")
        reports = batch.filter("NOT is_revision").drop("is_revision")
        written = run_concurrently(
            self.spark,
            {
                "revisions": partial(self.revisions.write, batch_id, revisions),
                "reports": partial(self.reports.write, batch_id, reports),
            },
        )

        def flag_and_union(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.withColumn("new", lit(False)).union(
                new.withColumn("new", lit(True))
            )

        pairs = self._new_pairs(
            flag_and_union(old_revisions, written["revisions"]),
            flag_and_union(old_reports, written["reports"]),
        )
        pairs = self.matches.write(batch_id, pairs)
        incoming = written["revisions"].select(
            col("id").alias("revision_id"), *_COUNTY_DAY_KEY
        )
        matched = (
            pairs.select(*incoming.columns).distinct().withColumn("matched", lit(True))
        )
        # A revision that arrives and matches in the same batch needs no entry in the unmatched log.
        status_updates = matched.union(incoming.withColumn("matched", lit(False)))
        status_updates = status_updates.groupBy(*incoming.columns).agg(
            F.max("matched").alias("matched"), count("*").alias("entries")
        )
        self.unmatched.write(batch_id, status_updates.filter("entries = 1"))

    def result(self) -> DataFrame:
        num_batches = self.unmatched.batches()
        unmatched = self.unmatched.resolve(self.unmatched.before(num_batches)).filter(
            "NOT matched"
        )
        return self.matches.before(num_batches).unionByName(
            unmatched.drop("matched"), allowMissingColumns=True
        )

    def _new_pairs(self, revisions: DataFrame, reports: DataFrame) -> DataFrame:
        """Find new matches by joining on time buckets, pruning reports with no nearby revision."""
        join_keys = [*_COUNTY_DAY_KEY, "slot"]
        bucket = floor_div(col("at"), self.reach)
        revisions = revisions.withColumn("slot", explode(array(bucket - 1, bucket)))
        revision_keys = checkpoint(revisions.select(*join_keys).distinct())
        reports = lookup_join(
            reports.withColumn("slot", bucket), revision_keys, join_keys, selective=True
        )
        # A report is new only if it has no duplicate in an earlier batch.
        reports = reports.groupBy(*reports.drop("new").columns).agg(
            every("new").alias("new")
        )
        revision = col("revision")
        report = col("report")
        return (
            revisions.select(*join_keys, struct("*").alias("revision"))
            .join(reports.select(*join_keys, struct("*").alias("report")), join_keys)
            .filter(
                (revision.new | report.new)
                & (revision.at - report.at).between(0, self.reach)
            )
            .select(
                revision.id.alias("revision_id"),
                report.id.alias("report_id"),
                *_COUNTY_DAY_KEY,
                (revision.confirmed - report.confirmed).alias("confirmed_change"),
                (revision.deaths - report.deaths).alias("deaths_change"),
            )
        )
