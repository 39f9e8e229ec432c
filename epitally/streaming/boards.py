"""Streaming aggregates that are updated incrementally as new reports supersede earlier ones."""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from epitally.functions.rates import percent
from epitally.operators.latest import ARRIVAL_ORDER, SERIES_ORDER, last_row, latest_date
from epitally.operators.skew import preaggregate_hot_groups
from epitally.sources.logs import BatchLog, StateTable
from epitally.sources.schemas import COUNTRY_DAILY, COUNTY_DAILY
from epitally.streaming.base import StreamJob
from epitally.trends.states import newest_county_reports
from epitally.workspace import checkpoint

_COUNTRY_DAY_KEY = ["country", "report_date"]


class RestatedTotals(StreamJob):
    """Maintain sums over the latest report per country and day, using retractions.

    Each batch logs its inserted or updated reports along with the versions they replace. New
    values are added to the totals and replaced values are subtracted, so writes scale with the
    batch size. Each group stores ``reports``, plus a sum and ``<measure>_count`` per measure.
    """

    measures: tuple[str, ...]
    groups: dict[str, str]
    board_schema: str

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        measures_ddl = ", ".join(f"{name} bigint" for name in self.measures)
        report_type = f"struct<received_at timestamp, report_id bigint, {measures_ddl}>"
        self.changes = BatchLog(
            spark,
            self.path("changes"),
            f"country string, report_date date, report {report_type}, replaced {report_type}",
            resolve=partial(last_row, keys=_COUNTRY_DAY_KEY, order=["report"]),
            cluster_by="report_date",
        )
        self.amounts = [
            "reports",
            *self.measures,
            *(f"{name}_count" for name in self.measures),
        ]
        column_types = {**self.groups, **dict.fromkeys(self.amounts, "bigint")}
        self.totals = StateTable(
            spark, self.path("totals"), ", ".join(map(" ".join, column_types.items()))
        )
        self.published = StateTable(spark, self.path("board"), self.board_schema)

    def with_groups(self, changes: DataFrame) -> DataFrame:
        """Add any grouping columns that are missing from the reports."""
        return changes

    @abstractmethod
    def board(self, totals: DataFrame) -> DataFrame:
        """Build the published output from the totals."""

    def prepare(self, country_daily: DataFrame) -> DataFrame:
        report = struct(*ARRIVAL_ORDER, *self.measures).alias("report")
        return country_daily.dropna(subset=["country"]).select(
            *_COUNTRY_DAY_KEY, report
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.with_groups(
            self.changes.write(batch_id, self._changes(batch, batch_id))
        )
        deltas = {"reports": isnull("replaced").cast("long")}
        for name in self.measures:
            new = col("report")[name]
            old = col("replaced")[name]
            deltas[name] = zeroifnull(new) - zeroifnull(old)
            deltas[f"{name}_count"] = new.isNotNull().cast(
                "long"
            ) - old.isNotNull().cast("long")
        totals = (
            changes.withColumns(deltas)
            .select(*self.groups, *self.amounts)
            .unionByName(self.totals.before(batch_id))
            .groupBy(*self.groups)
            .agg(*(F.sum(name).alias(name) for name in self.amounts))
        )
        self.published.write(batch_id, self.board(self.totals.write(batch_id, totals)))

    def result(self) -> DataFrame:
        return self.published.read()

    def _changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        existing_reports = self._rivals(batch, batch_id).withColumn(
            "replaced", col("report")
        )
        return (
            preaggregate_hot_groups(batch, ["country"], self.changes.resolve)
            .unionByName(existing_reports, allowMissingColumns=True)
            .repartition("country")
            .groupBy(*_COUNTRY_DAY_KEY)
            .agg(F.max("report").alias("report"), F.max("replaced").alias("replaced"))
            .filter(~col("report").eqNullSafe(col("replaced")))
        )

    def _rivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return logged reports with the batch's country-day keys. Only late rows can match."""
        if batch_id == 0:
            return self.changes.before(batch_id)
        late = batch.filter(
            col("report_date") <= latest_date(self.totals.before(batch_id))
        )
        return self.changes.matching(
            batch_id, checkpoint(late.select(*_COUNTRY_DAY_KEY).distinct())
        )


class GlobalFatalityBoard(RestatedTotals):
    """Maintain the daily global case fatality rate from the latest report per country and day."""

    measures = ("confirmed", "deaths")
    inputs = (COUNTRY_DAILY.only("country", *SERIES_ORDER, *measures),)
    groups = {"report_date": "date"}
    board_schema = (
        "report_date date, country_count bigint, global_confirmed bigint, global_deaths bigint,"
        " global_death_pct double"
    )

    def board(self, totals: DataFrame) -> DataFrame:
        sum_exprs = (
            when(col(f"{name}_count") > 0, col(name)).alias(f"global_{name}")
            for name in self.measures
        )
        daily = totals.select(
            "report_date", col("reports").alias("country_count"), *sum_exprs
        )
        return daily.withColumn(
            "global_death_pct", percent("global_deaths", "global_confirmed")
        )


class ContinentWindows(RestatedTotals):
    """Sum new cases per continent over sliding windows of ``days`` calendar days."""

    measures = ("new_cases",)
    inputs = (COUNTRY_DAILY.only("country", *SERIES_ORDER, *measures),)
    groups = {"continent": "string", "report_date": "date"}
    board_schema = (
        "continent string, window_start date, window_end date, new_cases bigint,"
        " report_count bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        country_profile: DataFrame,
        days: int = 7,
    ) -> None:
        super().__init__(spark, location)
        self.continents = country_profile.select("country", "continent")
        self.days = days

    def with_groups(self, changes: DataFrame) -> DataFrame:
        return changes.join(self.continents, "country")

    def board(self, totals: DataFrame) -> DataFrame:
        window_starts = sequence(date_sub("report_date", self.days - 1), "report_date")
        return (
            totals.filter(col("new_cases_count") > 0)
            .withColumn("window_start", explode(window_starts))
            .withColumn("window_end", date_add("window_start", self.days - 1))
            .groupBy("continent", "window_start", "window_end")
            .agg(
                F.sum("new_cases").alias("new_cases"),
                F.sum("new_cases_count").alias("report_count"),
            )
        )


class StateBoard(StreamJob):
    """Maintain per-state totals from the latest report of each county.

    Spark's streaming aggregation emits the latest report only for counties in the batch. Each is
    added to its state's totals and the previously logged report is retracted; only affected states
    are written. Metrics are also stored by date so that a state's oldest date can be recomputed
    when a county's report is superseded.
    """

    inputs = (
        COUNTY_DAILY.only(
            "county_id", *SERIES_ORDER, "province_state", "confirmed", "deaths"
        ),
    )
    output_mode = "update"
    _amounts = ("county_count", "confirmed", "deaths", "with_deaths")

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.counties = BatchLog(
            spark,
            self.path("counties"),
            self.inputs[0].ddl,
            newest_county_reports,
            "county_id",
        )
        metrics_ddl = ", ".join(f"{name} bigint" for name in self._amounts)
        self.states = BatchLog(
            spark,
            self.path("board"),
            f"province_state string, {metrics_ddl}, oldest_date date, newest_date date,"
            f" by_date array<struct<report_date date, {metrics_ddl}>>, batch bigint",
            resolve=partial(last_row, keys=["province_state"], order=["batch"]),
            cluster_by="province_state",
        )

    def prepare(self, county_daily: DataFrame) -> DataFrame:
        return newest_county_reports(county_daily)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def to_deltas(reports: DataFrame, sign: int) -> DataFrame:
            with_counts = reports.withColumns(
                {
                    "county_count": lit(1),
                    "with_deaths": col("deaths").isNotNull().cast("int"),
                }
            )
            delta_exprs = ((col(name) * sign).alias(name) for name in self._amounts)
            return with_counts.select("province_state", "report_date", *delta_exprs)

        latest = self.counties.write(batch_id, batch)
        replaced = self.counties.matching(batch_id, latest.select("county_id"))
        deltas = checkpoint(
            to_deltas(latest, 1).union(to_deltas(self.counties.resolve(replaced), -1))
        )
        affected_states = self.states.matching(
            batch_id, deltas.select("province_state").distinct()
        )
        affected_states = self.states.resolve(affected_states)
        sums = [F.sum(name).alias(name) for name in self._amounts]
        daily = deltas.union(
            affected_states.select("province_state", inline("by_date"))
        )
        daily = daily.groupBy("province_state", "report_date").agg(*sums)
        date_entry = when(
            col("county_count") > 0, struct("report_date", *self._amounts)
        )
        states = daily.groupBy("province_state").agg(
            *sums, collect_list(date_entry).alias("by_date")
        )
        output_exprs = {
            "deaths": when(col("with_deaths") > 0, col("deaths")),
            "oldest_date": array_min("by_date.report_date"),
            "newest_date": array_max("by_date.report_date"),
            "batch": lit(batch_id),
        }
        self.states.write(batch_id, states.withColumns(output_exprs))

    def result(self) -> DataFrame:
        return (
            self.states.read()
            .filter("county_count > 0")
            .drop("with_deaths", "by_date", "batch")
        )
