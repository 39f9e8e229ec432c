"""Audit the country panel for data quality issues and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lag,
    last,
    lit,
    struct,
    zeroifnull,
)

from epitally.functions.rates import exact_sum
from epitally.operators.latest import ARRIVAL_ORDER
from epitally.operators.windows import Groups, over_groups

CUMULATIVE_COLUMNS = ("confirmed", "deaths", "recovered")


def _audit_reports(reports: DataFrame, countries: Groups) -> DataFrame:
    report_counts = countries.gather(reports).groupBy(*reports.columns).count()
    days = report_counts.groupBy("country", "report_date").agg(
        F.sum("count").alias("rows"),
        count("*").alias("reports"),
        F.max(struct(*ARRIVAL_ORDER, *CUMULATIVE_COLUMNS)).alias("current"),
    )
    preceding_window = Window.partitionBy("country").orderBy("report_date")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", "current.*").withColumn(
        "earlier_confirmed", last("confirmed", ignorenulls=True).over(preceding_window)
    )
    expected_days = datediff(F.max("report_date"), F.min("report_date")) + 1
    is_incomplete = isnull("confirmed") | isnull("deaths") | isnull("recovered")
    closed_cases = exact_sum(zeroifnull("deaths"), zeroifnull("recovered"))
    return days.groupBy("country").agg(
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - col("reports")).alias("repeated_rows"),
        count_if(col("reports") > 1).alias("restated_days"),
        (expected_days - count("*")).alias("missing_days"),
        count_if(is_incomplete).alias("incomplete_days"),
        count_if(col("confirmed") < col("earlier_confirmed")).alias("falling_days"),
        count_if(closed_cases > col("confirmed")).alias("impossible_days"),
    )


def panel_quality_audit(country_daily: DataFrame) -> DataFrame:
    """Count issues that would distort sums and rolling means, per country (including null).

    Duplicates and restatements are counted over all rows. Incomplete days (a total is null),
    falling days (confirmed cases decrease) and impossible days (closed cases exceed confirmed
    cases) are based on each day's latest report.
    """
    reports = country_daily.select(
        "country", "report_date", *ARRIVAL_ORDER, *CUMULATIVE_COLUMNS
    )
    return over_groups(reports, ["country"], _audit_reports)


def _build_version_history(reports: DataFrame, days: Groups) -> DataFrame:
    totals = struct(*CUMULATIVE_COLUMNS)
    with_previous = days.trailing(
        reports, ARRIVAL_ORDER, 1, lambda window: {"replaced": lag(totals).over(window)}
    )
    changes = with_previous.filter(~totals.eqNullSafe(col("replaced"))).drop("replaced")
    versions = days.running_totals(changes, ARRIVAL_ORDER, {"version_no": lit(1)})
    newest_first = [desc("version_no")]
    return days.trailing(
        versions,
        newest_first,
        1,
        lambda window: {"valid_to": lag("received_at").over(window)},
    )


def report_version_history(country_daily: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the totals for each country and report date.

    Each version is valid until the next one arrives; ``valid_to`` is null for the current version.
    A report with unchanged totals does not create a new version.
    """
    keys = ["country", "report_date"]
    reports = country_daily.dropna(subset=["country"]).select(
        *keys, *ARRIVAL_ORDER, *CUMULATIVE_COLUMNS
    )
    return over_groups(reports, keys, _build_version_history).select(
        *keys,
        col("version_no").cast("int"),
        *CUMULATIVE_COLUMNS,
        col("received_at").alias("valid_from"),
        "valid_to",
    )
