"""Estimate a day's new cases while some countries' reports are still outstanding.

If a country reported on time yesterday but not today, its expected cases are based on its previous
week. Some late reports never arrive, so expected cases are scaled by an arrival rate: the late
cases received by the day's cutoff divided by the cases expected on earlier days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from epitally.functions.dates import utc_date
from epitally.operators.joins import lookup_join
from epitally.operators.latest import ARRIVAL_ORDER
from epitally.workspace import checkpoint


def _country_days(
    country_daily: DataFrame, country_profile: DataFrame, cutoff_days: int
) -> DataFrame:
    """Aggregate reports to one row per country and report date.

    ``final`` is the latest case count, ``known`` is the latest count as of the cutoff, and
    ``first`` is the earliest report, including the first date whose cutoff it met.
    """
    cases = greatest("new_cases", lit(0)).alias("cases")
    seen_from = date_sub(utc_date("received_at"), cutoff_days - 1)
    report = struct(*ARRIVAL_ORDER, cases, seen_from.alias("seen_from"))
    daily_cases = country_daily.groupBy("country", "report_date").agg(
        F.max(report)["cases"].alias("final"),
        F.max(when(seen_from <= col("report_date"), report))["cases"].alias("known"),
        F.min(report).alias("first"),
    )
    return lookup_join(
        daily_cases, country_profile.select("country", "continent"), ["country"]
    )


def late_report_nowcast(
    country_daily: DataFrame, country_profile: DataFrame, cutoff_days: int = 2
) -> DataFrame:
    """Return ``known_cases``, ``final_cases`` and ``nowcast_cases`` per continent and day.

    The cutoff is ``cutoff_days`` after the start of the day in UTC. The known cases and the
    nowcast use only reports received before the cutoff.
    """
    country_window = Window.partitionBy("country").orderBy(unix_date("report_date"))

    def average_known(start: int, end: int) -> Column:
        return avg("known").over(country_window.rangeBetween(start, end))

    def build_entry(date: Column, **metrics: Column) -> Column:
        names = "known", "final", "expected", "arrived"
        fields = (metrics.get(name, lit(None)).alias(name) for name in names)
        return struct(date.alias("report_date"), *fields)

    baseline = (coalesce(average_known(-6, -6), "known") + average_known(-6, 0)) / 2
    is_next_day_overdue = col("known").isNotNull() & average_known(1, 1).isNull()
    entries = array(
        build_entry(col("report_date"), known=zeroifnull("known"), final=col("final")),
        build_entry(date_add("report_date", 1), expected=col("tomorrow")),
        build_entry(
            col("first.seen_from"), arrived=when(isnull("known"), col("first.cases"))
        ),
    )
    totals = checkpoint(
        _country_days(country_daily, country_profile, cutoff_days)
        .withColumn("tomorrow", when(is_next_day_overdue, baseline))
        .select("continent", inline(entries))
        .groupBy("continent", "report_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("known", "final", "expected", "arrived")
            )
        )
    )

    # An unpartitioned window is safe here because there is only one row per date.
    cumulative_window = Window.orderBy("report_date")
    arrived = F.sum(F.sum("arrived")).over(cumulative_window)
    expected = F.sum(F.sum("expected")).over(
        cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    arrival_rates = totals.groupBy("report_date").agg(
        try_divide(arrived, expected).alias("yield")
    )
    outstanding = zeroifnull("expected") * least(zeroifnull("yield"), lit(1))
    return (
        totals.dropna(subset="final")
        .join(arrival_rates, "report_date")
        .select(
            "continent",
            "report_date",
            col("known").alias("known_cases"),
            col("final").alias("final_cases"),
            (col("known") + outstanding).alias("nowcast_cases"),
        )
    )


def nowcast_errors(nowcasts: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute log error of the nowcast and of the unadjusted known cases."""
    errors = (
        avg(F.abs(log1p(f"{prefix}_cases") - log1p("final_cases"))).alias(
            f"{prefix}_error"
        )
        for prefix in ("nowcast", "known")
    )
    return nowcasts.agg(*errors).first().asDict()
