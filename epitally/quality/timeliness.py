"""Measure gaps and delays in county reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from epitally.functions.dates import minutes_after_day
from epitally.operators.latest import build_daily_series, first_row, latest_date

DELAY_PERCENTILES = (50, 90, 99)
LATE_MINUTES = 24 * 60

_BLOCK_DAYS = 64


def _find_run_boundaries(county_daily: DataFrame) -> DataFrame:
    """Find dates that may start or end a run of consecutive reports; ``ends_run`` flags the ends.

    Each block of a county's dates is first aggregated into a bitmap with one bit per day. This
    keeps the shuffle small, and only the boundary dates are returned as rows.
    """
    epoch_day = unix_date("report_date")
    bitmaps = (
        county_daily.withColumn("bit", pmod(epoch_day, lit(_BLOCK_DAYS)))
        .groupBy("county_id", date_sub("report_date", "bit").alias("block_start"))
        .agg(expr("bit_or(1L << bit)").alias("days"))
        .withColumn("starts", expr("days & ~(days << 1)"))
        .withColumn("ends", expr("days & ~(days >>> 1)"))
    )
    return (
        bitmaps.withColumn("bit", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1))))
        .filter("bit_get(starts | ends, bit) = 1")
        .select(
            "county_id",
            date_add("block_start", "bit").alias("reported"),
            (bit_get("ends", "bit") == 1).alias("ends_run"),
        )
    )


def reporting_gaps(county_daily: DataFrame) -> DataFrame:
    """Find runs of missing days between each county's first report and the table's latest date.

    A gap that extends to the latest date is ``ongoing``: the county has not resumed reporting.
    """
    next_report_date = lead("reported").over(
        Window.partitionBy("county_id").orderBy("reported")
    )
    gaps = (
        _find_run_boundaries(county_daily)
        .withColumn("resumed", next_report_date)
        .withColumn(
            "gap_end", coalesce(date_sub("resumed", 1), latest_date(county_daily))
        )
        .filter(col("ends_run") & (col("gap_end") > col("reported")))
    )
    return gaps.select(
        "county_id",
        date_add("reported", 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", "reported").alias("gap_days"),
        isnull("resumed").alias("ongoing"),
    )


def reporting_delay_profile(county_daily: DataFrame) -> DataFrame:
    """Compute exact per-state percentiles of the minutes from a day's end to its first report.

    The percentiles are computed from a histogram with one row per minute, so its size depends on
    the range of the delays rather than the number of reports.
    """
    first_reports = build_daily_series(
        county_daily, "county_id", "province_state", "received_at", keep=first_row
    )
    delay = minutes_after_day("report_date", "received_at").alias("delay")
    histogram = first_reports.groupBy("province_state", delay).count()
    window = Window.partitionBy("province_state")
    cumulative_counts = histogram.withColumns(
        {
            "arrived": F.sum("count").over(window.orderBy("delay")),
            "all": F.sum("count").over(window),
        }
    )

    def percentile(level: int) -> Column:
        reaches_rank = col("arrived") * 100 >= col("all") * level
        return F.min(when(reaches_rank, col("delay"))).alias(f"p{level}_minutes")

    late_count = when(col("delay") >= LATE_MINUTES, col("count")).otherwise(0)
    return cumulative_counts.groupBy("province_state").agg(
        F.sum("count").alias("report_count"),
        *map(percentile, DELAY_PERCENTILES),
        F.max("delay").alias("max_minutes"),
        F.sum(late_count).alias("late_count"),
    )
