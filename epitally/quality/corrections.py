"""Measure the impact and latency of official corrections to county reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, datediff, when, zeroifnull

from epitally.functions.dates import month_start, utc_date
from epitally.ingest.county_panel import ISSUE_ORDER, withdraws
from epitally.operators.joins import lookup_join
from epitally.operators.latest import ARRIVAL_ORDER, last_arrival, last_row
from epitally.workspace import checkpoint


def revision_impact(
    county_daily: DataFrame, county_revisions: DataFrame, county_profile: DataFrame
) -> DataFrame:
    """Summarize the impact of each county-day's latest valid correction, by state and month.

    ``net_change`` and ``gross_change`` sum the signed and absolute changes in the case totals of
    updated days; similar magnitudes mean that a state's errors are biased in one direction.
    ``mean_days_to_correct`` measures how long a day's figures remain provisional.
    """
    keys = ["county_id", "report_date"]
    valid_revisions = county_revisions.select(
        *keys,
        *ISSUE_ORDER,
        withdraws().alias("withdraws"),
        col("confirmed").alias("corrected"),
    ).dropna(subset=["withdraws"])
    corrections = checkpoint(last_row(valid_revisions, keys, ISSUE_ORDER))
    reports = county_daily.select(*keys, *ARRIVAL_ORDER, "confirmed")
    reports = last_arrival(
        lookup_join(reports, corrections.select(*keys), keys, selective=True), keys
    )

    is_upsert = ~col("withdraws")
    has_report = col("report_id").isNotNull()
    change = zeroifnull(when(is_upsert, col("corrected") - col("confirmed")))
    return (
        corrections.join(reports, keys, "left")
        .join(county_profile.select("county_id", "province_state"), "county_id", "left")
        .groupBy("province_state", month_start("report_date").alias("month_start"))
        .agg(
            count_if(is_upsert & has_report).alias("updated_days"),
            count_if(is_upsert & ~has_report).alias("inserted_days"),
            count_if(~is_upsert & has_report).alias("withdrawn_days"),
            F.sum(change).alias("net_change"),
            F.sum(F.abs(change)).alias("gross_change"),
            avg(datediff(utc_date("issued_at"), "report_date")).alias(
                "mean_days_to_correct"
            ),
        )
    )
