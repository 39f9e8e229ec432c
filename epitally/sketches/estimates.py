"""Estimate distinct counties, fatality quantiles and heavy hitters with built-in Spark sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping,
    inline,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from epitally.functions.dates import month_start, week_start
from epitally.functions.rates import rate

# A sketch retains the 2 ** 12 lowest hashes: exact up to that many counties, within 1.6% beyond.
SUMMARY_LOG_SIZE = 12

FATALITY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def affected_county_summaries(county_daily: DataFrame) -> DataFrame:
    """Build a Theta sketch of the counties with cases for each state and day.

    Unlike HyperLogLog estimates, Theta sketch estimates don't depend on row order.
    """
    by_state_day = county_daily.filter(col("confirmed") > 0).groupBy(
        "province_state", "report_date"
    )
    return by_state_day.agg(
        theta_sketch_agg("county_id", SUMMARY_LOG_SIZE).alias("counties")
    )


def affected_counties(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counties with cases per state and nationwide by week, month and overall."""
    merged_sketch = theta_union_agg("counties", SUMMARY_LOG_SIZE)
    # Split weeks at month boundaries so these partial aggregates roll up to both weeks and months.
    partial_sketches = sketches.groupBy(
        "province_state",
        week_start("report_date").alias("week"),
        month_start("report_date").alias("month"),
    ).agg(merged_sketch.alias("counties"))
    areas = (["province_state"], [])
    periods = (["week"], ["month"], [])
    grouping_sets = [area + period for area in areas for period in periods]
    period_kind = when(grouping("week") == 0, "week").when(
        grouping("month") == 0, "month"
    )
    estimates = partial_sketches.groupingSets(
        grouping_sets, "province_state", "week", "month"
    ).agg(
        when(grouping("province_state") == 0, "state")
        .otherwise("nation")
        .alias("geo_level"),
        period_kind.otherwise("all").alias("period_kind"),
        theta_sketch_estimate(merged_sketch).alias("county_estimate"),
    )
    period_start = coalesce("week", "month").alias("period_start")
    return estimates.select(
        "geo_level", "province_state", "period_kind", period_start, "county_estimate"
    )


def fatality_quantiles(county_daily: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate daily quantiles of the county reports' case fatality rate within ``rank_error``."""
    valid_reports = county_daily.filter(
        (col("confirmed") > 0) & col("deaths").isNotNull()
    )
    levels = list(FATALITY_QUANTILES.values())
    quantiles = percentile_approx(
        rate("deaths", "confirmed", 100), levels, math.ceil(1 / rank_error)
    )
    return valid_reports.groupBy("report_date").agg(
        count("*").alias("value_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(FATALITY_QUANTILES)
        ),
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find string column values that occur in at least ``min_share`` of the rows, in one scan.

    The frequent-items sketch is sized to keep its error below a fifth of ``min_share``, so every
    qualifying value is returned and none below half the threshold is. Nulls are counted exactly.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)

    def build_candidates_sql(key: str) -> str:
        top_items = f"filter(approx_top_k({key}, {top_k}, {max_tracked}), v -> v.item IS NOT NULL)"
        null_item = f"named_struct('item', CAST(NULL AS STRING), 'count', count_if({key} IS NULL))"
        return f"'{key}', array_append({top_items}, {null_item})"

    candidates = df.agg(
        count("*").alias("total_rows"),
        expr(f"map({', '.join(map(build_candidates_sql, keys))})").alias("by_key"),
    )
    return (
        candidates.select("total_rows", explode("by_key").alias("key_name", "values"))
        .select(
            "key_name",
            inline("values").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") > col("total_rows") * (0.75 * min_share))
    )
