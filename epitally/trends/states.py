"""State-level totals and the distribution of cases across each state's counties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    last_day,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from epitally.functions.dates import utc_date
from epitally.functions.rates import rate
from epitally.operators.joins import lookup_join
from epitally.operators.latest import (
    SERIES_ORDER,
    build_daily_series,
    last_row,
    filter_to_latest_date,
)
from epitally.operators.windows import Groups, over_groups
from epitally.trends.counties import previous_week_value, weekly_cases
from epitally.workspace import checkpoint

_STATE_DAY_KEY = ("province_state", "report_date")


def newest_county_reports(county_daily: DataFrame) -> DataFrame:
    """Return each county's latest report with a non-null case total (batch or streaming)."""
    reports = county_daily.dropna(subset=["confirmed"]).select(
        "county_id", *SERIES_ORDER, "province_state", "confirmed", "deaths"
    )
    return last_row(reports, ["county_id"], SERIES_ORDER)


def current_totals_drilldown(county_daily: DataFrame) -> DataFrame:
    """Roll up current totals by county, state and nation, with each row's share of its parent."""
    measures = ("county_count", "confirmed", "deaths")
    sum_exprs = [
        zeroifnull(F.sum("county_count")).alias("county_count"),
        F.sum("confirmed").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
    ]
    latest_date_rows = filter_to_latest_date(
        county_daily.dropna(subset=["confirmed"]), "county_id"
    )
    latest_reports = newest_county_reports(latest_date_rows).drop(*SERIES_ORDER)
    counties = checkpoint(
        latest_reports.withColumn("county_count", lit(1).cast("long"))
    )
    states = checkpoint(counties.groupBy("province_state").agg(*sum_exprs))
    nation = states.agg(*sum_exprs)

    parent_totals = states.select("province_state", col("confirmed").alias("parent"))
    counties = lookup_join(counties, parent_totals, ["province_state"], null_safe=True)
    states = states.withColumn("parent", nation.select("confirmed").scalar())
    return (
        counties.withColumn("geo_level", lit("county"))
        .unionByName(
            states.withColumn("geo_level", lit("state")), allowMissingColumns=True
        )
        .unionByName(
            nation.withColumn("geo_level", lit("nation")), allowMissingColumns=True
        )
        .select(
            "geo_level",
            "province_state",
            "county_id",
            *measures,
            rate("deaths", "confirmed", 100).alias("death_pct"),
            try_divide("confirmed", "parent").alias("parent_share"),
        )
    )


def state_totals_as_known(county_daily: DataFrame) -> DataFrame:
    """Compute each state's month-end case totals, both as known at the time and as known now.

    Reports are first reduced to the latest per county, reporting month and month in which they
    became known. This small candidate set is enough for every month-end as-of lookup.
    """
    reports = county_daily.dropna(subset=["confirmed"]).withColumns(
        {
            "described": last_day("report_date"),
            "known_by": last_day(greatest("report_date", utc_date("received_at"))),
        }
    )
    candidates = reports.groupBy("county_id", "described", "known_by").agg(
        F.max(struct(*SERIES_ORDER, "confirmed", "province_state")).alias("report")
    )
    county_candidates = candidates.groupBy("county_id").agg(
        collect_list(struct("report", "described", "known_by")).alias("candidates")
    )
    month_ends = reports.select("described").distinct().agg(collect_list("described"))

    def get_report_as_of(field: str) -> Column:
        eligible = F.filter(
            "candidates", lambda candidate: candidate[field] <= col("month_end")
        )
        return array_max(eligible)["report"]

    return (
        county_candidates.withColumn("months", month_ends.scalar())
        .withColumn("month_end", explode("months"))
        .withColumns(
            {
                "known": get_report_as_of("known_by"),
                "final": get_report_as_of("described"),
            }
        )
        .groupBy("month_end", col("final.province_state").alias("province_state"))
        .agg(
            count("known").alias("known_counties"),
            zeroifnull(F.sum("known.confirmed")).alias("known_confirmed"),
            count("final").alias("final_counties"),
            F.sum("final.confirmed").alias("final_confirmed"),
        )
        .filter(col("final_counties") > 0)
    )


def weekly_top_counties(
    county_daily: DataFrame, county_profile: DataFrame, k: int = 10
) -> DataFrame:
    """Return each state's top ``k`` counties by weekly new cases, with their prior-week ranks."""
    profiles = county_profile.select("county_id", "province_state")
    weekly = (
        weekly_cases(county_daily)
        .filter(col("week_cases") > 0)
        .join(profiles, "county_id")
    )
    state_week_key = ["province_state", "week_start"]

    def rank_within_state(df: DataFrame, state_weeks: Groups) -> DataFrame:
        order_by = [desc("week_cases"), "county_id"]
        ranked = state_weeks.running_totals(df, order_by, {"sort_position": lit(1)})
        return state_weeks.totals(ranked, {"state_cases": "week_cases"})

    return (
        over_groups(
            weekly, state_week_key, rank_within_state, profiles.select("province_state")
        )
        .withColumn("previous_position", previous_week_value("sort_position"))
        .filter(col("sort_position") <= k)
        .select(
            *state_week_key,
            "county_id",
            "week_cases",
            "sort_position",
            "previous_position",
            try_divide("week_cases", "state_cases").alias("state_share"),
        )
    )


def _compute_concentration(counties: DataFrame, state_days: Groups) -> DataFrame:
    by_total = state_days.gather(counties).groupBy(*_STATE_DAY_KEY, "confirmed")
    histogram = by_total.agg(
        count("*").alias("counties"), F.sum("confirmed").alias("cases")
    )
    desc_window = Window.partitionBy(*_STATE_DAY_KEY).orderBy(desc("confirmed"))
    preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = histogram.withColumns(
        {
            "larger_counties": zeroifnull(F.sum("counties").over(preceding_window)),
            "larger_cases": zeroifnull(F.sum("cases").over(preceding_window)),
            "county_count": F.sum("counties").over(full_window),
            "total_confirmed": F.sum("cases").over(full_window),
        }
    ).filter(col("total_confirmed") > 0)

    gap_to_half_sql = "(total_confirmed + 1) div 2 - larger_cases"
    counties_needed = when(
        expr(f"{gap_to_half_sql} > 0"),
        expr(f"least(counties, ({gap_to_half_sql} - 1) div confirmed + 1)"),
    )
    # In the sum of all pairwise differences, a total is added once per smaller county and
    # subtracted once per larger one.
    gini_weight = col("county_count") - col("counties") - 2 * col("larger_counties")
    pairwise_diff_sum = F.sum(col("cases").cast("decimal(20,0)") * gini_weight).cast(
        "double"
    )
    return histogram.groupBy(*_STATE_DAY_KEY, "county_count", "total_confirmed").agg(
        (F.max("confirmed") / col("total_confirmed")).alias("top_county_share"),
        F.sum(counties_needed).alias("counties_for_half"),
        (pairwise_diff_sum / col("county_count") / col("total_confirmed")).alias(
            "gini"
        ),
    )


def state_case_concentration(county_daily: DataFrame) -> DataFrame:
    """Compute case concentration metrics per state and day.

    The metrics are the top county's share, the number of counties that account for half of the
    cases, and the Gini coefficient.

    Counties with equal totals are aggregated into one row. At most about sqrt(2 T) distinct
    non-negative integers can sum to T, so a group stays small regardless of the county count.
    """
    reports = build_daily_series(
        county_daily, "county_id", "province_state", "confirmed"
    )
    counties = reports.filter(col("confirmed") >= 0).drop("county_id")
    return over_groups(
        counties,
        _STATE_DAY_KEY,
        _compute_concentration,
        county_daily.select(*_STATE_DAY_KEY),
    )
