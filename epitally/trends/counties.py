"""County-level indicators on daily, weekly and monthly time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from epitally.functions.dates import month_start, week_start
from epitally.functions.rates import per_100k
from epitally.operators.latest import build_daily_series, latest_date
from epitally.operators.windows import over_groups
from epitally.plans.world import with_death_growth

# A high-incidence week has at least one new case per this many people (100 per 100,000).
HIGH_INCIDENCE_PEOPLE_PER_CASE = 1000


def get_populated_counties(county_profile: DataFrame, *columns: str) -> DataFrame:
    """Select ``county_id``, ``population`` and ``columns`` where the population is positive."""
    populated = county_profile.filter(col("population") > 0)
    return populated.select("county_id", "population", *columns)


def is_high_incidence(cases_col: str = "week_cases") -> Column:
    """Check whether weekly cases meet the threshold for ``population``, using exact arithmetic."""
    cases = col(cases_col).cast("decimal(20,0)")
    return cases * HIGH_INCIDENCE_PEOPLE_PER_CASE >= col("population")


def previous_week_value(column: Column | str) -> Column:
    """Return the county's value for the previous calendar week, or null if that week is missing."""
    county_window = Window.partitionBy("county_id").orderBy("week_start")
    is_consecutive = lag("week_start").over(county_window) == date_sub("week_start", 7)
    return when(is_consecutive, lag(column).over(county_window))


def weekly_cases(county_daily: DataFrame) -> DataFrame:
    """Compute ``week_cases`` per county and ``week_start``.

    The value is the increase in the weekly maximum of cumulative cases, floored at 0. Using the
    maximum avoids deduplication and ignores spurious zeros. A week is omitted if the previous
    week has no report.
    """
    weekly_totals = (
        county_daily.dropna(subset=["confirmed"])
        .groupBy("county_id", week_start("report_date").alias("week_start"))
        .agg(F.max("confirmed").alias("level"))
    )
    deltas = weekly_totals.withColumn(
        "rise", col("level") - previous_week_value("level")
    ).dropna(subset=["rise"])
    return deltas.select(
        "county_id", "week_start", greatest("rise", lit(0)).alias("week_cases")
    )


def county_calendar_fill(county_daily: DataFrame) -> DataFrame:
    """Return one row per county and day up to the table's latest date, forward-filling totals."""
    delta_to_total = {"new_cases": "confirmed", "new_deaths": "deaths"}
    county_window = Window.partitionBy("county_id").orderBy("report_date")
    preceding_window = county_window.rowsBetween(Window.unboundedPreceding, -1)

    exprs = {"next_report": lead("report_date").over(county_window)}
    for delta_col, total_col in delta_to_total.items():
        previous_total = last(total_col, ignorenulls=True).over(preceding_window)
        exprs[total_col] = coalesce(total_col, previous_total)
        exprs[delta_col] = coalesce(total_col, previous_total) - previous_total
    fill_end = coalesce(date_sub("next_report", 1), latest_date(county_daily))
    filled = (
        build_daily_series(county_daily, "county_id", *delta_to_total.values())
        .withColumns(exprs)
        .withColumn("silent_days", datediff(fill_end, "report_date"))
        .withColumn("offset", explode(sequence(lit(0), "silent_days")))
    )
    is_reported = col("offset") == 0
    return filled.select(
        "county_id",
        date_add("report_date", "offset").alias("report_date"),
        is_reported.alias("reported"),
        *delta_to_total.values(),
        *(
            when(is_reported, col(delta_col))
            .when(col(total_col).isNotNull(), 0)
            .alias(delta_col)
            for delta_col, total_col in delta_to_total.items()
        ),
    )


def county_incidence(county_daily: DataFrame, county_profile: DataFrame) -> DataFrame:
    """Compute the seven-day incidence per 100,000 people for each county and its state."""
    week_ago_window = Window.partitionBy("county_id").orderBy(unix_date("report_date"))
    week_ago_window = week_ago_window.rangeBetween(-7, -7)
    populations = get_populated_counties(county_profile, "province_state")
    county_cases = (
        build_daily_series(county_daily, "county_id", "confirmed")
        .withColumn(
            "cases_7d", col("confirmed") - F.max("confirmed").over(week_ago_window)
        )
        .dropna(subset=["cases_7d"])
        .drop("confirmed")
        .join(populations, "county_id")
    )
    sum_cols = {"state_cases": "cases_7d", "state_population": "population"}
    with_state_totals = over_groups(
        county_cases,
        ["province_state", "report_date"],
        lambda df, groups: groups.totals(df, sum_cols),
        sized_by=populations.select("province_state"),
    )
    return with_state_totals.select(
        "county_id",
        "report_date",
        "province_state",
        "cases_7d",
        per_100k("cases_7d", "population").alias("incidence"),
        per_100k("state_cases", "state_population").alias("state_incidence"),
    )


def county_monthly_death_growth(county_daily: DataFrame) -> DataFrame:
    """Compute growth in each county's maximum death total since its previous reported month."""
    monthly = county_daily.groupBy(
        "county_id", month_start("report_date").alias("month_start")
    ).agg(F.max("deaths").alias("monthly_deaths"))
    return with_death_growth(
        monthly, Window.partitionBy("county_id").orderBy("month_start")
    )


def outbreak_waves(county_daily: DataFrame, county_profile: DataFrame) -> DataFrame:
    """Return the size and peak of each run of consecutive high-incidence weeks per county."""
    weekly = weekly_cases(county_daily).join(
        get_populated_counties(county_profile), "county_id"
    )
    county_window = Window.partitionBy("county_id").orderBy("week_start")
    high_incidence_weeks = (
        weekly.filter(is_high_incidence())
        .withColumn(
            "opens_wave", previous_week_value("week_cases").isNull().cast("int")
        )
        .withColumn("wave_no", F.sum("opens_wave").over(county_window).cast("int"))
    )
    peak_sort_key = struct(-col("week_cases"), "week_start")
    return high_incidence_weeks.groupBy("county_id", "wave_no").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        count("*").cast("int").alias("week_count"),
        F.sum("week_cases").alias("wave_cases"),
        min_by("week_start", peak_sort_key).alias("peak_week"),
        F.max("week_cases").alias("peak_cases"),
    )
