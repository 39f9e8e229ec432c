"""Convert reported cumulative totals into daily and weekly counts suitable for model fitting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    nullifzero,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from epitally.operators.latest import build_daily_series

BATCH_DAYS = 14

# The latest total has no later value to validate it; real totals rarely grow this much in a day.
_OUTLIER_FACTOR = 5

# Fit status of a country: either fitted, or the reason it could not be.
FITTED = "fitted"
NO_RISE = "no_rise"
TOO_SHORT = "too_short"


def _filter_by_neighbours(
    totals: DataFrame, lower_bound: Column, upper_bound: Column
) -> DataFrame:
    """Drop totals outside the bounds set by their neighbours, if those bounds are consistent."""
    with_bounds = totals.withColumns(
        {"before": zeroifnull(lower_bound), "after": upper_bound}
    )
    is_valid = "after IS NULL OR before > after OR total BETWEEN before AND after"
    return with_bounds.filter(is_valid).drop("before", "after")


def _drop_outliers(totals: DataFrame, date_window: WindowSpec) -> DataFrame:
    """Drop spurious zeros, then runs of outliers using three-day medians, then single outliers."""
    total = col("total")

    def rolling_median(shift_fn: Callable[[Column, int], Column]) -> Column:
        near, middle, far = (
            shift_fn(total, offset).over(date_window) for offset in (1, 2, 3)
        )
        capped = when(far.isNotNull(), least(far, greatest(near, middle)))
        return greatest(least(near, middle), capped)

    non_negative = totals.filter(total >= 0).withColumn(
        "highest", F.max(total).over(date_window)
    )
    candidates = non_negative.filter("total > 0 OR highest = 0").drop("highest")
    filtered = _filter_by_neighbours(
        candidates, rolling_median(lag), rolling_median(lead)
    )
    return _filter_by_neighbours(
        filtered, lag(total).over(date_window), lead(total).over(date_window)
    )


def repair_totals(
    totals: DataFrame, keys: Sequence[str], batch_days: int = BATCH_DAYS
) -> DataFrame:
    """Return a non-decreasing ``total`` and its increment, ``rise``, for each day of each series.

    Outliers, null totals and missing days are interpolated. An increase after a plateau is treated
    as a batch report and spread back over up to ``batch_days``. A downward revision scales all
    earlier days proportionally. If the latest total looks like an outlier, it is kept and flagged
    ``doubtful``. Columns other than ``report_date`` and ``total`` must be constant in a series.
    """
    total = col("total")
    previous = col("previous")
    days_ago = col("days_ago")
    date_window = Window.partitionBy(*keys).orderBy("report_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_since_last_row = datediff("report_date", lag("report_date").over(date_window))

    changes = (
        _drop_outliers(totals, date_window)
        .withColumns(
            {
                "previous": lag(total).over(date_window),
                "gap": days_since_last_row,
                "newest": lead(total).over(date_window).isNull(),
            }
        )
        .filter(~total.eqNullSafe(previous) | col("newest"))
    )
    log_revision = when(total < previous, log(total / previous)).otherwise(0)
    changes = changes.withColumns(
        {
            "doubtful": col("newest")
            & (total / _OUTLIER_FACTOR > nullifzero(previous)),
            "span": coalesce(days_since_last_row, lit(1)),
            "upheld": exp(
                F.sum(log_revision).over(full_window)
                - F.sum(log_revision).over(running_window)
            ),
        }
    )
    increment = (greatest(total, previous) - previous) * col("upheld")
    spread_days = least(
        "span", greatest("gap", lit(batch_days)), when(col("doubtful"), 1)
    )
    daily = changes.withColumn("days_ago", explode(sequence(lit(0), col("span") - 1)))
    return daily.withColumns(
        {
            "report_date": date_sub("report_date", days_ago),
            "total": total * col("upheld")
            - zeroifnull(increment) * least(days_ago, spread_days) / spread_days,
            "rise": when(days_ago < spread_days, increment / spread_days).otherwise(0),
            "doubtful": col("doubtful").eqNullSafe(True) & (days_ago == 0),
        }
    ).select(*totals.columns, "rise", "doubtful")


def country_repaired_series(
    country_daily: DataFrame, batch_days: int = BATCH_DAYS
) -> DataFrame:
    """Apply ``repair_totals`` to each country's cases. ``new_cases`` is null on its first day."""
    series = build_daily_series(country_daily, "country", "confirmed")
    totals = series.withColumnRenamed("confirmed", "total")
    repaired = repair_totals(totals, ["country"], batch_days)
    return repaired.withColumnsRenamed({"total": "confirmed", "rise": "new_cases"})


def weekly_increments(country_daily: DataFrame, *measures: str) -> DataFrame:
    """Return one row per non-null country with repaired weekly increments of cumulative measures.

    Weeks count back from ``last_date``, the last day on which the first measure was positive, and
    ``weeks`` is the number back to ``first_date``. ``latest_total`` is that measure's last total
    not flagged ``doubtful``, and ``has_risen`` is true if it increased by at least 1. Week w of
    measure m is at index w * len(measures) + m in both ``rises`` (the increments) and ``known``
    (the fraction of the week's days with a valid increment).
    """
    positive_date = when(col(measures[0]) > 0, col("report_date"))
    date_bounds = {
        "first_date": F.min("report_date"),
        "last_date": F.max(positive_date),
    }
    series = build_daily_series(country_daily, "country", *measures).withColumns(
        {
            name: bound.over(Window.partitionBy("country"))
            for name, bound in date_bounds.items()
        }
    )
    group_cols = ["country", *date_bounds]
    totals = series.select(
        *group_cols,
        "report_date",
        posexplode(array(*measures)).alias("measure", "total"),
    )
    week = floor(datediff("last_date", "report_date") / 7).cast("int")
    weekly = (
        repair_totals(totals, ["country", "measure"])
        .filter("NOT doubtful")
        .groupBy(
            *group_cols,
            "measure",
            (week * len(measures) + col("measure")).alias("index"),
        )
        .agg(
            F.sum("rise").alias("rises"),
            (count("rise") / 7).alias("known"),
            F.max("total").alias("total"),
        )
    )
    is_first_measure = col("measure") == 0
    entry = struct("index", struct("rises", "known"))
    country_stats = weekly.groupBy(*group_cols).agg(
        map_from_entries(collect_list(when(col("index") >= 0, entry))).alias(
            "by_index"
        ),
        F.max(when(is_first_measure, col("total"))).alias("latest_total"),
        F.sum(when(is_first_measure, col("rises"))).alias("risen"),
    )
    all_countries = country_daily.select("country").dropna().distinct()
    num_weeks = ceil(datediff("last_date", "first_date") / 7).cast("int")
    indices = sequence(lit(0), num_weeks * len(measures) - 1)

    def to_dense_array(field: str) -> Column:
        return transform(indices, lambda i: zeroifnull(col("by_index")[i][field]))

    return all_countries.join(country_stats, "country", "left").select(
        *group_cols,
        num_weeks.alias("weeks"),
        "latest_total",
        (zeroifnull("risen") >= 1 - 1e-9).alias("has_risen"),
        to_dense_array("rises").alias("rises"),
        to_dense_array("known").alias("known"),
    )
