"""Deduplicate repeated and restated reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from epitally.operators.joins import lookup_join
from epitally.operators.skew import preaggregate_hot_groups
from epitally.workspace import checkpoint

# For reports on the same day, the latest arrival takes precedence; the report ID breaks ties.
ARRIVAL_ORDER = ("received_at", "report_id")
SERIES_ORDER = ("report_date", *ARRIVAL_ORDER)


def _extreme_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    payload_cols = [name for name in rows.columns if name not in (*keys, *order)]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *payload_cols)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(*rows.columns)


def last_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each group by ``order``, with map-side partial aggregation."""
    return _extreme_row(rows, keys, order, F.max)


def first_row(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row of each group by ``order``, with map-side partial aggregation."""
    return _extreme_row(rows, keys, order, F.min)


def last_arrival(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently received report in each group."""
    return last_row(reports, keys, ARRIVAL_ORDER)


def filter_to_latest_date(reports: DataFrame, location_col: str) -> DataFrame:
    """Keep reports from each location's latest ``report_date``. Null locations form one group.

    ``last_row`` sorts each task's entire input. Finding the dates first costs an extra scan, but
    needs only one hash table entry per location and leaves few rows to sort.
    """
    latest_dates = checkpoint(
        reports.groupBy(location_col).agg(F.max("report_date").alias("report_date"))
    )
    return lookup_join(
        reports, latest_dates, latest_dates.columns, null_safe=True, selective=True
    )


def get_latest_reports(reports: DataFrame, location_col: str) -> DataFrame:
    """Return each location's latest report in the full history, by date and then arrival."""
    return last_row(
        filter_to_latest_date(reports, location_col), [location_col], SERIES_ORDER
    )


def latest_date(reports: DataFrame) -> Column:
    """Return the table's latest ``report_date`` as a scalar subquery."""
    return reports.agg(F.max("report_date")).scalar()


def build_daily_series(
    reports: DataFrame,
    location_col: str,
    *values: str,
    keep: Callable[..., DataFrame] = last_row,
) -> DataFrame:
    """Deduplicate reports to the latest arrival per non-null location and day.

    Returns ``location_col``, ``report_date`` and ``values``. Pass ``keep=first_row`` to keep the
    earliest arrival instead.

    One shuffle by location serves both the deduplication and the caller's windows and groupings.
    Locations with too many reports for one task are pre-aggregated to one row per day, so the
    date range bounds the length of every series.
    """
    dedup_keys = [location_col, "report_date"]
    deduplicate = partial(keep, keys=dedup_keys, order=ARRIVAL_ORDER)
    required_cols = dict.fromkeys([*dedup_keys, *values, *ARRIVAL_ORDER])
    with_location = reports.filter(col(location_col).isNotNull()).select(*required_cols)
    preaggregated = preaggregate_hot_groups(with_location, [location_col], deduplicate)
    return deduplicate(preaggregated.repartition(location_col)).select(
        *dedup_keys, *values
    )
