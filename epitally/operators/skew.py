"""Detect hot groups that are too large for one task, and summarize data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    ceil,
    count,
    desc,
    lit,
    try_divide,
    xxhash64,
)

from epitally.workspace import checkpoint

GROUP_ROWS_SETTING = "spark.epitally.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000
MAX_LISTED_GROUPS = 1_000
ROWS_PER_TASK = 500_000

# Expected sample size for a group at the size limit, giving a sampling error of about 7%.
_SAMPLE_ROWS = 200

Transform = Callable[[DataFrame], DataFrame]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate how many shuffle tasks are needed for each to sort or aggregate in memory.

    Spark sizes tasks by compressed bytes, but narrow rows are many times larger in memory.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def estimate_tasks_per_group(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each ``group`` above the size limit and the number of ``tasks`` it needs.

    Sizes are estimated from a small sample of the key columns, so the shuffle is negligible. The
    estimate only selects between exact processing strategies, so it can't affect results.
    """
    limit = max_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS / limit)
    sampled_keys = rows.select(*keys).sample(fraction, seed=0)
    num_tasks = ceil(count("*") / (limit * fraction)).alias("tasks")
    return (
        sampled_keys.groupBy(xxhash64(*keys).alias("group"))
        .agg(num_tasks)
        .filter("tasks > 1")
    )


def find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the largest groups above the size limit, up to ``MAX_LISTED_GROUPS``."""
    groups_by_size = estimate_tasks_per_group(rows, keys).orderBy(desc("tasks"))
    return [row.group for row in groups_by_size.take(MAX_LISTED_GROUPS)]


def is_in_groups(keys: Sequence[str], group_hashes: Sequence[int]) -> Column:
    """Return whether a row belongs to a group found by ``find_hot_groups``. Never null."""
    return xxhash64(*keys).isin(list(group_hashes))


def transform_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    default_transform: Transform,
    hot_transform: Transform,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``default_transform`` to groups that fit in one task and ``hot_transform`` to the rest.

    ``hot_transform`` must be correct for groups of any size: it receives every row when there are
    too many hot groups to collect. If ``rows`` is expensive to compute, pass ``sized_by``, a table
    with a subset of the key columns whose groups are at least as large. It is sampled instead, so
    ``rows`` is computed only once.
    """
    key_rows = rows.select(*keys) if sized_by is None else sized_by
    hot_groups = find_hot_groups(key_rows, key_rows.columns)
    if not hot_groups:
        return default_transform(rows)
    if len(hot_groups) == MAX_LISTED_GROUPS:
        return hot_transform(rows)
    is_hot = is_in_groups(key_rows.columns, hot_groups)
    rows = rows if sized_by is None else checkpoint(rows)
    return default_transform(rows.filter(~is_hot)).unionByName(
        hot_transform(rows.filter(is_hot))
    )


def preaggregate_hot_groups(
    rows: DataFrame, keys: Sequence[str], aggregate: Transform
) -> DataFrame:
    """Pre-aggregate hot groups so that all rows can then be shuffled by ``keys``.

    Reports are nearly unique, so pre-aggregating the other groups would add a sort with no benefit.
    """
    return transform_by_group_size(
        rows, keys, lambda df: df, lambda df: aggregate(df).select(*rows.columns)
    )


def record_counts(rows: DataFrame, key: str) -> DataFrame:
    """Count rows per value of ``key``, including null, in descending order of count."""
    counts = rows.groupBy(key).agg(count("*").alias("record_count"))
    return counts.orderBy(desc("record_count"), key)


def skew_summary(counts: DataFrame, key: str) -> DataFrame:
    """Return one row comparing max and mean ``record_count``, with the ratio rounded half-even."""
    stats = counts.agg(
        count("*").alias("group_count"),
        F.max("record_count").alias("max_records"),
        avg("record_count").alias("avg_records"),
    )
    ratio = bround(try_divide("max_records", "avg_records"), 2)
    return stats.select(lit(key).alias("key_name"), "*", ratio.alias("skew_ratio"))
