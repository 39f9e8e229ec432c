"""Sort and rank whole tables without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from epitally.workspace import checkpoint

Order = Sequence[Column | str]


def sort_balanced(rows: DataFrame, order: Order) -> DataFrame:
    """Sort globally, breaking ties by source partition to spread hot keys across ranges."""
    salted = rows.withColumn("_source", spark_partition_id())
    return salted.orderBy(*order, "_source").drop("_source")


def rank_rows(rows: DataFrame, order: Order, k: int | None = None) -> DataFrame:
    """Sort ``rows`` and number them from 1 in ``sort_position``; keep the first ``k`` if given.

    With ``k``, each task emits only its local top ``k`` rows. A full ranking uses a range sort in
    which each partition numbers its own rows, offset by the row count of the preceding partitions.
    """
    if k is not None:
        position = row_number().over(Window.orderBy(*order)).cast("long")
        return rows.orderBy(*order).limit(k).withColumn("sort_position", position)

    # Range boundaries are resampled on every evaluation, so checkpoint the sort before counting.
    numbered = checkpoint(
        sort_balanced(rows, order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_position = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_position - first_row_id
        next_position += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return numbered.withColumn("sort_position", col("_serial") + offset).drop(
        "_range", "_serial"
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int = 1
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered in ``sort_position``.

    Spark applies the limit before the shuffle too, so a task sends at most ``k`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_k = rows.withColumn("sort_position", position).filter(col("sort_position") <= k)
    return top_k.withColumn("sort_position", col("sort_position").cast("long"))
