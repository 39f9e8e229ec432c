"""Deterministic, size-limited sampling of labelled texts for training classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
)

from epitally.llm.columns import uniform
from epitally.operators.joins import lookup_join
from epitally.workspace import checkpoint


def labelled_sample(
    labelled_df: DataFrame, label_col: str, max_rows: int, max_bytes: int, seed: int = 0
) -> tuple[list[str], list]:
    """Sample distinct, untruncated texts and their labels, up to ``max_rows`` and ``max_bytes``.

    Sampling is stratified, with an equal budget per label so that rare labels are kept in full.
    Rows with a null text or label are dropped, as are texts larger than ``max_bytes / 16``.
    The sample and its order depend on the rows and the seed, not on how rows are partitioned.
    """
    df = labelled_df.select(
        make_valid_utf8("text").alias("text"), col(label_col).alias("label")
    )
    df = df.dropna().withColumn("size", octet_length("text"))
    df = df.filter(col("size") <= max_bytes / 16)
    label_stats_df = checkpoint(
        df.groupBy("label").agg(count("*").alias("texts"), F.sum("size").alias("bytes"))
    )
    num_labels = max(label_stats_df.count(), 1)
    excess_ratio = (
        greatest(col("texts") / max_rows, col("bytes") / max_bytes) * num_labels
    )
    sampled_df = lookup_join(
        df, label_stats_df.select("label", excess_ratio.alias("excess")), ["label"]
    )
    sampled_df = sampled_df.withColumn(
        "rank", uniform("text", "label", lit(seed)) * col("excess")
    )
    sampled_df = checkpoint(sampled_df.filter("rank < 1").drop("excess").distinct())

    top_rows = sampled_df.select("rank", "size").orderBy("rank").take(max_rows)
    num_rows = np.searchsorted(
        np.cumsum([row.size for row in top_rows]), max_bytes, side="right"
    )
    if not num_rows:
        return [], []
    sample = (
        sampled_df.filter(col("rank") <= top_rows[num_rows - 1].rank)
        .toArrow()
        .sort_by("rank")
    )
    return sample["text"].to_pylist(), sample["label"].to_pylist()
