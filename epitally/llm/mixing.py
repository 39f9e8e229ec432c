"""Resample a corpus to target weights over a hierarchy, such as domain, language, source.

The token budget is allocated from the root to the leaves. A node's shortfall is redistributed to
its siblings, and moves up a level only once they are all at capacity. Each leaf then repeats its
documents in seeded epochs, and takes the prefix that fills its budget.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from epitally.llm.columns import WORD, text_or_empty, unique_column_name
from epitally.operators.joins import lookup_join
from epitally.workspace import checkpoint

MAX_LEAVES = 200_000

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column that names its nodes, and their weights among siblings.

    ``weights`` maps a node's name, or its full path, to its weight; unlisted nodes default to
    ``other``. If it is omitted, a node's weight is its token count raised to ``exponent``.
    """

    column: str | Column
    weights: Mapping[str | None | Path, float] | None = None
    other: float = 0.0
    exponent: float = 1.0

    def __post_init__(self):
        if min([self.other, *(self.weights or {}).values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight(self, path: Path, tokens: int) -> float:
        """Return the weight of the node at ``path``, given its token count."""
        if self.weights is None:
            return tokens**self.exponent
        return self.weights.get(path, self.weights.get(path[-1], self.other))


def _allocate_budget(
    budget: int, weights: list[Fraction], capacities: list[int]
) -> list[int]:
    """Split ``budget`` into integer shares by weight, redistributing any excess over capacity."""
    shares = [0] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: capacities[i] / weights[i]):
        shares[i] = min(capacities[i], round(budget * weights[i] / remaining_weight))
        budget = budget - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def allocate_leaf_budgets(
    leaf_tokens: Mapping[Path, int],
    levels: Sequence[Level],
    total: int,
    max_epochs: float,
) -> dict[Path, int]:
    """Allocate ``total`` tokens to leaves, capping each at ``max_epochs`` times its token count."""
    tokens = defaultdict(int)
    capacity = defaultdict(int)
    children = defaultdict(dict)
    for leaf in sorted(leaf_tokens, key=repr):
        tokens[leaf], capacity[leaf] = leaf_tokens[leaf], int(
            leaf_tokens[leaf] * max_epochs
        )
    for depth in range(len(levels), 0, -1):
        for path in [path for path in tokens if len(path) == depth]:
            parent = path[:-1]
            weight = Fraction(levels[depth - 1].weight(path, tokens[path]))
            children[parent][path] = weight
            tokens[parent] += tokens[path]
            capacity[parent] += capacity[path] if weight else 0

    budgets: dict[Path, int] = {(): total}
    for parent in sorted(children, key=len):
        weights = children[parent]
        capacities = [capacity[path] for path in weights]
        budgets.update(
            zip(
                weights,
                _allocate_budget(budgets[parent], [*weights.values()], capacities),
            )
        )
    return {leaf: budgets[leaf] for leaf in leaf_tokens}


def _find_cutoff_draws(draws: DataFrame) -> DataFrame:
    """Return each leaf's ``last`` draw whose document starts within the remaining budget ``rest``.

    Tokens are summed in range buckets (``slice``) of draws, and only the bucket containing the
    cutoff is sorted. With as many buckets as rows per bucket, no task sorts more than the square
    root of a leaf's row count.
    """

    def find_cutoff(token_sums: DataFrame, order_col: str) -> DataFrame:
        window = Window.partitionBy("leaf").orderBy(order_col)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        remaining = col("rest") - zeroifnull(F.sum("tokens").over(preceding))
        return (
            token_sums.withColumn("rest", remaining)
            .filter("rest > 0 AND rest <= tokens")
            .drop("tokens")
        )

    tokens = F.sum("tokens").alias("tokens")
    bucketed = draws.withColumn("slice", floor(col("draw") / 2.0**64 * col("slices")))
    bucket_totals = bucketed.groupBy("leaf", "rest", "slice").agg(tokens)
    cutoff_buckets = checkpoint(find_cutoff(bucket_totals, "slice"))
    candidates = lookup_join(bucketed.drop("rest"), cutoff_buckets, ["leaf", "slice"])
    cutoffs = find_cutoff(
        candidates.groupBy("leaf", "rest", "draw").agg(tokens), "draw"
    )
    return cutoffs.select("leaf", col("draw").alias("last"))


def mix(
    docs: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: float = 4,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``epoch`` (from 0) and ``n_tokens``.

    ``total_tokens`` defaults to the corpus size, and ``tokens`` to a text's word count plus one.
    Documents are never split, so a leaf may exceed its budget by part of one. The output is capped
    at ``max_epochs`` even if that falls short of the total. Texts are never shuffled, and the
    result doesn't depend on partitioning. More than ``MAX_LEAVES`` leaves raise ``ValueError``.

    Null level values form their own node. A null text is treated as empty, and a null or
    non-positive token count as 1. Rows of a leaf with the same ``doc_id`` and text are sampled or
    dropped together. Empty input gives empty output. Other columns pass through; the two new ones
    replace existing columns of the same names.
    """
    if not levels or max_epochs < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, and no negative budget or number of epochs"
        )
    spark = docs.sparkSession
    tokens = regexp_count(text_or_empty(), lit(WORD)) + 1 if tokens is None else tokens
    tokens = greatest(tokens.cast("long"), lit(1))
    path = array(*(coalesce(level.column).cast("string") for level in levels))
    leaf_hash = xxhash64(to_json(path))
    doc_hash = xxhash64("doc_id", "text", lit(seed))
    metadata = docs.select(leaf_hash, path, doc_hash, tokens).toDF(
        "leaf", "path", "identity", "tokens"
    )
    metadata = checkpoint(metadata)

    sizes = (
        metadata.groupBy("leaf", "path")
        .agg(F.sum("tokens"), count("*"))
        .take(MAX_LEAVES + 1)
    )
    if len(sizes) > MAX_LEAVES:
        raise ValueError(
            f"the tree has over {MAX_LEAVES} leaves; group the smallest ones"
        )
    leaf_tokens = {
        tuple(leaf_path): num_tokens for _, leaf_path, num_tokens, _ in sizes
    }
    total = sum(leaf_tokens.values()) if total_tokens is None else total_tokens
    budgets = allocate_leaf_budgets(leaf_tokens, levels, total, max_epochs)
    plan_type = pa.struct(
        dict.fromkeys(["leaf", "epochs", "rest", "slices"], pa.int64())
    )
    plan = [
        (leaf_id, *divmod(budgets[tuple(leaf_path)], num_tokens), math.isqrt(num_rows))
        for leaf_id, leaf_path, num_tokens, num_rows in sizes
    ]
    plan = spark.createDataFrame(pa.Table.from_struct_array(pa.array(plan, plan_type)))

    draws = metadata.join(broadcast(plan), "leaf")
    draws = draws.withColumn("draw", xxhash64("identity", "epochs"))
    join_key = unique_column_name(docs, "leaf")
    quota_col = unique_column_name(docs, "quota")
    quotas = plan.join(broadcast(_find_cutoff_draws(draws)), "leaf", "left")
    quotas = checkpoint(
        quotas.select("leaf", struct("epochs", "last")).toDF(join_key, quota_col)
    )
    df = docs.join(broadcast(quotas), leaf_hash == col(join_key))
    full_epochs = col(quota_col)["epochs"]
    in_partial_epoch = xxhash64(doc_hash, full_epochs) <= col(quota_col)["last"]
    num_copies = (full_epochs + zeroifnull(in_partial_epoch.cast("int"))).cast("int")
    df = df.filter(num_copies > 0).withColumn("n_tokens", tokens)
    return df.withColumn("epoch", explode(sequence(lit(0), num_copies - 1))).drop(
        join_key, quota_col
    )
