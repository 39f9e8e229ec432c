"""Exact k-nearest-neighbour search by cosine similarity, pruned with a pivot tree.

The tree is built from a bounded sample of the vectors. Each vector is assigned to a cell, the leaf
reached by following the nearest pivot at every level. A first pass searches each query vector's own
cell for an upper bound on the distance to its true neighbours. A second pass searches every branch
whose boundary lies within that radius, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    md5,
    pandas_udf,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
)

from epitally.operators.joins import lookup_join
from epitally.operators.ranking import top_k_per_group
from epitally.workspace import checkpoint, get_shuffle_partitions

CELL_SIZE = 512
BLOCK_SIZE = 2048
MAX_PIVOT_BYTES = 32 * 1024**2

_MAX_BRANCHES = 64
_EPSILON = 1e-9

# Either a leaf (cell ID) or an internal node (pivots and one subtree per pivot).
_Tree = int | tuple[np.ndarray, list]


def _build_pivot_tree(pivots: np.ndarray, cells: np.ndarray) -> _Tree:
    if len(cells) == 1:
        return int(cells[0])
    fits_one_node = len(cells) <= _MAX_BRANCHES
    fanout = len(cells) if fits_one_node else min(math.isqrt(len(cells)), _MAX_BRANCHES)
    node_pivots = pivots[cells[:fanout]]
    branch_ids = np.append(
        np.arange(fanout), (pivots[cells[fanout:]] @ node_pivots.T).argmax(axis=1)
    )
    return node_pivots, [
        _build_pivot_tree(pivots, cells[branch_ids == i]) for i in range(fanout)
    ]


def _traverse_tree(
    tree: _Tree, vectors: np.ndarray, rows: np.ndarray, radius: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell with the ``rows`` in it or, given a ``radius``, those that may overlap it."""
    if isinstance(tree, int):
        yield tree, rows
        return
    pivots, branches = tree
    similarities = vectors[rows] @ pivots.T
    nearest = similarities.argmax(axis=1)
    if radius is None:
        branch_mask = nearest[:, None] == np.arange(len(pivots))
    else:
        # Distance to the hyperplane bisecting two pivots = similarity difference / pivot distance.
        pivot_distance = np.linalg.norm(pivots[:, None] - pivots, axis=2)[nearest]
        branch_mask = (
            similarities.max(axis=1)[:, None] - similarities
            <= radius[rows, None] * pivot_distance + _EPSILON
        )
    for i in np.flatnonzero(branch_mask.any(axis=0)):
        yield from _traverse_tree(branches[i], vectors, rows[branch_mask[:, i]], radius)


def _assign_cell(tree: Broadcast) -> Column:
    def assign_cells(vectors: pd.Series) -> pd.Series:
        cells = np.empty(len(vectors), np.int32)
        for cell, rows in _traverse_tree(
            tree.value, np.stack(vectors), np.arange(len(vectors))
        ):
            cells[rows] = cell
        return pd.Series(cells)

    return pandas_udf(assign_cells, "int")("vector")


def _find_candidate_cells(tree: Broadcast) -> Column:
    """Find other cells that may contain a vector with cosine similarity above ``at_least``."""

    def find_cells(
        vectors: pd.Series, assigned_cells: pd.Series, min_similarity: pd.Series
    ) -> pd.Series:
        radius = np.sqrt(np.maximum(2 - 2 * min_similarity.to_numpy(), 0))
        all_rows = np.arange(len(assigned_cells))
        cells, rows = zip(
            *_traverse_tree(tree.value, np.stack(vectors), all_rows, radius)
        )
        cells = np.repeat(cells, list(map(len, rows)))
        rows = np.concatenate(rows)
        other_idx = np.flatnonzero(cells != assigned_cells.to_numpy()[rows])
        other_idx = other_idx[np.argsort(rows[other_idx])]
        return pd.Series(
            np.split(cells[other_idx], rows[other_idx].searchsorted(all_rows[1:]))
        )

    return pandas_udf(find_cells, "array<int>").asNondeterministic()(
        "vector", "cell", "at_least"
    )


def _find_nearest_in_block(
    seekers: pd.DataFrame, members: pd.DataFrame, k: int
) -> pd.DataFrame:
    if seekers.empty or members.empty:
        return pd.DataFrame()
    similarities = np.stack(seekers["vector"]) @ np.stack(members["vector"]).T
    top_k_idx = np.argpartition(-similarities, min(k, len(members)) - 1, axis=1)[:, :k]
    similarities = np.take_along_axis(similarities, top_k_idx, axis=1)
    row, column = np.nonzero(similarities > seekers["at_least"].to_numpy()[:, None])
    return pd.DataFrame(
        {
            "direction": seekers["direction"].to_numpy()[row],
            "peer": members["name"].to_numpy()[top_k_idx[row, column]],
            "similarity": similarities[row, column],
        }
    )


def _search_cells(
    seekers: DataFrame, members: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Find the nearest ``members`` in the same cell for each query vector in ``seekers``.

    Both sides of a cell are split into blocks of bounded size.
    """

    def count_blocks(rows: DataFrame, output_col: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            ceil(count("*") / block_size).cast("int").alias(output_col)
        )

    # Safe to broadcast: at most one row per pivot, and the number of pivots is bounded.
    block_counts = count_blocks(seekers, "seeker_blocks").join(
        count_blocks(members, "member_blocks"), "cell"
    )
    block_counts = broadcast(checkpoint(block_counts))
    block_keys = ["cell", "seeker_block", "member_block"]

    def group_by_block(
        rows: DataFrame, id_col: str, side: str, other_side: str
    ) -> GroupedData:
        # Both sides share a source; toDF assigns new column IDs to avoid self-join ambiguity.
        return (
            rows.toDF(*rows.columns)
            .join(block_counts.toDF(*block_counts.columns), "cell")
            .withColumn(f"{side}_block", pmod(F.hash(id_col), f"{side}_blocks"))
            .withColumn(
                f"{other_side}_block",
                explode(expr(f"sequence(0, {other_side}_blocks - 1)")),
            )
            .repartition(get_shuffle_partitions(rows.sparkSession), *block_keys)
            .groupBy(*block_keys)
        )

    block_pairs = group_by_block(seekers, "direction", "seeker", "member").cogroup(
        group_by_block(members, "name", "member", "seeker")
    )
    return block_pairs.applyInPandas(
        partial(_find_nearest_in_block, k=k),
        "direction string, peer string, similarity double",
    )


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_k_per_group(candidates, ["direction"], [desc("similarity"), "peer"], k)
    peers = sort_array(collect_list(struct("sort_position", "peer", "similarity")))
    return checkpoint(top_k.groupBy("direction").agg(peers.alias("peers")))


def nearest_neighbours(
    vectors: DataFrame, k: int, cell_size: int = CELL_SIZE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours, excluding the row itself.

    Returns ``name``, ``sort_position``, ``peer`` and ``similarity``. Input rows must have a unique
    ``name`` and a unit-norm ``vector``. Duplicate vectors are queried once, and only ``k + 1``
    copies are kept as candidates, which is enough to leave ``k`` after removing a self-match.
    """
    spark = vectors.sparkSession
    vectors = vectors.withColumn("direction", md5(col("vector").cast("string")))
    members = checkpoint(top_k_per_group(vectors, ["direction"], ["name"], k + 1))
    is_first = col("sort_position") == 1
    num_vectors, num_dims = (
        members.filter(is_first).agg(count("*"), F.max(size("vector"))).first()
    )
    num_cells = min(
        math.ceil(num_vectors / cell_size),
        max(1, MAX_PIVOT_BYTES // (8 * (num_dims or 1))),
    )
    pivot_rows = (
        members.filter(is_first).orderBy("direction").select("vector").take(num_cells)
    )
    pivots = np.array([row.vector for row in pivot_rows])
    tree = spark.sparkContext.broadcast(
        _build_pivot_tree(pivots, np.arange(max(len(pivots), 1)))
    )

    members = checkpoint(members.withColumn("cell", _assign_cell(tree)))
    queries = members.filter(is_first).select("direction", "vector", "cell")
    members = members.select("name", "vector", "cell")
    no_threshold = lit(-2.0)
    same_cell_matches = _search_cells(
        queries.withColumn("at_least", no_threshold), members, k + 1, block_size
    )
    same_cell_matches = _keep_top_k(same_cell_matches, k + 1)

    min_similarity = coalesce(get("peers", k)["similarity"], no_threshold)
    cross_cell_queries = queries.join(
        same_cell_matches.select("direction", min_similarity.alias("at_least")),
        "direction",
    )
    cross_cell_queries = checkpoint(
        cross_cell_queries.withColumn("cell", _find_candidate_cells(tree))
    )
    cross_cell_matches = _search_cells(
        cross_cell_queries.withColumn("cell", explode("cell")),
        members,
        k + 1,
        block_size,
    )
    candidates = cross_cell_matches.union(
        same_cell_matches.select("direction", inline("peers")).drop("sort_position")
    )

    neighbours = F.slice(
        F.filter("peers", lambda candidate: candidate.peer != col("name")), 1, k
    )
    return (
        lookup_join(
            vectors.drop("vector"), _keep_top_k(candidates, k + 1), ["direction"]
        )
        .select("name", posexplode(neighbours).alias("index", "found"))
        .selectExpr(
            "name", "index + 1 AS sort_position", "found.peer", "found.similarity"
        )
    )
