"""Find connected components and tree roots in few iterations, even on large graphs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, least, lit, xxhash64

from epitally.operators.joins import lookup_join
from epitally.operators.skew import max_group_rows
from epitally.workspace import checkpoint


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node ID in its component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _build_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    endpoints = edges.melt("scope", value_name="node").groupby(["scope", "node"])
    nodes = endpoints.size().index.to_frame(index=False)
    left, right = endpoints.ngroup().to_numpy().reshape(2, -1)
    return nodes.assign(
        root=nodes["node"].to_numpy()[label_components(len(nodes), left, right)]
    )


def _build_star_edges_by_chunk(
    batches: Iterator[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_rows:
            yield _build_star_edges(pd.concat(chunk))
            chunk = []
    if chunk:
        yield _build_star_edges(pd.concat(chunk))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``scope``, ``node`` and ``component`` (smallest connected node) for each endpoint.

    Edges have a ``scope`` identifying an independent graph, endpoints ``a`` and ``b``, and a
    ``locality`` partition key that adjacent edges tend to share. Each task finds local components
    in bounded chunks of its edges. Local components that share a node are linked in a much smaller
    contracted graph, and the process repeats until no edges remain.
    """
    node_keys = ["scope", "node"]
    build_stars = partial(
        _build_star_edges_by_chunk, chunk_rows=max_group_rows(edges.sparkSession)
    )
    levels = []
    for iteration in count():
        partitioned = edges.hint("rebalance", "scope", "locality")
        partitioned = partitioned.sortWithinPartitions("scope", "locality").select(
            "scope", "a", "b"
        )
        star_edges = checkpoint(
            partitioned.mapInPandas(build_stars, "scope int, node long, root long")
        )
        labels = checkpoint(
            star_edges.groupBy(*node_keys).agg(
                F.min("root").alias("component"), F.max("root").alias("last")
            )
        )
        levels.append(labels.drop("last"))
        shared_nodes = labels.filter(col("component") != col("last"))
        if shared_nodes.isEmpty():
            break
        links = lookup_join(star_edges, shared_nodes, node_keys).filter(
            col("root") != col("component")
        )
        # Co-locate each edge with others sharing one endpoint, chosen by a new hash each iteration.
        min_hash = least(xxhash64("a", lit(iteration)), xxhash64("b", lit(iteration)))
        edges = links.selectExpr("scope", "root AS a", "component AS b").distinct()
        edges = edges.withColumn("locality", min_hash)

    components = levels.pop()
    for labels in reversed(levels):
        merged = components.toDF("scope", "component", "merged")
        labels = lookup_join(labels, merged, ["scope", "component"], "left")
        final_label = coalesce("merged", "component").alias("component")
        components = checkpoint(labels.select(*node_keys, final_label))
    return components


def find_roots(forest: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``hops`` for a forest of ``node`` and ``parent`` rows.

    Roots have a null ``parent``. Pointer jumping halves the remaining path length each iteration.
    """
    paths = checkpoint(
        forest.select(
            "node",
            coalesce("parent", "node").alias("root"),
            col("parent").isNotNull().cast("int").alias("hops"),
            isnull("parent").alias("arrived"),
        )
    )
    while not paths.filter(~col("arrived")).isEmpty():
        ancestor_paths = paths.toDF(
            "root", "further_root", "further_hops", "further_arrived"
        )
        paths = checkpoint(
            lookup_join(paths, ancestor_paths, ["root"]).select(
                "node",
                col("further_root").alias("root"),
                (col("hops") + col("further_hops")).alias("hops"),
                col("further_arrived").alias("arrived"),
            )
        )
    return paths.drop("arrived")
