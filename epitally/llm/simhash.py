"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family (Pagh, SODA 2016) is a set of bit masks such that, for any two fingerprints within
a given Hamming distance, some mask clears all the differing bits. The two then share a bucket in
that mask's hash table, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from epitally.llm.arrays import map_text_chunks, run_offsets
from epitally.llm.columns import uniform, unique_column_name
from epitally.operators.graphs import connected_components, label_components
from epitally.operators.joins import lookup_join
from epitally.workspace import checkpoint

_SEED = 42
_PROBED_PER_BUCKET = 32


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a long: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words is a single shingle, and one without words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_text_chunks(lambda: compute_fingerprints, "long")


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Return masks that keep the ``fixed`` bits; any ``radius`` other bits are cleared by one mask.

    Each free bit has a label of ``radius + 1`` binary digits, and each non-zero vector of that
    length keeps the bits whose labels have an odd dot product with it. ``radius`` labels can't span
    the whole space, so some vector is orthogonal to them all. A mask keeps about half the bits.
    """
    vectors = range(1, 2 << radius)
    labels = sorted(
        vectors, key=lambda label: (label.bit_count() % 2 == 0, label.bit_count())
    )
    free_bits = list(
        zip((1 << bit for bit in range(64) if not fixed >> bit & 1), cycle(labels))
    )
    masks = (
        sum(bit for bit, label in free_bits if (label & v).bit_count() % 2)
        for v in vectors
    )
    return sorted(
        {((fixed | bits) + (1 << 63)) % (1 << 64) - (1 << 63) for bits in masks}
    )


def _assign_buckets(distinct_df: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Return a ``mask`` and ``fingerprint`` row for each LSH table that a fingerprint belongs to.

    A bucket whose size, estimated from a small sample, exceeds ``max_bucket`` is split with a new
    covering family on its unmasked bits. Every near-duplicate pair still shares a smaller bucket.
    """
    spark = distinct_df.sparkSession
    bucket = col("fingerprint").bitwiseAND(col("mask"))
    sample_rate = min(1.0, _PROBED_PER_BUCKET / max_bucket)
    masks = lit(covering_masks(radius)).cast("array<long>")
    pending_df = distinct_df.select("fingerprint", masks.alias("masks"))
    assigned_dfs = []
    while True:
        df = pending_df.select(explode("masks").alias("mask"), "fingerprint")
        df = (df.distinct() if assigned_dfs else df).withColumn("bucket", bucket)
        counts_df = (
            df.filter(uniform("fingerprint") < sample_rate)
            .groupBy("mask", "bucket")
            .count()
        )
        overfull_df = checkpoint(
            counts_df.filter(col("count") > max_bucket * sample_rate).drop("count")
        )
        coarse_masks = overfull_df.agg(collect_set("mask")).first()[0]
        if not coarse_masks:
            return reduce(DataFrame.unionByName, [*assigned_dfs, df]).drop("bucket")
        refined_masks = [(mask, covering_masks(radius, mask)) for mask in coarse_masks]
        refined_masks = spark.createDataFrame(
            refined_masks, "mask long, masks array<long>"
        )
        df = lookup_join(
            df,
            lookup_join(overfull_df, refined_masks, ["mask"]),
            ["mask", "bucket"],
            "left",
        )
        assigned_dfs.append(df.filter(isnull("masks")).drop("masks"))
        pending_df = checkpoint(
            df.dropna(subset="masks").select("fingerprint", "masks")
        )


def _spanning_edges(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return the edges of a spanning forest over the near-duplicate pairs within each bucket."""
    ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    root = left = np.arange(len(ends))
    for gap in range(1, np.diff(bucket_offsets).max(initial=0)):
        left = left[left + gap < ends[left]]
        distances = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + gap]).view(np.uint64)
        )
        matches = left[(distances <= radius) & (root[left] != root[left + gap])]
        if len(matches):
            root = label_components(len(root), root[matches], root[matches + gap])[root]
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch(
        {"a": fingerprints[root[non_roots]], "b": fingerprints[non_roots]}
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket, buffering the last bucket as it may span batches."""
    masks = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        masks = np.append(masks, batch["mask"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        bucket_offsets = run_offsets(masks, fingerprints & masks)[:-1]
        yield _spanning_edges(fingerprints, bucket_offsets, radius)
        masks = masks[bucket_offsets[-1] :]
        fingerprints = fingerprints[bucket_offsets[-1] :]
    yield _spanning_edges(fingerprints, np.array([0, len(fingerprints)]), radius)


def with_classes(fingerprints_df: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    """Add ``class``: the smallest fingerprint in each row's connected component."""
    if not 0 <= radius <= 8 or max_bucket < 2 << radius:
        raise ValueError(
            "the radius must be 0 to 8, and buckets must hold 2 ** (radius + 1)"
        )
    bucket_keys = ["mask", col("fingerprint").bitwiseAND(col("mask"))]
    buckets_df = _assign_buckets(
        checkpoint(fingerprints_df.select("fingerprint").distinct()), radius, max_bucket
    )
    buckets_df = buckets_df.repartition(*bucket_keys).sortWithinPartitions(
        *bucket_keys, "fingerprint"
    )
    edges_df = buckets_df.mapInArrow(
        partial(_link_buckets, radius=radius), "a long, b long"
    ).distinct()
    components_df = connected_components(
        edges_df.withColumns({"scope": lit(0), "locality": col("a")})
    )
    components_df = components_df.select(
        col("node").alias("fingerprint"), col("component").alias("class")
    )
    classes_df = lookup_join(fingerprints_df, components_df, ["fingerprint"], "left")
    return checkpoint(classes_df.withColumn("class", coalesce("class", "fingerprint")))


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, max_bucket: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Fingerprints are deduplicated before the
    search. ``max_bucket`` bounds a task's comparisons and doesn't change the result.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows
    are preserved. A class whose ids are all null has a null ``component_id``. Empty input
    returns no rows, and other columns are ignored.
    """
    fingerprints_df = checkpoint(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    classes_df = with_classes(fingerprints_df, radius, max_bucket)
    stats_df = classes_df.groupBy("class").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    classes_df = lookup_join(
        classes_df, checkpoint(stats_df.filter("n > 1").drop("n")), ["class"], "left"
    )
    component_id = coalesce("first", "doc_id").alias("component_id")
    return classes_df.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, max_bucket: int = 2048
) -> DataFrame:
    """Deduplicate to one row for each of the ``near_duplicate_classes``, with columns unchanged.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and a hash of the text
    breaks ties. Among rows with the same id and text, an arbitrary one is kept.
    """
    join_key = unique_column_name(docs, "identity")
    row_key = struct(isnull("doc_id"), "doc_id", xxhash64("text", isnull("text")))
    keyed_df = docs.withColumn(join_key, row_key)
    fingerprints_df = checkpoint(
        keyed_df.select(join_key, fingerprint(shingle_words).alias("fingerprint"))
    )
    members_df = (
        with_classes(fingerprints_df, radius, max_bucket)
        .groupBy("class", join_key)
        .count()
    )
    canonical_df = members_df.groupBy("class").agg(
        F.min(struct(join_key, "count")).alias("winner")
    )
    canonical_df = checkpoint(canonical_df.select("winner.*"))

    deduped_df = lookup_join(
        keyed_df, canonical_df.filter("count = 1").select(join_key), [join_key]
    )
    duplicate_keys_df = canonical_df.filter("count > 1").select(join_key)
    if not duplicate_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            lookup_join(keyed_df, duplicate_keys_df, [join_key]).dropDuplicates(
                [join_key]
            )
        )
    return deduped_df.drop(join_key)
