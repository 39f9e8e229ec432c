"""Find all word pairs within edit distance 2 without a cross join.

Each known word is split into six segments. Two edits affect at most two segments, so the other four
appear unchanged in a misspelling, at nearly the same offsets (the pigeonhole filter of Li et al.,
"Pass-Join", 2011). Words are bucketed by those unchanged segments. Sparse buckets, which have few
words on one side, are compared pairwise. In a dense bucket the words can differ only in the two
excluded segments, so the filter is reapplied to those segments until every bucket is sparse.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    floor,
    least,
    length,
    levenshtein,
    lit,
    substring,
    when,
    xxhash64,
)

from epitally.workspace import checkpoint, get_shuffle_partitions

MAX_EDITS = 2
PIECES = 6
SPARSE_SIDE_THRESHOLD = 32

# Possible length changes of the two edited segments.
_LENGTH_DELTAS = [
    (first, second)
    for first in range(-MAX_EDITS, MAX_EDITS + 1)
    for second in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(first) + abs(second) <= MAX_EDITS
]


def _cuts(length_deltas: list[tuple[int, int]]) -> str:
    """Build a SQL array of all segment pairs ``i < j`` with length deltas ``di`` and ``dj``."""
    structs = (
        f"named_struct('i', {i}, 'j', {j}, 'di', {di}, 'dj', {dj})"
        for i, j in combinations(range(PIECES), 2)
        for di, dj in length_deltas
    )
    return f"array({', '.join(structs)})"


def _refine_buckets(entries: DataFrame) -> DataFrame:
    """Assign each word to one sub-bucket per segment pair of its unmatched text, ``rest``."""
    segment_pairs = expr(
        f"inline(if(known, {_cuts([(0, 0)])}, {_cuts(_LENGTH_DELTAS)}))"
    )
    i, j, di, dj = (col(name) for name in ("i", "j", "di", "dj"))
    base_length = length("rest") - di - dj

    def segment_start(index):
        return floor(base_length * index / PIECES).cast("int")

    offsets = [
        lit(0),
        segment_start(i),
        segment_start(i + 1) + di,
        segment_start(j) + di,
        segment_start(j + 1) + di + dj,
        length("rest"),
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        substring("rest", start + 1, end - start)
        for start, end in zip(offsets, offsets[1:])
    )
    return (
        entries.select("*", segment_pairs)
        .filter(
            (base_length >= 0) & (offsets[2] >= offsets[1]) & (offsets[4] >= offsets[3])
        )
        .select(
            "known",
            "word",
            xxhash64(
                "bucket",
                base_length,
                offsets[1],
                segment_start(j),
                prefix,
                middle,
                suffix,
            ).alias("bucket"),
            concat(first_segment, second_segment).alias("rest"),
        )
    )


def find_fuzzy_matches(
    words: DataFrame, known_words: DataFrame, sparse_side: int = SPARSE_SIDE_THRESHOLD
) -> DataFrame:
    """Return ``word``, ``known_word`` and ``edits`` for every pair within ``MAX_EDITS``.

    Each input must have a single string column with no duplicates. Bucket keys are hashes; a
    collision only adds candidates, and every candidate is verified.
    """
    entries = (
        words.toDF("word")
        .withColumn("known", lit(False))
        .union(known_words.toDF("word").withColumn("known", lit(True)))
        .withColumns({"bucket": lit(0).cast("long"), "rest": col("word")})
    )
    is_known = col("known")
    candidates = []
    while True:
        entries = _refine_buckets(
            entries.repartition(
                get_shuffle_partitions(words.sparkSession), "word", "bucket"
            )
        )
        bucket_stats = entries.groupBy("bucket").agg(
            least(count_if(is_known), count_if(~is_known)).alias("smaller_side"),
            F.max(when(is_known, length("rest"))).alias("undecided"),
        )
        # With at most two unmatched characters left, refining further can't prune any candidates.
        is_dense = (col("smaller_side") > sparse_side) & (col("undecided") > MAX_EDITS)
        shared_buckets = bucket_stats.filter("smaller_side > 0").select(
            "bucket", is_dense.alias("crowded")
        )
        entries = checkpoint(
            entries.join(checkpoint(shared_buckets), "bucket").distinct()
        )

        sparse_df = entries.filter(~col("crowded"))
        known_df = sparse_df.filter(is_known).select(
            "bucket", col("word").alias("known_word")
        )
        candidates.append(
            sparse_df.filter(~is_known)
            .join(known_df, "bucket")
            .select("word", "known_word")
        )
        entries = entries.filter("crowded").drop("crowded")
        if entries.isEmpty():
            break
    pairs = reduce(DataFrame.union, candidates)
    edit_distance = levenshtein("word", "known_word", MAX_EDITS)
    return pairs.withColumn("edits", edit_distance).filter(col("edits") >= 0).distinct()
