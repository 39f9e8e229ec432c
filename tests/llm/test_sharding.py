"""Tests that shards are balanced, ordered and complete, including with hot keys and edge-case rows."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, repeat

from epitally.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    edge_case_documents,
    edge_case_rows,
)


def collect_shard_assignments(sharded_df):
    assignments = sharded_df.select(
        "doc_id", "text", "shard", "slot", text_size().alias("bytes")
    ).toPandas()
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    return assignments.sort_values(["shard", "slot"])


def assert_balanced(assignments, n_shards):
    shard_sizes = assignments.groupby("shard").bytes.sum()
    assert list(shard_sizes.index) == list(range(n_shards))
    assert shard_sizes.values == pytest.approx(shard_sizes.mean(), rel=0.04)


def test_shards_are_range_partitioned_and_balanced_by_bytes(spark):
    text = repeat(lit("é"), (col("id") / 20).cast("int"))
    docs = spark.range(6000).select(col("id").alias("doc_id"), text.alias("text"))
    assignments = collect_shard_assignments(assign_shards(docs, 5, key=col("doc_id")))
    assert list(assignments.doc_id) == list(range(6000))
    assert_balanced(assignments, 5)


def test_splits_only_hot_keys_across_shards(spark):
    texts = ["the hot text" if n % 3 == 0 else f"text {n // 6}" for n in range(9000)]
    assignments = collect_shard_assignments(assign_shards(documents(spark, texts), 8))
    shards_per_text = assignments.groupby("text").shard.nunique()
    assert shards_per_text.pop("the hot text") >= 3 and (shards_per_text == 1).all()
    assert_balanced(assignments, 8)


def test_assignments_do_not_depend_on_input_partitioning(spark):
    docs = documents(spark, (str(n % 700) * (n % 9) for n in range(2000)))
    assert to_multiset(assign_shards(docs.coalesce(1), 3)) == to_multiset(
        assign_shards(docs.repartition(7), 3)
    )


def test_writes_each_edge_case_row_exactly_once(spark, tmp_path):
    stored_df = write_shards(
        edge_case_documents(spark), str(tmp_path / "shards"), 4, key=col("doc_id")
    )
    assert to_multiset(stored_df, "doc_id", "text") == to_multiset(
        row[:2] for row in edge_case_rows()
    )
    assert collect_shard_assignments(stored_df).doc_id.isna()[:2].all()
    assert_extra_columns_preserved(stored_df, "shard", "slot")


def test_handles_empty_input_and_rejects_existing_directory(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 4).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, ["a"]), str(tmp_path), 4)
