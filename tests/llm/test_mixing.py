"""Tests for hierarchical token budget allocation and per-leaf sampling over seeded epochs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from epitally.llm import queries, recipe
from epitally.llm.mixing import Level, allocate_leaf_budgets, mix
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)

LEVELS = [Level("lang", {"en": 1, "de": 1}), Level("source", {"a": 3, "b": 1})]
LEAVES = [("en", "a"), ("en", "b"), ("de", "a"), ("de", "b")]


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        pytest.param([999, 999, 999, 999], [300, 100, 300, 100], id="ample"),
        pytest.param([50, 999, 999, 999], [100, 300, 300, 100], id="sibling makes up"),
        pytest.param([50, 50, 999, 999], [100, 100, 450, 150], id="family is short"),
        pytest.param([50, 50, 10, 20], [100, 100, 20, 40], id="all are short"),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(supply, expected):
    assert allocate_leaf_budgets(dict(zip(LEAVES, supply)), LEVELS, 800, 2) == dict(
        zip(LEAVES, expected)
    )


def test_supports_path_size_and_default_weights():
    supply = {("en", "a"): 400, ("en", "b"): 100, ("de", "c"): 900, (None, "a"): 900}
    size_weighted_levels = [Level("lang", {"en": 1}), Level("source", exponent=0.5)]
    assert list(
        allocate_leaf_budgets(supply, size_weighted_levels, 90, 1).values()
    ) == [60, 30, 0, 0]
    path_weighted_levels = [
        Level("lang", {}, other=1),
        Level("source", {"a": 1, ("en", "b"): 4}),
    ]
    assert list(
        allocate_leaf_budgets(supply, path_weighted_levels, 100, 1).values()
    ) == [10, 40, 0, 50]


def test_fills_each_leaf_budget_in_seeded_epoch_order(spark, as_if_huge):
    small_source_df = documents(
        spark, [generate_text(n, n % 17) for n in range(120)], source="a"
    )
    docs = small_source_df.union(
        documents(
            spark, [generate_text(-n, n % 13 + 1) for n in range(900)], source="b"
        )
    )
    expected = Counter()
    for source, budget in (("a", 3000), ("b", 1000)):
        for epoch in range(4):
            sort_key = xxhash64(
                xxhash64("doc_id", "text", lit(7)), lit(epoch).cast("long")
            )
            for row in docs.filter(col("source") == source).orderBy(sort_key).collect():
                if budget > 0:
                    expected[source, row.doc_id, epoch] += 1
                    budget -= len(row.text.split()) + 1
    columns = "source", "doc_id", "epoch"
    assert (
        to_multiset(mix(docs.repartition(5), LEVELS, 4000, seed=7), *columns)
        == expected
    )
    assert to_multiset(mix(docs, LEVELS, 4000, seed=8), *columns) != expected


def test_query_matches_target_domain_weights(spark, small_tables):
    domain_tokens = (
        queries.source_mixture(spark, small_tables)
        .toPandas()
        .groupby("domain")
        .n_tokens.sum()
    )
    assert dict(domain_tokens / domain_tokens.sum()) == pytest.approx(
        recipe.DOMAIN_WEIGHTS, abs=0.02
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    levels = [Level("lang"), Level("source")]
    mixed_df = mix(
        edge_case_documents(spark), levels, 10**9, max_epochs=2, tokens=col("n_chars")
    )
    expected = [
        (*row[:2], epoch, row[4] or 1) for row in edge_case_rows() for epoch in (0, 1)
    ]
    assert to_multiset(mixed_df, "doc_id", "text", "epoch", "n_tokens") == to_multiset(
        expected
    )
    assert_extra_columns_preserved(mixed_df, "epoch", "n_tokens")
    assert mix(documents(spark, []), levels).count() == 0
    assert mix(edge_case_documents(spark), levels, total_tokens=0).count() == 0
