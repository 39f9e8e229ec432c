"""Tests for operators against brute-force reference results and under data skew."""

import random
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from epitally.models.shrinkage import county_fatality_shrinkage
from epitally.operators import latest, skew
from epitally.operators.graphs import connected_components, find_roots
from epitally.operators.joins import lookup_join, choose_join_strategy
from epitally.operators.latest import build_daily_series
from epitally.operators.nearest import _build_pivot_tree, nearest_neighbours
from epitally.operators.ranking import rank_rows
from epitally.operators.spelling import find_fuzzy_matches
from epitally.sources.schemas import COUNTRY_DAILY, COUNTY_DAILY
from epitally.trends.states import state_case_concentration
from tests.brute_force import edit_distance
from tests.build import day, create_df, hour, table
from tests.compare import (
    assert_same_table,
    spy_on,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third of which have a null key."""
    return spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id % 500) AS key", "id")


@pytest.mark.parametrize("broadcast_limit", ["10m", "1"], ids=["too many", "too large"])
def test_hot_keys_are_salted_when_lookup_rows_cannot_be_broadcast(
    spark, configure, broadcast_limit
):
    configure(
        {
            skew.GROUP_ROWS_SETTING: 10,
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            "spark.sql.adaptive.enabled": False,
        }
    )
    key_count = skew.MAX_LISTED_GROUPS + 200 if broadcast_limit == "10m" else 20
    facts = spark.range(key_count * 80).selectExpr(f"id % {key_count} AS key", "id")
    value_expr = f"repeat(id, {100_000 // key_count}) AS value"
    dimension = spark.range(1, key_count + 5).selectExpr("id AS key", value_expr)
    joined = lookup_join(facts, dimension, ["key"], "left", strategy="merge")
    assert_same_table(joined.toArrow(), facts.join(dimension, "key", "left").toArrow())
    partitions_per_key = (
        joined.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partitions_per_key.agg(F.min("count")).first()[0] > 1


def test_hot_keys_match_when_join_key_types_differ(spark, as_if_huge):
    facts = spark.range(50).selectExpr("7 AS key")
    assert lookup_join(facts, spark.range(9).toDF("key"), ["key"]).count() == 50


def test_only_oversized_groups_are_hot(skewed, configure):
    assert skew.find_hot_groups(skewed, ["key"]) == []
    configure({skew.GROUP_ROWS_SETTING: 2000})
    hot_df = skewed.filter(
        skew.is_in_groups(["key"], skew.find_hot_groups(skewed, ["key"]))
    )
    assert collect_sorted_rows(hot_df.groupBy("key").count()) == [(None, 10_000)]


def test_all_rows_use_skew_safe_transform_when_hot_group_limit_is_exceeded(
    spark, configure
):
    configure({skew.GROUP_ROWS_SETTING: 1})
    df = spark.range(4001).selectExpr("id div 2 AS key")
    result = skew.transform_by_group_size(
        df, ["key"], lambda regular_df: regular_df.limit(0), lambda hot_df: hot_df
    )
    assert result.count() == 4001


def test_skew_ratio_rounds_half_to_even(spark):
    counts = skew.record_counts(
        create_df(spark, "k string", [("a",)] * 9 + [(None,)] * 7), "k"
    )
    assert collect_sorted_rows(skew.skew_summary(counts, "k")) == [
        ("k", 2, 9, 8.0, 1.12)
    ]


def test_global_ranks_are_consecutive_across_partitions(spark, as_if_huge):
    ranking = rank_rows(
        spark.range(5000).selectExpr("id * 7919 % 5000 AS value"), [desc("value")]
    )
    assert ranking.select(spark_partition_id()).distinct().count() == 3
    assert ranking.collect() == [(4999 - i, i + 1) for i in range(5000)]


def test_ranking_distributes_tied_rows_across_partitions(spark, as_if_huge):
    df = spark.range(0, 6000, 1, 12).selectExpr("if(id % 10 = 0, id, 7) AS value")
    result = (
        rank_rows(df, ["value"]).withColumn("task", spark_partition_id()).toPandas()
    )
    assert result.value.is_monotonic_increasing and list(result.sort_position) == [
        *range(1, 6001)
    ]
    assert result.task.value_counts().max() < 3600


def test_top_k_needs_no_shuffle(spark):
    top_k = rank_rows(
        spark.range(1000).selectExpr("id % 7 AS value", "id"), [desc("value"), "id"], 2
    )
    assert "Exchange" not in get_physical_plan(top_k)
    assert top_k.collect() == [(6, 6, 1), (6, 13, 2)]


def test_join_strategy_is_chosen_by_measured_size(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    text_exprs = "'short'", "repeat('long', 50)", "repeat('long', 500)"
    strategies = [
        choose_join_strategy(spark.range(100).selectExpr("id", f"{expr} AS text"))
        for expr in text_exprs
    ]
    assert strategies == ["broadcast", "shuffle_hash", "merge"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_keeps_hot_key_distributed_across_partitions(spark, configure, how):
    configure(
        {skew.GROUP_ROWS_SETTING: 2000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    facts = spark.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 7, id % 500) AS key", "id"
    )
    dimension = spark.range(400).selectExpr("id AS key", "-id AS label")
    joined = lookup_join(facts, dimension, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert_same_table(joined.toArrow(), facts.join(dimension, "key", how).toArrow())
    hot_key_partitions = (
        joined.withColumn("task", spark_partition_id()).filter("key = 7").select("task")
    )
    assert hot_key_partitions.distinct().count() == 6


def test_daily_series_keeps_latest_report_with_single_shuffle(spark):
    rows = [
        ("A", day(0), 9, hour(30), 1),
        ("A", day(0), 2, hour(31), 2),
        ("A", day(0), 3, hour(31), None),
        ("A", day(0), 3, hour(31), None),
        (None, day(0), 4, hour(31), 5),
    ]
    reports = table(
        spark, COUNTRY_DAILY, "country report_date report_id received_at deaths", rows
    )
    series = build_daily_series(reports, "country", "deaths")
    assert (
        get_physical_plan(series.groupBy("country").count()).count("hashpartitioning")
        == 1
    )
    assert collect_sorted_rows(series) == [("A", day(0), None)]


def test_fuzzy_matches_are_exactly_pairs_within_edit_distance_two(spark):
    rng = random.Random(1)
    prefixes = ["", "x", "republicof" * 40]

    def generate_words(count):
        return {
            rng.choice(prefixes) + "".join(rng.choices("abç", k=rng.randrange(1, 8)))
            for _ in range(count)
        }

    query_words = generate_words(70)
    reference_words = generate_words(120)
    expected = sorted(
        (word, candidate, distance)
        for word, candidate in product(query_words, reference_words)
        if (distance := edit_distance(word, candidate)) <= 2
    )
    input_dfs = create_df(spark, "w string", zip(query_words)), create_df(
        spark, "w string", zip(reference_words)
    )
    assert (
        collect_sorted_rows(find_fuzzy_matches(*input_dfs, sparse_side=6)) == expected
    )


def test_connected_components_on_chain_and_star_graphs(spark, as_if_huge):
    nodes = random.Random(2).sample(range(10**10, 10**10 + 900), 300)
    chain, star = nodes[:200], nodes[200:]
    edges = [(1, a, b, a) for a, b in zip(chain, chain[1:])]
    edges += [(1, star[0], leaf, leaf) for leaf in star[1:]] + [
        (2, chain[0], star[0], 0)
    ] * 2
    result = connected_components(
        create_df(spark, "scope int, a long, b long, locality long", edges)
    )
    components = [(1, chain), (1, star), (2, [chain[0], star[0]])]
    assert collect_sorted_rows(result) == sorted(
        (scope, n, min(members)) for scope, members in components for n in members
    )


def test_find_roots_counts_every_hop(spark):
    chain = list(accumulate([3] * 40))
    forest = [(chain[0], None), *zip(chain[1:], chain), (1, None), (2, 1)]
    expected = [
        (1, 1, 0),
        (2, 1, 1),
        *((node, 3, hops) for hops, node in enumerate(chain)),
    ]
    assert (
        collect_sorted_rows(
            find_roots(create_df(spark, "node long, parent long", forest))
        )
        == expected
    )


@pytest.mark.parametrize(("count", "width"), [(1500, 6), (400, 6), (3, 2), (1, 2)])
def test_nearest_neighbours_are_exact(spark, count, width):
    vectors = np.random.default_rng(3).random((count, width)) ** 3
    vectors[: count // 3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = create_df(
        spark, "name string, vector array<double>", zip(map(str, range(count)), vectors)
    )
    result = collect_sorted_rows(nearest_neighbours(df, 5, cell_size=12, block_size=16))

    similarities = vectors @ vectors.T
    assert len(
        {(name, neighbour) for name, _, neighbour, _ in result if name != neighbour}
    ) == len(result)
    assert len(result) == count * min(5, count - 1)
    for name, rank, neighbour, similarity in result:
        ranked_similarities = np.sort(np.delete(similarities[int(name)], int(name)))[
            ::-1
        ]
        assert similarity == pytest.approx(ranked_similarities[rank - 1], abs=1e-12)
        assert similarity == pytest.approx(
            similarities[int(name), int(neighbour)], abs=1e-12
        )


def test_every_pivot_tree_path_visits_under_ten_percent_of_pivots():
    def count_max_comparisons(tree):
        return (
            0
            if isinstance(tree, int)
            else len(tree[0]) + max(map(count_max_comparisons, tree[1]))
        )

    pivots = np.random.default_rng(0).random((5000, 8))
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    assert count_max_comparisons(_build_pivot_tree(pivots, np.arange(5000))) < 500


@pytest.mark.parametrize(
    ("null_safe", "masks"), [(False, 1000), (True, 1000), (True, 1)]
)
def test_selective_lookup_join_keeps_all_matches(
    spark, skewed, configure, monkeypatch, null_safe, masks
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, skew.GROUP_ROWS_SETTING: 1000}
    )
    monkeypatch.setattr("epitally.operators.joins._MAX_MASKS", masks)
    keys = [None, *range(-70, 700, 7)]
    lookup_df = create_df(spark, "key bigint", zip(keys))
    result = lookup_join(
        skewed, lookup_df, ["key"], null_safe=null_safe, selective=True
    )
    matching_keys = set(keys if null_safe else keys[1:])
    assert collect_sorted_rows(result) == [
        row for row in collect_sorted_rows(skewed) if row[0] in matching_keys
    ]


@pytest.mark.parametrize("states", [10, 40])
def test_partition_size_stays_bounded_as_state_count_grows(spark, monkeypatch, states):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    rows = [
        (n, str(n // 5), day(offset), 1)
        for n in range(5 * states)
        for offset in range(20)
    ]
    reports = table(
        spark, COUNTY_DAILY, "county_id province_state report_date confirmed", rows
    )
    result = (
        state_case_concentration(reports)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(result) == 20 * states and set(result.counties_for_half) == {3}
    assert result.groupby("task").county_count.sum().max() <= 200


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_latest_record_selection_sorts_only_latest_date_per_key(
    spark, configure, monkeypatch, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    sort_calls = spy_on(monkeypatch, latest, "_extreme_row")
    rows = [
        (county, day(offset), 100 + offset, 1)
        for county in (None, 1, 2)
        for offset in range(50)
    ]
    rows += [(1, day(49), 7, 2), (2, day(50), 5, 6), (2, None, 8, 0), (3, None, 9, 3)]
    reports = table(spark, COUNTY_DAILY, "county_id report_date confirmed deaths", rows)
    result = collect_sorted_rows(
        county_fatality_shrinkage(reports), "county_id", "confirmed", "deaths"
    )
    assert result == [(None, 149, 1), (1, 7, 2), (2, 149, 1), (3, 9, 3)]
    assert [args[0].count() for args, _ in sort_calls] == [5]
