"""Tests that benchmark items match within the edit rate, at target recall, with no false hits."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm import decontamination
from epitally.llm.arrays import code_points
from epitally.llm.cgk import WalkHashes
from epitally.llm.decontamination import (
    drop_contaminated,
    substring_edit_distance,
    find_contamination,
)
from epitally.sources import files
from epitally.workspace import get_shared_root
from tests.build import create_df
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)


def benchmark(spark, texts):
    return create_df(spark, "item_id long, text string", enumerate(texts))


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_char in item:
        prev, row = row, [row[0] + 1]
        for j, text_char in enumerate(text):
            row.append(
                min(prev[j] + (text_char != item_char), prev[j + 1] + 1, row[j] + 1)
            )
    return min(row)


def edited(text, num_edits, rng):
    """Apply random character insertions, deletions and substitutions to ``text``."""
    for _ in range(num_edits):
        pos, (skip, insert) = rng.randrange(len(text)), rng.choice(
            [(0, "q"), (1, ""), (1, "z")]
        )
        text = text[:pos] + insert + text[pos + skip :]
    return text


def matches(spark, texts, items, **options):
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), **options
    )
    return [dict(row.matches) for row in result.orderBy("doc_id").collect()]


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=80))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == reference_edit_distance(item, text)


def test_merging_converged_walks_preserves_hash_keys():
    symbols = np.random.default_rng(0).integers(1, 20, 400).astype(np.uint8)
    hashes = WalkHashes(50, range(4), seed=0)
    expected_keys = hashes.keys_of_strings([symbols[start:] for start in range(200)])
    assert np.array_equal(hashes.keys(symbols, np.arange(200)), expected_keys)


def test_meets_target_recall_at_max_edit_rate(spark):
    rng = random.Random(0)
    items = [generate_text(seed, 8 + seed) for seed in range(60)]
    copies = [edited(item, len(item) // 20, rng) for item in items * 5]
    texts = [
        f"{generate_text(100 + n, 9)} {copy} {generate_text(900 + n, 9)}"
        for n, copy in enumerate(copies)
    ]
    result = matches(spark, texts, items)
    assert all(set(hits) <= {i % 60} for i, hits in enumerate(result))
    assert sum(map(len, result)) >= 0.95 * len(texts)
    for i, hits in enumerate(result[:30]):
        distance = reference_edit_distance(items[i], " ".join(texts[i].split()))
        assert hits in ({}, {i: distance})


def test_prefilter_accepts_edits_that_break_the_most_ngrams(spark):
    items = [
        generate_text(seed, 60).replace(" ", "")[: 40 + 20 * seed] for seed in range(10)
    ]
    copies = [re.sub("(.{10}).(.{9})", r"\g<1>0\2", item) for item in items]
    assert matches(spark, copies, items) == [{i: 2 + i} for i in range(10)]


def test_prefilter_has_no_false_negatives_for_any_edit_position(monkeypatch):
    def get_all_candidates(tables, symbols, starts):
        return (
            (passage, int(start)) for passage in tables.passages for start in starts
        )

    monkeypatch.setattr(decontamination._WindowTables, "collisions", get_all_candidates)
    rng = random.Random(2)
    for length in (20, 39, 40, 100, 260):
        item = generate_text(length, 99)[:length]
        copies = [edited(item, length // 20, rng) for _ in range(300)]
        copies += [item[length // 20 :], item[: -(length // 20)]]
        index = decontamination.BenchmarkIndex(
            [0], [code_points([item])[0]], 0.05, 0.95, seed=0
        )
        result = index.search(
            *code_points([f"{'0' * 99}{copy}{'1' * 400}" for copy in copies])
        )
        assert all(result.to_pylist())


@pytest.mark.parametrize("rate", [0, 0.12, 0.25])
def test_prefilter_keeps_every_match_start_across_batches(monkeypatch, rate):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    rng = random.Random(3)
    items = [generate_text(n, 99)[:n] for n in (20, 41, 100, 260, 500)]
    groups = decontamination._group_passages_by_size(
        [code_points([item])[0] for item in items]
    )
    copies = [
        edited(item, int(rate * len(item)), rng) + "0" * 99 for item in items * 50
    ]
    codes, offsets = code_points(copies)
    for i, starts in enumerate(
        decontamination._PigeonholeFilter(groups, rate).windows(codes)
    ):
        assert np.isin(offsets[i : -1 : len(items)], starts).all()


def test_detects_near_duplicates_with_word_level_edits(spark):
    # Synthetic copies with two words deleted, the last three truncated, or two replaced.
    items = [generate_text(seed, 38) for seed in range(40)]
    copies = [
        " ".join(copy)
        for w in map(str.split, items)
        for copy in (
            w[:9] + w[10:25] + w[26:],
            w[:-3],
            [*w[:7], "other", *w[8:30], "new", *w[31:]],
        )
    ]
    result = matches(
        spark,
        [f"{generate_text(100, 9)} {copy} {generate_text(101, 9)}" for copy in copies],
        items,
    )
    assert all(set(hits) <= {i // 3} for i, hits in enumerate(result))
    assert sum(map(len, result)) >= 0.95 * len(copies)


def test_matches_only_normalized_substrings_within_edit_rate(spark):
    item = generate_text(1, 30) + " straße"
    long_item = generate_text(2, 400)
    expected = {
        item: {0: 0},
        f"glued{item}together": {0: 0},
        item.upper().replace(" ", ",\n "): {0: 0},
        f"{generate_text(3, 30_000)} {item} {long_item}": {0: 0, 1: 0},
        long_item[:700] + long_item[720:]: {1: 20},
        edited(item, 40, random.Random(1)): {},
        item[:90]: {},
        item[90:]: {},
    }
    assert matches(spark, expected, [item, long_item]) == list(expected.values())


def test_searches_large_benchmark_in_blocks(spark):
    items = [generate_text(seed, 12) for seed in range(12)]
    result = matches(spark, [*items, " ".join(items), "clean"], items, block_chars=300)
    assert result == [*({i: 0} for i in range(12)), dict.fromkeys(range(12), 0), {}]


def test_block_search_stores_matches_without_document_text(spark, as_if_huge):
    items = [generate_text(seed, 12) for seed in range(6)]
    texts = [items[0]] * 20 + [generate_text(seed, 20_000) for seed in range(100, 110)]
    size_before = files.size(spark, get_shared_root(spark))
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), block_chars=200
    )
    assert to_multiset(result.filter("contaminated"), "doc_id") == to_multiset(
        zip(range(20))
    )
    assert files.size(spark, get_shared_root(spark)) - size_before < len(texts[-1])


@pytest.mark.parametrize("block_chars", [2_000_000, 100])
def test_handles_edge_case_documents_and_items(spark, block_chars):
    items = benchmark(
        spark, [None, "", "one", generate_text(6, 30), generate_text(3, 30)]
    )
    result = find_contamination(
        edge_case_documents(spark), items.union(items), block_chars=block_chars
    )
    assert to_multiset(result.filter("contaminated"), "doc_id") == {
        (-7,): 3,
        (None,): 1,
    }
    assert max(len(row.matches) for row in result.select("matches").collect()) == 1
    assert_extra_columns_preserved(result, "matches", "contaminated")
    clean_docs = drop_contaminated(edge_case_documents(spark), items)
    assert clean_docs.count() == len(edge_case_rows()) - 4
    assert_extra_columns_preserved(clean_docs)


def test_handles_empty_inputs_avoids_shuffle_and_validates_edit_rate(spark):
    assert matches(spark, [], [generate_text(1, 9)]) == [] and matches(
        spark, ["a"], []
    ) == [{}]
    result = find_contamination(
        documents(spark, ["a"]), benchmark(spark, [generate_text(1, 9)])
    )
    assert "Exchange" not in get_physical_plan(result)
    with pytest.raises(ValueError, match="edit rate"):
        matches(spark, [], [], edit_rate=0.5)
