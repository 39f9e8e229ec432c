"""Tests that SimHash fingerprints and near-duplicate classes match a brute-force, all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from epitally.llm import queries
from epitally.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    near_duplicate_classes,
    with_classes,
)
from tests.build import create_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    edge_case_documents,
    edge_case_rows,
)


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(fingerprints, labels, radius=4):
    fingerprints, labels = np.array(
        [value % 2**64 for value in fingerprints], np.uint64
    ), np.array(labels)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize("fixed", [0, covering_masks(4)[0]])
def test_every_combination_of_four_free_bits_is_excluded_by_some_mask(fixed):
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.array(list(map(sum, combinations(free_bits, 4))), np.uint64)
    masks = np.array(covering_masks(4, fixed)).view(np.uint64)
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 64 - len(free_bits) // 2


@pytest.mark.parametrize("max_bucket", [2048, 32])
def test_components_match_reference_for_chains_and_dense_clusters(
    spark, as_if_huge, configure, max_bucket
):
    configure({"spark.epitally.maxGroupRows": 500})
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(150):
        chain.append(flip_random_bits(chain[-1], 5 if step % 50 == 0 else 4))
    fingerprints = chain + [
        flip_random_bits(centre, rng.randint(2, 6)) for _ in range(500)
    ]
    fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    classes_df = with_classes(
        create_df(spark, "fingerprint long", zip(fingerprints)), 4, max_bucket
    )
    assert to_multiset(classes_df, "fingerprint", "class") == to_multiset(
        zip(fingerprints, reference_component_labels(fingerprints, fingerprints))
    )


def test_query_matches_all_pairs_reference(spark, tiny_tables):
    doc_ids, texts = zip(
        *to_multiset(
            spark.read.parquet(f"{tiny_tables}/documents.parquet"), "doc_id", "text"
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        doc_ids,
        map("{:016x}".format, fingerprints),
        reference_component_labels(fingerprints, doc_ids),
    )
    assert to_multiset(queries.simhash_classes(spark, tiny_tables)) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(spark):
    rows = near_duplicate_classes(edge_case_documents(spark)).collect()
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64) for row in rows
    ) == to_multiset(
        (doc_id, plain_fingerprint(text)) for doc_id, text, *_ in edge_case_rows()
    )
    assert all(
        row.component_id == (row.doc_id if row.fingerprint else 10) for row in rows
    )


def test_deduplication_keeps_exactly_one_row_per_class(spark):
    deduplicated_df = drop_near_duplicates(edge_case_documents(spark))
    expected = {row[:2] for row in edge_case_rows() if plain_fingerprint(row[1])} | {
        (10, None)
    }
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(expected)
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_many_duplicates_and_empty_input(spark):
    docs = documents(
        spark, ["all the same five words"] * 3000 + ["another text entirely"]
    )
    assert to_multiset(drop_near_duplicates(docs), "doc_id") == {(0,): 1, (3000,): 1}
    assert near_duplicate_classes(documents(spark, [])).count() == 0
