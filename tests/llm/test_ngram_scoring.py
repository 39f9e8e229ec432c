"""Tests that n-gram scores match a token-by-token evaluation of the interpolation formula."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from epitally.llm import queries
from epitally.llm.automaton import Smoothing
from epitally.llm.ngram_scoring import score_texts
from tests.build import create_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)


def reference_scores(rows, order):
    """Compute the expected output for (doc_id, text, is_train) rows."""

    def extract_ngrams(text):
        tokens = [None, *(text or "").encode().lower().split(), None]
        return [
            tuple(tokens[max(i - order + 1, 0) : i + 1]) for i in range(1, len(tokens))
        ]

    train_ngrams = [
        ngram
        for _, text, is_train in rows
        if is_train
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (len(train_ngrams) + 0.1 * (vocab_size + 1))
        weight = Smoothing().trust(counts[ngram[:-1]])
        frequency = counts[ngram] / max(counts[ngram[:-1]], 1)
        return weight * frequency + (1 - weight) * probability(ngram[1:])

    def score_document(doc_id, text, is_train):
        doc_ngrams = extract_ngrams(text)
        n_in_vocab = sum(ngram[-1:] in counts for ngram in doc_ngrams)
        unigram_score = sum(math.log10(probability(ngram[-1:])) for ngram in doc_ngrams)
        score = sum(math.log10(probability(ngram)) for ngram in doc_ngrams)
        return (
            doc_id,
            is_train,
            len(doc_ngrams),
            n_in_vocab,
            len(train_ngrams),
            unigram_score,
            score,
        )

    return [score_document(*row) for row in rows]


def assert_same_scores(actual, expected):
    def sort_rows(rows):
        return sorted((str(row[:5]), *row[5:]) for row in rows)

    actual, expected = sort_rows(actual.collect()), sort_rows(expected)
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 99), (2, 3), (3, 5), (3, 99), (5, 99)]
)
def test_automaton_matches_reference_across_multiple_blocks(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr("epitally.llm.count_exchange.MAX_FAN_OUT", fan_out)
    texts = [" ".join(generate_text(n, n * 7 % 90, "ab ")) for n in range(80)]
    scored_df = score_texts(
        documents(spark, texts), col("doc_id") % 4 > 0, order, block_bytes=2500
    )
    rows = [(doc_id, text, doc_id % 4 > 0) for doc_id, text in enumerate(texts)]
    assert_same_scores(scored_df, reference_scores(rows, order))


def test_word_order_affects_score(spark):
    texts = ["the cat sat on the mat"] * 5 + ["mat the on sat cat the"]
    scored_df = score_texts(documents(spark, texts), col("doc_id").between(1, 4))
    original_row, *_, reversed_row = scored_df.orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_scores_match_reference_on_edge_case_rows(spark):
    rows = [(doc_id, text, lang == "en") for doc_id, text, lang, *_ in edge_case_rows()]
    scored_df = score_texts(edge_case_documents(spark), col("lang") == "en")
    assert_same_scores(scored_df, reference_scores(rows, 3))


def test_counts_every_duplicate_row(spark, as_if_huge):
    rows = [(7, "a b a", True)] * 50 + [(7, "a b a", False), (8, "b a c", True)]
    docs = create_df(spark, "doc_id long, text string, learn boolean", rows)
    assert_same_scores(score_texts(docs, col("learn")), reference_scores(rows, 3))


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_texts(documents(spark, ["a b", None]), lit(False))
    assert to_multiset(scored_df) == to_multiset(
        [(0, False, 3, 0, 0, 0.0, 0.0), (1, False, 1, 0, 0, 0.0, 0.0)]
    )
    assert score_texts(documents(spark, []), lit(True)).collect() == []


def test_query_scores_every_document(spark, tiny_tables):
    docs = spark.read.parquet(f"{tiny_tables}/documents.parquet").collect()
    rows = [
        (row.doc_id, row.text, zlib.crc32(b"%d" % row.doc_id) % 10 != 0) for row in docs
    ]
    expected = [
        (doc_id, not is_train, *rest)
        for doc_id, is_train, *rest in reference_scores(rows, 3)
    ]
    assert_same_scores(queries.language_model_scores(spark, tiny_tables), expected)
