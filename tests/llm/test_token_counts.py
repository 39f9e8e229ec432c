"""Tests that token counts match the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from epitally.llm import queries, recipe
from epitally.llm.arrays import BoundedCache
from epitally.llm.encoding import read_tokenizer_file
from epitally.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    to_multiset,
    documents,
    edge_case_documents,
    edge_case_rows,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=read_tokenizer_file(recipe.COUNT_TOKENIZER)
    )


def test_counts_match_sentencepiece_on_random_and_repetitive_strings(library):
    rng = random.Random(0)
    pieces = library.id_to_piece(list(range(library.vocab_size())))
    texts = ["".join(rng.choices(pieces, k=size % 12)) for size in range(3000)]
    texts += [
        "".join(rng.choices(" \n\r=-.aab▁é🦩", k=size % 60)) for size in range(3000)
    ]
    texts += [
        f"x{pattern * size}y"
        for pattern in [*" a=*", "ab"]
        for size in range(0, 400, 3)
    ]
    counts = PieceCounter(recipe.COUNT_TOKENIZER).start_task()(pa.array(texts))
    assert counts.to_pylist() == list(map(len, library.encode(texts)))


def test_cache_returns_correct_results_when_full():
    cache = BoundedCache(
        lambda misses: pa.array(map(len, misses.to_pylist()), pa.int64()), capacity=2
    )
    for strings in (["a", "bb", "ccc", "a"], [], ["dddd", "ccc", "bb", ""]):
        assert cache(pa.array(strings, pa.large_string())).to_pylist() == list(
            map(len, strings)
        )


def test_handles_edge_case_rows_and_empty_input(spark, library):
    counts_df = count_tokens(edge_case_documents(spark), recipe.COUNT_TOKENIZER)
    expected = [
        (doc_id, len(library.encode(text or "")))
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert to_multiset(counts_df, "doc_id", "n_tokens") == to_multiset(expected)
    assert_extra_columns_preserved(counts_df, "n_tokens")
    assert count_tokens(documents(spark, []), recipe.COUNT_TOKENIZER).collect() == []


def test_query_counts_tokens_for_every_document(spark, library, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    sizes = [
        (row.doc_id, len(row.text.encode()), len(library.encode(row.text)))
        for row in docs
    ]
    expected = [(*row, row[2] > 4096) for row in sizes]
    assert to_multiset(queries.token_counts(spark, small_tables)) == to_multiset(
        expected
    )
