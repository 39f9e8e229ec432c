"""Score texts with a distributed, unpruned n-gram model that need not fit on one machine.

Documents are hash-partitioned into blocks of bounded size. Each block sends the n-gram counts of
its training texts and receives the global counts of all its n-grams (see ``count_exchange``). It
then builds and traverses the part of the backoff automaton reachable from its texts. Every step is
a pure function of its input rows, so failed tasks are safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
)
from xxhash import xxh3_64_intdigest

from epitally.llm.arrays import lengths_to_offsets, concat_ranges, release_memory
from epitally.llm.automaton import END, BackoffAutomaton, NGrams, Smoothing
from epitally.llm.columns import text_or_empty
from epitally.llm.count_exchange import (
    REQUEST_SCHEMA,
    CountExchange,
    decode_response_counts,
    group_round_robin,
)
from epitally.operators.skew import transform_by_group_size

_SCORES_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, copies long"
)
_SPARE_FINGERPRINT_BITS = 20


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _encode_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word IDs with ``END`` after each text, the text offsets, and the word hashes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string())))
    tokens = tokens.combine_chunks()
    # The empty string gets ID 0. Splitting produces it only at the start or end of a text.
    encoded = pa.concat_arrays([pa.array([""], pa.large_string()), tokens.flatten()])
    encoded = encoded.dictionary_encode()
    word_ids = encoded.indices.to_numpy()[1:]
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(word_ids == END), offsets)
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
    return (
        np.insert(word_ids[word_ids != END], offsets[1:], END),
        offsets + np.arange(len(offsets)),
        hashes,
    )


class _Block:
    """A block of texts encoded as a flat array of word IDs."""

    def __init__(self, texts: pa.ChunkedArray):
        self.tokens, self.offsets, self._word_prints = _encode_words(texts)
        release_memory()

    def grams(self, order: int) -> Iterator[tuple[NGrams, np.ndarray, np.ndarray]]:
        """Yield n-grams, fingerprints and per-token n-gram IDs for each length up to ``order``.

        Each token gets the ID of the n-gram that ends at it, or -1 if there is none.
        """
        vocab_size = len(self._word_prints)
        fingerprints = self._word_prints
        ngram_ids = self.tokens
        zeros = np.zeros(vocab_size, np.int32)
        yield NGrams(
            zeros, np.arange(vocab_size, dtype=np.int32), zeros
        ), fingerprints, ngram_ids
        positions = concat_ranges(
            np.zeros(len(self.offsets) - 1, int), np.diff(self.offsets)
        ).astype(np.int32)
        for length in range(2, order + 1):
            valid = positions >= length - 2
            contexts = np.append(END, ngram_ids[:-1])[valid]
            keys, inverse = np.unique(
                contexts * vocab_size + self.tokens[valid], return_inverse=True
            )
            suffix = np.empty(len(keys), np.int32)
            suffix[inverse] = ngram_ids[valid]
            level = NGrams(
                *(part.astype(np.int32) for part in np.divmod(keys, vocab_size)), suffix
            )
            fingerprints = _splitmix64(
                _splitmix64(fingerprints)[level.context] + self._word_prints[level.word]
            )
            ngram_ids = np.full(len(valid), -1, np.int32)
            ngram_ids[valid] = inverse
            yield level, fingerprints, ngram_ids

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(token_values, self.offsets[:-1])


def _build_count_requests(
    docs: pa.Table, key_bits: list[int], exchange: CountExchange
) -> pa.Table:
    """Build requests for a block's n-grams, keyed by fingerprint prefix, with training counts."""
    block = _Block(docs["text"])
    block_id = docs["block"][0].as_py()
    requests = []
    train_weights = docs["trained_on"].to_numpy() * docs["copies"].to_numpy().astype(
        float
    )
    train_weights = train_weights.repeat(np.diff(block.offsets))
    for kind, (_, fingerprints, ngram_ids) in enumerate(block.grams(len(key_bits))):
        if len(fingerprints):
            sort_indices = np.argsort(fingerprints)
            counts = np.bincount(ngram_ids + 1, train_weights)[1:]
            keys = fingerprints[sort_indices] >> 64 - key_bits[kind]
            requests.append(
                exchange.requests(kind, block_id, keys, counts[sort_indices])
            )
    return pa.concat_tables(requests)


def _scores(
    docs: pa.Table, responses: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    """Build a block's part of the automaton from the count responses, and score its texts."""
    block = _Block(docs["text"])
    ngrams = []
    counts = []
    for kind, (level, fingerprints, _) in enumerate(block.grams(order)):
        ngrams.append(level)
        counts.append(np.empty(len(fingerprints), np.int64))
        counts[kind][np.argsort(fingerprints)] = decode_response_counts(
            responses.filter(pc.field("kind") == kind)
        )
    word_stats = responses["words"][0].as_py()
    unigram = smoothing.unigram(counts[0], word_stats["total"], word_stats["distinct"])
    release_memory()
    automaton = BackoffAutomaton(ngrams, counts, unigram, smoothing)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "trained_on": docs["trained_on"],
            "n_tokens": np.diff(block.offsets),
            "n_known": block.sums(np.sign(counts[0])[block.tokens]),
            "train_tokens": np.full(len(docs), word_stats["total"]),
            "base_score": block.sums(np.log10(unigram)[block.tokens]),
            "score": block.sums(automaton.traverse(block.tokens)),
            "copies": docs["copies"],
        }
    )


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train an n-gram model on the rows where ``training`` is true, and score every row.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. The
    result has ``doc_id``, ``trained_on``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and a text's log10 probability under the unigram model (``base_score``) and
    the full model (``score``). To train on one corpus and score another, pass their union.

    A task needs about 35 times ``block_bytes`` of memory; larger blocks shuffle less. Words have
    64-bit fingerprints. Those of longer n-grams widen with the corpus size, up to 64 bits, so that
    fewer than one in a million gets a wrong count from a hash collision.

    Null, empty and blank texts are one end token. A null ``training`` is treated as false. Without
    training rows every token is the unknown word, which then has probability 1. Duplicate rows are
    each counted and preserved. Empty input gives empty output, and other columns are ignored.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    df = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        coalesce(training, lit(False)).alias("trained_on"),
    )
    # Duplicates hash to one block, so collapse large groups into one weighted row to avoid skew.
    df = transform_by_group_size(
        df,
        df.columns,
        lambda small_groups: small_groups.withColumn("copies", lit(1).cast("long")),
        lambda large_groups: large_groups.groupBy(*large_groups.columns).agg(
            count("*").alias("copies")
        ),
    )
    total_bytes = df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    ngram_bits = min(max(total_bytes.bit_length() + _SPARE_FINGERPRINT_BITS, 40), 64)
    key_bits = [64] + [ngram_bits] * (order - 1)
    exchange = CountExchange(num_blocks, key_bits)

    df = df.withColumn("block", pmod(F.hash("doc_id", "text"), num_blocks))
    by_block = group_round_robin(df, "block", num_blocks)
    requests = by_block.applyInArrow(
        lambda block_docs: _build_count_requests(block_docs, key_bits, exchange),
        REQUEST_SCHEMA,
    )
    responses, word_stats = exchange.answers(requests)
    responses = responses.withColumn("words", word_stats.select(struct("*")).scalar())
    cogrouped = by_block.cogroup(group_round_robin(responses, "sender", num_blocks))
    scores = cogrouped.applyInArrow(
        lambda block_docs, block_responses: _scores(
            block_docs, block_responses, order, smoothing
        ),
        _SCORES_SCHEMA,
    )
    return scores.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
