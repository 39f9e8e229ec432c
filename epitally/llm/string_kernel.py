"""The gap-weighted subsequence kernel between words (Lodhi et al., JMLR 2002).

The similarity of two words is based on their shared subsequences, each down-weighted by the number
of characters it skips. This makes the kernel robust to character insertions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np

from epitally.llm.arrays import code_points, concat_ranges, row_numbers, run_offsets

SUBSEQUENCE_LENGTH = 4
MAX_SKIPPED = 3
DECAY = 0.9
DEGREE = 3

_WORD_BITS = 11
_BATCH_WORDS = 1 << _WORD_BITS
_SKIP_BITS = MAX_SKIPPED.bit_length()
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _SparseVectors(NamedTuple):
    """Sparse feature vectors for ``size`` words, with entries sorted by subsequence hash."""

    size: int
    hashes: np.ndarray
    word: np.ndarray
    weights: np.ndarray


def _unit_vectors(words: list[str]) -> _SparseVectors:
    """Build L2-normalised subsequence vectors for at most one batch of space-padded words."""
    codes, offsets = code_points([f" {word} " for word in words])
    codes, word_idx = codes.astype(np.uint64), row_numbers(offsets, np.uint64)
    low_bits, entries = _WORD_BITS + _SKIP_BITS, []
    for skipped in range(MAX_SKIPPED + 1):
        last = SUBSEQUENCE_LENGTH - 1 + skipped
        starts = np.flatnonzero(
            word_idx[last:] == word_idx[: max(len(word_idx) - last, 0)]
        )
        chars = [codes[starts + step] for step in range(last + 1)]
        word_tag = word_idx[starts] << _SKIP_BITS
        for inner in combinations(range(1, last), SUBSEQUENCE_LENGTH - 2):
            hashes = chars[0] * _MULTIPLIER
            for step in (*inner, last):
                hashes = (hashes + chars[step]) * _MULTIPLIER
            entries.append(hashes >> low_bits << low_bits | word_tag | skipped)
    entries = np.sort(np.concatenate(entries))
    decay = (DECAY ** np.arange(1 << _SKIP_BITS)).astype(np.float32)
    run_starts = run_offsets(entries >> _SKIP_BITS)[:-1]
    weights = np.add.reduceat(
        decay[(entries & len(decay) - 1).view(np.int64)], run_starts
    )
    entries = entries[run_starts] >> _SKIP_BITS
    word_idx = (entries & (1 << _WORD_BITS) - 1).view(np.int64)
    weights = weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx]
    return _SparseVectors(len(words), entries >> _WORD_BITS, word_idx, weights)


def _iter_vector_batches(words: list[str]) -> Iterator[_SparseVectors]:
    for start in range(0, max(len(words), 1), _BATCH_WORDS):
        yield _unit_vectors(words[start : start + _BATCH_WORDS])


def _cosine_similarities(batch: _SparseVectors, queries: _SparseVectors) -> np.ndarray:
    starts = np.searchsorted(batch.hashes, queries.hashes)
    match_counts = np.searchsorted(batch.hashes, queries.hashes, side="right") - starts
    matches = concat_ranges(starts, match_counts)
    flat_idx = batch.word[matches] * queries.size + queries.word.repeat(match_counts)
    products = batch.weights[matches] * queries.weights.repeat(match_counts)
    dot_products = np.bincount(flat_idx, products, batch.size * queries.size)
    return dot_products.astype(np.float32).reshape(batch.size, queries.size)


def make_similarity_fn(words: list[str]) -> Callable[[str], np.ndarray]:
    """Return a function that computes a word's normalised kernel against each of ``words``."""
    batches = list(_iter_vector_batches(words))

    def compute_similarities(word: str) -> np.ndarray:
        vector = _unit_vectors([word])
        return np.concatenate(
            [_cosine_similarities(batch, vector) for batch in batches]
        ).ravel()

    return compute_similarities


class LandmarkKernel:
    """The normalised kernel, raised to ``DEGREE``, between any word and a fixed list of words."""

    def __init__(self, landmarks: list[str]):
        if len(landmarks) > _BATCH_WORDS:
            raise ValueError(f"there can be at most {_BATCH_WORDS} landmarks")
        self.landmarks = landmarks
        self._vectors = _unit_vectors(landmarks)

    def _rows(self, batch: _SparseVectors) -> np.ndarray:
        return reduce(
            np.multiply, [_cosine_similarities(batch, self._vectors)] * DEGREE
        )

    def __call__(self, words: list[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(
            [self._rows(batch) for batch in _iter_vector_batches(words)]
        )

    def weighted(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by ``weights`` without materialising the full matrix."""
        return np.concatenate(
            [self._rows(batch) @ weights for batch in _iter_vector_batches(words)]
        )
