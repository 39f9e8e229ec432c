"""Ragged NumPy array utilities for Arrow strings, and a UDF wrapper to run them in Spark tasks.

A ragged array is a flat array of values plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from epitally.llm.columns import text_or_empty

SPACE = ord(" ")
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)

ArrayFunction = Callable[[pa.Array], pa.Array]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null strings as a ragged array of UTF-8 bytes, without copying the bytes."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to Arrow strings. Inverse of ``utf8_bytes``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_at_byte_pairs(
    texts: pa.Array, split_pairs: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split each text between bytes ``a`` and ``b`` wherever ``split_pairs[a, b]`` is set."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_pairs.ravel()[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return as_strings(data, boundaries), np.searchsorted(boundaries, offsets)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert texts to a ragged array of Unicode code points."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets([len(text) for text in texts])


class TextNormalizer:
    """Normalizes texts to case-folded words, separated and surrounded by single spaces."""

    def __init__(self, is_word_char: Callable[[np.ndarray], np.ndarray]):
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._kept = np.where(is_word_char(codes.view("U1")), codes, np.uint32(SPACE))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of normalized code points. Texts with no words become one space."""
        codes, offsets = code_points([f" {text.casefold()} " for text in texts])
        codes = self._kept.take(codes)
        keep_mask = codes != SPACE
        keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
        keep_mask[offsets[:-1]] = True
        dropped = np.flatnonzero(~keep_mask)
        return codes[keep_mask], offsets - np.searchsorted(dropped, offsets)


def ngram_hashes(codes: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield 32-bit n-gram hashes for each n from 1 to ``max_n``. The high bits are best mixed."""
    hashes = np.ones(len(codes) + 1, np.uint32)
    for length in range(max_n):
        hashes = hashes[:-1] + codes[length:]
        hashes *= _GRAM_MULTIPLIER
        yield hashes


class BoundedCache:
    """Memoizes an expensive function per distinct string, caching up to ``capacity`` results."""

    def __init__(self, compute: ArrayFunction, capacity: int = 400_000):
        self._compute, self._capacity = compute, capacity
        self._known = pa.array([], pa.large_string())
        self._values = compute(self._known)

    def __call__(self, strings: pa.Array) -> pa.Array:
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, strings]).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, self._compute(encoded.dictionary[num_cached:])]
        )
        self._known, self._values = (
            encoded.dictionary[: self._capacity],
            values[: self._capacity],
        )
        return values.take(encoded.indices[num_cached:])


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate pools, so it would add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return row slices of at most ``chunk_bytes`` each, not counting a slice's last text."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def map_text_chunks(
    start_task: Callable[[], ArrayFunction],
    result_type: str,
    text: str | Column = "text",
    chunk_bytes: int = 1 << 20,
) -> Column:
    """Apply an Arrow UDF to a text column in chunks to limit memory use per task.

    Each task calls ``start_task`` once to get a function that returns one result per text. Nulls
    are passed as empty strings and invalid UTF-8 as U+FFFD. No other column leaves the JVM.
    """

    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for texts in batches:
            compute = compute or start_task()
            for chunk in chunk_slices(texts, chunk_bytes):
                yield compute(texts[chunk])
        del compute
        release_memory()

    return arrow_udf(compute_in_chunks, result_type)(
        make_valid_utf8(text_or_empty(text))
    )
