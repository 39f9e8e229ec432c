"""Split texts into sentences and words, normalising the most common word obfuscations."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm.arrays import SPACE, as_strings, concat_ranges, utf8_bytes

_SEPARATORS = b',;:()[]{}"/'
_SENTENCE_ENDS = b".!?"
_WORD_BYTES = 48
_SENTENCE_WORDS = 24


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _subdivide_spans(offsets: np.ndarray, step: int) -> np.ndarray:
    """Return the extra split points that limit each span between ``offsets`` to length ``step``."""
    long_spans = np.flatnonzero(np.diff(offsets) > step)
    num_splits = (offsets[long_spans + 1] - offsets[long_spans] - 1) // step
    return offsets[long_spans].repeat(num_splits) + step * concat_ranges(
        np.ones(len(long_spans), int), num_splits
    )


def _find_word_boundaries(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word bytes, each delimiter's index in ``data`` and the following word's offset."""
    is_delimiter = _byte_mask(bytes(range(SPACE + 1)) + _SEPARATORS)
    is_dropped = (is_delimiter | _byte_mask(string.punctuation.encode())).take(data)
    dropped = np.flatnonzero(is_dropped)
    dropped_before = np.flatnonzero(is_delimiter.take(data[dropped]))
    word_bytes = data[~is_dropped]
    delimiters = dropped[dropped_before]
    starts = delimiters - dropped_before

    # Rejoin spaced-out words by ignoring runs of two or more delimiters between single characters.
    is_single_char = np.diff(starts, append=len(word_bytes)) == 1
    spaced_out = (
        is_single_char & np.roll(is_single_char, 1) & (data[delimiters] != ord("\n"))
    )
    spaced_out &= np.roll(spaced_out, 1) | np.roll(spaced_out, -1)
    return (
        word_bytes,
        delimiters[~spaced_out],
        np.append(starts[~spaced_out], len(word_bytes)),
    )


def _long_word_split_points(word_bytes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    split_points = _subdivide_spans(starts, _WORD_BYTES)
    while (is_continuation_byte := word_bytes[split_points] & 0xC0 == 0x80).any():
        split_points -= is_continuation_byte
    return split_points


@dataclass(frozen=True)
class Sentences:
    """Lower-case ``words``, with sentence offsets into them and text offsets into the sentences."""

    words: pa.Array
    sentences: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split non-null texts. Every text yields at least one word, which may be empty.

        Punctuation inside a word is dropped, and three or more consecutive single ASCII characters
        are joined into one word. Words and sentences over the length limits are split.
        """
        data, offsets = utf8_bytes(
            pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, "\n")
        )
        word_bytes, delimiters, starts = _find_word_boundaries(data)
        is_sentence_start = (data[delimiters] == ord("\n")) | _byte_mask(
            _SENTENCE_ENDS
        ).take(data[delimiters - 1])
        first_words = np.searchsorted(delimiters, offsets)

        split_points = _long_word_split_points(word_bytes, starts)
        insert_idx = np.searchsorted(starts, split_points)
        starts = np.insert(starts, insert_idx, split_points)
        is_sentence_start = np.insert(is_sentence_start, insert_idx, False)
        first_words += np.searchsorted(insert_idx, first_words, side="right")

        sentences = np.flatnonzero(np.append(is_sentence_start, True))
        sentences = np.sort(
            np.append(sentences, _subdivide_spans(sentences, _SENTENCE_WORDS))
        )
        return cls(
            as_strings(word_bytes, starts),
            sentences,
            np.searchsorted(sentences, first_words),
        )

    def pairs_spelling(
        self, spellings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find adjacent word pairs within a text whose concatenation is in ``spellings``.

        Return the indices of the left words, the right words and the matched spellings.
        """
        word_bytes, offsets = utf8_bytes(self.words)
        non_empty = np.flatnonzero(np.diff(offsets))
        boundaries = np.append(offsets[non_empty], offsets[-1])
        spelling_idx = np.full(len(non_empty), -1)
        for start in range(min(len(non_empty), 2)):
            joined = as_strings(word_bytes, boundaries[start::2].copy())
            spelling_idx[start:-1:2] = (
                pc.index_in(joined, spellings).fill_null(-1).to_numpy()
            )
        matches = np.flatnonzero(spelling_idx >= 0)
        pairs = np.stack([non_empty[matches], non_empty[matches + 1]])
        in_same_text = np.equal(
            *np.searchsorted(self.sentences[self.texts], pairs, side="right")
        )
        return *pairs[:, in_same_text], spelling_idx[matches[in_same_text]]
