"""The CGK embedding of edit distance into Hamming distance, with bit-sampling LSH.

A random walk scans a string from left to right. Each step emits the character at its pointer, then
a random bit determined by the step and that character decides whether the pointer advances. Walks
over two strings diverge at an edit and later resynchronize, so a few edits leave most of their
output equal (Chakraborty, Goldenberg and Koucký, STOC 2016).
"""

from __future__ import annotations

import numpy as np

from epitally.llm.arrays import lengths_to_offsets, row_numbers, run_offsets

_SYMBOLS = 256
_TABLES_PER_WALK = 8
_SAMPLES_PER_TABLE = 7
_TRIALS = 400
_WALKS_ADDED = 4
_MAX_WALKS = 512


def to_byte_symbols(codes: np.ndarray) -> np.ndarray:
    """Hash each code point to one byte. Collisions can only reduce the edit distance."""
    return (codes ^ (codes >> 8)).astype(np.uint8)


class WalkHashes:
    """LSH functions for one window length. Each table samples coordinates from one embedding."""

    def __init__(self, length: int, walk_ids: range, seed: int):
        self.steps, self.walks = 2 * length, len(walk_ids)
        shape = (self.steps, _SYMBOLS // 8)
        walk_rngs = [
            np.random.default_rng([seed, length, 1, walk_id]) for walk_id in walk_ids
        ]
        self._coins = np.hstack(
            [rng.integers(0, 256, shape, np.uint8) for rng in walk_rngs]
        )
        rng = np.random.default_rng([seed, length])
        self._sampled: dict[int, list[tuple[int, np.ndarray]]] = {}
        for table in range(_TABLES_PER_WALK):
            for step in rng.permutation(self.steps)[:_SAMPLES_PER_TABLE].tolist():
                symbol_hashes = rng.integers(0, 1 << 64, _SYMBOLS, np.uint64)
                self._sampled.setdefault(step, []).append((table, symbol_hashes))

    def keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of hash keys per table for the windows at ``starts`` (sorted ascending).

        Walks from nearby starts quickly converge on the same pointer and stay identical afterwards,
        so converged walks are periodically deduplicated.
        """
        pointers = np.tile(starts, self.walks)
        bit_offsets = np.repeat(np.arange(self.walks) * _SYMBOLS, len(starts))
        walk_indices = np.arange(len(pointers))
        keys = np.tile(bit_offsets.astype(np.uint64), (_TABLES_PER_WALK, 1))
        for step, advance_bits in enumerate(np.unpackbits(self._coins, axis=1)):
            if step.bit_count() == 1:
                boundaries = run_offsets(pointers, bit_offsets)
                pointers = pointers[boundaries[:-1]]
                bit_offsets = bit_offsets[boundaries[:-1]]
                walk_indices = row_numbers(boundaries).take(walk_indices)
            emitted = symbols.take(pointers, mode="clip")
            for table, symbol_hashes in self._sampled.get(step, ()):
                keys[table] += symbol_hashes.take(emitted).take(walk_indices)
            pointers += advance_bits.take(bit_offsets + emitted)
        return keys.reshape(-1, len(starts))

    def keys_of_strings(self, strings: list[np.ndarray]) -> np.ndarray:
        """Compute ``keys`` for separate strings, padding each with zeros."""
        padded = [np.pad(string, (0, self.steps)) for string in strings]
        return self.keys(
            np.concatenate(padded),
            lengths_to_offsets([len(row) for row in padded])[:-1],
        )


def _apply_random_edits(
    string: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``string`` with random insertions, deletions and substitutions."""
    edited = string.tolist()
    for relative_pos, edit_type, symbol in zip(
        rng.random(num_edits),
        rng.integers(0, 3, num_edits),
        rng.choice(string, num_edits),
    ):
        pos = int(relative_pos * len(edited))
        edited[pos : pos + (edit_type != 0)] = [] if edit_type == 1 else [symbol]
    return np.array(edited, np.uint8)


def hashes_for_recall(
    strings: list[np.ndarray], edit_rate: float, recall: float, seed: int
) -> WalkHashes:
    """Build hashes with enough walks to reach ``recall`` on copies edited at ``edit_rate``.

    The known bound on the embedding's distortion is too loose for sizing the tables, so recall
    is measured on randomly edited copies of the input strings.
    """
    length = min(map(len, strings))
    rng = np.random.default_rng([seed, length, 2])
    originals = [strings[i] for i in rng.integers(0, len(strings), _TRIALS)]
    missed = [
        (row, _apply_random_edits(row, int(edit_rate * len(row)), rng))
        for row in originals
    ]
    for num_walks in range(_WALKS_ADDED, _MAX_WALKS + 1, _WALKS_ADDED):
        new_hashes = WalkHashes(
            length, range(num_walks - _WALKS_ADDED, num_walks), seed
        )
        original_keys, edited_keys = map(new_hashes.keys_of_strings, zip(*missed))
        collided = (original_keys == edited_keys).any(axis=0)
        missed = [pair for pair, found in zip(missed, collided) if not found]
        if len(missed) <= (1 - recall) * _TRIALS:
            return WalkHashes(length, range(num_walks), seed)
    raise ValueError(
        f"{_MAX_WALKS} walks don't reach recall {recall} at edit rate {edit_rate}"
    )
