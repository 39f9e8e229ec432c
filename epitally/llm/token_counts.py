"""Exact token counts for SentencePiece BPE models, using vectorized merges across pre-tokens.

Texts are split at every boundary that no vocabulary piece can span. The distinct pre-tokens are
stored in one ragged array of symbols. Each pass merges the lowest-rank pair in every pre-token,
taking the leftmost on ties, and counts the symbols of the pre-tokens with no merges left.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from epitally.llm.arrays import (
    ArrayFunction,
    BoundedCache,
    code_points,
    split_at_byte_pairs,
    lengths_to_offsets,
    map_text_chunks,
)
from epitally.llm.encoding import read_tokenizer_file

_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
_MAX_VECTORIZED_LENGTH = 256
_PROBE_TEXTS = (
    "",
    " ",
    "  Two  spaces\tand a tab \n",
    "ﬁ Ⅻ ＡＢ e\u0301 \u200b",
    "𠜎𠜎🦩 12345 <s></s>",
)


class PieceCounter:
    """Token counter for a BPE model with byte fallback and no input normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_proto=read_tokenizer_file(model_file))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        }
        self._index(scores)
        expected = [len(model.encode(text)) for text in _PROBE_TEXTS]
        if self.start_task()(pa.array(_PROBE_TEXTS)).to_pylist() != expected:
            raise ValueError(f"{model_file} is no plain BPE model with byte fallback")

    def _index(self, scores: dict[str, float]) -> None:
        # Symbols 1 to 4 represent out-of-vocabulary characters by their UTF-8 byte length.
        symbols = {piece: symbol_id for symbol_id, piece in enumerate(scores, start=5)}
        self._width = len(symbols) + 5
        self._tokens_of = np.append(np.arange(5), np.ones(len(symbols), int))
        self._characters = {
            ord(piece): symbols[piece] for piece in symbols if len(piece) == 1
        }
        ranks = np.unique(-np.array(list(scores.values())), return_inverse=True)[
            1
        ].tolist()
        merges = sorted(
            (
                symbols[piece[:split]] * self._width + symbols[piece[split:]],
                rank,
                symbols[piece],
            )
            for piece, rank in zip(scores, ranks)
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        self._by_pair = {pair: (rank, merged) for pair, rank, merged in merges}
        merges.append((self._width**2, _NO_MERGE, 0))
        self._pairs, self._ranks, self._merged = np.array(merges).T.copy()

        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        vocab_byte_pairs = {
            pair for piece in map(str.encode, scores) for pair in zip(piece, piece[1:])
        }
        self._cuts[tuple(zip(*vocab_byte_pairs))] = False

    def _merge_of(self, left, right):
        """Return each symbol pair's merge table row, or the final sentinel row if it has none."""
        pairs = left * self._width + right
        rows = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[rows] == pairs, rows, len(self._pairs) - 1)

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count the tokens in each sequence. Symbol 0 never merges and is added as a terminator."""
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        symbols = np.insert(symbols, np.cumsum(lengths), 0)
        lengths = lengths + 1
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            best = np.minimum.reduceat(
                self._ranks[merges] << 32 | np.arange(len(merges)), starts
            )
            done = best >> 32 == _NO_MERGE
            keep_mask = np.repeat(~done, lengths)
            token_offsets = lengths_to_offsets(self._tokens_of[symbols[~keep_mask]])
            counts[active[done]] = np.diff(
                token_offsets[lengths_to_offsets(lengths[done])]
            )

            pos = best[~done] & 0xFFFFFFFF
            symbols[pos] = self._merged[merges[pos]]
            merges[pos - 1] = self._merge_of(symbols[pos - 1], symbols[pos])
            merges[pos] = self._merge_of(symbols[pos], symbols[pos + 2])
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            merges = merges[keep_mask]
            active = active[~done]
            lengths = lengths[~done] - 1
        return counts

    def _merge_by_heap(self, sequence: np.ndarray) -> int:
        """Count one long pre-token's tokens with a heap, avoiding quadratic vectorized passes."""
        symbols = array("i", [0, *sequence.tolist(), 0])
        prev_pos, next_pos = (
            array("i", range(step, len(symbols) + step)) for step in (-1, 1)
        )
        heap: list[int] = []

        def lookup_merge(pos: int) -> tuple[int, int]:
            return self._by_pair.get(
                symbols[pos] * self._width + symbols[next_pos[pos]], (_NO_MERGE, 0)
            )

        def push_merge(pos: int) -> None:
            if (rank := lookup_merge(pos)[0]) != _NO_MERGE:
                heapq.heappush(heap, rank << 32 | pos)

        for i in range(1, len(sequence)):
            push_merge(i)
        while heap:
            queued_rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            rank, merged = lookup_merge(pos)
            if rank == queued_rank:
                symbols[pos], symbols[next_pos[pos]] = merged, 0
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_merge(prev_pos[pos])
                push_merge(pos)
        return int(self._tokens_of[symbols].sum())

    def start_task(self) -> ArrayFunction:
        """Return a function that maps non-null texts to their token counts."""
        code_to_symbol = np.repeat(
            [1, 2, 3, 4], np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        )
        code_to_symbol[list(self._characters)] = list(self._characters.values())

        def count_pre_tokens(pre_tokens: pa.Array) -> pa.Array:
            codes, offsets = code_points(pre_tokens.to_pylist())
            symbols = code_to_symbol[codes]
            lengths = np.diff(offsets)
            counts = np.zeros(len(lengths), np.int64)
            is_short = lengths <= _MAX_VECTORIZED_LENGTH
            counts[is_short] = self._merge_in_step(
                symbols[is_short.repeat(lengths)], lengths[is_short]
            )
            for row in np.flatnonzero(~is_short):
                counts[row] = self._merge_by_heap(
                    symbols[offsets[row] : offsets[row + 1]]
                )
            return pa.array(counts)

        cached_count = BoundedCache(count_pre_tokens)

        def count(texts: pa.Array) -> pa.Array:
            normalised = pc.replace_substring(texts, _SPACE_MARK, " ")
            pre_tokens, text_offsets = split_at_byte_pairs(
                pc.binary_replace_slice(normalised, 0, 0, " "), self._cuts
            )
            counts = np.diff(
                lengths_to_offsets(cached_count(pre_tokens).to_numpy())[text_offsets]
            )
            return pa.array(np.where(pc.binary_length(texts).to_numpy() > 0, counts, 0))

        return count


def token_count(model_file: str, text: str | Column = "text") -> Column:
    """Return the SentencePiece token count of the full text, excluding BOS and EOS tokens."""
    return map_text_chunks(
        PieceCounter(model_file).start_task, "long", text, chunk_bytes=4 << 20
    )


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the ``token_count`` of ``text``, without a shuffle.

    Null and empty texts have zero tokens, long texts are not truncated, and special token strings
    are treated as ordinary text. Duplicate rows are preserved, and empty input returns no rows.
    Other columns pass through; an existing ``n_tokens`` column is overwritten.
    """
    return docs.withColumn("n_tokens", token_count(model_file))
