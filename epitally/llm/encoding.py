"""Encode text with a ``tokenizers`` file, caching token IDs per word when results are identical."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from epitally.llm.arrays import (
    SPACE,
    BoundedCache,
    as_strings,
    split_at_byte_pairs,
    lengths_to_offsets,
    utf8_bytes,
)

_LAST_WHITE_SPACE = 0x3000
_PIECES_PER_CALL = 256


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR`` if set.

    The content is serialized with the job, so executors don't need the file.
    """
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), "rb") as file:
        return file.read()


def _is_plain_byte_level(config: dict) -> bool:
    """Check for lossless byte-level BPE with the standard pre-tokenization pattern."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    match_options = ("lstrip", "rstrip", "single_word")
    return (
        not config["normalizer"]
        and all(pre_tokenizer.get(key) == value for key, value in expected.items())
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        )
    )


def _safe_split_pairs(added_tokens: list[bytes]) -> np.ndarray:
    """Return a mask of the byte pairs that the standard byte-level pattern always splits.

    The pattern splits between a non-whitespace character and a following space or newline, and
    between an ASCII letter and punctuation. Added tokens are matched first and are never split.
    """
    split_pairs = np.zeros((256, 256), bool)
    spaces = [
        chr(code).encode()[-1]
        for code in range(_LAST_WHITE_SPACE + 1)
        if chr(code).isspace()
    ]
    split_pairs[:, [SPACE, ord("\n")]] = True
    split_pairs[spaces, :] = False
    split_pairs[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token_bytes in map(list, added_tokens):
        split_pairs[token_bytes[:-1], token_bytes[1:]] = False
    return split_pairs


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts one at a time so the tokenizer uses only the task's single core."""
    rows = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(rows), np.uint32), lengths_to_offsets(
        list(map(len, rows))
    )


class Encoding:
    """Matches ``tokenizers`` output on full texts, with no special tokens, truncation or padding."""

    def __init__(self, tokenizer_file: str):
        self._content = read_tokenizer_file(tokenizer_file)
        config = json.loads(self._content)
        vocabulary = Tokenizer.from_buffer(self._content).get_vocab()
        self.largest_id = max(vocabulary.values())
        self._cuts = None
        if _is_plain_byte_level(config):
            added = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            self._cuts = _safe_split_pairs([*added.values()])
            self._bytes_of = np.zeros(self.largest_id + 1, int)
            self._bytes_of[[*vocabulary.values()]] = list(map(len, vocabulary))
            self._bytes_of[[*added]] = list(map(len, added.values()))

    def _encode_pieces(self, tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches, concatenating them where the tokenizer will re-split them."""
        data, offsets = utf8_bytes(pieces)
        boundaries = offsets[1:-1]
        split_mask = np.arange(len(offsets)) % _PIECES_PER_CALL == 0
        split_mask[1:-1] |= ~self._cuts[data[boundaries - 1], data[boundaries]]
        split_mask[-1] = True
        token_ids, _ = _encode(tokenizer, as_strings(data, offsets[split_mask]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._bytes_of[token_ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, token_ids)

    def start_task(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes non-null texts as a ragged array of token IDs."""
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        # The library's word cache outlives its tokenizer, so reused workers would leak memory.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        if self._cuts is None:
            return partial(_encode, tokenizer)
        encode_cached = BoundedCache(partial(self._encode_pieces, tokenizer))

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            pieces, piece_offsets = split_at_byte_pairs(texts, self._cuts)
            token_ids = encode_cached(pieces)
            return (
                token_ids.values.to_numpy(),
                token_ids.offsets.to_numpy()[piece_offsets],
            )

        return encode
