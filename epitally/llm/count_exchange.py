"""Compute corpus-wide counts for the keys in each block of a corpus.

Each block sends its sorted keys and counts, compressed, to the *nodes* that own their key ranges.
A node sums the counts and responds to each sender in request order. A key is shuffled once per
sender regardless of its frequency, which avoids hot keys and gives each node about as many keys as
one block has.

With very many blocks the messages would become tiny, so they are routed over multiple hops: a node
merges the requests from a group of senders, forwards them to the next nodes, and relays the
responses back.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from epitally.llm.arrays import lengths_to_offsets, run_offsets

REQUEST_SCHEMA = "kind int, sender int, node int, gaps binary, counts binary"
MAX_FAN_OUT = 4096

_RESPONSE_SCHEMA = "kind int, sender int, node int, counts binary"
_MAX_TASKS = 100_000


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each ragged array row as its byte width, then that many compressed byte planes."""
    values = values.astype("<u8")
    maxima = np.maximum.reduceat(values, offsets[:-1]).tolist()
    planes = values.view(np.uint8).reshape(-1, 8).T.copy()
    compressor = zstandard.ZstdCompressor(level=1)
    flush_block = zstandard.COMPRESSOBJ_FLUSH_BLOCK

    def encode_row(start: int, end: int, max_value: int) -> bytes:
        *lower, top = row_planes = planes[
            : max((max_value.bit_length() + 7) // 8, 1), start:end
        ]
        stream = compressor.compressobj(size=row_planes.size)
        parts = [stream.compress(plane) + stream.flush(flush_block) for plane in lower]
        return b"".join(
            [bytes([len(row_planes)]), *parts, stream.compress(top), stream.flush()]
        )

    return pa.array(
        map(encode_row, offsets.tolist(), offsets[1:].tolist(), maxima), pa.binary()
    )


def _unpack_messages(messages: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages into a ragged array. Inverse of ``_packed``."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = [
        np.frombuffer(decompress(message[1:]), np.uint8).reshape(message[0], -1)
        for message in messages.to_pylist()
    ]
    offsets = lengths_to_offsets([row.shape[1] for row in rows])
    planes = np.zeros((8, offsets[-1]), np.uint8)
    for row, start in zip(rows, offsets.tolist()):
        planes[: len(row), start : start + row.shape[1]] = row
    return planes.T.copy().view("<u8").ravel(), offsets


def decode_response_counts(answers: pa.Table) -> np.ndarray:
    """Decode the total counts for one sender's keys of one kind, in ascending key order."""
    return _unpack_messages(answers.sort_by("node")["counts"])[0]


class _MergedRequests:
    """The requests to one node, aggregated into distinct ``keys`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        deltas, self._offsets = _unpack_messages(requests["gaps"])
        # Delta encoding restarts in each message. The subtraction cancels any cumsum overflow.
        keys = np.cumsum(deltas)
        starts = self._offsets[:-1]
        keys -= (keys[starts] - deltas[starts]).repeat(np.diff(self._offsets))
        self.keys, self._numbers = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(
            self._numbers, _unpack_messages(requests["counts"])[0]
        )
        self._senders = requests.select(range(3))

    def answers(self, totals: np.ndarray) -> pa.Table:
        return self._senders.append_column(
            "counts", _packed(totals[self._numbers], self._offsets)
        )


def _answer_requests(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.answers(merged.counts)


def _forward_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(requests).answers(decode_response_counts(answers))


def _summarize_first_kind(requests: pa.Table) -> pa.Table:
    counts = (
        _MergedRequests(requests).counts
        if requests["kind"][0].as_py() == 0
        else np.zeros(0)
    )
    return pa.table(
        {"total": [int(counts.sum())], "distinct": [np.count_nonzero(counts)]}
    )


def group_round_robin(df: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by ``id_col``, assigning ``num_groups`` equal-sized groups to tasks round-robin."""
    return df.repartitionById(min(num_groups, _MAX_TASKS), id_col).groupBy(id_col)


class CountExchange:
    """Routes counts between blocks. Keys of kind k have ``key_bits[k]`` evenly distributed bits."""

    def __init__(self, num_blocks: int, key_bits: list[int]):
        self._key_bits = key_bits
        self._hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_blocks)
        candidates = count(math.floor(num_blocks ** (1 / self._hops)))
        self._fan_out = next(
            fan_out for fan_out in candidates if fan_out**self._hops >= num_blocks
        )
        self._nodes_per_kind = self._fan_out**self._hops

    def requests(
        self, kind: int, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Build the ``REQUEST_SCHEMA`` rows for a sender, which is a block on the first hop.

        ``keys`` must be non-empty and sorted ascending.
        """
        num_ranges = self._fan_out**hop
        first_node = kind * self._nodes_per_kind + sender % self._nodes_per_kind
        first_node -= first_node % num_ranges
        nodes = first_node + ((keys >> self._key_bits[kind] - 32) * num_ranges >> 32)
        offsets = run_offsets(nodes)
        deltas = np.diff(keys, prepend=np.uint64(0))
        starts = offsets[:-1]
        deltas[starts] = keys[starts]
        return pa.table(
            {
                "kind": np.full(len(starts), kind, np.int32),
                "sender": np.full(len(starts), sender, np.int32),
                "node": nodes[starts].astype(np.int32),
                "gaps": _packed(deltas, offsets),
                "counts": _packed(counts, offsets),
            }
        )

    def answers(self, requests: DataFrame, hop: int = 1) -> tuple[DataFrame, DataFrame]:
        """Return one response per request and a single-row summary.

        The summary holds the ``total`` and ``distinct`` key counts for kind 0.
        """
        num_nodes = self._nodes_per_kind * len(self._key_bits)
        by_node = group_round_robin(requests, "node", num_nodes)
        if hop == self._hops:
            stats = by_node.applyInArrow(
                _summarize_first_kind, "total long, distinct long"
            )
            stats = stats.select(*(F.sum(name).alias(name) for name in stats.columns))
            return by_node.applyInArrow(_answer_requests, _RESPONSE_SCHEMA), stats

        def forward(node_requests: pa.Table) -> pa.Table:
            merged = _MergedRequests(node_requests)
            kind = node_requests["kind"][0].as_py()
            node = node_requests["node"][0].as_py()
            return self.requests(kind, node, merged.keys, merged.counts, hop + 1)

        responses, stats = self.answers(
            by_node.applyInArrow(forward, REQUEST_SCHEMA), hop + 1
        )
        cogrouped = by_node.cogroup(group_round_robin(responses, "sender", num_nodes))
        return cogrouped.applyInArrow(_forward_responses, _RESPONSE_SCHEMA), stats
