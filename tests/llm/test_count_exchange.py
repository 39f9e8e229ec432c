"""Tests for message packing round trips and for returning per-key totals to each sender."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm.arrays import lengths_to_offsets
from epitally.llm.count_exchange import (
    CountExchange,
    _answer_requests,
    _packed,
    _unpack_messages,
    decode_response_counts,
)

UINT64_VALUES = st.integers(0, 2**64 - 1) | st.sampled_from(
    [0, 255, 256, 2**63, 2**64 - 1]
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(UINT64_VALUES, min_size=1), min_size=1))
def test_pack_unpack_round_trip(rows):
    values = np.array(sum(rows, []), np.uint64)
    offsets = lengths_to_offsets(list(map(len, rows)))
    unpacked_values, unpacked_offsets = _unpack_messages(_packed(values, offsets))
    assert np.array_equal(unpacked_values, values) and np.array_equal(
        unpacked_offsets, offsets
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(UINT64_VALUES, st.integers(0, 2**40), min_size=1), min_size=1
    )
)
def test_each_sender_receives_global_totals_for_its_keys(blocks):
    exchange = CountExchange(len(blocks), [64])
    totals = sum(map(Counter, blocks), Counter())
    requests = pa.concat_tables(
        exchange.requests(0, sender, *np.array(sorted(block.items()), np.uint64).T)
        for sender, block in enumerate(blocks)
    )
    nodes = pc.unique(requests["node"])
    responses = pa.concat_tables(
        _answer_requests(requests.filter(pc.field("node") == node)) for node in nodes
    )
    for sender, block in enumerate(blocks):
        received_counts = decode_response_counts(
            responses.filter(pc.field("sender") == sender)
        )
        assert received_counts.tolist() == [totals[key] for key in sorted(block)]
