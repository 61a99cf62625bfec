from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.induced_sort import PADDING, build_suffix_array
from candlemill.llm.spill import SpillingQueue, Workspace
from tests.llm.corpora import generate_prose


def assert_valid_suffix_array(data, depth, suffix_array, lcp):
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def to_padded_array(data):
    return np.frombuffer(data + bytes(PADDING), np.uint8)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b"\x00", b"a", b"b", b"\xff", b"abab", b"aaaaaaaaab", b"cabcabd"]
        ),
        max_size=60,
    ),
    st.sampled_from([1, 5, 20, 1000]),
    st.sampled_from([2, 16, 10_000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(chunks, depth, memory_rows):
    data = b"".join(chunks)
    assert_valid_suffix_array(
        data,
        depth,
        *build_suffix_array(to_padded_array(data), depth, Workspace(memory_rows)),
    )


def test_peak_memory_stays_below_suffix_array_size_when_shard_exceeds_workspace():
    data = (generate_prose(random.Random(5), 9000) * 2).encode()
    text = to_padded_array(data)
    tracemalloc.start()
    suffix_array, lcp = build_suffix_array(text, 100, Workspace(2048))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(data) > 50 * 2048 and peak_bytes < suffix_array.nbytes
    assert_valid_suffix_array(data, 100, suffix_array, lcp)


def test_spilling_queue_pops_bounded_batches_in_priority_order():
    priorities = np.random.default_rng(0).permutation(5000)
    queue, batches = SpillingQueue(Workspace(100)), []
    for run in np.split(priorities, 125):
        queue.push(np.stack([np.sort(run), -np.sort(run)]))
        assert queue.held <= 100
    while queue:
        batches.append(queue.pop_below(10**6))
    assert max(batch.shape[1] for batch in batches) <= 100
    assert np.concatenate(batches, axis=1).tolist() == [
        list(range(5000)),
        list(range(0, -5000, -1)),
    ]
