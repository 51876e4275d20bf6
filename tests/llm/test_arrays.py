"""Word hashes of long blocks of text."""

from __future__ import annotations

import tracemalloc

import numpy as np

from lexipi.llm.arrays import span_hashes, words


def test_equal_words_hash_alike_anywhere_in_a_long_block():
    data = np.frombuffer(b"one two THREE three " * 20_000, np.uint8)
    found = words(data, np.array([0, len(data)]), lower=True).hash.reshape(-1, 4)
    assert (found == found[0]).all()
    assert found[0, 2] == found[0, 3] and len(set(found[0].tolist())) == 3


def test_hashing_keeps_no_memory_that_grows_with_the_block():
    data = np.frombuffer(b"word " * (1 << 20), np.uint8)
    ends = np.array([4])
    tracemalloc.start()
    span_hashes(data, ends - 4, ends)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1 << 20
    assert peak < 10 * len(data)  # one 64-bit sum for each byte
