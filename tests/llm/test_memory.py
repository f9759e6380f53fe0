"""How much memory work on long texts takes."""

from __future__ import annotations

import tracemalloc

import numpy as np

from taxilake.llm.near_duplicates import superminhash
from taxilake.llm.texts import word_hashes, word_spans


def _peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_signature_of_a_large_set_takes_little_memory():
    elements = np.random.default_rng(1).integers(0, 2**64, 100_000, dtype=np.uint64)
    halves = np.minimum(superminhash(elements[:50_000], 145), superminhash(elements[50_000:], 145))
    assert (superminhash(elements, 145) == halves).all()
    assert _peak_mb(lambda: superminhash(elements, 145)) < 20


def test_hashing_many_words_takes_little_memory():
    data = np.frombuffer(b"some words of a text " * 200_000, np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    hashes = word_hashes(data, starts, ends)
    assert (hashes.reshape(-1, 5) == word_hashes(data, starts[:5], ends[:5])).all()
    assert _peak_mb(lambda: word_hashes(data, starts, ends)) < 50
