"""Vectorised work on the bytes of many texts at once: words, hashes, shingles.

Functions here take Arrow string columns inside Spark tasks. Texts are handled
in slices of about a megabyte, so memory follows the slice (or the one longest
text), never the batch. A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Longest word that is hashed as a polynomial.
PLAIN = 256
#: Bytes of words that are hashed at once; each takes about 50 bytes of memory meanwhile.
HASHED_BYTES = 1 << 18

#: Bytes that separate words: space and the control characters tab to return.
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, *range(9, 14)]] = False

#: Each byte with A to Z taken as a to z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows holding about ``limit`` bytes each."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in the bytes, and the first word of each text.

    Words are runs of bytes other than space and the control characters 9 to 13;
    no word crosses the end of a text.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[offsets < len(data)]
    starts[cuts] = inside[cuts]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & (~inside[1:] | starts[1:])
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def long_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit BLAKE2 hash per span of bytes."""
    held = memoryview(np.ascontiguousarray(data))
    found = b"".join(blake2b(held[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
    return np.frombuffer(found, "<u8").astype(np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, with A to Z taken as a to z.

    Words up to ``PLAIN`` bytes get a polynomial hash. Longer ones could be made to
    collide whatever its base, and get a cryptographic one.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    long = ends - starts > PLAIN
    if long.any():
        out = np.zeros(len(starts), np.uint64)
        out[~long] = word_hashes(data, starts[~long], ends[~long])
        out[long] = long_hashes(LOWER[data], starts[long], ends[long])
        return out
    lengths = ends - starts
    last = np.cumsum(lengths)
    if last[-1] > HASHED_BYTES + PLAIN:
        cuts = np.searchsorted(last, np.arange(HASHED_BYTES, last[-1], HASHED_BYTES))
        return np.concatenate([word_hashes(data, a, b) for a, b in zip(np.split(starts, cuts), np.split(ends, cuts), strict=True)])
    first = last - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    terms = _BYTE_CODES[LOWER[data[place + np.repeat(starts, lengths)]]] * np.cumprod(powers)[place]
    return mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its runs of ``size`` words.

    A text of fewer words is one shingle, its whole sequence; one without words
    has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs += words[k : k + len(runs)] * factors[k]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
