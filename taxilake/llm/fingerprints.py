"""Document fingerprints that add up: sums of wide vectors hashed from paragraphs.

A paragraph is hashed to a wide vector and a document's fingerprint is the sum of
its paragraphs' vectors, lane by lane, modulo a power of two. So the order of
paragraphs does not matter, and a paragraph is inserted or removed by adding or
subtracting its vector. The first lanes tell texts apart; the others place each
run of words in one lane with a sign, so that the angle between two fingerprints
shows how much text they share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.texts import long_hashes, mix, text_slices, word_hashes, word_spans

#: Lanes modulo 2^64 for equality, and lanes modulo 2^16 for likeness.
EXACT, SHARED = 8, 192
#: Words in a run that counts towards likeness.
RUN = 3

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SALT = mix(np.arange(1, EXACT + 1, dtype=np.uint64) * _STEP)


def vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The exact and the shared lanes of every text. A NULL text is empty: one paragraph without words."""
    exact, shared = np.zeros((len(column), EXACT), np.uint64), np.zeros((len(column), SHARED), np.uint16)
    for row, data, offsets in text_slices(column):
        breaks = np.flatnonzero(data == 10)
        doc_starts, doc_ends = offsets[:-1], offsets[1:]
        starts, ends = np.sort(np.concatenate([doc_starts, breaks + 1])), np.sort(np.concatenate([doc_ends, breaks]))
        per_doc = 1 + np.searchsorted(breaks, doc_ends) - np.searchsorted(breaks, doc_starts)
        first = np.cumsum(per_doc) - per_doc
        own = long_hashes(data, starts, ends)
        exact[row : row + len(per_doc)] = np.add.reduceat(mix(own[:, None] ^ _SALT), first, axis=0)

        word_starts, word_ends, _ = word_spans(data, offsets)
        words = word_hashes(data, word_starts, word_ends)
        paragraph = np.searchsorted(breaks, word_starts) + np.searchsorted(offsets, word_starts, "right")
        doc = np.searchsorted(offsets, word_starts, "right") - 1
        runs, size = words.copy(), np.ones(len(words), np.int64)
        for k in range(1, RUN):  # a run stops at the end of its paragraph
            more = np.zeros(len(words), bool)
            more[:-k] = paragraph[k:] == paragraph[:-k]
            runs[more] = mix(runs[more]) + words[k:][more[: len(words) - k]]
            size += more
        begins = np.ones(len(words), bool)
        begins[1:] = paragraph[1:] != paragraph[:-1]
        counted = (size == RUN) | begins
        draw = mix(runs[counted] ^ _STEP)
        lane = doc[counted] * SHARED + (draw % np.uint64(SHARED)).astype(np.int64)
        sign = np.where(draw >> np.uint64(63), 1.0, -1.0)
        sums = np.bincount(lane, sign, len(per_doc) * SHARED).astype(np.int64).reshape(-1, SHARED)
        shared[row : row + len(per_doc)] = sums.astype(np.uint16)
    return exact, shared


def fingerprint_text(exact: np.ndarray, shared: np.ndarray) -> str:
    return base64.b64encode(exact.astype("<u8").tobytes() + shared.astype("<u2").tobytes()).decode()


def combined(first: str, second: str, sign: int = 1) -> str:
    """The fingerprint after inserting (or, with ``sign`` -1, deleting) the paragraphs of ``second``."""
    (a, b), (c, d) = (_lanes(x) for x in (first, second))
    if sign < 0:
        return fingerprint_text(a - c, b - d)
    return fingerprint_text(a + c, b + d)


def _lanes(text: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(text)
    return np.frombuffer(raw[: 8 * EXACT], "<u8"), np.frombuffer(raw[8 * EXACT :], "<u2")


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """0 to 1 per row: 1 for equal fingerprints, else the cosine of the shared lanes, never below 0."""
    x, y = (v[1].astype(np.int16).astype(np.float64) for v in (a, b))
    norm = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.divide((x * y).sum(1), norm, out=np.zeros(len(x)), where=norm > 0)
    equal = (a[0] == b[0]).all(1) & (a[1] == b[1]).all(1)
    return np.where(equal, 1.0, np.clip(cosine, 0, 1))


def _ranges(bounds: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each row's range, and again the first row of a range to the range before, where it follows the last row."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            own = np.searchsorted(bounds, ids, "right") - 1
            first = np.flatnonzero(np.isin(ids, bounds))
            for rows, part, follows in ((np.arange(len(ids)), own, False), (first, (own[first] - 1) % len(bounds), True)):
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(part.astype(np.int32)), pa.array(np.full(len(rows), follows))], ["doc_id", "text", "range", "follows"])

    return place


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a range in order: each one's fingerprint beside those of its edited text and of the next text."""
    last: list[tuple] = []
    for batch in batches:
        rows = last + list(zip(*(batch.column(k).to_pylist() for k in ("range", "follows", "doc_id", "text")), strict=True))
        for at in range(0, len(rows) - 1, 1000):
            part = rows[at : at + 1001]
            texts = [r[3] or "" for r in part]
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts[:-1], texts[1:], strict=True)]
            keep = np.array([a[0] == b[0] and not a[1] for a, b in zip(part[:-1], part[1:], strict=True)], bool)
            own, new = vectors(pa.array(texts, pa.large_string())), vectors(pa.array(edited, pa.large_string()))
            here, following = tuple(v[:-1] for v in own), tuple(v[1:] for v in own)
            near_edited, near_next = likeness(here, new), likeness(here, following)
            out = [
                (part[i][2], len(texts[i]), hashlib.sha256(edited[i].encode()).hexdigest(), fingerprint_text(own[0][i], own[1][i]), fingerprint_text(new[0][i], new[1][i]), near_edited[i], near_next[i])
                for i in np.flatnonzero(keep)
            ]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
        last = rows[-1:]


def edit_fingerprints(docs: DataFrame, per_range: int = 4000) -> DataFrame:
    """(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next) per document.

    The edited text is the document with its last half of characters replaced by
    the first as many of the next document by id; after the last comes the first.
    Ids must be unique; rows without an id have no place in the order and are left
    out. A NULL text is empty. A single document follows itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    count, least = texts.agg(F.count("*"), F.min("doc_id")).first()
    if not count:
        return docs.sparkSession.createDataFrame([], _RESULT)
    ranges = max(1, count // per_range)
    # Bounds are ids that exist, so the first row of every range is known.
    bounds = texts.agg(F.percentile_approx("doc_id", [i / ranges for i in range(ranges)], 100 * ranges)).first()[0]
    placed = texts.mapInArrow(_ranges(np.unique([least, *bounds])), "doc_id long, text string, range int, follows boolean")
    ordered = placed.repartition("range").sortWithinPartitions("range", "follows", "doc_id")
    return ordered.mapInArrow(_edited, _RESULT)


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
