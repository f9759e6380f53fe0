"""Removing passages that an earlier document already holds, byte for byte.

A byte goes if a string of 50 bytes over it also starts in a document with a
smaller id. Sorting every suffix of a corpus would move many times its size, so
texts are first cut where their own content says: each 50-byte window belongs to
the smallest hash of a short string within it, and neighbouring windows of one
such anchor form a span. Equal windows always share their anchor.

1. Spans that equal one of an earlier document go as a whole.
2. Where an anchor has different spans, as at the ends of a passage, the suffixes
   of these spans are sorted. Prefix hashes and binary search find how far two
   suffixes agree, so a comparison takes six steps; neighbours that seem to agree
   over 50 bytes are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.storage import stored
from taxilake.llm.texts import mix, text_slices

#: Bytes of an anchor. Longer ones repeat less by chance, shorter ones make fewer spans.
ANCHOR = 20

_BASE = 0x9E3779B97F4A7C15
_UNDO = np.uint64(pow(_BASE, -1, 1 << 64))
_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


class PrefixHashes:
    """Polynomial hashes of all prefixes of some bytes, from which any part's hash follows at once."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, np.uint64(_BASE))
        powers[0] = 1
        np.cumprod(powers, out=powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:-1], out=self.sums[1:])
        powers[1:] = _UNDO
        powers[0] = 1
        self.undo = np.cumprod(powers)

    def part(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * self.undo[starts]


def common_prefix(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, up to ``limit``, the suffixes at ``a`` and ``b`` have in common: a binary search on hashes."""
    same, step = np.zeros(len(a), np.int64), 1 << (limit.bit_length() - 1)
    while step:
        fits = np.flatnonzero(same + step <= limit)
        x, y = a[fits] + same[fits], b[fits] + same[fits]
        same[fits[hashes.part(x, step) == hashes.part(y, step)]] += step
        step //= 2
    return same


def suffix_order(data: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, group: np.ndarray, limit: int) -> np.ndarray:
    """The order of suffixes by group and then by their first ``limit`` bytes: a merge sort of all runs at once.

    ``group`` is ascending. At each width, every suffix finds its place in the
    neighbouring run by binary search.
    """
    order, n, width = np.arange(len(starts)), len(starts), 1
    while width < n:
        index = np.arange(n)
        left = (index // width) % 2 == 0
        other = np.where(left, (index // width + 1) * width, (index // width - 1) * width)
        low, high = np.minimum(other, n), np.minimum(other + width, n)
        base = low.copy()
        # Only suffixes of the group in which the two runs meet can be out of order.
        meeting = np.where(left, low, high - 1)
        mixed = (low < high) & (group[order] == group[order[np.minimum(meeting, n - 1)]])
        place = np.where(left, 0, width)
        todo = np.flatnonzero(mixed)
        while len(todo):
            middle = (low[todo] + high[todo]) // 2
            me, it = order[todo], order[middle]
            before = group[it] < group[me]
            tie = np.flatnonzero(group[it] == group[me])
            a, b = starts[me[tie]], starts[it[tie]]
            same = common_prefix(hashes, a, b, limit)
            full = same == limit
            a, b = data[a + np.minimum(same, limit - 1)], data[b + np.minimum(same, limit - 1)]
            before[tie] = np.where(full, ~left[todo[tie]], b < a)
            low[todo], high[todo] = np.where(before, middle + 1, low[todo]), np.where(before, high[todo], middle)
            todo = todo[low[todo] < high[todo]]
        place = np.where(mixed, low - base, place)
        target = np.where(left, index, index - width) + place
        merged = np.empty_like(order)
        merged[target] = order
        order, width = merged, width * 2
    return order


def _spans(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per span of windows with one anchor: the anchor's hash, the span's, its document and its place.

    A place holds the first window, the number of windows and the anchor's distance
    from the first in one number, which halves what a row costs besides its hashes.
    """
    reach = size - ANCHOR + 1

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column(1)):
                if len(data) < size:
                    continue
                hashes = PrefixHashes(data)
                least = mix(hashes.part(np.arange(len(data) - ANCHOR + 1), ANCHOR))
                values, at, width = least, np.arange(len(least), dtype=np.int32), 1
                while width < reach:  # the first smallest anchor within reach, doubling the reach
                    step = min(width, reach - width)
                    later = values[step:] < values[:-step]
                    values, at, width = np.where(later, values[step:], values[:-step]), np.where(later, at[step:], at[:-step]), width + step
                doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))[: len(at)]
                inside = np.arange(len(at)) + size <= offsets[1:][doc]
                new = inside.copy()
                new[1:] &= (at[1:] != at[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]
                first = np.flatnonzero(new)
                if not len(first):
                    continue
                count = np.add.reduceat(inside, first, dtype=np.int64)
                anchor = at[first]
                span = mix(hashes.part(first, count + size - 1) + (anchor - first).astype(np.uint64) * np.uint64(_BASE) + count.astype(np.uint64))
                place = (first - offsets[doc[first]]).astype(np.int64) << 32 | count << 16 | (anchor - first)
                columns = [values[first].astype(np.int64), span.astype(np.int64), docs[row + doc[first]], place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "span", "doc_id", "place"])

    return cut


def _whole_anchors(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    """Tables of about ``least`` rows or more that end where the anchor changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        anchors = batch.column("anchor").to_numpy()
        change = np.flatnonzero(anchors[1:] != anchors[:-1])
        if len(change) and sum(b.num_rows for b in held) >= least:
            end = int(change[-1]) + 1
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, end)]).combine_chunks()
            held = [batch.slice(end)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _equal_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks spans that an earlier document holds, and keeps those whose anchor has others; rows arrive sorted."""
    for rows in _whole_anchors(batches, 1):
        anchor, span, doc, place = (rows[c].to_numpy() for c in ("anchor", "span", "doc_id", "place"))
        new_anchor, new_span = np.ones(len(doc), bool), np.ones(len(doc), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_span[1:] = new_anchor[1:] | (span[1:] != span[:-1])
        repeated = doc > doc[np.flatnonzero(new_span)][np.cumsum(new_span) - 1]
        spans = np.add.reduceat(new_span, np.flatnonzero(new_anchor), dtype=np.int64)[np.cumsum(new_anchor) - 1]
        keep = np.flatnonzero(repeated | (spans > 1))
        place = place[keep]
        columns = [anchor[keep], doc[keep], *(c.astype(np.int32) for c in (place >> 32, place >> 16 & 0xFFFF, place & 0xFFFF)), repeated[keep]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "doc_id", "start", "windows", "lead", "repeated"])


def _texts_of(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "spans")), strict=True):
                data = text.encode() if spans else b""
                rows += [(s["anchor"], doc, s["start"], s["windows"], s["lead"], data[s["start"] : s["start"] + s["windows"] + size - 1]) for s in spans or []]
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["anchor", "doc_id", "start", "windows", "lead", "part"])

    return take


def _equal_windows(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sorts the suffixes of each anchor's spans and returns runs of windows that an earlier document holds."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_anchors(batches, 4000):
            anchor, doc, start, windows, lead = (rows[c].to_numpy() for c in ("anchor", "doc_id", "start", "windows", "lead"))
            data = np.frombuffer(b"".join(rows["part"].to_pylist()), np.uint8)
            lengths = windows.astype(np.int64) + size - 1
            row = np.repeat(np.arange(len(doc)), windows)
            within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = (np.cumsum(lengths) - lengths)[row] + within
            # Equal windows hold their anchor at the same place.
            group = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))[row] * size + lead[row] - within
            hashes = PrefixHashes(data)
            whole = mix(hashes.part(starts, size) + mix(group.astype(np.uint64)))
            _, which, seen = np.unique(whole, return_inverse=True, return_counts=True)
            gone = np.zeros(len(row), bool)
            many = np.flatnonzero(seen[which] > 1)  # a window whose hash is alone equals no other
            if len(many):
                many = many[np.argsort(group[many], kind="stable")]
                many = many[suffix_order(data, hashes, starts[many], group[many], size)]
                views = np.lib.stride_tricks.sliding_window_view(data, size)[starts[many]]
                new = np.ones(len(many), bool)
                new[1:] = (views[1:] != views[:-1]).any(1) | (group[many[1:]] != group[many[:-1]])
                earliest = np.minimum.reduceat(doc[row[many]], np.flatnonzero(new))
                gone[many] = doc[row[many]] > earliest[np.cumsum(new) - 1]
            first = gone.copy()
            first[1:] &= ~gone[:-1] | (row[1:] != row[:-1])
            first = np.flatnonzero(first)
            if len(first):
                count = np.add.reduceat(np.append(gone, False), first, dtype=np.int64)
                columns = [doc[row[first]], (start[row[first]] + within[first]).astype(np.int32), count.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "windows"])

    return find


def _removed(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, spans in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "spans")), strict=True):
                data, kept, end, runs = (text or "").encode(), [], 0, 0
                for start, windows in sorted((s["start"], s["windows"]) for s in spans or []):
                    if start > end or not runs:
                        kept.append(data[end:start])
                        runs += 1
                    end = max(end, start + windows + size - 1)
                text = b"".join([*kept, data[end:]])
                out.append((doc, len(data), len(data) - len(text), runs, hashlib.sha256(text).hexdigest(), text.decode(errors="ignore")))
            types = (*[pa.int64()] * 4, pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return remove


def without_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text) per document.

    Bytes are those of the UTF-8 text, and matches are judged on the texts as given.
    ``kept_sha256`` is taken over exactly the bytes left; ``kept_text`` drops a
    character of which only a part is left. A NULL text is empty. Ids must be
    unique; a row without an id is compared with nothing and kept whole.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cut = texts.where("doc_id is not null").mapInArrow(_spans(size), "anchor long, span long, doc_id long, place long")
    sorted_spans = cut.repartition("anchor").sortWithinPartitions("anchor", "span", "doc_id")
    found = stored(sorted_spans.mapInArrow(_equal_spans, "anchor long, doc_id long, start int, windows int, lead int, repeated boolean"), "equal-spans")

    open_spans = found.where("not repeated").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "lead")).alias("spans"))
    # A left join here as below, so that both read one shuffle of the texts.
    parts = texts.join(open_spans, "doc_id", "left").mapInArrow(_texts_of(size), "anchor long, doc_id long, start int, windows int, lead int, part binary")
    windows = parts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_equal_windows(size), "doc_id long, start int, windows int")

    gone = found.where("repeated").select("doc_id", "start", "windows").unionByName(windows)
    gone = gone.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return texts.join(gone, "doc_id", "left").mapInArrow(_removed(size), schema)
