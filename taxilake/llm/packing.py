"""Packing token sequences into windows of fixed length with little padding.

Each task keeps a fixed number of open windows. A document goes where it leaves
the least room. If it fits nowhere, the fullest window is topped up with the
document's first tokens and written. Windows still open at the end of a task are
merged in a second, smaller pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.storage import stored
from taxilake.llm.tokens import Encoder, tokenizer_spec

#: A window with no more room than this is written with padding instead of a document's first few tokens.
LEAST_CUT = 8

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, open boolean"
_NAMES = [x.split()[0] for x in PIECE.split(", ")]


class Windows:
    """A fixed number of open windows, and the rows of those that are written."""

    def __init__(self, size: int, count: int, number: int):
        self.size, self.count, self.number = size, count, number
        self.open: list[list[tuple]] = []
        self.room: list[int] = []
        self.rows: list[tuple] = []

    def write(self, at: int, is_open: bool = False) -> None:
        offset = 0
        for piece in self.open[at]:
            self.rows.append((*piece, self.number, offset, is_open))
            offset += piece[2]
        self.number += 1
        self.open[at], self.room[at] = self.open[-1], self.room[-1]
        self.open.pop()
        self.room.pop()

    def place(self, doc: int | None, start: int, total: int, ids: np.ndarray) -> None:
        while len(ids):
            fits = [(room, at) for at, room in enumerate(self.room) if room >= min(len(ids), self.size)]
            if fits:
                _, at = min(fits)
            elif len(self.open) < self.count:
                self.open.append([])
                self.room.append(self.size)
                at = len(self.open) - 1
            else:
                room, at = min((room, at) for at, room in enumerate(self.room))
                if room <= LEAST_CUT:
                    self.write(at)
                    continue
            part = ids[: self.room[at]]
            self.open[at].append((doc, start, len(part), total, part.astype("<u4").tobytes()))
            self.room[at] -= len(part)
            start, ids = start + len(part), ids[len(part) :]
            if not self.room[at]:
                self.write(at)

    def taken(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            types = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*self.rows, strict=True), types, strict=True)], _NAMES)
            self.rows = []


def _first_pass(spec, end_id: int, size: int, count: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(spec.value)
        windows = Windows(size, count, TaskContext.get().partitionId() << 34)
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for row, ids, ends in encoder.encode(batch.column(1)):
                for k in range(len(ends) - 1):
                    own = np.append(ids[ends[k] : ends[k + 1]], np.uint32(end_id))
                    windows.place(docs[row + k], 0, len(own), own)
                yield from windows.taken()
        while windows.open:
            windows.write(0, is_open=True)
        yield from windows.taken()

    return pack


def _merge(size: int, count: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Places the pieces of open windows again; what is left last is cut at powers of two, which need no padding."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size, count, (TaskContext.get().partitionId() << 34) | 1 << 33)
        for batch in batches:
            for doc, start, total, ids in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "start", "doc_tokens", "ids")), strict=True):
                windows.place(doc, start, total, np.frombuffer(ids, "<u4"))
            yield from windows.taken()
        left = [piece for window in windows.open for piece in window]
        tokens = sum(piece[2] for piece in left)
        while tokens:
            windows.size = min(size, 1 << (tokens.bit_length() - 1))
            room, window = windows.size, []
            while room:
                doc, start, length, total, ids = left.pop()
                part = min(room, length)
                window.append((doc, start, part, total, ids[: 4 * part]))
                if part < length:
                    left.append((doc, start + part, length - part, total, ids[4 * part :]))
                room -= part
            tokens -= windows.size
            windows.open, windows.room = [window], [0]
            windows.write(0)
        yield from windows.taken()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = 2048, open_windows: int = 64) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    A document is the tokens of its text (NULL: none) and then ``end_id``; every
    token lies in one piece. Sequences hold at most ``size`` tokens, without gaps
    from offset 0. ``ids`` are little-endian unsigned 32-bit integers. ``size`` is
    a power of two. Rows that repeat an id, or have none, are packed on their own.
    """
    spec = tokenizer_spec(docs.sparkSession, tokenizer)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    first = stored(texts.mapInArrow(_first_pass(spec, end_id, size, open_windows), PIECE), "packed")
    # One merging task for about 500 open windows, so that its own last windows weigh little.
    tasks = max(1, first.where("open").select("sequence_id").distinct().count() // 500)
    left = first.where("open").repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
    merged = left.mapInArrow(_merge(size, open_windows), PIECE)
    return first.where("not open").unionByName(merged).drop("open")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the unsigned CRC-32 of the bytes in ``ids``, in its place."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
