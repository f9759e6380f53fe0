"""Nearest neighbours by inner product: a block matrix join on eight-bit codes with exact re-ranking.

Vectors are packed into blocks. Each block of queries meets each block of
candidates as one tile: the product of their eight-bit codes gives every inner
product up to a known error, pairs that cannot be among the nearest are dropped,
and the rest are computed from the original vectors. Heaps merge the tiles' lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.storage import stored

BLOCK = "width int, ids binary, vectors binary"
_PAIRS = 200_000


def _blocks(rows: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs usable vectors of one width into blocks of up to ``rows``."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(x) for x in zip(*held.pop(width), strict=True))
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([ids.tobytes()]), pa.array([vectors.tobytes()])], ["width", "ids", "vectors"])

        for batch in batches:
            ids, lists = batch.column(0), batch.column(1)
            keep = np.array(ids.is_valid()) & np.array(lists.is_valid())
            ids, lists = ids.filter(pa.array(keep)).to_numpy(zero_copy_only=False), lists.filter(pa.array(keep))
            widths = np.array(lists.value_lengths())
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths[widths > 0]):
                own = widths == width
                vectors = values[starts[own][:, None] + np.arange(width)]
                good = np.isfinite(vectors).all(1) & (vectors != 0).any(1)
                held.setdefault(int(width), []).append((ids[own][good].astype(np.int64), vectors[good]))
                while sum(len(i) for i, _ in held.get(int(width), [])) >= rows:
                    all_ids, all_vectors = (np.concatenate(x) for x in zip(*held[int(width)], strict=True))
                    held[int(width)] = [(all_ids[:rows], all_vectors[:rows])]
                    yield block(int(width))
                    if len(all_ids) > rows:
                        held[int(width)] = [(all_ids[rows:], all_vectors[rows:])]
        for width in list(held):
            if sum(len(i) for i, _ in held[width]):
                yield block(width)

    return pack


def _coded(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Whole numbers from -127 to 127, the step they count, the norm of what they stand for and of the error left."""
    step = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / step[:, None])
    rough = codes * step[:, None]
    return codes.astype(np.float32), step, np.linalg.norm(rough, axis=1), np.linalg.norm(vectors - rough, axis=1)


def _distinct(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Without those copies of a vector that have ``most`` copies of smaller id: ties can never reach them."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, group = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return ids[place < most], vectors[place < most]


def _tile(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> Iterator[tuple[int, list, list]]:
    """(query, vec_ids, scores) of each query's ``k`` nearest in one block, nearest first."""
    c_ids, c = _distinct(c_ids, c, k + 1)
    q_codes, q_step, q_norm, q_error = _coded(q)
    c_codes, c_step, c_norm, c_error = _coded(c)
    c_full = np.linalg.norm(c, axis=1)
    for first in range(0, len(q), 512):
        rows = slice(first, first + 512)
        rough = np.zeros((len(q_codes[rows]), len(c)))
        for part in range(0, q.shape[1], 1024):  # sums of 1024 products stay exact in single precision
            rough += q_codes[rows, part : part + 1024] @ c_codes[:, part : part + 1024].T
        rough *= q_step[rows, None] * c_step
        rough[q_ids[rows, None] == c_ids] = -np.inf
        error = (q_error[rows, None] * c_full + q_norm[rows, None] * c_error) * (1 + 1e-9) + 1e-12 * q_norm[rows, None] * c_norm
        least = np.partition(rough - error, -k, 1)[:, -k] if k < len(c) else np.full(len(rough), -np.inf)
        near, far = np.nonzero((rough + error >= least[:, None]) & (rough > -np.inf))
        scores = np.concatenate([(q[first + near[i : i + _PAIRS]] * c[far[i : i + _PAIRS]]).sum(1) for i in range(0, len(near), _PAIRS)] or [np.zeros(0)])
        order = np.lexsort((c_ids[far], -scores, near))
        near, far, scores = near[order], c_ids[far[order]], scores[order]
        ends = np.searchsorted(near, np.arange(len(rough) + 1))
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            b = min(b, a + k)
            if b > a:
                yield int(q_ids[first + i]), far[a:b].tolist(), scores[a:b].tolist()


def _tiles(k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, *parts = (batch.column(i)[row].as_py() for i in range(5))
                q_ids, q, c_ids, c = (np.frombuffer(p, t) for p, t in zip(parts, (np.int64, np.float64) * 2, strict=True))
                found = list(_tile(q_ids, q.reshape(-1, width), c_ids, c.reshape(-1, width), k))
                if found:
                    queries, ids, scores = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(queries), pa.array(ids, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))], ["query_id", "ids", "scores"])

    return search


def _merge(k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges the sorted lists of each query; rows arrive sorted by query."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out: list[tuple] = []
        for query, lists in groupby(rows, key=lambda r: r[0]):
            best: list[tuple] = []
            for _, ids, scores in lists:
                best = list(islice(heapq.merge(best, zip((-s for s in scores), ids, strict=True)), k))
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
            if len(out) > 50_000:
                yield _ranked(out)
                out = []
        if out:
            yield _ranked(out)

    return merge


def _ranked(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], ["query_id", "rank", "vec_id", "score"])


def _packed(spark: SparkSession, vectors: DataFrame, rows: int) -> DataFrame:
    return stored(vectors.mapInArrow(_blocks(rows), BLOCK), "vector-blocks")


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` candidates of largest inner product.

    Both tables hold an id and an array of numbers, in this order. Results are
    exact; ties go to the smaller id. A candidate of the query's own id is left
    out. Vectors that are NULL, empty, zero or hold NULL or non-finite numbers take
    no part, and vectors of different lengths never meet.
    """
    spark = queries.sparkSession
    left, right = _packed(spark, queries, block_rows), _packed(spark, candidates, block_rows)
    # Candidate blocks are dealt to groups, and every block of queries visits every group.
    groups = max(1, right.count())
    left = left.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = right.select("width", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int").alias("group"), F.col("ids").alias("c_ids"), F.col("vectors").alias("c_vectors"))
    tiles = left.join(right, ["width", "group"]).select("width", "ids", "vectors", "c_ids", "c_vectors")
    lists = tiles.mapInArrow(_tiles(k), "query_id long, ids array<long>, scores array<double>")
    return lists.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")
