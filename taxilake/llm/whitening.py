"""Whitening of embeddings along the leading components of their covariance.

The covariance is never built. It acts on a block of directions through passes over the
data: each task multiplies its centred vectors with the block, and only the small
products are summed. Chebyshev polynomials of the covariance, one degree a pass, damp
all directions below the wanted ones; a QR step and a Rayleigh-Ritz step turn what is
left into eigenvectors, until their residuals certify them.

Vectors hold whole numbers. Sums, and so the mean, are exact, and vectors are centred
before they are multiplied, so a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.storage import stored

#: Largest residual of a certified component, as a share of the largest eigenvalue.
PRECISION = 1e-13
#: Eigenvalues below this share of the largest count as zero: nothing varies along them.
FLAT = 1e-12
#: A filter may lift the first component over the last wanted one by this factor.
LIFT = 1e6
MOST_PASSES = 5000

WHITENED = "vec_id long, component int, whitened double, deviation string"


def whole_numbers(vector: Column | str, scale: int, shift: int = 0) -> Column:
    """The vector's entries in steps of 1 / ``scale``, rounded down, plus ``shift``; NULL if any is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))
    return F.when(finite, steps)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, which Spark can group by."""
    for batch in batches:
        ids, vectors = batch.columns
        ends = np.cumsum(np.concatenate([[0], np.array(vectors.value_lengths(), np.int64)])) * 8
        data = vectors.flatten().to_numpy(zero_copy_only=False).astype("<i8").tobytes()
        yield pa.RecordBatch.from_arrays([ids, pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], ["vec_id", "x"])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, width)


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of ``part``, a small matrix for each batch of them.

    Tasks add up their own batches and Spark adds up the tasks, row by row of the matrix.
    """
    shape = part(np.zeros((0, width), np.int64)).shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(b.column("x"), width)) for b in batches), np.zeros(shape, "f8" if kind == "double" else "i8"))
        yield pa.RecordBatch.from_arrays([pa.array(range(shape[0]), pa.int32()), pa.array(list(total))], ["i", "v"])

    rows = vectors.select("x").mapInArrow(run, f"i int, v array<{kind}>").groupBy("i").agg(F.array(*(F.sum(F.col("v")[j]) for j in range(shape[1]))).alias("v"))
    found = np.zeros(shape, "f8" if kind == "double" else "i8")
    for i, v in rows.collect():
        found[i] = v
    return found


def leading_components(apply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without negative eigenvalues.

    The matrix is known only through ``apply``, its product with a block of columns.
    """
    block = min(width, 2 * wanted + 8)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, block)))[0]
    image, passes = apply(basis), 1
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        errors = np.linalg.norm(image - basis * values, axis=0)[:wanted]
        if block == width or errors.max() <= PRECISION * values[0]:
            return values[:wanted], basis[:, :wanted]
        if passes > MOST_PASSES:
            raise RuntimeError(f"components are not certified after {passes} passes: residual {errors.max():g}, largest eigenvalue {values[0]:g}")
        # The filter is small from 0 to the block's last value, and grows above it.
        middle = max(values[-1], FLAT * values[0]) / 2
        first, last = np.arccosh(np.maximum(values[[0, wanted - 1]] / middle - 1, 1))
        degree = int(np.clip(np.log(LIFT) / max(first - last, 1e-9), 1, 12))
        ratio = scale = middle / (values[0] - middle)
        before, now = basis, (image - middle * basis) * (scale / middle)
        for _ in range(degree - 1):
            step = 1 / (2 / scale - ratio)
            before, now = now, (apply(now) - middle * now) * (2 * step / middle) - ratio * step * before
            ratio = step
        basis = np.linalg.qr(now)[0]
        image, passes = apply(basis), passes + degree


def whitened(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every vector's coordinates along the leading components, each of variance 1.

    ``vectors`` holds an id and an array of whole numbers, in this order. Components are fitted to
    the distinct vectors, so copies have no more weight than one. Returns, for each vector and
    component (from 1, by falling variance), ``whitened``; ``explained``, the component's share of all
    variance; ``n``, the number of distinct vectors; ``deviation``, n squared times the vector's squared
    distance from the mean, exact; and ``identity_error``, the largest entry by which the covariance of
    the coordinates differs from the identity.

    Vectors that are NULL or hold NULL are left out, and so are those of another length than most
    (of equally frequent ones, the longest). Directions without variance are no components: equal
    vectors, like an empty table, give no rows.
    """
    ids, values = (F.col(c) for c in vectors.columns[:2])
    usable = vectors.select(ids.cast("long").alias("vec_id"), values.cast("array<bigint>").alias("x")).where("size(x) > 0 and forall(x, c -> c is not null)")
    rows = stored(usable.mapInArrow(_packed, "vec_id long, x binary"), "whole-vectors")
    common = rows.groupBy(F.octet_length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    none = vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if common is None:
        return none
    width = common.bytes // 8
    rows = rows.where(F.octet_length("x") == common.bytes)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = _summed(distinct, width, lambda x: x.sum(0, keepdims=True), "bigint")[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    def product(x: np.ndarray, block: np.ndarray) -> np.ndarray:
        x = centred(x)
        return x.T @ (x @ block)

    spread = _summed(distinct, width, lambda x: (centred(x) ** 2).sum(0, keepdims=True)).sum() / n
    if not spread:
        return none
    variances, directions = leading_components(lambda block: _summed(distinct, width, lambda x: product(x, block)) / n, width, min(components, width))
    kept = variances > FLAT * variances[0]
    variances, turn = variances[kept], directions[:, kept] / np.sqrt(variances[kept])

    def gram(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ turn
        return y.T @ y

    error = float(np.abs(_summed(distinct, width, gram) / n - np.eye(len(variances))).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            away = x * n - sums
            if float(np.abs(away).max(initial=0)) ** 2 * width > 2**62:
                away = away.astype(object)  # whole numbers of any size
            found = (centred(x) @ turn).ravel()
            times = len(variances)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("vec_id").to_numpy(), times)), pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(x))), pa.array(found), pa.array(np.repeat((away**2).sum(1).astype(str), times), pa.string())],
                ["vec_id", "component", "whitened", "deviation"])

    shares = F.array(*(F.lit(float(v / spread)) for v in variances))
    return rows.mapInArrow(project, WHITENED).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))
