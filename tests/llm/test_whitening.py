"""Whitened vectors against a full eigendecomposition in numpy."""

from __future__ import annotations

import numpy as np
import pytest

from taxilake.llm.whitening import leading_components, whitened, whole_numbers


@pytest.mark.parametrize("spectrum", [np.linspace(60, 50, 64), np.geomspace(1e9, 1, 64), np.r_[np.full(5, 7.0), np.zeros(59)], np.r_[1e6, np.full(63, 1.0)], np.r_[150, np.linspace(76, 45, 199)]])
def test_components_of_hard_spectra(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]
    matrix = turn * spectrum @ turn.T
    passes = []
    values, vectors = leading_components(lambda q: passes.append(1) or matrix @ q, size, 16)
    assert np.allclose(values, np.sort(spectrum)[::-1][:16], atol=1e-12 * spectrum.max())
    assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * spectrum.max()
    assert len(passes) < 200


def test_whitened_equals_eigendecomposition(spark):
    draw = np.random.default_rng(2)
    data = draw.normal(size=(300, 24)) * np.linspace(3, 1, 24)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), 1) for i in range(200)]  # many copies of one vector
    odd = [(2000, None, 1), (2001, [None] * 24, 1), (2002, [float("nan")] + [1.0] * 23, 1), (2003, [float("inf")] * 24, 1), (2004, [], 1), (2005, [1.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, n int")
    got = whitened(df.select("vec_id", whole_numbers("v", 64, 1_000_000)), 5).collect()
    assert {r.vec_id for r in got} == {i for i, _, _ in rows} and len(got) == 5 * len(rows)

    x = np.floor(64 * np.array([v for _, v, _ in rows])) + 1_000_000
    fit = np.unique(x, axis=0)
    mean = fit.mean(0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    want = (x - mean) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    place = {i: k for k, (i, _, _) in enumerate(rows)}
    for c in range(5):
        mine = np.zeros(len(rows))
        for r in got:
            if r.component == c + 1:
                mine[place[r.vec_id]] = r.whitened
                assert r.n == len(fit) and r.identity_error < 1e-10
                assert r.explained == pytest.approx(values[::-1][c] / values.sum())
                assert int(r.deviation) == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[place[r.vec_id]], fit.sum(0), strict=True))
        assert min(np.abs(mine - want[:, c]).max(), np.abs(mine + want[:, c]).max()) < 1e-8


def test_vectors_without_variance(spark):
    df = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, v array<long>")
    assert whitened(df).collect() == whitened(df.limit(0)).collect() == []
    line = spark.createDataFrame([(i, [i, 5, 2 * i]) for i in range(4)], "vec_id long, v array<long>")
    found = whitened(line).collect()
    assert [r.component for r in found] == [1] * 4 and found[0].explained == pytest.approx(1)
