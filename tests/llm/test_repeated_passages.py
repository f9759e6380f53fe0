"""Removed passages against a table of all 50-byte strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from taxilake.llm.repeated_passages import PrefixHashes, suffix_order, without_repeated_passages


def expected(texts: dict[int, str | None], size: int = 50) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    out = {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - size + 1):
            if first.setdefault(data[i : i + size], doc) < doc:
                gone[i : i + size] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[doc] = (len(data), int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])).hexdigest())
    return out


def test_removed_passages_equal_brute_force(spark, prose):
    draw = random.Random(8)
    passages = [prose(100 + i, 14) for i in range(6)] + ["é" * 40, "ab" * 60, " " * 90]
    texts: dict[int, str | None] = {1: None, 2: "", 3: "short", 4: "x" * 49, 5: "x" * 50, 6: "x" * 51, 7: "x" * 500}
    for i in range(10, 130):
        words = prose(i, draw.randint(5, 60))
        texts[i] = words[: draw.randint(0, 90)] + draw.choice(passages)[draw.randint(0, 9) :] + words[90:] + draw.choice(["", *passages])
    for i in range(200, 220):
        texts[i] = texts[i - 100][: draw.randint(40, 400)].replace("s", "S", draw.randint(0, 2)) + str(i)
    df = spark.createDataFrame([(i, t, 3) for i, t in texts.items()], "doc_id long, text string, start int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in without_repeated_passages(df).collect()}
    want = expected(texts)
    assert {k: (v, want[k]) for k, v in got.items() if v != want[k]} == {}
    assert len(got) == len(texts)
    assert without_repeated_passages(df.limit(0)).collect() == []


def test_suffixes_are_sorted():
    draw = np.random.default_rng(2)
    for n in (1, 2, 3, 100, 777):
        data = draw.integers(0, 2, n + 50).astype(np.uint8)
        group = np.sort(draw.integers(0, 5, n))
        order = suffix_order(data, PrefixHashes(data), np.arange(n), group, 50)
        keys = [(group[i], data[i : i + 50].tobytes()) for i in order]
        assert keys == sorted(keys) and sorted(order) == list(range(n))
