"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from taxilake.llm import near_duplicates as module
from taxilake.llm.fingerprints import vectors
from taxilake.llm.near_duplicates import near_duplicates, superminhash


def shingles(text: str | None) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple], percent: int) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and both and 100 * both >= percent * either and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def make_rows(prose) -> list[tuple]:
    draw = random.Random(3)
    rows: list[tuple] = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "One"), (905, "one two"), (906, "  été \x85"), (907, "x" * 100_000)]
    for family in range(12):
        words = prose(family, 120 + 20 * family).split()
        for copy in range(9):
            edited = list(words)
            for _ in range(draw.randint(0, 4)):
                edited[draw.randrange(len(edited))] = f"edit{draw.random()}"
            rows.append((family * 20 + copy, ("  " if copy % 2 else "\n").join(edited)))
    return rows


def test_groups_equal_all_pairs_comparison(spark, prose, monkeypatch):
    rows = make_rows(prose)
    want = expected(rows, 85)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n_shingles int")
    for chunk in (module.CHUNK_SHINGLES, 300):
        monkeypatch.setattr(module, "CHUNK_SHINGLES", chunk)
        got = near_duplicates(docs, percent=85).collect()
        assert {r.doc_id: r.component_id for r in got} == want
        assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t)) for i, t in rows}
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_repeated_rows_and_missing_ids(spark, prose):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (None, prose(1, 50)), (4, prose(1, 50))]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True), (1, 1, True), (4, 1, False)]


def test_signature_estimates_similarity():
    draw = np.random.default_rng(5)
    for n in (3, 40, 900):
        base = draw.integers(0, 2**63, 3 * n, dtype=np.uint64)
        share = np.mean([np.mean(superminhash(base[: 2 * n] + np.uint64(k), 100) == superminhash(base[n:] + np.uint64(k), 100)) for k in range(60)])
        assert abs(share - 1 / 3) < 0.03


def test_bands_follow_the_similarity():
    assert module.bands_for(85, 5) == 20 and module.bands_for(100, 5) == 1
    for percent in (70, 80, 85, 95):
        assert (1 - (percent / 100) ** 5) ** module.bands_for(percent, 5) <= 1e-5


def test_texts_that_fool_polynomial_hashes_stay_apart(spark):
    """Made-up words of 2,048 letters, each other's complement, which collide under every polynomial modulo 2^64."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word.upper())]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=85).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 1}
    prints = vectors(pa.array([text for _, text in rows]))[0]
    assert (prints[0] != prints[1]).any()


def test_many_short_texts_of_one_template(spark):
    """Made-up notices that differ in their last word share 4 of 6 shingles, so none are linked at 80 %."""
    rows = [(i, f"the office will stay closed on the day {i // 2}") for i in range(5000)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(5000)}
