"""The distributed Merkle tree against one built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from taxilake.llm import manifest as m


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def grown(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and per node the siblings of each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            first = i - i % 16
            path.append("".join(nodes[first:i]) + "|" + "".join(nodes[i + 1 : first + 16]))
        at = [i // 16 for i in at]
        nodes = [h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest_equals_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(m, "LEVELS", block_levels)
    monkeypatch.setattr(m, "BLOCK", 16**block_levels)
    sizes = {None: 1, "": 16, "a": 17, "b|/ ": 700, "é": 2, "~": 257, "=": 1}
    docs = [(1000 * n - 7 * i, s, None if i % 3 else "en", i, None if i % 5 == 4 else f"Text {i}", "x") for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    df = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string, place string").repartition(5)
    leaves = df.withColumn("leaf", m.leaf_digest()).withColumn("claim", F.when(F.col("doc_id") % 2 == 0, m.leaf_digest(F.lower("text"))).otherwise(F.col("leaf")))
    got = {r.doc_id: r for r in m.verified(m.manifest(leaves), "claim").collect()}
    assert len(got) == len(docs)

    def leaf(doc, text):
        return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*doc[:4], text)))

    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([leaf(d, d[4]) for d in sorted(d for d in docs if d[1] == s)]) for s in sources}
    root, above = grown([trees[s][0] for s in sources])
    for s in sources:
        for doc, path in zip(sorted(d for d in docs if d[1] == s), trees[s][1], strict=True):
            path, row = path + above[sources.index(s)], got[doc[0]]
            folded = leaf(doc, doc[4] and doc[4].lower()) if doc[0] % 2 == 0 else leaf(doc, doc[4])
            for level in path:
                folded = h(level.replace("|", folded))
            assert (row.leaf, row.subroot, row.root) == (leaf(doc, doc[4]), trees[s][0], root)
            assert row.proof_sha256 == h("".join(path).replace("|", ""))
            assert row.folded_root == folded and row.verified == (folded == root) == (doc[0] % 2 == 1 or doc[4] is None)


def test_small_and_empty_datasets(spark):
    leaves = spark.createDataFrame([(1, "a", "f" * 64), (1, "a", "0" * 64)], "doc_id long, source string, leaf string")
    assert m.manifest(leaves.limit(0)).collect() == []
    alone = m.manifest(leaves.limit(1)).collect()[0]
    assert alone.root == alone.subroot == alone.leaf and alone.witness == ""
    assert {(r.leaf, r.root) for r in m.manifest(leaves).collect()} == {("f" * 64, h("0" * 64 + "f" * 64)), ("0" * 64, h("0" * 64 + "f" * 64))}
