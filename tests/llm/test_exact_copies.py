"""Exact copies against plain Python, over several runs and with digests too short to tell texts apart."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from taxilake.llm.exact_copies import exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {(doc_id, min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for _, doc_id in g}


def written(spark, folder, rows):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, file string, members int")
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("key_bytes", [16, 1])
def test_copies_over_several_runs(spark, prose, tmp_path, key_bytes):
    texts = [prose(i % 70, 12) for i in range(150)]
    first = [(10 * i, t) for i, t in enumerate(texts)] + [(5, None), (6, ""), (7, " \n\t"), (8, "a b"), (9, "ab"), (11, "long " * 60_000)]
    later = [(3, texts[0].replace(" ", "  ")), (2, texts[1]), (4, "a b"), (1, "\x1c"), (12, "long" * 60_000)]
    source, folder = str(tmp_path / "texts"), str(tmp_path / "state")
    written(spark, source, first[:80])
    written(spark, source, first[80:])
    for rows in (first, first + later):
        if rows is not first:
            written(spark, source, later)
        found = exact_copies(spark, source, folder, key_bytes=key_bytes, batch_bytes=1)
        assert sorted(tuple(r)[:5] for r in found.collect()) == sorted(expected(rows))


def test_no_documents(spark, tmp_path):
    written(spark, str(tmp_path / "texts"), [])
    assert exact_copies(spark, str(tmp_path / "texts"), str(tmp_path / "state")).collect() == []
