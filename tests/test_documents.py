"""JSON product documents against a brute-force parse in Python."""

from __future__ import annotations

import decimal
import json
import os
from collections import defaultdict

import pyarrow as pa
import pytest
from compare import assert_same_rows, data_root, duck_rows

from taxilake.jobs import documents
from taxilake.sources.documents import record_batches

MISSING = object()


def python_records(folder):
    """Every product record of every valid body, parsed by Python's json module."""
    _, docs = duck_rows(folder, "SELECT doc_id, body FROM product_docs")
    out = []
    for doc_id, body in docs:
        try:
            parsed = json.loads(body, parse_float=str, parse_int=str)
        except json.JSONDecodeError:
            continue
        products = parsed.get("products") if isinstance(parsed, dict) else None
        for pos, rec in enumerate(products or []):
            out.append((doc_id, pos, rec))
    return out


def as_number(v):
    if v is None:
        return None
    try:
        return float(decimal.Decimal(v))
    except (decimal.InvalidOperation, TypeError):
        return None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_product_records(spark, tables):
    folder = os.path.join(data_root(), tables)
    want = [(d, p, int(r["id"]) if r.get("id") is not None else None, r.get("title"), r.get("brand"),
             as_number(r.get("price")), r.get("category")) for d, p, r in python_records(folder)]
    df = documents.product_records(spark, folder)
    assert df.columns == ["doc_id", "position", "id", "title", "brand", "price", "category"]
    assert_same_rows(df, want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_product_key_projection(spark, tables):
    folder = os.path.join(data_root(), tables)
    want = [(d, p, *[("N/A" if k not in r else r[k]) for k in ("brand", "price")])
            for d, p, r in python_records(folder)]
    assert_same_rows(documents.product_key_projection(spark, folder), want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_product_brand_prices(spark, tables):
    folder = os.path.join(data_root(), tables)
    groups = defaultdict(list)
    for _, _, r in python_records(folder):
        brand = r["brand"] if "brand" in r else "N/A"
        price = as_number(r.get("price")) if "price" in r else None
        groups[brand].append(None if price is None else decimal.Decimal(r["price"]))
    want = []
    for brand, prices in groups.items():
        nums = [p for p in prices if p is not None]
        avg = None
        if nums:
            avg = float((sum(nums) / len(nums)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))
        want.append((brand, avg))
    df = documents.product_brand_prices(spark, folder)
    assert_same_rows(df, want)
    got = [r.avg_price for r in df.collect()]
    nums = [g for g in got if g is not None]
    assert nums == sorted(nums, reverse=True) and got[: len(nums)] == nums


def test_records_leave_the_worker_in_parts():
    body = json.dumps({"products": [{"brand": "made up for the test", "title": "x" * 400_000}]})
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(30)), "body": [body] * 30})
    parts = list(record_batches([docs], "products"))
    assert [i for p in parts for i in p.column("doc_id").to_pylist()] == list(range(30))
    assert len(parts) == 10 and all(p.num_rows == 3 for p in parts)
