"""Product catalogue, price histories and key types against plain Python over the parsed documents."""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import json
import os
from collections import defaultdict

import pytest
from compare import assert_same_rows, data_root, duck_rows

from taxilake.jobs import documents, products
from taxilake.schemas import PRODUCT_CATALOG


def refuse(constant):
    raise ValueError(constant)


def parsed(folder):
    """(doc_id, received_at, position, record) of every record in a valid body."""
    _, docs = duck_rows(folder, "SELECT doc_id, received_at, body FROM product_docs")
    for doc_id, received, body in docs:
        try:
            found = json.loads(body, parse_constant=refuse)
        except ValueError:
            continue
        for place, record in enumerate(found.get("products") or []):
            yield doc_id, received, place, record


def price(record):
    try:
        return float(record["price"])
    except (KeyError, TypeError, ValueError):
        return None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_catalog_keeps_the_latest_record(spark, tables):
    folder = os.path.join(data_root(), tables)
    latest = {}
    for doc_id, received, place, r in parsed(folder):
        if r.get("id") is not None and (received, doc_id, place) > latest.get(r["id"], ((dt.datetime.min,),))[0]:
            latest[r["id"]] = (received, doc_id, place), r
    want = [(i, r.get("title"), r.get("brand"), price(r), r.get("category"), d, p, t, t.date()) for i, ((t, d, p), r) in latest.items()]
    assert_same_rows(products.product_catalog_upsert(spark, folder), want, columns=PRODUCT_CATALOG.names)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_price_history(spark, tables):
    folder = os.path.join(data_root(), tables)
    moments = defaultdict(dict)
    for doc_id, received, place, r in sorted(parsed(folder), key=lambda x: x[:3]):
        if r.get("id") is not None and price(r) is not None:
            moments[r["id"]][received] = price(r)
    want = []
    for i, prices in moments.items():
        periods = [next(group) for _, group in itertools.groupby(sorted(prices.items()), key=lambda x: x[1])]
        ends = [t for t, _ in periods[1:]] + [None]
        want += [(i, p, start, end) for (start, p), end in zip(periods, ends, strict=True)]
    assert_same_rows(products.product_price_history(spark, folder), want, columns=["id", "price", "valid_from", "valid_to"])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_key_types(spark, tables):
    folder = os.path.join(data_root(), tables)
    names = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}
    seen = defaultdict(list)
    for _, received, _, r in parsed(folder):
        for key, value in r.items():
            seen[key, names[type(value)]].append(received)
    want = [(*pair, len(times), min(times), max(times)) for pair, times in seen.items()]
    assert_same_rows(products.product_key_types(spark, folder), want, columns=["key_name", "value_type", "records", "first_received", "last_received"])


def test_catalog_ends_the_same_in_any_order_and_leaves_old_days(spark, tmp_path):
    def day(n):
        return dt.datetime(2024, 1, n, 12)

    rows = [(1, "old", day(1), 10, 0), (2, "stays", day(1), 10, 1), (1, "new", day(3), 11, 0), (1, "newer", day(3), 11, 2),
            (3, "only", day(2), 12, 0), (3, None, day(4), 13, 0), (None, "no id", day(5), 14, 0)]
    batches = [[(i, title, None, None, None, doc, place, t, t.date()) for i, title, t, doc, place in rows[a:b]] for a, b in ((0, 2), (2, 5), (5, 7))]
    for order in ((0, 1, 2), (2, 1, 0), (1, 1, 2, 0, 2)):
        catalog = products.product_catalog(spark, str(tmp_path / "-".join(map(str, order))))
        catalog.create_if_absent(spark)
        applied = [catalog.upsert(spark.createDataFrame(batches[i], PRODUCT_CATALOG)) for i in order]
        assert {(r.id, r.title, r.received_at) for r in catalog.table.read(spark).collect()} == {(1, "newer", day(3)), (2, "stays", day(1)), (3, None, day(4))}
        left = {os.path.basename(p) for p in glob.glob(catalog.table.path.removeprefix("file:") + "/received_date=*")}
        assert left == {"received_date=2024-01-01", "received_date=2024-01-03", "received_date=2024-01-04"}
    assert applied == [2, 0, 1, 1, 0]


def test_bodies_that_are_hard_to_read(spark):
    """Made-up bodies: constants outside JSON, half a surrogate pair, deep nesting, prices of many digits."""
    bodies = ['{"products":[{"price":NaN}]}', '{"products":[{"title":"a\\ud83db","price":1}]}', '{"products":[{"id":1,"x":' + "[" * 50_000 + "]" * 50_000 + "}]}",
              '{"products":[{"price":0.123456789012},{"price":"1e35"},{"price":" 7 "},{"price":"NaN"},{"price":"1_0"}, 5]}', '{"products":[]} x', '{"products":[{"id":1,"id":"2"}]}']
    docs = spark.createDataFrame([(i, b, dt.datetime(2024, 1, 1)) for i, b in enumerate(bodies)], "doc_id long, body string, received_at timestamp_ntz")
    rows = products.product_columns(documents.explode_records(docs)).collect()
    assert [(r.doc_id, r.position, r.id, r.title, r.price) for r in sorted(rows)] == [
        (1, 0, None, "a�b", 1.0), (3, 0, None, None, 0.123456789012), (3, 1, None, None, 1e35), (3, 2, None, None, 7.0),
        (3, 3, None, None, None), (3, 4, None, None, None), (3, 5, None, None, None), (5, 0, 2, None, None)]
    types = {(r.key_name, r.value_type, r.records) for r in products.record_key_types(docs).collect()}
    assert types == {("title", "string", 1), ("price", "number", 1), ("price", "string", 4), ("id", "string", 1)}
