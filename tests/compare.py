"""Multiset comparison of a Spark result with rows from DuckDB or from Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips", "taxi_zones",
          "payment_types", "product_docs", "ride_archives", "players"]


def data_root() -> str:
    """Folder that holds the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB with each raw table registered as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, digits: int = 6, columns: list[str] | None = None):
    """The Spark frame holds exactly ``expected_rows`` as a multiset."""
    if columns is not None:
        assert spark_df.columns == columns, (spark_df.columns, columns)
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    want = normalize(expected_rows, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")


def assert_matches_sql(spark_df, sf_dir: str, sql: str, digits: int = 6):
    names, rows = duck_rows(sf_dir, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    assert_same_rows(spark_df, rows, digits)
