"""Queries whose result is open within bounds, checked against exact figures."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from compare import data_root, duck_rows

from taxilake.jobs import reports

IDENTITY = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance"


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_within_three_percent(spark, tables):
    folder = os.path.join(data_root(), tables)
    got = {r.source_file: (r.rows, r.distinct_trips)
           for r in reports.approx_distinct_trips_per_file(spark, folder).collect()}
    _, exact = duck_rows(folder, f"""
        SELECT source_file, count(*), count(DISTINCT ({IDENTITY}))
        FROM yellow_trips GROUP BY 1""")
    assert set(got) == {r[0] for r in exact}
    for source_file, rows, distinct in exact:
        g_rows, g_distinct = got[source_file]
        assert g_rows == rows
        assert abs(g_distinct - distinct) <= 0.03 * distinct


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, tables):
    folder = os.path.join(data_root(), tables)
    got = reports.approx_fare_quantiles_by_zone(spark, folder).collect()
    _, rows = duck_rows(folder, """
        SELECT PULocationID, count(*), list(fare_amount ORDER BY fare_amount) FILTER (WHERE fare_amount IS NOT NULL)
        FROM yellow_trips WHERE PULocationID IS NOT NULL GROUP BY 1""")
    # quantiles rank the non-NULL fares; trips counts every row
    counts = {r[0]: r[1] for r in rows}
    fares = {r[0]: r[2] or [] for r in rows}
    assert {r.PULocationID for r in got} == set(fares)
    for r in got:
        values = fares[r.PULocationID]
        n = len(values)
        assert r.trips == counts[r.PULocationID]
        if n == 0:
            assert r.median_fare is None and r.p90_fare is None
            continue
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.median_fare), (0.9, r.p90_fare)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (r.PULocationID, v)
            assert min(abs(i - q * n) for i in ranks + [ranks[-1] + 1]) <= slack + 1


def test_preview_is_a_sub_multiset(spark, sf001):
    got = [tuple(r) for r in reports.trip_preview(spark, sf001).collect()]
    assert len(got) == 20
    _, rows = duck_rows(sf001, "SELECT * FROM yellow_trips")
    have = Counter(rows)
    assert all(have[row] >= k for row, k in Counter(got).items())


def test_sorted_order(spark, sf001):
    rows = reports.trips_sorted(spark, sf001).select(
        "PULocationID", "tpep_pickup_datetime", "fare_amount").collect()
    def key(r):
        return (r[0] is not None, r[0] or 0, r[1], -(r[2] if r[2] is not None else float("-inf")))
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
