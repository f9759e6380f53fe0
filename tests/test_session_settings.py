"""Results do not change with the session's time zone or ANSI mode."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F
from taxilake.functions.times import to_naive_timestamp
from taxilake.jobs import reports
from taxilake.operators.relational import filter_time_window
from taxilake.sources.documents import explode_records

SETTINGS = list(itertools.product(["UTC", "America/New_York", "Asia/Tokyo"], ["true", "false"]))


@pytest.fixture()
def each_setting(spark):
    def run(job):
        before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
        found = []
        try:
            for zone, ansi in SETTINGS:
                spark.conf.set("spark.sql.session.timeZone", zone)
                spark.conf.set("spark.sql.ansi.enabled", ansi)
                found.append(job())
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)
        return found

    return run


def test_time_bounds_stay(spark, sf001, each_setting):
    counts = each_setting(lambda: reports.trips_on_day_count(spark, sf001).first()[0])
    assert counts[0] > 0 and len(set(counts)) == 1
    start, end = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 11)
    df = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    counts = each_setting(lambda: filter_time_window(df, start, end, "tpep_pickup_datetime").count())
    assert counts[0] > 0 and len(set(counts)) == 1


def test_bad_times_fail_in_either_mode(spark, each_setting):
    def job():
        with pytest.raises(Exception, match="not a timestamp"):
            spark.range(1).select(to_naive_timestamp(F.concat(F.lit("x"), F.col("id").cast("string")))).collect()
        return True

    assert all(each_setting(job))


def test_number_text_is_kept_and_invalid_bodies_yield_nothing(spark):
    # Bodies made up for this test.
    bodies = ['{"products": [{"price": 1e2, "b": 32.690, "c": 12345678.5, "d": null, "e": true, "f": ["x"]}]}', '{"products": [{"a": 1}]} stray', '{"products": [{"a": 1', '{"products": 3}', "[]", None]
    rows = explode_records(spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")).collect()
    assert [(r.doc_id, r.position, r.record) for r in rows] == [(0, 0, {"price": "1e2", "b": "32.690", "c": "12345678.5", "d": None, "e": "true", "f": '["x"]'})]
