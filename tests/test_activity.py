"""Trips under way, the search grid, the ledger's layout and monthly summaries against plain computations."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from taxilake.operators.ordering import write_numbered
from taxilake.operators.quality import Check, check_suite
from taxilake.plans.reach import reach_of_ranges, write_reach
from taxilake.schemas import YELLOW_RAW
from taxilake.sinks.grid import search_grid, write_grid


def test_search_by_either_zone_skips_most_files(spark, sf0001, tmp_path):
    trips, path = spark.read.parquet(f"{sf0001}/yellow_trips.parquet"), str(tmp_path / "grid")
    write_grid(trips, "PULocationID", "DOLocationID", path)
    files = len(spark.read.parquet(path).inputFiles())
    for column, ends in (("PULocationID", {"first_value": 132}), ("DOLocationID", {"second_value": 132})):
        found = search_grid(spark, path, YELLOW_RAW, "PULocationID", "DOLocationID", **ends)
        assert found.count() == trips.where(F.col(column) == 132).count()
        read = found.select(F.input_file_name()).distinct().count()
        scanned = found.rdd.getNumPartitions()
        assert 0 < read < files / 4 and scanned < files / 4
    assert spark.read.parquet(path).count() == trips.count()


def test_equal_rows_are_numbered_over_many_tasks(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 6).select(F.when(F.col("id") % 3 > 0, F.lit(7)).otherwise(F.col("id") % 11).alias("k"), F.lit("0.1").cast("decimal(38,9)").alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = write_numbered(rows, [F.col("k").asc_nulls_last()], str(tmp_path / "out"), "n", {"total": "v"})
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    got = sorted(out.collect())
    assert [r.n for r in got] == list(range(1, 3001)) and [r.k for r in got] == sorted(r.k for r in got)
    assert all(r.total * 10 == r.n for r in got)
    folders = sorted(os.listdir(tmp_path / "out"))
    sizes = [spark.read.parquet(str(tmp_path / "out" / f)).agg(F.min("n"), F.max("n")).first() for f in folders if f.startswith("range=")]
    assert len(sizes) > 4 and all(a[1] + 1 == b[0] for a, b in zip(sizes[:-1], sizes[1:], strict=True))
    assert write_numbered(rows.limit(0), ["k"], str(tmp_path / "none"), "n").collect() == []


def test_summaries_hold_any_id_and_take_new_months(spark, tmp_path):
    """Made-up ids: zero, negative, beyond one bitmap."""
    path, ids = str(tmp_path / "reach"), [0, -1, 5, 32_768, 32_769, 2**40, None]
    for month in (1, 3):
        trips = [(dt.datetime(2024, month, 2), a, b) for a in ids for b in ids[month:]]
        write_reach(spark.createDataFrame(trips, "at timestamp_ntz, a long, b long"), "at", "a", "b", path)
    got = {(r.first_month, r.last_month): tuple(r)[2:] for r in reach_of_ranges(spark, path, ["2024-01", "2024-02", "2024-03"]).collect()}
    assert got == {("2024-01", "2024-01"): (6, 5, 30), ("2024-01", "2024-02"): (6, 5, 30), ("2024-01", "2024-03"): (6, 5, 30),
                   ("2024-02", "2024-02"): (0, 0, 0), ("2024-02", "2024-03"): (6, 3, 18), ("2024-03", "2024-03"): (6, 3, 18)}


def test_several_uniqueness_checks_read_the_table_once(spark, tmp_path):
    spark.createDataFrame([(1, None, 0.0), (1, None, -0.0), (2, 3, 5.0)], "a int, b int, c double").write.parquet(str(tmp_path / "t"))
    checks = [Check("unique", "a"), Check("unique", ("a", "b")), Check("unique", "a"), Check("unique", "c"), Check("unique", ("b", "a", "c"))]
    report = check_suite(spark.read.parquet(str(tmp_path / "t")), checks)
    assert [(r.column_name, r.violations) for r in report.collect()] == [("a", 1), ("a,b", 1), ("a", 1), ("c", 1), ("b,a,c", 1)]
    assert report._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    assert [r.violations for r in check_suite(spark.read.parquet(str(tmp_path / "t")).limit(0), checks).collect()] == [0] * 5
