"""Streams over landing folders: restarts resume without double counting and
the final result equals the batch computation over the same rows."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import os
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.jobs.loads import YELLOW_ROW_STORE
from taxilake.loads.merge import PICKUP_MONTH
from taxilake.loads.partitions import PartitionedTable
from taxilake.schemas import YELLOW_DECLARED
from taxilake.streaming import ingest

T0 = dt.datetime(2024, 1, 10, 8, 0, 0)


def _csv_row(vendor, pickup, fare, tip=1.0):
    dropoff = pickup + dt.timedelta(minutes=12)
    return [vendor, pickup.strftime("%Y-%m-%d %H:%M:%S"), dropoff.strftime("%Y-%m-%d %H:%M:%S"), 1, 2.5, 1, "N",
            161, 236, 1, fare, 0.5, 0.5, tip, 0, 1.0, fare + tip + 2.0, 2.5]


def _write_csv(folder, name, rows, order):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", newline="") as f:
        w = csv.writer(f)
        w.writerow(YELLOW_DECLARED.names)
        w.writerows(rows)
    os.utime(path, (1_700_000_000 + order * 60, 1_700_000_000 + order * 60))


def test_stream_ingest_resumes_and_equals_sequential_loads(spark, tmp_path):
    landing = str(tmp_path / "landing")
    jan = [_csv_row(1, T0, 10.0), _csv_row(1, T0, 10.0), _csv_row(2, T0, 12.0)]
    feb = [_csv_row(1, T0, 10.0), _csv_row(2, T0 + dt.timedelta(days=25), 7.0)]
    mar = [_csv_row(2, T0 + dt.timedelta(days=25), 7.0), _csv_row(2, T0, 12.0, tip=3.0),
           _csv_row(1, T0 + dt.timedelta(days=55), 9.0)]
    target = PartitionedTable("taxilake_work.stream_ingest_test", str(tmp_path / "target"),
                              YELLOW_ROW_STORE.schema, PICKUP_MONTH, "month")
    checkpoint = str(tmp_path / "checkpoint")
    _write_csv(landing, "yellow_tripdata_2024-01.csv.gz", jan, 0)
    _write_csv(landing, "yellow_tripdata_2024-02.csv.gz", feb, 1)
    ingest.ingest_new_files(spark, landing, YELLOW_DECLARED, YELLOW_ROW_STORE, target, checkpoint)
    first = Counter(r.filename for r in target.read(spark).collect())
    assert first == {"yellow_tripdata_2024-01.csv.gz": 3, "yellow_tripdata_2024-02.csv.gz": 1}
    _write_csv(landing, "yellow_tripdata_2024-03.csv.gz", mar, 2)
    ingest.ingest_new_files(spark, landing, YELLOW_DECLARED, YELLOW_ROW_STORE, target, checkpoint)
    ingest.ingest_new_files(spark, landing, YELLOW_DECLARED, YELLOW_ROW_STORE, target, checkpoint)
    final = Counter(r.filename for r in target.read(spark).collect())
    # the corrected tip in March has the same seven-field identity as a January row
    assert final == {"yellow_tripdata_2024-01.csv.gz": 3, "yellow_tripdata_2024-02.csv.gz": 1,
                     "yellow_tripdata_2024-03.csv.gz": 1}


def _raw_yellow(spark, rows):
    return spark.createDataFrame(rows, ingest.YELLOW_FILE)


def _yellow_row(pickup, pu, total, tip=1.0):
    return (1, pickup, pickup + dt.timedelta(minutes=9), 1.0, 2.0, 1.0, "N", pu, 7, 1, total - tip - 1.0,
            0.5, 0.5, tip, 0.0, 0.0, total, 2.5, None)


def _drop_file(spark, df, landing, tmp_path, label):
    out = str(tmp_path / f"parts_{label}")
    df.coalesce(1).write.parquet(out)
    part = [p for p in os.listdir(out) if p.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(out, part), os.path.join(landing, f"{label}.parquet"))


def test_daily_counts_stream_restores_state_across_restarts(spark, tmp_path):
    yellow_landing = str(tmp_path / "yellow")
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    first = [_yellow_row(T0, 1, 20.0), _yellow_row(T0, 1, 20.0)]
    late = [_yellow_row(T0 + dt.timedelta(minutes=5), 2, 10.0), _yellow_row(T0 + dt.timedelta(days=40), 2, 8.0)]

    def run():
        stream = ingest.parquet_file_stream(spark, yellow_landing, ingest.YELLOW_FILE)
        ingest.daily_trip_counts_stream(spark, {"yellow": (stream, lambda: F.col("tpep_pickup_datetime"))},
                                        result, checkpoint)
        return {(r.service, r.pickup_date): (r.trips, round(r.total_fare, 6))
                for r in spark.read.parquet(result).collect()}

    _drop_file(spark, _raw_yellow(spark, first), yellow_landing, tmp_path, "y1")
    assert run() == {("yellow", T0.date()): (2, 36.0)}
    _drop_file(spark, _raw_yellow(spark, late), yellow_landing, tmp_path, "y2")
    want = {("yellow", T0.date()): (3, 44.0), ("yellow", (T0 + dt.timedelta(days=40)).date()): (1, 6.0)}
    assert run() == want
    assert run() == want


def test_month_that_landed_in_parts_keeps_its_file_name(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for name, rows in (("yellow_tripdata_2024-01.csv", 3), ("yellow_tripdata_2024-02.csv", 2)):
        spark.range(rows).repartition(rows).write.option("header", "true").csv(f"{landing}/{name}")
    (tmp_path / "landing" / "yellow_tripdata_2024-03.csv").write_text("id\n7\n")
    found = []
    stream = ingest.csv_file_stream(spark, landing, T.StructType([T.StructField("id", T.LongType())]), None)
    ingest.run_available(stream, lambda batch, _: found.extend(r.filename for r in batch.collect()), str(tmp_path / "checkpoint"))
    assert sorted(found) == ["yellow_tripdata_2024-01.csv"] * 3 + ["yellow_tripdata_2024-02.csv"] * 2 + ["yellow_tripdata_2024-03.csv"]
