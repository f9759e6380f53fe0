"""Edge cases of the load, key and decoding rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.functions import (
    nanos_to_timestamp,
    round_to_integer,
)
from taxilake.loads.merge import (
    TripLoad,
    first_file_rows,
    load_time_interval,
    merge_insert_new,
    merge_upsert,
)
from taxilake.loads.partitions import PartitionedTable
from taxilake.operators.quality import check_custom
from taxilake.operators.relational import conform_schema, dedup_by_key, filter_time_window
from taxilake.sinks.tables import write_clustered, write_repartitioned
from taxilake.sources.documents import explode_records, project_with_default
from taxilake.sources.files import months_touched, rows_of_month_files, scan_csv_typed

KEYED = T.StructType([T.StructField("unique_row_id", T.StringType()), T.StructField("filename", T.StringType()),
                      T.StructField("pickup", T.TimestampNTZType())])
LOAD = TripLoad(KEYED, ["unique_row_id"], "pickup")
DAY = dt.datetime(2024, 1, 1, 10)


def _table(tmp_path, name, schema, col="pickup_date", granularity="day"):
    return PartitionedTable(f"taxilake_work.{name}_{abs(hash(str(tmp_path))) % 10**8}", str(tmp_path / name),
                            schema, col, granularity)


def test_insert_only_merge_keeps_batch_repeats_and_reruns_add_nothing(spark, tmp_path):
    target = _table(tmp_path, "merge", KEYED)
    target.create_if_absent(spark)
    start = spark.createDataFrame([(k, "f0", DAY) for k in "012"], KEYED)
    merge_insert_new(start, target, LOAD)
    batch = spark.createDataFrame([(k, "f1", DAY) for k in "277"], KEYED)
    for _ in range(2):
        merge_insert_new(batch, target, LOAD)
        keys = sorted(r.unique_row_id for r in target.read(spark).collect())
        assert keys == ["0", "1", "2", "7", "7"]


def test_first_file_rows_equal_sequential_loading(spark):
    rows = [("a", "f1", DAY), ("a", "f2", DAY), ("b", "f2", DAY), ("b", "f2", DAY), ("c", "f3", DAY)]
    got = sorted(tuple(r) for r in first_file_rows(spark.createDataFrame(rows, KEYED)).collect())
    assert got == sorted([("a", "f1", DAY), ("b", "f2", DAY), ("b", "f2", DAY), ("c", "f3", DAY)])


def test_dedup_survivor_ignores_order_and_partitioning(spark):
    rows = [(1, "x", 3.0), (1, "x", 1.0), (1, "x", None), (2, "y", 5.0)]
    df = spark.createDataFrame(rows, "k int, g string, tip double")
    want = sorted(tuple(r) for r in dedup_by_key(df, ["k", "g"]).collect())
    assert want == [(1, "x", 1.0), (2, "y", 5.0)]
    for n in (1, 3, 7):
        shuffled = df.repartition(n).orderBy(F.rand(n))
        assert sorted(tuple(r) for r in dedup_by_key(shuffled, ["k", "g"]).collect()) == want


def _yellow(pickup, pu=1, total=10.0, tip=1.0):
    return (1, pickup, DAY, 1.0, 1.0, 1.0, "N", pu, 2, 1, 8.0, 0.0, 0.5, tip, 0.0, 0.3, total, 2.5, None,
            "yellow_tripdata_2024-01.csv.gz")


def test_nanoseconds_are_cut_to_microseconds(spark):
    df = spark.createDataFrame([(1546300800123456789,)], "n bigint")
    assert df.select(nanos_to_timestamp("n")).first()[0] == dt.datetime(2019, 1, 1, 0, 0, 0, 123456)


def test_integers_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("1.0", 2.5, -2.5)], "t string, a double, b double")
    row = df.select(round_to_integer("t"), round_to_integer("a"), round_to_integer("b")).first()
    assert tuple(row) == (1, 3, -3)


def test_trip_crossing_midnight_is_in_no_daily_window(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 1, 23, 50), dt.datetime(2024, 6, 2, 0, 10))],
                               "p timestamp_ntz, d timestamp_ntz")
    for day in (1, 2):
        start = dt.datetime(2024, 6, day)
        assert filter_time_window(df, start, start + dt.timedelta(days=1), "p", "d").count() == 0
    assert filter_time_window(df, dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2), "p").count() == 1


def test_month_range_touches_every_month_and_skips_missing(spark, caplog):
    assert months_touched(dt.date(2024, 1, 31), dt.date(2024, 3, 1)) == [(2024, 1), (2024, 2), (2024, 3)]
    raw = spark.createDataFrame([("yellow_tripdata_2024-01.csv.gz",), ("yellow_tripdata_2024-03.csv.gz",)],
                                "source_file string")
    months = months_touched(dt.date(2024, 1, 31), dt.date(2024, 3, 1))
    assert rows_of_month_files(raw, "yellow", months).count() == 2
    with pytest.raises(FileNotFoundError):
        rows_of_month_files(raw, "yellow", months, on_missing="error")


def test_absent_and_null_keys_stay_apart(spark):
    # made-up documents for the test: one record lacks brand, one has an explicit null
    docs = spark.createDataFrame([(1, '{"products": [{"price": 2}, {"brand": null, "price": "3.5"}]}'),
                                  (2, '{"products": [{"brand": "X"')], "doc_id bigint, body string")
    rows = sorted(tuple(r) for r in project_with_default(explode_records(docs), ["brand", "price"]).collect())
    assert rows == [(1, 0, "N/A", "2"), (1, 1, None, "3.5")]


def test_interval_replace_with_empty_batch_clears_interval(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("ts", T.TimestampNTZType())])
    target = _table(tmp_path, "interval", schema)
    target.create_if_absent(spark)
    rows = [(1, dt.datetime(2024, 5, 31, 23)), (2, dt.datetime(2024, 6, 3)), (3, None), (4, dt.datetime(2024, 7, 1))]
    target.append(spark.createDataFrame(rows, schema).withColumn("pickup_date", F.to_date("ts")))
    empty = spark.createDataFrame([], schema)
    for _ in range(2):
        load_time_interval(empty, target, "ts", dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1))
        assert sorted(r.id for r in target.read(spark).collect()) == [1, 3, 4]
    assert not glob.glob(str(tmp_path / "interval" / "pickup_date=2024-06-03" / "*.parquet"))


def test_upsert_moves_a_key_out_of_its_old_day(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
                           T.StructField("v", T.IntegerType())])
    target = _table(tmp_path, "upsert", schema)
    first = spark.createDataFrame([("a", dt.datetime(2024, 6, 1), 1), ("b", dt.datetime(2024, 6, 1), 1)], schema)
    merge_upsert(first, target, "k", "ts")
    merge_upsert(first, target, "k", "ts")
    moved = spark.createDataFrame([("a", dt.datetime(2024, 6, 5), 2)], schema)
    merge_upsert(moved, target, "k", "ts")
    got = sorted((r.k, r.pickup_date.day, r.v) for r in target.read(spark).collect())
    assert got == [("a", 5, 2), ("b", 1, 1)]
    with pytest.raises(AssertionError):
        merge_upsert(spark.createDataFrame([("c", DAY, 1), ("c", DAY, 2)], schema), target, "k", "ts")


def test_custom_check_fails_on_one_row(spark):
    one = spark.createDataFrame([(1,)], "x int")
    row = check_custom(one, "row_count_above_one", "SELECT count(*) > 1 FROM {t}", 1).first()
    assert (row.violations, row.passed) == (1, False)
    two = spark.createDataFrame([(1,), (2,)], "x int")
    assert check_custom(two, "row_count_above_one", "SELECT count(*) > 1 FROM {t}", 1).first().passed


def test_fractional_value_in_integer_column_fails(spark):
    df = spark.createDataFrame([(1.0,), (2.5,)], "RatecodeID double")
    target = T.StructType([T.StructField("RatecodeID", T.LongType())])
    with pytest.raises(Exception, match="fractional"):
        conform_schema(df, target, strict_integers=True).collect()
    assert conform_schema(df.filter("RatecodeID = 1.0"), target, strict_integers=True).first()[0] == 1


def test_typed_csv_scan_fails_on_a_bad_field_even_for_a_count(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b\n1,2024-01-01 00:00:00\n2,not a time\n")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.TimestampNTZType())])
    df = scan_csv_typed(spark, str(path), schema)
    with pytest.raises(Exception, match="does not fit"):
        df.select("a").count()


def test_rewrite_as_24_files_and_refuse_existing_path(spark, tmp_path):
    df = spark.range(1000).withColumn("x", F.col("id") * 2)
    out = str(tmp_path / "even")
    assert write_repartitioned(df, 24, out).count() == 1000
    assert len(glob.glob(os.path.join(out, "*.parquet"))) == 24
    with pytest.raises(Exception):
        write_repartitioned(df, 24, out)


def test_clustered_files_are_sorted_by_vendor(spark, tmp_path):
    rows = [(v, dt.datetime(2024, 3, 1 + i % 3, 10)) for i, v in enumerate([3, 1, 2, None, 1, 2, 3] * 20)]
    df = spark.createDataFrame(rows, "VendorID bigint, tpep_dropoff_datetime timestamp_ntz")
    out = str(tmp_path / "clustered")
    write_clustered(df, "tpep_dropoff_datetime", ["VendorID"], out, "dropoff_date")
    files = glob.glob(os.path.join(out, "dropoff_date=*", "*.parquet"))
    assert files
    for f in files:
        vendors = [r[0] for r in spark.read.parquet(f).collect()]
        keyed = [(v is not None, v or 0) for v in vendors]
        assert keyed == sorted(keyed)


def test_report_rerun_replaces_only_its_day(spark, tmp_path):
    from taxilake.loads.partitions import rewrite_partitions

    schema = T.StructType([T.StructField("taxi_type", T.StringType()), T.StructField("trip_count", T.LongType())])
    target = _table(tmp_path, "report", schema, col="trip_date")
    target.create_if_absent(spark)
    days = [dt.date(2024, 6, d) for d in (1, 2, 3)]
    first = spark.createDataFrame([("yellow", 10, d) for d in days], "taxi_type string, trip_count bigint, trip_date date")
    rewrite_partitions(target, spark, days, lambda current: first)
    rerun = spark.createDataFrame([("green", 4, days[1])], "taxi_type string, trip_count bigint, trip_date date")
    rewrite_partitions(target, spark, [days[1]], lambda current: rerun)
    got = sorted((r.trip_date.day, r.taxi_type, r.trip_count) for r in target.read(spark).collect())
    assert got == [(1, "yellow", 10), (2, "green", 4), (3, "yellow", 10)]


def test_drifting_months_conform_to_one_table(spark):
    from taxilake.operators.relational import union_by_name

    target = T.StructType([T.StructField("VendorID", T.LongType()), T.StructField("airport_fee", T.DoubleType())])
    jan = spark.createDataFrame([(1, 2)], "VendorID int, airport_fee int")
    feb = spark.createDataFrame([(2, 1.75)], "VendorID bigint, airport_fee double")
    mar = spark.createDataFrame([(3,)], "vendorid bigint")
    months = [conform_schema(m, target, add_missing=True) for m in (jan, feb, mar)]
    both = union_by_name(months)
    assert both.schema == target
    assert sorted(tuple(r) for r in both.collect()) == [(1, 2.0), (2, 1.75), (3, None)]
    kept = conform_schema(mar, target, add_missing=False)
    assert kept.columns == ["VendorID"]


def test_truncate_load_keeps_only_the_latest_file(spark, tmp_path):
    from taxilake.loads.merge import load_truncate

    schema = T.StructType([T.StructField("unique_row_id", T.StringType()), T.StructField("filename", T.StringType()),
                           T.StructField("VendorID", T.StringType()), T.StructField("passenger_count", T.IntegerType())])
    load = TripLoad(schema, ["VendorID"], "pickup")
    raw = spark.createDataFrame([(1, 2.0, "a.csv"), (2, 1.0, "b.csv"), (2, 1.0, "b.csv")],
                                "VendorID bigint, passenger_count double, source_file string")
    staging = str(tmp_path / "staging")
    load_truncate(raw.filter("source_file = 'a.csv'"), load, staging)
    for _ in range(2):
        got = sorted(tuple(r) for r in load_truncate(raw.filter("source_file = 'b.csv'"), load, staging).collect())
        assert got == [(None, None, "2", 1), (None, None, "2", 1)]


def test_seed_reload_replaces_the_earlier_copy(spark, tmp_path):
    from taxilake.sinks.tables import materialize_table
    from taxilake.sources.files import load_seed

    path = str(tmp_path / "zones")
    first = spark.createDataFrame([(1, "A", "x", "s"), (2, "B", "y", "s")], "a int, b string, c string, d string")
    second = spark.createDataFrame([(3, "C", "N/A", "N/A")], "a int, b string, c string, d string")
    names = ["location_id", "borough", "zone", "service_zone"]
    materialize_table(load_seed(first, names), path)
    got = materialize_table(load_seed(second, names), path).collect()
    assert [tuple(r) for r in got] == [(3, "C", "N/A", "N/A")]
