"""Operators used directly by callers, on small rows built here."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.loads.merge import load_append
from taxilake.operators import quality
from taxilake.operators.relational import (
    add_provenance,
    avg_rounded_by,
    count_distinct,
    distinct_values,
    filter_date_between,
    join_anti,
    select_columns,
    summarize_by,
    union_by_name,
    union_tagged,
)
from taxilake.sinks.tables import create_table_if_absent, csv_to_parquet_lake, materialize_view
from taxilake.sources.archives import scan_zip_csv
from taxilake.sources.documents import scan_json_records
from taxilake.sources.files import load_seed, scan_csv_inferred, scan_month_range, scan_parquet


def test_select_columns_folds_case_and_skips_absent(spark):
    df = spark.createDataFrame([(1, 2)], "PULocationID int, fare int")
    assert select_columns(df, ["pulocationid", "FARE", "tip"], skip_absent=True).columns == ["pulocationid", "FARE"]
    with pytest.raises(ValueError):
        select_columns(df, ["tip"])


def test_provenance_names_the_file(spark, tmp_path):
    spark.createDataFrame([(1,)], "x int").coalesce(1).write.parquet(str(tmp_path / "m"))
    got = add_provenance(spark.read.parquet(str(tmp_path / "m")), taxi_type="yellow").first()
    assert got.source_file.endswith(".parquet") and got.taxi_type == "yellow"


def test_anti_join_distinct_and_counts(spark):
    batch = spark.createDataFrame([(2,), (7,), (7,), (None,)], "k int")
    target = spark.createDataFrame([(0,), (1,), (2,)], "k int")
    assert sorted(r.k for r in join_anti(batch, target, ["k"]).collect() if r.k is not None) == [7, 7]
    assert distinct_values(batch, ["k"]).count() == 3
    row = count_distinct(batch, "k", "k", names=("d", "n")).first()
    assert (row.d, row.n) == (2, 3)


def test_summaries_keep_null_keys_and_round_half_up(spark):
    df = spark.createDataFrame([("a", 1.005), ("a", 1.005), (None, 2.0), (None, None)], "b string, p double")
    got = {r.b: (r["count"], r.total, r.mean) for r in
           summarize_by(df, ["b"], "count", {"total": "p"}, {"mean": "p"}).collect()}
    assert got["a"][0] == 2 and got[None] == (2, 2.0, 2.0)
    rounded = {r.b: r.avg_value for r in avg_rounded_by(df, "b", "p").collect()}
    assert rounded["a"] == 1.01


def test_unions_by_name_and_tag(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([("y", 2.5)], "s string, v double")
    out = union_by_name([a, b]).orderBy("s").collect()
    assert [tuple(r) for r in out] == [(1, "x", None), (None, "y", 2.5)]
    tagged = union_tagged({"Green": a, "Yellow": a}, "service_type")
    assert tagged.columns[-1] == "service_type" and tagged.count() == 2


def test_single_checks_count_violations(spark):
    df = spark.createDataFrame([(0.0, "Y"), (-0.0, "y"), (-1.0, None), (None, "N")], "v double, f string")
    assert quality.check_not_null(df, "v").first().violations == 1
    assert quality.check_positive(df, "v").first().violations == 3
    assert quality.check_non_negative(df, "v").first().violations == 1
    acc = quality.check_accepted_values(df, "f", ["Y", "N"]).first()
    assert (acc.violations, acc.passed) == (1, False)


def test_partition_filter_on_a_date_partitioned_copy(spark, tmp_path):
    from taxilake.sinks.tables import write_date_partitioned

    rows = [(dt.datetime(2024, 3, d, 12),) for d in range(1, 31)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    copy = write_date_partitioned(df, "t", str(tmp_path / "p"), "d")
    picked = filter_date_between(copy, "t", dt.date(2024, 3, 1), dt.date(2024, 3, 15), partition_col="d")
    assert picked.count() == 15
    assert len(picked.inputFiles()) >= 15
    scan = picked._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "2024-03-01" in scan and "2024-03-15" in scan


def test_lake_rerun_replaces_only_its_partitions(spark, tmp_path):
    root = str(tmp_path / "lake")
    jan = spark.createDataFrame([(1, "yellow_tripdata_2024-01.csv.gz")], "x int, source_file string")
    feb = spark.createDataFrame([(2, "yellow_tripdata_2024-02.csv.gz")], "x int, source_file string")
    csv_to_parquet_lake(jan, root, "yellow")
    csv_to_parquet_lake(feb, root, "yellow")
    again = csv_to_parquet_lake(feb, root, "yellow")
    assert sorted((r.x, r.month) for r in again.collect()) == [(1, 1), (2, 2)]


def test_file_readers(spark, tmp_path):
    # made-up inputs for the test: a JSON document, a seed with a byte-order mark, a ZIP and a CSV
    (tmp_path / "doc.json").write_text(json.dumps({"products": [{"brand": "A", "price": 1.5}, {"price": 2}]}, indent=2))
    recs = scan_json_records(spark, str(tmp_path / "doc.json")).collect()
    assert len(recs) == 2 and {r.brand for r in recs} == {"A", None}
    (tmp_path / "seed.csv").write_text("\ufeffLocationID,Borough,Zone,service_zone\n264,Unknown,N/A,N/A\n", encoding="utf-8")
    seed = load_seed(str(tmp_path / "seed.csv"), ["location_id", "borough", "zone", "service_zone"], spark).first()
    assert seed.zone == "N/A" and seed.location_id == "264"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("rides.csv", "ride_id,rideable_type\nABC,classic_bike\n")
        zf.writestr("__MACOSX/._rides.csv", "junk")
    os.makedirs(tmp_path / "zips")
    (tmp_path / "zips" / "rides_202403_b01.zip").write_bytes(buf.getvalue())
    rides = scan_zip_csv(spark, str(tmp_path / "zips")).collect()
    assert [(r.archive_name, r.ride_id, r.start_lat) for r in rides] == [("rides_202403_b01.zip", "ABC", None)]
    (tmp_path / "t.csv").write_text("a,b\n1,2.5\n3,4.0\n")
    assert dict(scan_csv_inferred(spark, str(tmp_path / "t.csv")).dtypes) == {"a": "int", "b": "double"}
    spark.createDataFrame([(1,)], "x int").write.parquet(str(tmp_path / "pq"))
    assert scan_parquet(spark, [str(tmp_path / "pq")]).count() == 1


def test_month_range_per_service(spark):
    yellow = spark.createDataFrame([("yellow_tripdata_2024-11.csv.gz",), ("yellow_tripdata_2024-12.csv.gz",),
                                    ("yellow_tripdata_2024-10.csv.gz",)], "source_file string")
    green = spark.createDataFrame([("green_tripdata_2024-12.parquet",)], "source_file string")
    got = scan_month_range({"yellow": yellow, "green": green}, dt.date(2024, 11, 20), dt.date(2025, 1, 5))
    assert got["yellow"].count() == 2 and got["green"].count() == 1


def test_append_duplicates_on_rerun_and_typed_empty_table(spark, tmp_path):
    path = str(tmp_path / "ingest")
    batch = spark.createDataFrame([(1,)], "x int")
    load_append(batch, path)
    load_append(batch, path)
    assert spark.read.parquet(path).count() == 2
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    create_table_if_absent(spark, "typed_empty_test", schema, str(tmp_path / "typed"), comments={"id": "trip id"})
    create_table_if_absent(spark, "typed_empty_test", schema, str(tmp_path / "typed"))
    described = {r.col_name: r.comment for r in spark.sql("DESCRIBE TABLE typed_empty_test").collect()}
    assert described["id"] == "trip id" and spark.table("typed_empty_test").count() == 0


def test_views_store_nothing(spark):
    df = spark.range(3).withColumn("y", F.col("id") * 2)
    assert materialize_view(df, "doubles_view").count() == 3
    assert spark.catalog.getTable("doubles_view").tableType.upper() in ("TEMPORARY", "VIEW")


def test_external_parquet_table_sees_files_added_later(spark, tmp_path):
    from taxilake.sources.catalog import external_table_parquet, refresh_table

    folder = tmp_path / "landing"
    for name, rows in (("yellow_tripdata_2024-01.parquet", [(1,)]), ("green_tripdata_2024-01.parquet", [(9,)])):
        out = tmp_path / f"parts_{name}"
        spark.createDataFrame(rows, "x int").coalesce(1).write.parquet(str(out))
        part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
        os.makedirs(folder, exist_ok=True)
        os.rename(out / part, folder / name)
    table = external_table_parquet(spark, "taxilake_work.ext_later", str(folder), "yellow_tripdata_2024-*")
    assert [r.x for r in table.collect()] == [1]
    out = tmp_path / "parts_late"
    spark.createDataFrame([(2,)], "x int").coalesce(1).write.parquet(str(out))
    part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
    os.rename(out / part, folder / "yellow_tripdata_2024-02.parquet")
    assert sorted(r.x for r in refresh_table(spark, "taxilake_work.ext_later").collect()) == [1, 2]


def test_external_csv_table_fails_on_bad_value_and_drops_surplus(spark, tmp_path):
    from taxilake.sources.catalog import external_table_csv

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("fare", T.DoubleType())])
    good = tmp_path / "good.csv"
    good.write_text("id,fare,extra\n1,2.5,zzz\n2,,zzz\n")
    rows = external_table_csv(spark, "taxilake_work.csv_good", str(good), schema).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 2.5), (2, None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("id,fare\n1,2.5\nx,3.0\n")
    with pytest.raises(Exception, match="does not fit"):
        external_table_csv(spark, "taxilake_work.csv_bad", str(bad), schema).collect()


def test_unfiltered_count_reads_no_columns(spark, tmp_path):
    from taxilake.sinks.tables import write_date_partitioned

    rows = [(dt.datetime(2024, 3, 1 + d % 5, 8), float(d)) for d in range(50)]
    df = spark.createDataFrame(rows, "tpep_dropoff_datetime timestamp_ntz, fare_amount double")
    copy = write_date_partitioned(df, "tpep_dropoff_datetime", str(tmp_path / "copy"), "dropoff_date")
    counted = copy.groupBy().count()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in plan
    assert counted.first()[0] == 50
