"""Jobs of the incremental loads: monthly merge loads, backfill, staging
truncate-load, interval replace, fingerprint upsert, and the run-window
ingestion, staging and daily report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.fingerprints import fingerprint_hex
from ..functions.times import nanos_to_timestamp
from ..loads.merge import (
    PICKUP_DATE,
    TripLoad,
    backfill,
    cut_to_one_per_key,
    load_append,
    load_delete_insert,
    load_files_in_order,
    load_time_interval,
    load_truncate,
    merge_upsert,
    split_by_file,
    work_table,
)
from ..loads.partitions import PartitionedTable, dates_between, folder_label, managed_path, rewrite_partitions, table_name
from ..operators.quality import Check, assert_passed, check_suite
from ..operators.relational import dedup_by_key, filter_time_window, join_lookup_left
from ..schemas import (
    GREEN_IDENTITY,
    GREEN_TARGET,
    GREEN_WAREHOUSE,
    YELLOW_IDENTITY,
    YELLOW_RAW,
    YELLOW_TARGET,
    YELLOW_WAREHOUSE,
)
from ..sinks.tables import materialize_table
from ..sources.files import months_touched, rows_of_month_files
from ..workspace import input_bytes, run_folder
from .common import read_table

# Row-store loads: seven-field hex fingerprint.
YELLOW_ROW_STORE = TripLoad(YELLOW_TARGET, YELLOW_IDENTITY, "tpep_pickup_datetime")
GREEN_ROW_STORE = TripLoad(GREEN_TARGET, GREEN_IDENTITY, "lpep_pickup_datetime", nanos=True)
# Warehouse loads: five-field binary fingerprint, decimal money.
YELLOW_WAREHOUSE_LOAD = TripLoad(YELLOW_WAREHOUSE, YELLOW_IDENTITY[:5], "tpep_pickup_datetime", binary=True)
GREEN_WAREHOUSE_LOAD = TripLoad(GREEN_WAREHOUSE, GREEN_IDENTITY[:5], "lpep_pickup_datetime", binary=True,
                                nanos=True)

RUN_START = dt.datetime(2024, 6, 1)
RUN_END = dt.datetime(2024, 7, 1)

WINDOW_ROWS = T.StructType([
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("pu_location_id", T.LongType()),
    T.StructField("do_location_id", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("taxi_type", T.StringType()),
    T.StructField("payment_type", T.LongType()),
])


def _table_bytes(spark: SparkSession, root: str, name: str) -> int:
    return input_bytes(spark, [f"{root.rstrip('/')}/{name}.parquet"])


def _data_columns(table: PartitionedTable, spark: SparkSession) -> DataFrame:
    return table.read(spark).select(*table.schema.names)


def _merge_load(spark: SparkSession, root: str, service: str, load: TripLoad) -> DataFrame:
    folder = run_folder(spark, f"{service}_file_merge_load")
    target = work_table(spark, f"{service}_tripdata", load.schema, folder, granularity="month",
                        bucket_key="unique_row_id", expected_bytes=_table_bytes(spark, root, f"{service}_trips"))
    raw = read_table(spark, root, f"{service}_trips")
    load_files_in_order(raw, load, target, f"{folder}/staging")
    return _data_columns(target, spark)


def yellow_file_merge_load(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly yellow file merged, in name order, into one cumulative table."""
    return _merge_load(spark, root, "yellow", YELLOW_ROW_STORE)


def green_file_merge_load(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly green file merged, in name order, into one cumulative table."""
    return _merge_load(spark, root, "green", GREEN_ROW_STORE)


def month_range_backfill(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 3, 1),
                         last: dt.date = dt.date(2024, 8, 1)) -> DataFrame:
    """The yellow merge load for every month from ``first`` to ``last`` in one job."""
    folder = run_folder(spark, "month_range_backfill")
    target = work_table(spark, "yellow_tripdata", YELLOW_TARGET, folder, granularity="month",
                        bucket_key="unique_row_id", expected_bytes=_table_bytes(spark, root, "yellow_trips"))
    raw = read_table(spark, root, "yellow_trips")
    chosen = rows_of_month_files(raw, "yellow", months_touched(first, last))
    backfill(chosen, YELLOW_ROW_STORE, target)
    return _data_columns(target, spark)


def truncate_staging_load(spark: SparkSession, root: str,
                          file: str = "yellow_tripdata_2024-05.csv.gz") -> DataFrame:
    """Empties the yellow staging table and loads one monthly file's listed columns."""
    staging = f"{run_folder(spark, 'truncate_staging_load')}/yellow_tripdata_staging"
    raw = read_table(spark, root, "yellow_trips")
    return load_truncate(raw.filter(F.col("source_file") == file), YELLOW_ROW_STORE, staging)


def interval_replace_load(spark: SparkSession, root: str, start: dt.datetime = RUN_START,
                          end: dt.datetime = RUN_END) -> DataFrame:
    """Replaces one month of pickups in a trip table with a recomputed batch.

    The target holds the January to June files, stored by pickup date; the
    batch is every row, from any file, picked up in the interval.
    """
    folder = run_folder(spark, "interval_replace_load")
    target = work_table(spark, "yellow_trips", YELLOW_RAW, folder)
    target.create_if_absent(spark)
    raw = read_table(spark, root, "yellow_trips")
    initial = rows_of_month_files(raw, "yellow", months_touched(dt.date(2024, 1, 1), dt.date(2024, 6, 1)))
    target.append(initial.withColumn(PICKUP_DATE, F.to_date("tpep_pickup_datetime")))
    batch = filter_time_window(raw, start, end, "tpep_pickup_datetime")
    load_time_interval(batch, target, "tpep_pickup_datetime", start, end)
    return _data_columns(target, spark)


def fingerprint_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current row per seven-field fingerprint, each monthly file updating
    the trips it holds and inserting the others, in name order."""
    folder = run_folder(spark, "fingerprint_upsert")
    schema = T.StructType([T.StructField("unique_row_id", T.StringType())] + YELLOW_RAW.fields)
    target = work_table(spark, "yellow_current", schema, folder)
    raw = read_table(spark, root, "yellow_trips")
    keyed = raw.select(fingerprint_hex(raw, YELLOW_IDENTITY).alias("unique_row_id"), *raw.columns)
    for _, batch in split_by_file(cut_to_one_per_key(keyed, "source_file", "unique_row_id"), gather=False):
        merge_upsert(batch, target, "unique_row_id", "tpep_pickup_datetime", key_fixes_partition=True)
    return _data_columns(target, spark)


# --------------------------------------------------------------- run window


def window_rows(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Both services in the narrow ingestion form, green times placed in the tpep columns."""
    y = yellow.select(
        F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"),
        F.col("PULocationID").cast("bigint").alias("pu_location_id"),
        F.col("DOLocationID").cast("bigint").alias("do_location_id"),
        F.col("fare_amount").cast("double"), F.lit("yellow").alias("taxi_type"),
        F.col("payment_type").cast("bigint"))
    g = green.select(
        nanos_to_timestamp("lpep_pickup_datetime").alias("tpep_pickup_datetime"),
        nanos_to_timestamp("lpep_dropoff_datetime").alias("tpep_dropoff_datetime"),
        F.col("PULocationID").cast("bigint").alias("pu_location_id"),
        F.col("DOLocationID").cast("bigint").alias("do_location_id"),
        F.col("fare_amount").cast("double"), F.lit("green").alias("taxi_type"),
        F.col("payment_type").cast("bigint"))
    return y.unionByName(g)


def trip_window_ingest(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 11, 20),
                       end: dt.date = dt.date(2025, 1, 5)) -> DataFrame:
    """Reads each chosen service's files for every month the range touches and
    appends them, tagged, to the ingestion table; a missing month is skipped."""
    months = months_touched(start, end)
    yellow = rows_of_month_files(read_table(spark, root, "yellow_trips"), "yellow", months)
    green = rows_of_month_files(read_table(spark, root, "green_trips"), "green", months)
    path = f"{run_folder(spark, 'trip_window_ingest')}/trips"
    spark.createDataFrame([], WINDOW_ROWS).write.mode("overwrite").parquet(path)
    load_append(window_rows(yellow, green), path)
    return spark.read.schema(WINDOW_ROWS).parquet(path)


def stage_trip_window(rows: DataFrame, payments: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips inside the run window with payment names, one row per trip identity.

    The window bounds pickup below and dropoff above, so a trip crossing
    either bound is out. The survivor of an identity has the least payment
    name, NULL last.
    """
    inside = filter_time_window(rows, start, end, "tpep_pickup_datetime", "tpep_dropoff_datetime")
    names = payments.select(F.col("payment_type_id").cast("bigint").alias("payment_type"),
                            F.col("payment_type_name"))
    named = join_lookup_left(inside, names, "payment_type")
    key = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id",
           "fare_amount", "taxi_type"]
    kept = dedup_by_key(named, key, [F.col("payment_type_name").asc_nulls_last()])
    return kept.select(*key, "payment_type_name")


def _staged_window_table(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime,
                         folder: str) -> PartitionedTable:
    rows = window_rows(read_table(spark, root, "yellow_trips"), read_table(spark, root, "green_trips"))
    staged = materialize_table(stage_trip_window(rows, read_table(spark, root, "payment_types"), start, end), f"{folder}/batch")
    assert_passed(check_suite(staged, [Check("not_null", "tpep_pickup_datetime")]))
    target = PartitionedTable(table_name(f"staged_trips_{folder_label(folder)}"), f"{folder}/staged",
                              staged.schema, PICKUP_DATE)
    load_delete_insert(staged.withColumn(PICKUP_DATE, F.to_date("tpep_pickup_datetime")), target,
                       "tpep_pickup_datetime")
    return target


def staged_trip_window(spark: SparkSession, root: str, start: dt.datetime = RUN_START,
                       end: dt.datetime = RUN_END) -> DataFrame:
    """Staging of one run window, loaded by deleting the batch's pickup times and inserting."""
    folder = run_folder(spark, "staged_trip_window")
    return _data_columns(_staged_window_table(spark, root, start, end, folder), spark)


def daily_payment_report(spark: SparkSession, root: str, start: dt.datetime = RUN_START,
                         end: dt.datetime = RUN_END) -> DataFrame:
    """Trips, total and average fare per pickup date, taxi type and payment name
    for one run window, loaded by replacing exactly the window's days."""
    folder = run_folder(spark, "daily_payment_report")
    staged = _data_columns(_staged_window_table(spark, root, start, end, folder), spark)
    in_window = filter_time_window(staged, start, end, "tpep_pickup_datetime")
    report = (in_window.groupBy(F.to_date("tpep_pickup_datetime").alias("trip_date"), "taxi_type",
                                F.col("payment_type_name").alias("payment_type"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"),
                   F.sum("fare_amount").cast("double").alias("total_fare"),
                   F.avg("fare_amount").cast("double").alias("avg_fare")))
    report = materialize_table(report, f"{folder}/report_batch")
    assert_passed(check_suite(report, [Check("non_negative", "trip_count"),
                                       Check("unique", ("trip_date", "taxi_type", "payment_type"))]))
    schema = T.StructType([f for f in report.schema.fields if f.name != "trip_date"])
    name = table_name(f"trips_report_{folder_label(folder)}")
    target = PartitionedTable(name, managed_path(spark, name), schema, "trip_date")
    target.create_if_absent(spark)
    days = dates_between(start, end)
    rewrite_partitions(target, spark, days, lambda current: report.select(*target.full_schema.names))
    return target.read(spark).select("trip_date", *schema.names)
