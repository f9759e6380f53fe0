"""Analytical reports over the raw trip tables: counts, distinct values,
per-zone figures, durations, duplicates and late rows.

All of them are single aggregations that combine partial results inside each
task before any shuffle, so a hot pickup zone or vendor costs one partial row
per task rather than a skewed partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import decode_mapping
from ..functions.times import date_parts, duration_hours, nanos_to_timestamp, wall_clock
from ..operators.relational import (
    bottom_k,
    count_by,
    count_distinct,
    count_rows,
    join_lookup_inner,
    max_value,
    preview_rows,
    sort_rows,
)
from ..plans import staging
from ..schemas import HVFHV_DECLARED, SEED_VENDOR_NAMES, YELLOW_IDENTITY
from .common import read_table

TRIP_DAY = dt.date(2024, 11, 15)


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trip records with a fare of exactly zero (negative zero included)."""
    yellow = read_table(spark, root, "yellow_trips")
    return count_rows(yellow, F.col("fare_amount") == F.lit(0.0), "zero_fare_trips")


def trips_on_day_count(spark: SparkSession, root: str, day: dt.date = TRIP_DAY) -> DataFrame:
    """Yellow trips whose pickup falls on ``day``, as a range the scan can push down."""
    yellow = read_table(spark, root, "yellow_trips")
    start = dt.datetime.combine(day, dt.time())
    cond = ((F.col("tpep_pickup_datetime") >= wall_clock(start))
            & (F.col("tpep_pickup_datetime") < wall_clock(start + dt.timedelta(days=1))))
    return count_rows(yellow, cond, "trip_count")


def distinct_pickup_zone_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-NULL pickup zones of yellow trips."""
    yellow = read_table(spark, root, "yellow_trips")
    return count_distinct(yellow, "PULocationID", names=("distinct_pickup_zones",))


def distinct_pickup_and_dropoff_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pickup zones beside the rows with a dropoff zone, in one pass."""
    yellow = read_table(spark, root, "yellow_trips")
    return count_distinct(yellow, "PULocationID", "DOLocationID",
                          names=("distinct_pickup_zones", "dropoff_zone_rows"))


def trips_per_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips per pickup zone; NULL is a zone of its own."""
    return count_by(read_table(spark, root, "yellow_trips"), ["PULocationID"], "trips")


def least_used_pickup_zones(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` known pickup zones with the fewest yellow trips, with their names.

    Trips are counted per zone before the join, so only one row per zone meets
    the (broadcast) zone lookup.
    """
    counts = trips_per_pickup_zone(spark, root)
    zones = read_table(spark, root, "taxi_zones").select(
        F.col("LocationID").cast("bigint").alias("PULocationID"), "Borough", "Zone", "service_zone")
    known = join_lookup_inner(counts, zones, "PULocationID")
    return bottom_k(known, "trips", "PULocationID", k).select(
        "PULocationID", "trips", "Borough", "Zone", "service_zone")


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Longest yellow trip in hours, from whole epoch seconds; may be negative."""
    yellow = read_table(spark, root, "yellow_trips")
    return max_value(yellow, duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime"),
                     "max_duration_hours")


def vendor_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips per vendor name of the seed mapping; unmapped ids group as NULL."""
    yellow = read_table(spark, root, "yellow_trips")
    named = yellow.select(decode_mapping("VendorID", SEED_VENDOR_NAMES, None).alias("vendor_name"))
    return count_by(named, ["vendor_name"], "trips")


def trips_sorted(spark: SparkSession, root: str) -> DataFrame:
    """All yellow trips ordered by pickup zone (NULL first), pickup time, fare descending."""
    yellow = read_table(spark, root, "yellow_trips")
    return sort_rows(yellow, [F.col("PULocationID").asc_nulls_first(),
                              F.col("tpep_pickup_datetime").asc_nulls_first(),
                              F.col("fare_amount").desc_nulls_last()])


def trip_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A handful of yellow trip rows for inspection."""
    return preview_rows(read_table(spark, root, "yellow_trips"), n)


def fhv_base_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips per dispatch base and pickup month, from the staged view."""
    staged = staging.stage_fhv(read_table(spark, root, "fhv_trips"))
    return (staged.groupBy(
                F.col("dispatching_base_num"),
                date_parts("pickup_datetime")["year"].alias("pickup_year"),
                date_parts("pickup_datetime")["month"].alias("pickup_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"),
                 F.count("pickup_location_id").cast("bigint").alias("with_pickup_zone"),
                 F.count_if(F.col("sr_flag") == 1).cast("bigint").alias("shared_rides")))


def approx_distinct_trips_per_file(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trip identities per monthly yellow file, beside the exact row count.

    A HyperLogLog++ sketch per file with relative standard deviation ``rsd``;
    the sketches merge across tasks, so a file of any size costs a fixed
    amount of memory. 3% is three standard deviations at the default.
    """
    yellow = read_table(spark, root, "yellow_trips")
    identity = F.struct(*[F.col(c) for c in YELLOW_IDENTITY])
    return yellow.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(identity, rsd).cast("bigint").alias("distinct_trips"))


def approx_fare_quantiles_by_zone(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile fare per known pickup zone.

    ``percentile_approx`` keeps a mergeable summary per zone whose rank error is
    at most ``1 / accuracy`` of the zone's rows, well inside 1%.
    """
    yellow = read_table(spark, root, "yellow_trips").filter(F.col("PULocationID").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (yellow.groupBy("PULocationID")
            .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), q.alias("q"))
            .select("PULocationID", "trips", F.col("q")[0].alias("median_fare"),
                    F.col("q")[1].alias("p90_fare")))


def duplicate_trip_groups(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trip identities held by two or more rows, and where they came from.

    Whole rows are counted first; that grouping combines copies inside each
    task before the shuffle, so even a trip copied millions of times reaches
    the second grouping, by identity, as one row per distinct version.
    """
    yellow = read_table(spark, root, "yellow_trips")
    whole = yellow.groupBy(*yellow.columns).agg(F.count(F.lit(1)).alias("copies"))
    groups = whole.groupBy(*YELLOW_IDENTITY).agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count_distinct("source_file").cast("bigint").alias("file_count"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
        F.count(F.lit(1)).cast("bigint").alias("whole_rows"))
    return (groups.filter(F.col("row_count") >= 2)
            .withColumn("exact_copies", F.col("row_count") - F.col("whole_rows"))
            .drop("whole_rows"))


def _file_months(df: DataFrame, service: str, pickup) -> DataFrame:
    month_text = F.regexp_extract(F.col("source_file"), r"(\d{4}-\d{2})", 1)
    file_month = F.to_date(F.concat(month_text, F.lit("-01")))
    pickup_month = F.trunc(F.to_date(pickup), "month")
    return df.select(
        F.lit(service).alias("service"), "source_file",
        pickup.alias("pickup"),
        (pickup_month == file_month).alias("in_month"),
        (pickup_month == F.add_months(file_month, -1)).alias("earlier_month"))


def late_arrival_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per service and monthly file: rows in the file's month, in the month
    before, and at any other time, with the latest pickup."""
    yellow = read_table(spark, root, "yellow_trips")
    green = read_table(spark, root, "green_trips")
    both = _file_months(yellow, "yellow", F.col("tpep_pickup_datetime")).unionByName(
        _file_months(green, "green", nanos_to_timestamp("lpep_pickup_datetime")))
    in_month = F.coalesce(F.col("in_month"), F.lit(False))
    earlier = F.coalesce(F.col("earlier_month"), F.lit(False))
    return both.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(in_month).cast("bigint").alias("in_month"),
        F.count_if(earlier).cast("bigint").alias("earlier_month"),
        F.count_if(~in_month & ~earlier).cast("bigint").alias("other_time"),
        F.max("pickup").alias("last_pickup"))


def hvfhv_daily_trips(spark: SparkSession, root: str) -> DataFrame:
    """High-volume for-hire trips per licensee and pickup date, with shared rides.

    Read with the declared seven-column schema; licence codes are compared
    exactly, so each code is its own group.
    """
    hv = spark.read.schema(HVFHV_DECLARED).parquet(f"{root.rstrip('/')}/hvfhv_trips.parquet")
    return hv.groupBy("hvfhs_license_num", F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.count_if(F.col("SR_Flag") == "Y").cast("bigint").alias("shared_rides"),
        F.count_if(F.col("dropoff_datetime").isNull()).cast("bigint").alias("open_trips"))


def trip_duration_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly yellow file: trips whose dropoff precedes pickup, equals it,
    or lies more than a day later, with the shortest and longest duration in hours."""
    yellow = read_table(spark, root, "yellow_trips")
    hours = duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return yellow.select("source_file", hours.alias("h")).groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("h") < 0).cast("bigint").alias("negative"),
        F.count_if(F.col("h") == 0).cast("bigint").alias("zero"),
        F.count_if(F.col("h") > 24).cast("bigint").alias("over_a_day"),
        F.min("h").alias("min_hours"),
        F.max("h").alias("max_hours"))
