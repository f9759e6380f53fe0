"""Monthly summaries of where taxis went, which merge into exact counts for any range of months.

A summary holds bitmaps: one bit per zone or route that was served. Joining months
is a bitwise OR, so no trip is read again, and zones served in several months count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import date_parts

SUMMARY = "measure string, origin bigint, bucket bigint, served binary, month string"
MEASURES = ("pickup_zones", "dropoff_zones", "routes")


def write_reach(trips: DataFrame, pickup: str, start: str, end: str, path: str) -> None:
    """Stores one summary per pickup month in ``trips``, replacing those months' earlier ones.

    ``start`` and ``end`` are the columns of zone ids. A route is a pair of them, kept as a
    bitmap of destinations per origin, so ids may be of any size.
    """
    def served(measure: str, origin, zone):
        return F.struct(F.lit(measure).alias("measure"), origin.cast("bigint").alias("origin"), zone.cast("bigint").alias("zone"))

    pu, do, none = F.col(start), F.col(end), F.lit(0)
    every = F.array(served("pickup_zones", none, pu), served("dropoff_zones", none, do), served("routes", pu, do))
    found = trips.select(date_parts(pickup)["label"].alias("month"), F.inline(every)).where("zone is not null and origin is not null").distinct()
    bitmaps = found.groupBy("measure", "origin", F.bitmap_bucket_number("zone").alias("bucket"), "month").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("zone")).alias("served"))
    (bitmaps.select("measure", "origin", "bucket", "served", "month").repartition("month")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def reach_of_ranges(spark: SparkSession, path: str, months: Sequence[str]) -> DataFrame:
    """Distinct zones and routes for every range of the given months, from stored summaries only."""
    last = len(months)
    labels = F.array(*map(F.lit, months))
    summaries = spark.read.schema(SUMMARY).parquet(path).where(F.col("month").isin(list(months)))
    place = F.array_position(labels, F.col("month")).cast("int")
    per_range = summaries.withColumn("first", F.explode(F.sequence(F.lit(1), place))).withColumn("last", F.explode(F.sequence(place, F.lit(last))))
    merged = per_range.groupBy("first", "last", "measure", "origin", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("served")).alias("bits"))
    counts = merged.groupBy("first", "last").agg(*(F.sum(F.when(F.col("measure") == m, F.col("bits"))).alias(m) for m in MEASURES))
    ranges = spark.createDataFrame([(a, b) for a in range(1, last + 1) for b in range(a, last + 1)], "first int, last int")
    return ranges.join(counts, ["first", "last"], "left").select(
        F.element_at(labels, F.col("first")).alias("first_month"), F.element_at(labels, F.col("last")).alias("last_month"),
        *(F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in MEASURES))
