"""How busy the taxis are: trips under way at once, and where trips lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.marts import union_services
from ..plans.reach import reach_of_ranges, write_reach
from ..schemas import YELLOW_RAW
from ..sinks.grid import search_grid, write_grid
from ..workspace import run_folder
from .common import read_table
from .marts import green_staging, yellow_staging

HOUR = 3_600_000_000  # in microseconds


def trips_under_way(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Peak and average number of trips under way per service and hour of ``year``.

    A trip counts from its pickup until just before its dropoff. Every pickup adds one and every
    dropoff takes one away. Sums per hour carry over what began earlier, so only the
    moments of one hour are ever put in order together.
    """
    trip = ["service_type", "vendorid", "pickup_datetime", "dropoff_datetime", "pickup_locationid", "dropoff_locationid"]
    trips = union_services(green_staging(spark, root), yellow_staging(spark, root)).select(*trip).distinct().where("dropoff_datetime > pickup_datetime")
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz")
    hours = F.timestamp_diff("HOUR", start, F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz"))

    def change(time: str, by: int):
        return F.struct(F.timestamp_diff("MICROSECOND", start, F.col(time)).alias("at"), F.lit(by).alias("by"))

    changes = trips.select("service_type", F.inline(F.array(change("pickup_datetime", 1), change("dropoff_datetime", -1))))
    # What happened before the year counts from its first moment; every hour has a first moment.
    changes = changes.withColumn("at", F.greatest("at", F.lit(0))).where(F.col("at") < hours * HOUR)
    marks = spark.createDataFrame([("Green",), ("Yellow",)], "service_type string").select(
        "service_type", F.explode(F.sequence(F.lit(0), hours - 1)).alias("hour")).select("service_type", (F.col("hour") * HOUR).alias("at"), F.lit(0).alias("by"))
    moments = changes.unionByName(marks).groupBy("service_type", "at").agg(F.sum("by").alias("by"))
    moments = moments.withColumn("hour", F.expr(f"at div {HOUR}"))

    in_hour = Window.partitionBy("service_type", "hour").orderBy("at")
    left = F.col("by") * ((F.col("hour") + 1) * HOUR - F.col("at"))
    per_hour = moments.withColumn("running", F.sum("by").over(in_hour)).groupBy("service_type", "hour").agg(
        F.max("running").alias("most"), F.sum("by").alias("net"), F.sum(left).alias("time"))
    earlier = Window.partitionBy("service_type").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
    before = F.coalesce(F.sum("net").over(earlier), F.lit(0))
    return per_hour.select(
        "service_type", F.timestamp_add("HOUR", F.col("hour"), start).alias("hour_start"),
        (before + F.col("most")).cast("bigint").alias("peak_trips"), (before + F.col("time") / F.lit(float(HOUR))).alias("avg_trips"))


def zone_reach_by_month_range(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Distinct pickup zones, dropoff zones and routes of yellow taxis for every range of months of ``year``."""
    path = f"{run_folder(spark, 'zone_reach')}/monthly"
    write_reach(read_table(spark, root, "yellow_trips"), "tpep_pickup_datetime", "PULocationID", "DOLocationID", path)
    return reach_of_ranges(spark, path, [f"{year}-{month:02d}" for month in range(1, 13)])


def zone_trip_search(spark: SparkSession, root: str, zone: int = 132) -> DataFrame:
    """All yellow trips that start or end in ``zone``, from a copy stored for searches by either end."""
    path = f"{run_folder(spark, 'zone_trip_search')}/trips"
    write_grid(read_table(spark, root, "yellow_trips"), "PULocationID", "DOLocationID", path)
    return search_grid(spark, path, YELLOW_RAW, "PULocationID", "DOLocationID", zone, zone)
