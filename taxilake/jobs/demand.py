"""Reports on where and when trips are taken: service shares, daily demand and travel times.

Trips of both street-hail services are counted once per identity. Only the
identity columns are read, and repeats combine in each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import date_parts, nanos_to_timestamp
from ..operators.relational import join_lookup_left
from ..plans import marts as models
from ..plans.staging import stage_fhv
from .common import read_table
from .marts import dim_locations, green_staging, yellow_staging


def _trips(spark: SparkSession, root: str) -> DataFrame:
    """The identities of the trip fact's rows."""
    return models.union_services(green_staging(spark, root), yellow_staging(spark, root)).select(*models.FACT_KEY).distinct()


def service_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Trips of all four services per pickup month and zone, and each service's share of them.

    Rows without a company (vendor, dispatch base or licensee) are dropped, and
    rows equal in company, times and zones are one trip.
    """
    def trips(service: str, df: DataFrame, company: str, pickup, dropoff, start: str, end: str) -> DataFrame:
        return df.where(F.col(company).isNotNull()).select(
            F.lit(service).alias("service"), F.col(company).cast("string").alias("company"),
            pickup.cast("timestamp_ntz").alias("pickup"), dropoff.cast("timestamp_ntz").alias("dropoff"),
            F.col(start).cast("bigint").alias("pickup_location_id"), F.col(end).cast("bigint").alias("dropoff_location_id"))

    green = read_table(spark, root, "green_trips")
    fhv = stage_fhv(read_table(spark, root, "fhv_trips"))
    zones = ("PULocationID", "DOLocationID")
    times = (F.col("pickup_datetime"), F.col("dropoff_datetime"))
    every = trips("yellow", read_table(spark, root, "yellow_trips"), "VendorID", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), *zones) \
        .unionByName(trips("green", green, "VendorID", nanos_to_timestamp("lpep_pickup_datetime"), nanos_to_timestamp("lpep_dropoff_datetime"), *zones)) \
        .unionByName(trips("fhv", fhv, "dispatching_base_num", *times, "pickup_location_id", "dropoff_location_id")) \
        .unionByName(trips("hvfhv", read_table(spark, root, "hvfhv_trips"), "hvfhs_license_num", *times, *zones))
    month = date_parts("pickup")["label"].alias("pickup_month")
    counts = every.distinct().groupBy(month, "pickup_location_id", "service").agg(F.count("*").alias("trips"))
    whole = F.sum("trips").over(Window.partitionBy("pickup_month", "pickup_location_id"))
    shares = counts.withColumn("trip_share", F.col("trips") / whole)
    names = dim_locations(spark, root).select(F.col("location_id").cast("bigint").alias("pickup_location_id"), F.col("zone").alias("pickup_zone"), F.col("borough").alias("pickup_borough"))
    return join_lookup_left(shares, names, "pickup_location_id").select(
        "pickup_month", "pickup_location_id", "service", "pickup_zone", "pickup_borough", "trips", "trip_share")


def _daily_trips(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Trips of every zone on every day from ``first`` to ``last``, days without trips included."""
    day = F.to_date("pickup_datetime")
    picked = _trips(spark, root).where(day.between(F.lit(first), F.lit(last)))
    counts = picked.groupBy(F.col("pickup_locationid").alias("location_id"), day.alias("pickup_date")).agg(F.count("*").alias("trips"))
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date")
    grid = dim_locations(spark, root).select("location_id", "zone", "borough", days)
    return grid.join(counts, ["location_id", "pickup_date"], "left").select(
        F.col("location_id").cast("int").alias("location_id"), "pickup_date", "zone", "borough", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"))


def zone_daily_demand(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Pickups of every zone on every day of ``year``, days without trips included.

    ``avg_7_days`` covers the day and up to six days of the year before it;
    ``week_change`` compares with the same weekday a week earlier.
    """
    by_day = Window.partitionBy("location_id").orderBy("pickup_date")
    return _daily_trips(spark, root, dt.date(year, 1, 1), dt.date(year, 12, 31)).select(
        "*", F.avg("trips").over(by_day.rowsBetween(-6, 0)).alias("avg_7_days"),
        (F.col("trips") - F.lag("trips", 7).over(by_day)).alias("week_change"))


def zone_demand_forecast(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 12, 1), last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Expected and actual pickups of every zone on every day from ``first`` to ``last``.

    The forecast learns from the earlier days of the year only. It is the zone's mean for the
    weekday, drawn towards its mean over all days by as much as chance alone explains the
    difference, so that a quiet zone is not given a weekly pattern that it does not have.
    """
    days = _daily_trips(spark, root, dt.date(first.year, 1, 1), last).withColumn("weekday", F.weekday("pickup_date"))
    known = days.where(F.col("pickup_date") < F.lit(first))
    weekdays = known.groupBy("location_id", "weekday").agg(F.avg("trips").alias("mean"), F.coalesce(F.var_samp("trips") / F.count("*"), F.lit(0.0)).alias("chance"))
    zone = Window.partitionBy("location_id")
    overall, chance = F.avg("mean").over(zone), F.avg("chance").over(zone)
    spread = F.coalesce(F.var_pop("mean").over(zone), F.lit(0.0))
    pattern = F.greatest(spread - chance, F.lit(0.0)) / F.greatest(spread, F.lit(1e-12))
    forecast = weekdays.select("location_id", "weekday", (overall + (F.col("mean") - overall) * pattern).alias("forecast_trips"))
    return days.where(F.col("pickup_date") >= F.lit(first)).join(forecast, ["location_id", "weekday"], "left").select(
        "location_id", "pickup_date", F.coalesce("forecast_trips", F.lit(0.0)).alias("forecast_trips"), F.col("trips").alias("actual_trips"))


def zone_pair_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90 % quantile of the minutes between each pair of zones.

    Trips that end at or before their pickup are left out. The quantiles count
    equal times together in each task, so a busy pair costs one entry per
    distinct time, not per trip.
    """
    minutes = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / F.lit(60e6)
    timed = _trips(spark, root).where("pickup_locationid is not null and dropoff_locationid is not null").withColumn("minutes", minutes).where("minutes > 0")
    pairs = timed.groupBy(F.col("pickup_locationid").cast("bigint").alias("pickup_locationid"), F.col("dropoff_locationid").cast("bigint").alias("dropoff_locationid")).agg(
        F.count("*").alias("trips"), F.percentile("minutes", F.array(F.lit(0.5), F.lit(0.9))).alias("q"))
    for end in ("pickup", "dropoff"):
        names = dim_locations(spark, root).select(F.col("location_id").cast("bigint").alias(f"{end}_locationid"), F.col("zone").alias(f"{end}_zone"))
        pairs = join_lookup_left(pairs, names, f"{end}_locationid")
    return pairs.select("pickup_locationid", "dropoff_locationid", "pickup_zone", "dropoff_zone", "trips", F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p90_minutes"))
