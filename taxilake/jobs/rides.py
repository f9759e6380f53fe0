"""Reports over the zipped monthly bike-ride exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import BIKE_RIDES
from ..sources.archives import extract_zip_csv
from .common import read_table


def bike_station_daily_flows(spark: SparkSession, root: str) -> DataFrame:
    """Bikes that leave and reach each station per day, and the station's net gain.

    A ride that several exports repeat counts once. Ride ends without a station
    form a station of their own with id and name NULL, so both counts add up to
    the number of rides. Of several names of a station, the first by code point is shown.
    """
    rides = extract_zip_csv(read_table(spark, root, "ride_archives")).select(*BIKE_RIDES.names).distinct()

    def end(side: str, time: str, departures: int):
        return F.struct(
            F.col(f"{side}_station_id").alias("station_id"), F.to_date(time).alias("flow_date"),
            F.when(F.col(f"{side}_station_id").isNotNull(), F.col(f"{side}_station_name")).alias("station_name"),
            F.lit(departures).alias("departures"), F.lit(1 - departures).alias("arrivals"))

    ends = rides.select(F.inline(F.array(end("start", "started_at", 1), end("end", "ended_at", 0))))
    days = ends.groupBy("station_id", "flow_date").agg(
        F.min("station_name").alias("station_name"), F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    return days.select(
        "station_id", "flow_date", F.min("station_name").over(Window.partitionBy("station_id")).alias("station_name"),
        "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net_bikes"))


def bike_rider_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Rides, their share, round trips and median minutes of each kind of rider per weekday and hour of start.

    A ride that several exports repeat counts once. Rides without a start time form a group of
    their own, and rides that lack a time are left out of the median.
    """
    rides = extract_zip_csv(read_table(spark, root, "ride_archives")).select(*BIKE_RIDES.names).distinct()
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(60e6)
    groups = rides.groupBy("member_casual", (F.weekday("started_at") + 1).alias("weekday"), F.hour("started_at").alias("start_hour")).agg(
        F.count("*").alias("rides"), F.count_if(F.col("start_station_id") == F.col("end_station_id")).alias("round_trips"),
        F.median(minutes).alias("median_minutes"))
    share = F.col("rides") / F.sum("rides").over(Window.partitionBy("member_casual"))
    return groups.select("member_casual", "weekday", "start_hour", "rides", share.alias("ride_share"), "round_trips", "median_minutes")
