"""Structured Streaming over a landing folder of monthly trip files.

Each job reads new files only (the file source records what it has seen in
the checkpoint), processes whatever is available, and stops. Every
micro-batch is applied with an idempotent merge, so a batch replayed after a
failure or a restart changes nothing: delivery is at least once, the result
exactly once. No watermark is used: trips may arrive months after their
pickup, and dropping them would lose revenue.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..loads.merge import TripLoad, merge_insert_new
from ..loads.partitions import (
    PartitionedTable,
    folder_label,
    in_partitions,
    partition_values,
    rewrite_partitions,
    table_name,
)
from ..operators.relational import dedup_by_key
from ..plans import marts, staging
from ..schemas import FACT_TRIPS, GREEN_RAW, YELLOW_RAW, ZONE_REVENUE
from ..sinks.tables import materialize_table
from ..sources.files import validated_cast
from ..workspace import run_folder

# Monthly files as they land: the raw columns, the file name being the file's own.
GREEN_FILE = T.StructType([f for f in GREEN_RAW.fields if f.name != "source_file"])
YELLOW_FILE = T.StructType([f for f in YELLOW_RAW.fields if f.name != "source_file"])


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(schema.fields))])


def landed_file(landing: str) -> Column:
    """Path of the monthly file that a row came in; for a large month that landed as a folder of parts, the folder's."""
    path = F.col("_metadata.file_path")
    parent = F.regexp_extract(path, "^(.*)/[^/]*$", 1)
    own = landing.rstrip("/").rsplit("/", 1)[-1]
    return F.when(F.substring_index(parent, "/", -1).isin(own, quote(own)), path).otherwise(parent)


def _file_name(landing: str) -> Column:
    """Name of the monthly file that a row came in."""
    name = F.col("_metadata.file_name")
    folder = F.substring_index(landed_file(landing), "/", -1)
    return F.when(F.col("_metadata.file_path").endswith(F.concat(F.lit("/"), folder)), name).otherwise(folder)


def csv_file_stream(spark: SparkSession, landing: str, schema: T.StructType,
                    files_per_batch: int | None = 1) -> DataFrame:
    """New CSV files of ``landing`` as a stream of text rows plus ``filename``.

    Fields are bound by position and validated in each batch. With
    ``files_per_batch`` = 1 files are taken one per batch, oldest first. A month may
    land as a folder of parts, named as its file would be; each part counts as a file.
    """
    reader = spark.readStream.schema(_text_schema(schema)).option("header", "true").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(landing)
    return stream.select("*", _file_name(landing).alias("filename"))


def parquet_file_stream(spark: SparkSession, landing: str, schema: T.StructType,
                        files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of ``landing`` as a stream, with ``filename``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select("*", _file_name(landing).alias("filename"))


def run_available(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Processes every available input batch by batch with ``apply``, then stops."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_new_files(spark: SparkSession, landing: str, declared: T.StructType, load: TripLoad,
                     target: PartitionedTable, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Loads each newly arrived monthly CSV file once into the cumulative table.

    A batch is typed with the declared schema, stamped with fingerprint and
    file name, cut to the rows whose fingerprint first occurs in their own
    file, and merged insert-only: a replayed or repeated file adds nothing,
    and a restart skips the files already processed. A batch may hold many
    files; the cut keeps each fingerprint's rows of the earliest file, so the
    result equals loading them one by one. ``files_per_batch`` bounds a batch; leave
    it out where months land in parts, as all parts of a month must come together.
    """
    target.create_if_absent(spark)
    text = csv_file_stream(spark, landing, declared, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        named = validated_cast(batch, T.StructType(declared.fields + [T.StructField("filename", T.StringType())]),
                               "landing file")
        # read several times: columns of a stored copy, in pieces of bounded size
        stamped = materialize_table(load.stamp(load.conform(named), F.col("filename")), f"{run_folder(spark, 'landed_rows')}/rows")
        merge_insert_new(stamped, target, load, first_file_only=True)

    run_available(text, apply, checkpoint)


# ---------------------------------------------------------------- revenue


REVENUE_MONTH = "revenue_month_start"
FACT_MONTH = "pickup_month_start"


def _month_start(col: str):
    return F.trunc(F.to_date(F.col(col)), "month")


def _survivor_order(alias: str) -> Column:
    """The fact's survivor order as one comparable value: each remaining column
    as (is NULL, value), so NULLs sort last."""
    rest = [c for c in marts.FACT_COLUMNS if c not in marts.FACT_KEY and c != "trip_id"]
    return F.struct(*[F.struct(F.col(f"{alias}.{c}").isNull(), F.col(f"{alias}.{c}")) for c in rest])


def zone_revenue_stream(spark: SparkSession, green_landing: str, yellow_landing: str, zones: DataFrame,
                        folder: str, green_schema: T.StructType = GREEN_FILE,
                        yellow_schema: T.StructType = YELLOW_FILE) -> DataFrame:
    """Keeps monthly zone revenue current as green and yellow files stream in.

    Each batch is staged and cut to one row per trip identity, then merged
    into a trip fact stored by pickup month. Identities the fact does not hold
    are appended; only trips of months that the fact holds are compared, with the
    identity columns of those months. Only where an arriving row beats the stored survivor
    (by the fact's order) is its month rebuilt. The revenue rows of the touched
    months are then recomputed from the fact, so a late trip revises its own
    pickup month and a repeated trip is counted once. Every step is idempotent,
    so a replayed batch changes nothing.

    The fact, the report and the stream's checkpoint live under ``folder``;
    returns the report.
    """
    label = folder_label(folder)
    fact = PartitionedTable(table_name(f"fact_trips_{label}"), f"{folder}/fact", FACT_TRIPS, FACT_MONTH)
    revenue = PartitionedTable(table_name(f"zone_revenue_{label}"), f"{folder}/revenue", ZONE_REVENUE,
                               REVENUE_MONTH)
    fact.create_if_absent(spark)
    revenue.create_if_absent(spark)
    locations = marts.dim_locations(zones)
    green = staging.stage_green(parquet_file_stream(spark, green_landing, green_schema).drop("filename"))
    yellow = staging.stage_yellow(parquet_file_stream(spark, yellow_landing, yellow_schema).drop("filename"))
    staged = marts.union_services(green, yellow)

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrivals = (marts.fact_trips(batch.drop("payment_type_description"))
                    .withColumn(FACT_MONTH, _month_start("pickup_datetime")).persist())
        try:
            months = partition_values(arrivals, FACT_MONTH)
            if not months:
                return
            stored = F.coalesce(in_partitions(FACT_MONTH, fact.stored_partitions(spark, months)), F.lit(False))
            known, new = arrivals.where(stored), arrivals.where(~stored)
            held = fact.read_partitions(spark, months)
            same = [F.col(f"a.{k}").eqNullSafe(F.col(f"h.{k}")) for k in marts.FACT_KEY]
            better = (known.alias("a").join(held.alias("h"), same, "inner")
                      .filter(_survivor_order("a") < _survivor_order("h")).select(F.col(f"a.{FACT_MONTH}")))
            rebuild = partition_values(better, FACT_MONTH)
            fresh = known.alias("a").join(held.select(*marts.FACT_KEY).alias("h"), same, "left_anti")
            if rebuild:
                fresh = fresh.filter(~F.coalesce(F.col(FACT_MONTH).isin(rebuild), F.lit(False)))
            fact.append(new.unionByName(fresh))
            if rebuild:
                def merged(current: DataFrame) -> DataFrame:
                    mine = arrivals.filter(F.col(FACT_MONTH).isin(rebuild)).drop("trip_id")
                    both = current.drop("trip_id").unionByName(mine)
                    rest = [c for c in marts.FACT_COLUMNS if c not in marts.FACT_KEY and c != "trip_id"]
                    kept = dedup_by_key(both, marts.FACT_KEY, [F.col(c).asc_nulls_last() for c in rest])
                    return marts.fact_trips_keyed(kept).withColumn(FACT_MONTH, _month_start("pickup_datetime"))

                rewrite_partitions(fact, spark, rebuild, merged)
            trips = fact.read_partitions(spark, months)
            report = marts.monthly_zone_revenue(trips, locations).withColumn(
                REVENUE_MONTH, F.make_date(F.col("revenue_year"), F.col("revenue_month"), F.lit(1)))
            rewrite_partitions(revenue, spark, months, lambda current: report)
        finally:
            arrivals.unpersist()

    run_available(staged, apply, f"{folder}/checkpoint")
    return revenue.read(spark).select(*ZONE_REVENUE.names)


def daily_trip_counts_stream(spark: SparkSession, sources: dict[str, tuple[DataFrame, Callable]],
                             result_path: str, checkpoint: str) -> None:
    """Running trips and fare per service and pickup day as files stream in.

    ``sources`` maps a service name to its stream and a function giving the
    pickup timestamp column. The count is Spark's own stateful aggregation:
    its state holds one row per service and day, a size bounded by the
    calendar, and the checkpoint carries it across restarts. Each batch writes
    the complete, small result table.
    """
    parts = None
    for service, (stream, pickup) in sources.items():
        one = stream.select(F.lit(service).alias("service"), F.to_date(pickup()).alias("pickup_date"),
                            F.col("fare_amount").cast("double").alias("fare_amount"))
        parts = one if parts is None else parts.unionByName(one)
    counts = parts.groupBy("service", "pickup_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("fare_amount").cast("double").alias("total_fare"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    run_available(counts, apply, checkpoint, output_mode="complete")

