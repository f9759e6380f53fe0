"""Jobs over the JSON product documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.archives import extract_zip_csv, write_rides_lake
from ..sources.documents import avg_price_by_group, explode_records, product_columns, project_with_default
from ..workspace import run_folder
from .common import read_table

PROJECTED_KEYS = ("brand", "price")


def product_records(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per product record of every valid document."""
    return product_columns(explode_records(read_table(spark, root, "product_docs")))


def _projection(spark: SparkSession, root: str) -> DataFrame:
    return project_with_default(explode_records(read_table(spark, root, "product_docs")), PROJECTED_KEYS)


def product_key_projection(spark: SparkSession, root: str) -> DataFrame:
    """Brand and price of every product record, N/A when absent, stored as JSON and read back.

    Explicit NULLs are written as JSON nulls so they survive the round trip.
    """
    path = f"{run_folder(spark, 'product_key_projection')}/projected"
    projected = _projection(spark, root)
    projected.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(projected.schema).json(path)


def product_brand_prices(spark: SparkSession, root: str) -> DataFrame:
    """Average numeric price per exact brand text, rounded to cents, highest first."""
    return avg_price_by_group(_projection(spark, root))


def bike_archive_rides(spark: SparkSession, root: str) -> DataFrame:
    """Rides of every CSV member of the zipped monthly exports, filed in the lake."""
    rides = extract_zip_csv(read_table(spark, root, "ride_archives"))
    return write_rides_lake(rides, f"{run_folder(spark, 'bike_archive_rides')}/rides")
