"""What becomes of products over time: the current catalogue, price histories, and the keys their records use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import date_parts
from ..loads.current import CurrentTable
from ..loads.partitions import PartitionedTable, folder_label, managed_path, table_name
from ..schemas import PRODUCT_CATALOG
from ..sources.documents import explode_records, product_columns, record_key_types
from ..workspace import run_folder
from .common import read_table

# A product's records from earliest to latest.
VERSION = ("received_at", "doc_id", "position")


def received_products(docs: DataFrame) -> DataFrame:
    """The typed product records that have an id, with the time their document was received."""
    records = explode_records(docs, keep=["received_at"])
    return product_columns(records, keep=["received_at"]).where("id is not null")


def product_catalog(spark: SparkSession, folder: str) -> CurrentTable:
    """The catalogue kept under ``folder``: each product's latest record, filed by the day received."""
    name = table_name(f"product_catalog_{folder_label(folder)}")
    fields = [f for f in PRODUCT_CATALOG.fields if f.name != "received_date"]
    table = PartitionedTable(name, managed_path(spark, name), T.StructType(fields), "received_date")
    return CurrentTable(table, "id", VERSION, f"{folder}/product_index")


def product_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current record of every product, from documents that arrive month by month."""
    catalog = product_catalog(spark, run_folder(spark, "product_catalog_upsert"))
    catalog.create_if_absent(spark)
    docs = read_table(spark, root, "product_docs")
    month = date_parts("received_at")["label"]
    for (label,) in sorted(docs.select(month).distinct().collect()):  # one entry per calendar month
        arrived = received_products(docs.where(month == label))
        catalog.upsert(arrived.withColumn("received_date", F.to_date("received_at")))
    return catalog.table.read(spark).select(*PRODUCT_CATALOG.names)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Which price of a product held from when to when; the current price has no end.

    Of records received at the same time the last one counts. Prices are
    compared as numbers, and records that only repeat the price prolong its period.
    """
    priced = received_products(read_table(spark, root, "product_docs")).where("price is not null")
    moments = priced.groupBy("id", "received_at").agg(F.max_by("price", F.struct("doc_id", "position")).alias("price"))
    by_time = Window.partitionBy("id").orderBy("received_at")
    starts = moments.withColumn("before", F.lag("price").over(by_time)).where("before is null or before <> price")
    return starts.select("id", "price", F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_time).alias("valid_to"))


def product_key_types(spark: SparkSession, root: str) -> DataFrame:
    """Every key that product records use, with the JSON types of its values and when it was first and last seen."""
    found = record_key_types(read_table(spark, root, "product_docs"), keep=["received_at"])
    return found.groupBy("key_name", "value_type").agg(
        F.sum("records").alias("records"), F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
