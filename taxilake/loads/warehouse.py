"""The warehouse variant of the monthly load.

Per month: name the month's file as an external table (no copy), copy it into
a per-month table with fingerprint and file name, and merge that insert-only
into the cumulative table, which is partitioned by pickup date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sinks.tables import materialize_table
from ..sources.catalog import external_table_csv, external_table_parquet
from ..workspace import short_methods
from .merge import TripLoad, merge_insert_new
from .partitions import PartitionedTable, table_name


def external_month(spark: SparkSession, path: str, label: str, fmt: str,
                   declared: T.StructType | None = None) -> DataFrame:
    """The month's file as an external table: typed CSV through a casting view, or Parquet."""
    name = table_name(f"{label}_ext")
    if fmt == "csv":
        if declared is None:
            raise ValueError("a CSV month needs its declared schema")
        return external_table_csv(spark, name, path, declared, view=f"{label}_ext_typed")
    return external_table_parquet(spark, name, path)


def load_warehouse_month(spark: SparkSession, path: str, filename: str, load: TripLoad,
                         target: PartitionedTable, month_table: str, label: str, fmt: str = "parquet",
                         declared: T.StructType | None = None) -> DataFrame:
    """Loads one monthly file the warehouse way and returns its per-month table.

    Rerunning a month adds nothing, since its fingerprints are then held.
    """
    target.create_if_absent(spark)
    ext = external_month(spark, path, label, fmt, declared)
    with short_methods(spark):
        month = materialize_table(load.stamp(load.conform(ext), filename), month_table)
        merge_insert_new(month, target, load)
    return month
