"""Reading the warehouse's raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..workspace import ensure_session_defaults


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` stored as ``root/name.parquet``."""
    ensure_session_defaults(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
