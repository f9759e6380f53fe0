"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from taxilake.workspace import run_folder

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, name: str) -> str:
    """The path of a new folder below the shared one that holds ``df`` as Parquet."""
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/rows"
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back.

    What follows reads the files, so a lost executor costs no recomputation of
    what came before, and every later use sees the same rows. Shuffle files that
    the write needed go as soon as it is done; else they would fill the executors'
    disks until the driver collects its garbage.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, name))


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As ``stored``, for use within the block only: at its end, the new folder is removed."""
    spark = df.sparkSession
    path = _write(df, name)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
