"""Writers: materialised tables and views, lakes filed by source file,
date-partitioned and clustered copies, even rewrites and database copies.

Writers take explicit paths. They never delete anything they did not create:
"replace" means Spark's overwrite of the path a caller owns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FILE_PERIOD = r"(\d{4})-(\d{2})"


def materialize_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Create-or-replace a Parquet table from a query and return it read back.

    With ``name`` it is also registered in the session catalog as an external
    table over ``path``.
    """
    spark = df.sparkSession
    if name:
        df.write.mode("overwrite").option("path", path).format("parquet").saveAsTable(name)
        return spark.table(name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Names a query without storing data; reads of the view rerun the query."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def file_period(file_col: str = "source_file") -> tuple:
    """Year and month parsed from a monthly file name ``..._YYYY-MM...``."""
    c = F.col(file_col)
    return (F.regexp_extract(c, _FILE_PERIOD, 1).cast("int"),
            F.regexp_extract(c, _FILE_PERIOD, 2).cast("int"))


def csv_to_parquet_lake(df: DataFrame, root: str, service: str, file_col: str = "source_file") -> DataFrame:
    """Files rows into ``root/service=/year=/month=`` by the period of their
    source file, not of the row, so late rows stay with their file.

    Dynamic partition overwrite: a rerun replaces exactly the partitions it
    writes. A rebalance on the partition columns gathers each partition's rows
    into few tasks while adaptive execution splits a large month into
    advisory-sized pieces, so files are neither tiny nor one per month.
    """
    year, month = file_period(file_col)
    out = df.withColumn("service", F.lit(service)).withColumn("year", year).withColumn("month", month)
    (out.hint("rebalance", "service", "year", "month")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("service", "year", "month").parquet(root))
    return read_lake(df.sparkSession, root, df.schema)


def read_lake(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a lake written by ``csv_to_parquet_lake`` with typed partition columns."""
    df = spark.read.parquet(root)
    cols = [F.col(f.name) for f in (schema.fields if schema else [])
            if f.name not in ("service", "year", "month")]
    if not cols:
        cols = [F.col(c) for c in df.columns if c not in ("service", "year", "month")]
    return df.select(*cols, F.col("service").cast("string"), F.col("year").cast("int"),
                     F.col("month").cast("int"))


def write_per_file(df: DataFrame, root: str, file_col: str = "source_file",
                   year_from_file: bool = True) -> DataFrame:
    """Writes one Parquet output folder per monthly source file, filed under its year.

    Each file's rows go to ``root/year=YYYY/file=<name>``. A rebalance on those
    columns keeps a small month in one file and splits a large one into
    advisory-sized files instead of funnelling it through a single task.
    """
    year, _ = file_period(file_col)
    out = df.withColumn("year", year) if year_from_file else df
    (out.withColumn("file", F.col(file_col))
        .hint("rebalance", "year", "file")
        .write.mode("overwrite").partitionBy("year", "file").parquet(root))
    back = df.sparkSession.read.parquet(root)
    return back.select(*df.columns)


def write_repartitioned(df: DataFrame, n: int, path: str) -> DataFrame:
    """Rewrites data as ``n`` files of about equal size; fails if ``path`` exists."""
    df.repartition(n).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_date_partitioned(df: DataFrame, ts: str, path: str, date_col: str) -> DataFrame:
    """Create-or-replace a copy partitioned by the calendar date of ``ts``.

    Rows are rebalanced by date so a date partition is written by few tasks,
    not by every task that holds one of its rows; adaptive execution splits a
    heavy day into advisory-sized files.
    """
    out = df.withColumn(date_col, F.to_date(F.col(ts)))
    out.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).parquet(path)
    return read_date_partitioned(df.sparkSession, path, date_col)


def read_date_partitioned(spark: SparkSession, path: str, date_col: str) -> DataFrame:
    """Reads a date-partitioned copy with the partition column typed as a date."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c) for c in df.columns if c != date_col], F.col(date_col).cast("date"))


def write_clustered(df: DataFrame, ts: str, cluster_by: Sequence[str], path: str, date_col: str) -> DataFrame:
    """A date-partitioned copy whose files are sorted by ``cluster_by`` within each day.

    Range partitioning on (date, cluster keys) spreads a large day over several
    tasks, each holding a contiguous key range, and the in-task sort keeps every
    written file ordered, so per-file min/max statistics let a filter on the
    cluster key skip most files. A row hash after the keys lets the range
    split even a single heavy (day, key) value over several tasks.
    """
    out = df.withColumn(date_col, F.to_date(F.col(ts)))
    keys = [date_col, *cluster_by]
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    (out.repartitionByRange(*keys, spread).sortWithinPartitions(*keys)
        .write.mode("overwrite").partitionBy(date_col).parquet(path))
    return read_date_partitioned(df.sparkSession, path, date_col)


def create_table_if_absent(spark: SparkSession, name: str, schema: T.StructType, path: str,
                           partition_by: Sequence[str] = (), comments: dict[str, str] | None = None) -> None:
    """Creates an empty typed Parquet table at ``path``; does nothing if ``name`` exists."""
    comments = comments or {}
    cols = []
    for f in schema.fields:
        col = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in comments:
            col += " COMMENT '" + comments[f.name].replace("'", "\\'") + "'"
        cols.append(col)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet{parts} LOCATION '{path}'")


def write_jdbc(df: DataFrame, url: str, table: str, batch: int = 100_000,
               properties: dict[str, str] | None = None) -> None:
    """Drops and recreates a database table from the frame's schema, inserting
    ``batch`` rows per round trip. No index column is written.
    """
    (df.write.mode("overwrite").option("batchsize", str(batch))
        .jdbc(url, table, properties=properties or {}))
