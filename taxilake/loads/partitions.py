"""Date-partitioned Parquet tables that loads can rewrite partition by partition.

Plain Parquet has no ``DELETE`` or ``MERGE``, so loads that remove rows
(interval replace, delete-insert, upsert) rebuild only the partitions they
touch: the new contents of those partitions are computed from the current
table and the batch and written once with a dynamic partition overwrite. It
replaces exactly the partitions that receive rows, and only when all of them
are written, so it may read the table it writes. A touched partition left
without rows is dropped, with its folder, from a table that the catalog manages
(one at ``managed_path``), and cleared elsewhere. The rest of the table is neither read nor written. One writer at a
time is assumed, as for any scheduled load.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import shared_root

WORK_SCHEMA = "taxilake_work"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at ``path`` partitioned by the date column ``partition_col``,
    registered in the catalog as ``name``; ``schema`` lists the data columns.

    With ``bucket_key`` the table is also bucketed on that column into
    ``buckets`` buckets and is written and read through the catalog, so joins
    on the key find the table side already partitioned and shuffle only the
    other side. Bucketed tables are append-only here.
    """

    name: str
    path: str
    schema: T.StructType
    partition_col: str
    granularity: str = "day"
    bucket_key: str | None = None
    buckets: int = 0

    def partition_of(self, ts: Column | str) -> Column:
        """The partition value of a timestamp: its date, or the first day of its month."""
        day = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
        return F.trunc(day, "month") if self.granularity == "month" else day

    @property
    def full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(self.partition_col, T.DateType())])

    def create_if_absent(self, spark: SparkSession) -> None:
        """Creates the typed, empty table if it does not exist yet.

        The table is also named in the catalog, which clearing a partition
        needs; reads and writes go by path, so partitions are discovered from
        the folders each time.
        """
        if spark.catalog.tableExists(self.name):
            return
        own = self.path == managed_path(spark, self.name)
        clustered = f" CLUSTERED BY (`{self.bucket_key}`) INTO {self.buckets} BUCKETS" if self.bucket_key else ""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.full_schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet "
                  f"PARTITIONED BY (`{self.partition_col}`){clustered}" + ("" if own else f" LOCATION '{self.path}'"))
        if not self.bucket_key:
            (spark.createDataFrame([], self.full_schema).write.mode("append")
                .partitionBy(self.partition_col).parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows, data columns then the partition column."""
        if self.bucket_key:
            spark.catalog.refreshTable(self.name)
            return spark.table(self.name).select(*self.full_schema.names)
        return spark.read.schema(self.full_schema).option("basePath", self.path).parquet(self.path)

    def read_partitions(self, spark: SparkSession, values: Iterable) -> DataFrame:
        """The rows of the partitions ``values`` only.

        A path table is read through one glob over exactly those partition
        folders, so the rest of the table is not even listed; a bucketed table
        is read through the catalog with a partition filter.
        """
        values = [v for v in values]
        if self.bucket_key:
            return self.read(spark).filter(in_partitions(self.partition_col, values))
        dirs = [_partition_dir(self.partition_col, v) for v in values]
        if not dirs:
            return spark.createDataFrame([], self.full_schema)
        pattern = f"{self.path.rstrip('/')}/{{{','.join(dirs)}}}"
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(pattern)
        found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
        if not found:
            return spark.createDataFrame([], self.full_schema)
        return spark.read.schema(self.full_schema).option("basePath", self.path).parquet(pattern)

    def stored_partitions(self, spark: SparkSession, values: Iterable) -> set:
        """Those of ``values`` whose partition has a folder."""
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = {status.getPath().getName() for status in fs.listStatus(root)}
        return {v for v in values if _partition_dir(self.partition_col, v) in names}

    def append(self, rows: DataFrame) -> None:
        """Appends rows; each date's rows are gathered into few files.

        A bucketed table is appended through the catalog. Rows are first
        hash-partitioned on the bucket key into as many tasks as buckets, the
        same hashing the table uses, so each task writes one bucket's file per
        partition instead of a file for every bucket.
        """
        ordered = rows.select(*self.full_schema.names)
        if self.bucket_key:
            ordered.repartition(self.buckets, self.bucket_key).write.insertInto(self.name)
            return
        (ordered.hint("rebalance", self.partition_col)
            .write.mode("append").partitionBy(self.partition_col).parquet(self.path))


def folder_label(folder: str) -> str:
    """A short identifier for the tables kept under ``folder``."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def _partition_dir(col: str, value) -> str:
    """The folder name of one partition value (NULL is Hive's default partition)."""
    if value is None:
        return f"{col}=__HIVE_DEFAULT_PARTITION__"
    return f"{col}={value.isoformat() if hasattr(value, 'isoformat') else value}"


def table_name(label: str) -> str:
    """A catalog name in the work schema; ``label`` holds letters, digits and underscores."""
    if not label.replace("_", "").isalnum():
        raise ValueError(f"not a plain table label: {label!r}")
    return f"{WORK_SCHEMA}.{label}"


def managed_path(spark: SparkSession, name: str) -> str:
    """The folder of the table ``name`` of the work schema if the catalog manages it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{WORK_SCHEMA}` LOCATION '{shared_root(spark)}/taxilake/catalog'")
    return f"{spark.catalog.getDatabase(WORK_SCHEMA).locationUri}/{name.split('.')[-1].lower()}"


def partition_values(df: DataFrame, col: str) -> list:
    """Distinct values of a date column; bounded by the number of calendar days."""
    return sorted((r[0] for r in df.select(col).distinct().collect()),
                  key=lambda v: (v is None, v or dt.date.min))


def in_partitions(col: str, values: Iterable) -> Column:
    """A predicate on the partition column that prunes the scan to ``values``."""
    values = list(values)
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    if len(known) != len(values):
        cond = cond | F.col(col).isNull()
    return cond


def dates_between(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """Calendar dates that the half-open interval ``[start, end)`` touches."""
    first = start.date()
    last = (end - dt.timedelta(microseconds=1)).date()
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def rewrite_partitions(table: PartitionedTable, spark: SparkSession, affected: list,
                       new_rows: Callable[[DataFrame], DataFrame], may_empty: bool = True,
                       gather: bool = True) -> None:
    """Replaces the partitions ``affected`` with ``new_rows(their current rows)``.

    ``new_rows`` returns rows with the table's data columns and partition
    column; rows it returns for partitions outside ``affected`` are written too.
    Callers whose new rows reach every affected partition pass
    ``may_empty=False`` to skip looking for partitions left empty. Where nearly all
    rows stay, ``gather=False`` writes them from where they are read, partition by
    partition, instead of shuffling them by partition again.
    """
    if not affected:
        return
    if table.bucket_key:
        raise ValueError(f"{table.name} is bucketed and append-only")
    current = table.read_partitions(spark, affected)
    held = table.stored_partitions(spark, affected) if may_empty else set()
    col = F.col(table.partition_col)
    written = Observation()
    result = new_rows(current).select(*table.full_schema.names)
    if gather:
        result = result.hint("rebalance", table.partition_col)
    (result.observe(written, F.collect_set(col).alias("values"), F.count_if(col.isNull()).alias("nulls"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(table.partition_col).parquet(table.path))
    if not held:
        return
    kept = set(written.get["values"]) | ({None} if written.get["nulls"] else set())
    emptied = [v for v in affected if v not in kept and v in held]
    if emptied:
        _drop_rows(table, spark, emptied)


def _drop_rows(table: PartitionedTable, spark: SparkSession, values: list) -> None:
    """Removes whole partitions: with their folders if the catalog manages the table."""
    parts = ["PARTITION (`{}` = {})".format(table.partition_col, "NULL" if v is None else f"DATE'{v.isoformat()}'") for v in values]
    if spark.catalog.getTable(table.name).tableType == "MANAGED":
        # Writers go by path, so the catalog may not know the partitions yet.
        spark.sql(f"ALTER TABLE {table.name} ADD IF NOT EXISTS {' '.join(parts)}")
        spark.sql(f"ALTER TABLE {table.name} DROP {', '.join(parts)}")
        return
    spark.createDataFrame([], table.schema).createOrReplaceTempView("taxilake_no_rows")
    cols = ", ".join(f"`{c}`" for c in table.schema.names)
    for part in parts:
        spark.sql(f"INSERT OVERWRITE TABLE {table.name} {part} SELECT {cols} FROM taxilake_no_rows")
