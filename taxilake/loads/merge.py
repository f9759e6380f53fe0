"""Incremental loads of monthly trip files into cumulative tables.

A load stamps each row of a monthly file with a trip fingerprint and the
file's name, then merges: insert-only (``MERGE ... WHEN NOT MATCHED``),
delete-insert on a key, interval replace, or upsert. Cumulative tables are
partitioned by pickup date. Since the pickup time is part of every
fingerprint, a batch can only match target rows on its own pickup dates, so
the anti join reads just those partitions instead of the whole history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.fingerprints import fingerprint_binary, fingerprint_hex
from ..functions.numbers import strict_integer, whole_number_text
from ..functions.times import nanos_to_timestamp, wall_clock
from ..operators.relational import dedup_by_key
from ..workspace import bucket_count, run_folder
from ..operators.quality import assert_passed, check_unique
from ..sinks.tables import materialize_table
from .partitions import (
    PartitionedTable,
    dates_between,
    folder_label,
    in_partitions,
    managed_path,
    partition_values,
    rewrite_partitions,
    table_name,
)

PICKUP_DATE = "pickup_date"
PICKUP_MONTH = "pickup_month"


@dataclass(frozen=True)
class TripLoad:
    """How one service's monthly rows become rows of its cumulative table.

    ``schema`` is the target's columns; ``identity`` the raw fields hashed into
    ``unique_row_id``; ``pickup`` the target's pickup column; ``binary`` picks a
    16-byte digest instead of hex text; ``nanos`` marks raw times given as epoch
    nanoseconds.
    """

    schema: T.StructType
    identity: Sequence[str]
    pickup: str
    binary: bool = False
    nanos: bool = False

    def conform(self, batch: DataFrame) -> DataFrame:
        """Raw rows in the target's types, with fingerprint and file name left NULL.

        Whole numbers become text of plain digits; a fractional value in an
        integer column fails the load. Columns the target lacks are not loaded;
        target columns the batch lacks stay NULL.
        """
        by_lower = {c.lower(): c for c in batch.columns}
        cols = []
        for f in self.schema.fields:
            src = by_lower.get(f.name.lower())
            if f.name == "unique_row_id" or src is None:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
                continue
            c = F.col(src)
            if self.nanos and f.name.endswith("_datetime") and dict(batch.dtypes)[src] in ("bigint", "int"):
                c = nanos_to_timestamp(c)
            if isinstance(f.dataType, T.StringType) and dict(batch.dtypes)[src] not in ("string",):
                c = whole_number_text(strict_integer(c, f.name))
            elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
                c = strict_integer(c, f.name, f.dataType.simpleString())
            cols.append(c.cast(f.dataType).alias(f.name))
        return batch.select(*cols)

    def stamp(self, staged: DataFrame, filename) -> DataFrame:
        """Sets ``unique_row_id`` from the identity fields and ``filename``."""
        fp = (fingerprint_binary if self.binary else fingerprint_hex)(staged, self.identity)
        name = filename if not isinstance(filename, str) else F.lit(filename)
        return (staged.withColumn("unique_row_id", fp).withColumn("filename", name)
                .select(*self.schema.names))



def load_truncate(batch: DataFrame, load: TripLoad, staging_path: str) -> DataFrame:
    """Empties the staging table and loads the batch's listed columns into it.

    The staging table keeps the cumulative table's schema; columns the load
    does not list (fingerprint, file name) stay NULL. Rerunning gives the same
    table. Returns the staging table read back.
    """
    spark = batch.sparkSession
    load.conform(batch).write.mode("overwrite").parquet(staging_path)
    return spark.read.schema(load.schema).parquet(staging_path)


def merge_insert_new(stamped: DataFrame, target: PartitionedTable, load: TripLoad,
                     first_file_only: bool = False) -> None:
    """Appends the batch rows whose ``unique_row_id`` the target does not hold.

    The batch is not deduplicated: two new rows with one key are both
    inserted, as a ``MERGE`` that compares with the target only would. The
    target is read only on the batch's pickup dates, which are bounded by the
    calendar, so the anti join never scans the full history. The partition
    column joins the key, so a NULL-free equi-join on both prunes and matches.
    Rows of days that an unbucketed target lacks are new and skip the join.
    """
    spark = stamped.sparkSession
    col = target.partition_col
    dated = stamped.withColumn(col, target.partition_of(load.pickup))
    periods = partition_values(dated, col)
    if first_file_only:
        dated = first_file_rows(dated)
    if target.bucket_key or first_file_only:
        held = target.read_partitions(spark, periods).select("unique_row_id")
        target.append(dated.join(held, "unique_row_id", "left_anti"))
        return
    periods = target.stored_partitions(spark, periods)
    held = target.read_partitions(spark, periods).select("unique_row_id")
    stored = F.coalesce(in_partitions(col, periods), F.lit(False))
    late = dated.where(stored).join(held, "unique_row_id", "left_anti")
    target.append(dated.where(~stored).unionByName(late))


def load_monthly_file(batch: DataFrame, filename: str, load: TripLoad, target: PartitionedTable,
                      staging_path: str) -> None:
    """The monthly load of one file: truncate-load staging, stamp, insert-only merge."""
    spark = batch.sparkSession
    target.create_if_absent(spark)
    staged = load_truncate(batch, load, staging_path)
    merge_insert_new(load.stamp(staged, filename), target, load)


def split_by_file(rows: DataFrame, file_col: str = "source_file", gather: bool = True) -> list[tuple[str, DataFrame]]:
    """Each monthly file's rows, in name order, from one pass over ``rows``.

    The rows are stored once, filed by their source file, so a load of many
    files reads each row twice instead of scanning everything per file. Rows
    without a file name are left out. Only the file names reach the driver. Rows that a
    shuffle has just dealt out need not be gathered by file with another one.
    """
    spark = rows.sparkSession
    path = f"{run_folder(spark, 'rows_by_file')}/rows"
    filed = rows.withColumn("__file", F.col(file_col)).where(F.col(file_col).isNotNull())
    (filed.hint("rebalance", "__file") if gather else filed).write.partitionBy("__file").parquet(path)
    stored = spark.read.schema(filed.schema).parquet(path)
    names = sorted(r[0] for r in stored.select("__file").distinct().collect())
    return [(name, stored.where(F.col("__file") == name).drop("__file")) for name in names]


def load_files_in_order(raw: DataFrame, load: TripLoad, target: PartitionedTable, staging_path: str,
                        file_col: str = "source_file") -> list[str]:
    """Loads each monthly file of ``raw`` in ascending name order; returns the names.

    The table is read once for all files.
    """
    files = split_by_file(raw, file_col)
    for name, rows in files:
        load_monthly_file(rows, name, load, target, staging_path)
    return [name for name, _ in files]


def first_file_rows(stamped: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Rows whose fingerprint first occurs in their own file, repeats within it kept.

    This is what loading the files one after another in name order inserts
    into an empty table, computed at once instead of one job per file.
    ``extra_keys`` are columns the fingerprint already determines. The first
    file per fingerprint is a grouping, combined inside each task before the
    shuffle, joined back on the fingerprint; a fingerprint held by a huge
    number of copies is split across tasks by adaptive skew-join handling
    instead of gathered into one window partition.
    """
    keys = ["unique_row_id", *extra_keys]
    first = stamped.groupBy(*keys).agg(F.min("filename").alias("__first_file"))
    return (stamped.join(first, keys, "inner")
            .filter(F.col("filename") == F.col("__first_file")).drop("__first_file"))


def backfill(raw: DataFrame, load: TripLoad, target: PartitionedTable, file_col: str = "source_file") -> None:
    """Loads many monthly files in one job, equal to loading them month by month.

    Rows are stamped with their own file name; of each fingerprint, the rows
    of the earliest file survive; of those, the ones the target does not hold
    yet are appended. Rerunning, or overlapping an earlier load, adds nothing.
    """
    spark = raw.sparkSession
    target.create_if_absent(spark)
    named = raw.withColumn("filename", F.col(file_col))
    stamped = load.stamp(load.conform(named), F.col("filename"))
    merge_insert_new(stamped, target, load, first_file_only=True)


# ------------------------------------------------------------- replace loads


def load_append(batch: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Appends a batch; a rerun appends it again, by design."""
    w = batch.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def load_time_interval(batch: DataFrame, target: PartitionedTable, ts: str,
                       start: dt.datetime, end: dt.datetime) -> None:
    """Deletes the rows with ``ts`` in ``[start, end)`` and inserts the batch.

    Only partitions of the interval's days (and of the batch) are rewritten;
    rows outside the interval, NULL times included, are kept as they are. An
    empty batch still clears the interval.
    """
    spark = batch.sparkSession
    target.create_if_absent(spark)
    col = target.partition_col
    dated = batch.withColumn(col, F.to_date(F.col(ts)))
    affected = sorted(set(dates_between(start, end)) | set(partition_values(dated, col)),
                      key=lambda v: (v is None, v or dt.date.min))
    lo = wall_clock(start)
    hi = wall_clock(end)

    def new_rows(current: DataFrame) -> DataFrame:
        kept = current.filter(F.col(ts).isNull() | (F.col(ts) < lo) | (F.col(ts) >= hi))
        return kept.unionByName(dated.select(*kept.columns))

    rewrite_partitions(target, spark, affected, new_rows)


def load_delete_insert(batch: DataFrame, target: PartitionedTable, key: str) -> None:
    """Deletes target rows whose ``key`` value occurs in the batch, then inserts the batch.

    The key's values decide the affected partitions (the key is the partition
    column or determines it), so only those are rewritten.
    """
    spark = batch.sparkSession
    target.create_if_absent(spark)
    col = target.partition_col
    affected = partition_values(batch, col)
    keys = batch.select(key).distinct()

    def new_rows(current: DataFrame) -> DataFrame:
        kept = current.join(keys, current[key].eqNullSafe(keys[key]), "left_anti")
        return kept.unionByName(batch.select(*kept.columns))

    rewrite_partitions(target, spark, affected, new_rows, may_empty=False)


def merge_upsert(batch: DataFrame, target: PartitionedTable, key: str, ts: str,
                 key_fixes_partition: bool = False) -> None:
    """Updates target rows that match the batch's unique ``key`` and inserts the rest.

    The key must be unique in the batch (checked). Affected partitions are the
    batch's dates and the dates of the target rows it replaces, so a row that
    moves to another day leaves its old partition. When the key itself fixes
    the partition (a fingerprint that contains the pickup time), a key can
    never move, and only the batch's own partitions are read and rewritten
    instead of searching the whole table for the keys. Of those, partitions that
    the table lacks are added without looking for anything to replace.
    """
    spark = batch.sparkSession
    target.create_if_absent(spark)
    assert_passed(check_unique(batch, key))
    col = target.partition_col
    dated = batch.withColumn(col, target.partition_of(ts))
    affected = set(partition_values(dated, col))
    if key_fixes_partition:
        affected = target.stored_partitions(spark, affected)
        stored = F.coalesce(in_partitions(col, affected), F.lit(False))
        # stored apart, so that their size is known and few keys are broadcast
        late = materialize_table(dated.where(stored), f"{run_folder(spark, 'late_rows')}/rows") if affected else None
        target.append(dated.where(~stored))
        dated = late
    if not affected and key_fixes_partition:
        return
    keys = dated.select(key)
    if not key_fixes_partition:
        affected |= set(partition_values(target.read(spark).join(keys, key, "left_semi"), col))
    affected = sorted(affected, key=lambda v: (v is None, v or dt.date.min))

    def new_rows(current: DataFrame) -> DataFrame:
        kept = current.join(keys, key, "left_anti")
        arrived = dated.select(*kept.columns)
        return kept.unionByName(arrived.hint("rebalance", col) if key_fixes_partition else arrived)

    # a moved key can leave its old partition empty; a fixed one cannot
    rewrite_partitions(target, spark, affected, new_rows, may_empty=not key_fixes_partition, gather=not key_fixes_partition)


def cut_to_one_per_key(batch: DataFrame, *key: str) -> DataFrame:
    """One row per key: the least row when its other columns are compared in
    table order, ascending, NULLs last."""
    return dedup_by_key(batch, list(key))


def work_table(spark: SparkSession, label: str, schema: T.StructType, folder: str | None = None,
               granularity: str = "day", bucket_key: str | None = None,
               expected_bytes: int | None = None) -> PartitionedTable:
    """A table partitioned by pickup date (or pickup month) for this run, under a fresh name.

    With ``bucket_key`` it is bucketed on that column, one bucket per 128 MB of
    ``expected_bytes`` (the size it is expected to reach) up to the session's
    shuffle width.
    """
    folder = folder or run_folder(spark, label)
    suffix = folder_label(folder)
    col = PICKUP_MONTH if granularity == "month" else PICKUP_DATE
    buckets = 0
    if bucket_key:
        width = int(spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = bucket_count(spark, expected_bytes) if expected_bytes is not None else width
    name = table_name(f"{label}_{suffix}")
    path = f"{folder}/table" if bucket_key else managed_path(spark, name)
    return PartitionedTable(name, path, schema, col, granularity, bucket_key, buckets)
