"""Tables that hold the current row of each key, filed by a date that may change.

Which partition holds a key is not known from the key, so a small index is stored
beside the table: each key's version and partition. A batch is compared with
the index alone. Only rows that are later than what the table holds are applied, and
only the partitions that they enter or leave are read and rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks.tables import materialize_table
from ..workspace import run_folder
from .partitions import PartitionedTable, rewrite_partitions


@dataclass(frozen=True)
class CurrentTable:
    """``table`` with one row per ``key``: the one whose ``version`` columns are greatest, compared in order.

    ``index`` is the folder of the key index, which no other table may share.
    """

    table: PartitionedTable
    key: str
    version: Sequence[str]
    index: str

    def create_if_absent(self, spark: SparkSession) -> None:
        """Creates the empty table and index, unless they exist."""
        self.table.create_if_absent(spark)
        spark.createDataFrame([], self._index_schema()).write.mode("append").parquet(self.index)

    def _index_schema(self) -> T.StructType:
        fields = self.table.full_schema
        return T.StructType([fields[c] for c in (self.key, *self.version, self.table.partition_col)])

    def _version(self):
        return F.struct(*self.version)

    def held(self, spark: SparkSession) -> DataFrame:
        """(key, version, partition) of every key in the table.

        The index is a log: applying a batch only appends to it, and a key's latest entry counts.
        """
        log = spark.read.schema(self._index_schema()).parquet(self.index)
        return log.groupBy(self.key).agg(
            F.max(self._version()).alias("held_version"), F.max_by(self.table.partition_col, self._version()).alias("held_in"))

    def upsert(self, batch: DataFrame) -> int:
        """Applies the rows that are later than the table's; returns how many there were.

        A batch may repeat keys, come late, or come again: the table ends up the same. Rows
        without a key are left out. The index is written last, so a load that broke off
        is simply run again.
        """
        spark = batch.sparkSession
        col = self.table.partition_col
        names = self.table.full_schema.names
        latest = batch.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.max_by(F.struct(*names), self._version()).alias("row")).select("row.*")
        later = latest.join(self.held(spark), self.key, "left").where(F.col("held_version").isNull() | (self._version() > F.col("held_version")))
        later = materialize_table(later, f"{run_folder(spark, 'later_rows')}/rows")
        # Days entered and left; their number is bounded by the calendar.
        days = [F.collect_set(c) for c in (col, "held_in")]
        unfiled = [F.count_if(F.col(col).isNull()), F.count_if(F.col("held_version").isNotNull() & F.col("held_in").isNull())]
        rows, entered, left, *nulls = later.agg(F.count("*"), *days, *unfiled).first()
        if not rows:
            return 0
        touched = sorted({*entered, *left}) + [None] * any(nulls)
        keys = later.select(self.key)
        rewrite_partitions(self.table, spark, touched, lambda now: now.join(keys, self.key, "left_anti").unionByName(later.select(*now.columns)))
        later.select(*self._index_schema().names).write.mode("append").parquet(self.index)
        return rows
