"""Row numbers and running totals over a whole table, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sinks.tables import materialize_table
from ..workspace import run_folder

# One digit less than the widest decimal, so that adding two of them keeps all nine places.
_SUMMAND = "decimal(37,9)"


def write_numbered(df: DataFrame, order: Sequence[Column], path: str, number: str,
                   totals: Mapping[str, str] | None = None) -> DataFrame:
    """Stores ``df`` sorted by ``order`` and returns it read back, with row ``number`` from 1, without gaps.

    ``totals`` maps the name of a running total to its decimal column, whose NULLs
    add nothing. Rows are sorted by range: each task numbers and adds up its own range,
    and only the ranges' sizes and sums are added up across tasks. A row's place in the input
    follows the order, so even very many equal rows spread over ranges. Files lie in one
    folder per range; folders and the rows in them are in order.
    """
    totals = totals or {}
    spark = df.sparkSession
    placed = df.withColumn("__input", F.monotonically_increasing_id())
    laid = placed.repartitionByRange(*order, "__input").sortWithinPartitions(*order, "__input").drop("__input")
    laid = materialize_table(laid.withColumn("__line", F.monotonically_increasing_id()), f"{run_folder(spark, 'sorted_rows')}/rows")
    laid = laid.withColumn("__range", F.shiftright("__line", 33))

    sums = [F.sum(c).alias(f"__sum_{c}") for c in set(totals.values())]
    ranges = laid.groupBy("__range").agg(F.min("__line").alias("__first"), F.count("*").alias("__rows"), *sums)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.select("__range", (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"),
                           *(F.coalesce(F.sum(f"__sum_{c}").over(earlier), F.lit(0)).cast(_SUMMAND).alias(f"__before_{c}") for c in set(totals.values())))
    so_far = Window.partitionBy("__range").orderBy("__line").rowsBetween(Window.unboundedPreceding, 0)
    running = [(F.col(f"__before_{c}") + F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(_SUMMAND)).alias(name) for name, c in totals.items()]
    out = laid.join(starts, "__range").select(
        (F.col("__line") + F.col("__shift")).alias(number), *df.columns, *running, F.lpad(F.col("__range").cast("string"), 8, "0").alias("range"))
    out.sortWithinPartitions("range", number).write.mode("overwrite").partitionBy("range").parquet(path)
    stored = T.StructType([f for f in out.schema.fields if f.name != "range"] + [T.StructField("range", T.StringType())])
    return spark.read.schema(stored).parquet(path).drop("range")
