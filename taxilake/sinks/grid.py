"""A table that can be searched by either of two columns without reading most of it.

Values of both columns are dealt to slices, and each pair of slices is a partition. A search
by one column knows its slice from the value and reads one row or column of the grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICES = 16


def _slice(value: Column, slices: int) -> Column:
    """The slice of a value, 0 for NULL. Equal numbers of any integer type share it."""
    return F.coalesce(F.pmod(F.xxhash64(value.cast("bigint")), F.lit(slices)) + 1, F.lit(0)).cast("int")


def write_grid(df: DataFrame, first: str, second: str, path: str, slices: int = SLICES) -> None:
    """Stores all rows once, in a grid over two columns of whole numbers.

    Rows of a pair of slices are gathered into few files; adaptive execution splits
    a pair that holds very many rows.
    """
    cells = df.withColumns({"first_slice": _slice(F.col(first), slices), "second_slice": _slice(F.col(second), slices)})
    (cells.hint("rebalance", "first_slice", "second_slice").write.mode("overwrite")
        .partitionBy("first_slice", "second_slice").parquet(path))


def search_grid(spark: SparkSession, path: str, schema: T.StructType, first: str, second: str,
                first_value: int | None = None, second_value: int | None = None, slices: int = SLICES) -> DataFrame:
    """The stored rows that have ``first_value`` in column ``first`` or ``second_value`` in column ``second``.

    A value not given is not searched for, and NULL matches nothing. Tests on the slices let the
    scan skip all other partitions.
    """
    stored = T.StructType(schema.fields + [T.StructField(c, T.IntegerType()) for c in ("first_slice", "second_slice")])
    cells, rows = F.lit(False), F.lit(False)
    for name, value, cell in ((first, first_value, "first_slice"), (second, second_value, "second_slice")):
        if value is not None:
            cells, rows = cells | (F.col(cell) == _slice(F.lit(value), slices)), rows | (F.col(name) == value)
    return spark.read.schema(stored).parquet(path).where(cells).where(rows).select(*schema.names)
