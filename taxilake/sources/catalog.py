"""Tables in the session catalog: external tables over files, typed views over
text tables, and an inventory of what is registered."""

from __future__ import annotations

import fnmatch
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import shared_root
from .files import validated_cast


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Creates the catalog schema (database) if absent, optionally at ``location``."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`{loc}")


def _replace_external(spark: SparkSession, name: str) -> None:
    """Forgets an earlier external definition of ``name``; a managed table is never dropped.

    The schema of a qualified name is created first if needed, with its
    folder under the session's shared root.
    """
    if "." in name:
        schema = name.split(".")[0].strip("`")
        if not spark.catalog.databaseExists(schema):
            ensure_schema(spark, schema, f"{shared_root(spark)}/taxilake/catalog/{schema}")
    if not spark.catalog.tableExists(name):
        return
    kind = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").filter(F.col("col_name") == "Type").first()
    if kind is None or kind.data_type.upper() != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    spark.sql(f"DROP TABLE {_quote(name)}")


def external_table_parquet(spark: SparkSession, name: str, folder: str, glob: str | None = None) -> DataFrame:
    """Names the Parquet files of ``folder`` matching ``glob`` as a table; no data is copied.

    With ``glob``, files in folders below ``folder`` count as well.
    Reads list the folder again after ``refresh_table``, so files added later
    that match the pattern appear.
    """
    _replace_external(spark, name)
    opts = f" OPTIONS (pathGlobFilter '{glob}', recursiveFileLookup 'true')" if glob else ""
    spark.sql(f"CREATE TABLE {_quote(name)} USING parquet{opts} LOCATION '{folder}'")
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """The table read after listing its files again."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def external_table_csv(spark: SparkSession, name: str, path: str, schema: T.StructType,
                       view: str | None = None) -> DataFrame:
    """A text table over CSV with a header, and a typed view that casts it.

    The external columns are declared as text so a bad value cannot silently
    become NULL; the view's cast fails the query instead. Fields past the
    declared ones are ignored; empty fields are NULL.
    """
    _replace_external(spark, name)
    cols = ", ".join(f"`{f.name}` string" for f in schema.fields)
    spark.sql(f"CREATE TABLE {_quote(name)} ({cols}) USING csv OPTIONS (header 'true') LOCATION '{path}'")
    typed = validated_cast(spark.table(name), schema, name)
    view = view or f"{name.split('.')[-1]}_typed"
    typed.createOrReplaceTempView(view)
    return spark.table(view)


def register_external_tables(spark: SparkSession, schema: str, tables: Mapping[str, str],
                             location: str | None = None) -> None:
    """Registers each Parquet path of ``tables`` as ``schema.name`` without copying it."""
    ensure_schema(spark, schema, location)
    for name, path in tables.items():
        external_table_parquet(spark, f"{schema}.{name}", path)


def table_inventory(spark: SparkSession, schemas: Sequence[str], pattern: str = "*") -> DataFrame:
    """Tables and views of ``schemas`` whose name matches ``pattern``, with their
    type (TABLE or VIEW) and row count.

    All counts run as one union of aggregations, one per table, each reading
    no column data.
    """
    rows = []
    for schema in schemas:
        for t in spark.catalog.listTables(schema):
            if not fnmatch.fnmatchcase(t.name, pattern) or t.isTemporary:
                continue
            kind = "VIEW" if t.tableType.upper() == "VIEW" else "TABLE"
            rows.append((schema, t.name, kind))
    out = None
    for schema, name, kind in rows:
        one = spark.table(f"{_quote(schema)}.{_quote(name)}").agg(
            F.lit(schema).alias("table_schema"), F.lit(name).alias("table_name"),
            F.lit(kind).alias("table_type"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
        out = one if out is None else out.unionByName(one)
    if out is None:
        return spark.createDataFrame([], "table_schema string, table_name string, table_type string, row_count bigint")
    return out
