"""Zipped CSV exports: every CSV member of every archive as rows.

Archives are opened on the executors, one archive at a time, with Python's
``zipfile``; the CSV text is split into fields there and handed to Spark as
text through Arrow, in bounded chunks. Typing (timestamps, coordinates)
happens afterwards in Spark expressions. Members whose names do not end in
``.csv``, or that start with two underscores (resource forks such as
``__MACOSX/._x.csv``), are skipped, as are notes and other files.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import BIKE_RIDES
from .files import validated_cast

CHUNK_ROWS = 100_000

# The unzipping code runs in Python workers; ship it by value so executors
# need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_data_member(name: str) -> bool:
    """True for CSV members that carry data."""
    return name.endswith(".csv") and not name.startswith("__")


def _member_rows(archive: str, member: str, text: io.TextIOBase, columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    reader = csv.reader(text)
    header = next(reader, None)
    if header is None:
        return
    header = [h.strip().lstrip("\ufeff") for h in header]
    pos = {h: i for i, h in enumerate(header)}
    idx = [pos.get(c) for c in columns]
    chunk: list[list] = []
    for fields in reader:
        if not fields:
            continue
        row = [archive, member]
        for i in idx:
            v = fields[i] if i is not None and i < len(fields) else ""
            row.append(v if v != "" else None)
        chunk.append(row)
        if len(chunk) >= CHUNK_ROWS:
            yield pd.DataFrame(chunk, columns=["archive_name", "member_name", *columns])
            chunk = []
    if chunk:
        yield pd.DataFrame(chunk, columns=["archive_name", "member_name", *columns])


def _unzip_batches(columns: Sequence[str], name_col: str, payload_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, payload in zip(batch[name_col], batch[payload_col]):
                with zipfile.ZipFile(io.BytesIO(payload)) as zf:
                    for member in zf.namelist():
                        if not is_data_member(member):
                            continue
                        with zf.open(member) as raw:
                            text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                            yield from _member_rows(archive, member, text, columns)
    return run


def extract_zip_csv(archives: DataFrame, schema: T.StructType = BIKE_RIDES, name_col: str = "archive_name",
                    payload_col: str = "payload") -> DataFrame:
    """Rows of every CSV member of every archive, typed by ``schema``.

    ``archives`` holds one archive per row (name and ZIP bytes), as a table
    or as ``spark.read.format("binaryFile")`` gives them. Fields follow the
    member's header; quoted fields are unquoted and empty fields are NULL.
    Timestamps are parsed as wall clock; a value that does not parse fails.
    """
    text_schema = T.StructType(
        [T.StructField("archive_name", T.StringType()), T.StructField("member_name", T.StringType())]
        + [T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = archives.select(name_col, payload_col).mapInPandas(
        _unzip_batches(schema.names, name_col, payload_col), text_schema)
    names = ["archive_name", "member_name"]
    return validated_cast(rows, T.StructType([T.StructField(n, T.StringType()) for n in names] + schema.fields), "archive")


def scan_zip_csv(spark: SparkSession, paths: Sequence[str] | str, schema: T.StructType = BIKE_RIDES) -> DataFrame:
    """Reads ZIP files from storage and returns the rows of their CSV members."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths)
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("archive_name"),
                         F.col("content").alias("payload"))
    return extract_zip_csv(named, schema)


def archive_period(name_col: str = "archive_name") -> tuple:
    """Year and month of an archive named ``..._YYYYMM_...``."""
    digits = F.regexp_extract(F.col(name_col), r"_(\d{4})(\d{2})", 1)
    month = F.regexp_extract(F.col(name_col), r"_(\d{4})(\d{2})", 2)
    return digits.cast("int"), month.cast("int")


def write_rides_lake(rides: DataFrame, root: str) -> DataFrame:
    """Files rides under ``year=/month=`` of their archive, one output per CSV member.

    One archive is handed to Python at a time so that large archives do not
    share an Arrow batch.
    """
    spark = rides.sparkSession
    year, month = archive_period()
    out = rides.withColumn("year", year).withColumn("month", month)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        (out.write.mode("overwrite").partitionBy("year", "month", "archive_name", "member_name")
            .parquet(root))
    finally:
        spark.conf.set(key, previous)
    stored = T.StructType(BIKE_RIDES.fields + [
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("archive_name", T.StringType()), T.StructField("member_name", T.StringType())])
    back = spark.read.schema(stored).parquet(root)
    return back.select("archive_name", "member_name", *BIKE_RIDES.names)
