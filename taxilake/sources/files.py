"""Readers of monthly trip files: typed and inferred CSV, Parquet,
seeds, and month ranges of a service's files."""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.relational import conform_schema, select_columns, union_by_name

log = logging.getLogger(__name__)


def _as_list(paths: Sequence[str] | str) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _invalid(text: Column, dtype: T.DataType) -> Column:
    """True when non-empty text does not fit ``dtype``."""
    return text.isNotNull() & text.try_cast(dtype).isNull()


def validated_cast(text_df: DataFrame, schema: T.StructType, what: str = "file") -> DataFrame:
    """Casts text columns (bound by position) to ``schema``, failing on any misfit.

    The check is a filter over every field of every row, so it runs even when a
    later step reads only some columns: a count cannot pass a bad file.
    """
    src = text_df.columns
    if len(src) < len(schema.fields):
        raise ValueError(f"{what} has {len(src)} columns, the schema {len(schema.fields)}")
    bad = None
    message = None
    for name, field in zip(src, schema.fields):
        if isinstance(field.dataType, T.StringType):
            continue
        c = F.col(name)
        cond = _invalid(c, field.dataType)
        msg = F.concat(F.lit(f"value does not fit {field.name} {field.dataType.simpleString()} in {what}: "), c)
        bad = cond if bad is None else bad | cond
        message = F.when(cond, msg) if message is None else message.when(cond, msg)
    checked = text_df
    if bad is not None:
        checked = text_df.filter(F.when(bad, F.raise_error(message.otherwise(F.lit("bad value")))).otherwise(F.lit(True)))
    return checked.select(*[F.col(n).cast(f.dataType).alias(f.name) for n, f in zip(src, schema.fields)])


def scan_csv_typed(spark: SparkSession, paths: Sequence[str] | str, schema: T.StructType,
                   file_col: str | None = None) -> DataFrame:
    """Reads CSV files (plain or gzipped) with a header, bound by position to ``schema``.

    Every field is validated: a value that does not fit its type fails the
    whole load. Empty fields are NULL. With ``file_col`` each row also carries
    the name of its file.
    """
    text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(schema.fields))])
    raw = spark.read.schema(text_schema).option("header", "true").option("enforceSchema", "true") \
        .option("mode", "FAILFAST").csv(_as_list(paths))
    if file_col:
        raw = raw.withColumn(file_col, F.col("_metadata.file_name"))
        schema = T.StructType(schema.fields + [T.StructField(file_col, T.StringType())])
    return validated_cast(raw, schema, "CSV file")


def scan_csv_inferred(spark: SparkSession, paths: Sequence[str] | str, infer: bool = True) -> DataFrame:
    """Reads CSV files with a header and no declared schema: all text, or inferred types."""
    return spark.read.csv(_as_list(paths), header=True, inferSchema=infer)


def infer_csv_schema(spark: SparkSession, paths: Sequence[str] | str) -> T.StructType:
    """Per column the first type that fits every filled field of all files.

    In order: ``bigint``, ``double``, ``timestamp_ntz`` (``yyyy-MM-dd HH:mm:ss``),
    ``string``; a column without any value is ``string``. One pass over the files
    decides for all columns, so a late value widens a type and never breaks the read.
    """
    text = scan_csv_inferred(spark, paths, infer=False)
    names, text = text.columns, text.toDF(*(f"_c{i}" for i in range(len(text.columns))))
    kinds = [(T.LongType(), r"^[+-]?[0-9]+$"), (T.DoubleType(), r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
             (T.TimestampNTZType(), r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")]
    fits = [F.every(F.when(F.col(c).isNotNull(), F.col(c).rlike(form) & F.col(c).try_cast(kind).isNotNull())) for c in text.columns for kind, form in kinds]
    found = iter(text.agg(*fits).first())
    return T.StructType([T.StructField(n, next((kind for kind, fit in [(k, next(found)) for k, _ in kinds] if fit), T.StringType())) for n in names])


def scan_csv_by_content(spark: SparkSession, paths: Sequence[str] | str) -> tuple[DataFrame, str]:
    """Reads every file with the types that fit all of them. Returns the frame and the schema as DDL text."""
    schema = infer_csv_schema(spark, paths)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    return scan_csv_typed(spark, paths, schema), ddl


def scan_parquet(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Reads Parquet files or folders."""
    return spark.read.parquet(*_as_list(paths))


def load_seed(source: DataFrame | str, names: Sequence[str], spark: SparkSession | None = None) -> DataFrame:
    """A small lookup renamed by position to ``names``.

    ``source`` is a frame or the path of a CSV seed with a header; a byte-order
    mark before the first header never reaches a column name.
    """
    if isinstance(source, str):
        if spark is None:
            raise ValueError("reading a seed file needs a session")
        df = spark.read.csv(source, header=True, encoding="UTF-8")
        first = df.columns[0]
        if first.startswith("\ufeff"):
            df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    else:
        df = source
    if len(df.columns) != len(names):
        raise ValueError(f"seed has {len(df.columns)} columns, expected {len(names)}")
    return df.toDF(*names)


# ---------------------------------------------------------------- month ranges


def months_touched(start: dt.date, end: dt.date) -> list[tuple[int, int]]:
    """Every calendar month the range ``[start, end]`` touches, both ends included."""
    if end < start:
        return []
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_file_prefix(service: str, year: int, month: int) -> str:
    """Name prefix of a service's monthly file, ``<service>_tripdata_YYYY-MM``."""
    return f"{service}_tripdata_{year:04d}-{month:02d}"


def rows_of_month_files(raw: DataFrame, service: str, months: Iterable[tuple[int, int]],
                        file_col: str = "source_file", on_missing: str = "skip") -> DataFrame:
    """Rows of a service's table whose source file is one of ``months``' files.

    The test is a prefix match on the file name, which the Parquet scan can
    push down. A month whose file is missing is skipped with a warning, or is
    an error when ``on_missing`` is ``error``. Only the distinct file names of
    the chosen months reach the driver, one per file.
    """
    months = list(months)
    prefixes = {month_file_prefix(service, y, m): (y, m) for y, m in months}
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col(file_col).startswith(p)
    chosen = raw.filter(cond)
    present = {r[0] for r in chosen.select(file_col).distinct().collect()}
    for p in prefixes:
        if not any(f.startswith(p) for f in present):
            if on_missing == "error":
                raise FileNotFoundError(f"no {service} file for {p[-7:]}")
            log.warning("no %s file for %s; skipped", service, p[-7:])
    return chosen


def scan_month_range(sources: Mapping[str, DataFrame], start: dt.date, end: dt.date,
                     on_missing: str = "skip", file_col: str = "source_file") -> dict[str, DataFrame]:
    """Per service, the rows of every monthly file the range ``[start, end]`` touches."""
    months = months_touched(start, end)
    return {svc: rows_of_month_files(df, svc, months, file_col, on_missing) for svc, df in sources.items()}


def scan_month_folder(spark: SparkSession, folder: str, services: Sequence[str], start: dt.date, end: dt.date,
                      columns: T.StructType, optional: Sequence[str] = (), tag_col: str = "taxi_type") -> DataFrame:
    """The monthly Parquet files of ``services`` in ``folder``, stacked and tagged with their service.

    The range ``[start, end]`` names the files; a missing one is skipped with a
    warning, an unreadable one is an error. Columns are matched by name without
    regard to case and cast to the types of ``columns``. One that a file lacks is
    NULL there, one that no file has is left out. If no file exists, the result is
    empty and has all of ``columns`` but the ``optional`` ones. Files with equal
    columns are read in one scan.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = {s.getPath().getName() for s in fs.listStatus(path)} if fs.exists(path) else set()
    alike: dict[tuple[str, str], list[str]] = {}
    for service in services:
        for year, month in months_touched(start, end):
            name = f"{month_file_prefix(service, year, month)}.parquet"
            if name in held:
                file = f"{folder.rstrip('/')}/{name}"
                alike.setdefault((service, scan_parquet(spark, file).schema.json()), []).append(file)
            else:
                log.warning("no file %s; skipped", name)
    if not alike:
        kept = [f for f in columns.fields if f.name not in optional]
        return spark.createDataFrame([], T.StructType([T.StructField(tag_col, T.StringType()), *kept]))
    frames = []
    for (service, schema), files in alike.items():
        rows = spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(*files)
        rows = conform_schema(select_columns(rows, columns.names, skip_absent=True), columns, add_missing=False)
        frames.append(rows.withColumn(tag_col, F.lit(service)))
    return select_columns(union_by_name(frames), [tag_col, *columns.names], skip_absent=True)
