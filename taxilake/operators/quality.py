"""Data-quality checks that return a report instead of raising.

Every check yields rows of ``(check_name, column_name, violations, passed)``.
Row checks of one table are evaluated together in a single aggregation, so a
suite of column checks reads the table once; uniqueness needs a grouping of
its own. Only ``not_null`` counts NULL as a violation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "check_name string, column_name string, violations bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """One declared check. ``kind`` is not_null, positive, non_negative,
    accepted_values or unique; ``values`` is the accepted list."""

    kind: str
    column: str | Sequence[str]
    values: Sequence = field(default_factory=tuple)

    @property
    def column_name(self) -> str:
        return self.column if isinstance(self.column, str) else ",".join(self.column)


def _violation(check: Check) -> Column:
    c = F.col(check.column) if isinstance(check.column, str) else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "positive":
        return c <= F.lit(0)
    if check.kind == "non_negative":
        return c < F.lit(0)
    if check.kind == "accepted_values":
        return ~c.isin(list(check.values))
    raise ValueError(f"not a row check: {check.kind}")


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def row_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluates row-level checks in one pass and unpivots them into report rows."""
    if not checks:
        return _report(df.sparkSession, [])
    aggs = [F.count_if(F.coalesce(_violation(ch), F.lit(False))).cast("bigint").alias(f"v{i}")
            for i, ch in enumerate(checks)]
    wide = df.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(ch.kind).alias("check_name"), F.lit(ch.column_name).alias("column_name"),
                 F.col(f"v{i}").alias("violations"))
        for i, ch in enumerate(checks)
    ])).alias("r")).select("r.*")
    return stacked.withColumn("passed", F.col("violations") == 0)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Counts NULLs of ``col``."""
    return row_checks(df, [Check("not_null", col)])


def check_positive(df: DataFrame, col: str) -> DataFrame:
    """Counts values of zero or less."""
    return row_checks(df, [Check("positive", col)])


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Counts values below zero; negative zero is not below zero."""
    return row_checks(df, [Check("non_negative", col)])


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Counts values outside ``values``; NULL is not a violation."""
    return row_checks(df, [Check("accepted_values", col, tuple(values))])


def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Counts distinct values (or key combinations) held by more than one row.

    NULLs compare equal. The grouping combines counts before the shuffle, so
    a hot value costs one partial count per task, not one row per record.
    """
    cols = [cols] if isinstance(cols, str) else list(cols)
    name = ",".join(cols)
    repeated = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit("unique").alias("check_name"), F.lit(name).alias("column_name"),
        F.col("violations"), (F.col("violations") == 0).alias("passed"))


def _key_groups(df: DataFrame, keys: Sequence[Sequence[str]], *aggs: Column) -> tuple[DataFrame, list[int]]:
    """``aggs`` per value of each key, for all keys in one pass over ``df``.

    Returns the groups, tagged ``key_id``, and the id of each key.
    """
    cols = list(dict.fromkeys(c for key in keys for c in key))
    ids = [sum(1 << i for i, c in enumerate(reversed(cols)) if c not in key) for key in keys]
    sets = {i: list(key) for i, key in zip(ids, keys, strict=True)}
    return df.groupingSets(list(sets.values()), *cols).agg(F.grouping_id().alias("key_id"), *aggs), ids


def check_unique_keys(df: DataFrame, keys: Sequence[str | Sequence[str]]) -> DataFrame:
    """``check_unique`` of several keys, reading the table once."""
    keys = [[k] if isinstance(k, str) else list(k) for k in keys]
    groups, ids = _key_groups(df, keys, F.count(F.lit(1)).alias("n"))
    wide = groups.agg(*(F.count_if((F.col("key_id") == i) & (F.col("n") > 1)).alias(f"v{k}") for k, i in enumerate(ids)))
    rows = [F.struct(F.lit("unique").alias("check_name"), F.lit(",".join(key)).alias("column_name"), F.col(f"v{k}").alias("violations"))
            for k, key in enumerate(keys)]
    return wide.select(F.inline(F.array(*rows))).withColumn("passed", F.col("violations") == 0)


def compare_keys(df: DataFrame, keys: Mapping[str, Sequence[str]], ignore: Sequence[str] = ()) -> DataFrame:
    """What each of several keys would make of ``df``, in one pass.

    One row per key: ``name``, ``rows``, ``distinct_keys``, ``repeated_keys`` (values that
    several rows hold) and ``conflicting_keys`` (values whose rows differ in a column outside
    ``ignore``). NULLs compare equal. Equal rows are counted together first.
    """
    whole = df.groupBy(*(c for c in df.columns if c not in ignore)).agg(F.count(F.lit(1)).alias("copies"))
    groups, ids = _key_groups(whole, list(keys.values()), F.sum("copies").alias("n"), F.count(F.lit(1)).alias("versions"))

    def counted(i: int, name: str) -> Column:
        own = F.col("key_id") == i
        return F.struct(
            F.lit(name).alias("name"), F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("rows"), F.count_if(own).alias("distinct_keys"),
            F.count_if(own & (F.col("n") > 1)).alias("repeated_keys"), F.count_if(own & (F.col("versions") > 1)).alias("conflicting_keys"))

    return groups.agg(F.array(*(counted(i, name) for i, name in zip(ids, keys, strict=True))).alias("found")).select(F.inline("found"))


def check_custom(df: DataFrame, name: str, query: str, expected, view: str = "t") -> DataFrame:
    """Compares a scalar query over ``df`` with an expected value, as written.

    ``query`` is SQL that names the table as ``{t}`` (or the ``view`` name);
    it runs with ``df`` bound to that name. A boolean result counts as 1 or 0.
    """
    spark = df.sparkSession
    value = spark.sql(query, **{view: df})
    first = value.columns[0]
    v = F.col(first)
    if dict(value.dtypes)[first] == "boolean":
        v = v.cast("int")
    ok = v.cast("double").eqNullSafe(F.lit(expected).cast("double"))
    return value.select(
        F.lit(name).alias("check_name"), F.lit(None).cast("string").alias("column_name"),
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("violations"),
        ok.alias("passed"))


def check_suite(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Runs all of a table's checks: row checks in one pass, and uniqueness checks in another."""
    rows = [c for c in checks if c.kind != "unique"]
    uniques = [c for c in checks if c.kind == "unique"]
    out = row_checks(df, rows) if rows else None
    if uniques:
        part = check_unique(df, uniques[0].column) if len(uniques) == 1 else check_unique_keys(df, [u.column for u in uniques])
        out = part if out is None else out.unionByName(part)
    if out is None:
        return _report(df.sparkSession, [])
    return out


def assert_passed(report: DataFrame) -> None:
    """Raises when any check of a (small) report failed."""
    failed = [r for r in report.filter(~F.col("passed")).collect()]
    if failed:
        raise AssertionError("checks failed: " + "; ".join(
            f"{r.check_name}({r.column_name})={r.violations}" for r in failed))
