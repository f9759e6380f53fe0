"""Relational building blocks: projection, filters, lookup joins, aggregation,
first-row-per-key, ordering and unions.

Every function takes and returns DataFrames and starts no job, with one
exception: a lookup join counts at most ``limit + 1`` rows of the lookup to
prove it small enough to broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import strict_integer
from ..functions.times import wall_clock

# Lookups with at most this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- projections


def select_columns(df: DataFrame, cols: Sequence[str], skip_absent: bool = False) -> DataFrame:
    """Keeps ``cols`` in the order given, matching names without regard to case.

    With ``skip_absent`` a listed column the frame lacks is passed over;
    otherwise it is an error.
    """
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    chosen = []
    for c in cols:
        name = by_lower.get(c.lower())
        if name is None:
            if skip_absent:
                continue
            raise ValueError(f"column {c!r} is not in {df.columns}")
        chosen.append(F.col(name).alias(c))
    return df.select(*chosen)


def conform_schema(df: DataFrame, schema: T.StructType, add_missing: bool = True,
                   strict_integers: bool = False) -> DataFrame:
    """Casts the columns of ``schema`` to their types, in schema order, and keeps
    any further columns after them.

    A schema column the frame lacks is added as a typed NULL when
    ``add_missing`` is set and left out otherwise. With ``strict_integers`` a
    fractional value cast to an integer column fails the query instead of being
    cut.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    out: list[Column] = []
    used = set()
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            if add_missing:
                out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        used.add(src.name)
        c = F.col(src.name)
        integral = isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
        fractional = isinstance(src.dataType, (T.FloatType, T.DoubleType, T.DecimalType))
        if strict_integers and integral and fractional:
            c = strict_integer(c, field.name, field.dataType.simpleString())
        else:
            c = c.cast(field.dataType)
        out.append(c.alias(field.name))
    out += [F.col(f.name) for f in df.schema.fields if f.name not in used]
    return df.select(*out)


def add_provenance(df: DataFrame, file_col: str | None = "source_file", **tags: str) -> DataFrame:
    """Stamps each row with the name of the file it was read from and constant tags.

    The file name comes from the scan's hidden ``_metadata`` column, so this
    must be applied to a frame read straight from files.
    """
    out = df
    if file_col:
        out = out.withColumn(file_col, F.col("_metadata.file_name"))
    for k, v in tags.items():
        out = out.withColumn(k, F.lit(v))
    return out


# -------------------------------------------------------------------- filters


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drops rows where any of ``cols`` is NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keeps rows whose ``col`` equals ``value`` exactly (text: case and blanks matter)."""
    return df.filter(F.col(col) == F.lit(value))


def filter_date_between(df: DataFrame, ts: str, first: dt.date, last: dt.date,
                        partition_col: str | None = None) -> DataFrame:
    """Keeps rows whose calendar date of ``ts`` lies in ``[first, last]``.

    When the table is stored partitioned by that date, pass the partition
    column too: the same test on it lets the scan skip whole partitions.
    """
    cond = F.to_date(F.col(ts)).between(F.lit(first), F.lit(last))
    if partition_col:
        cond = F.col(partition_col).between(F.lit(first), F.lit(last)) & cond
    return df.filter(cond)


def filter_time_window(df: DataFrame, start: dt.datetime, end: dt.datetime,
                       start_col: str, end_col: str | None = None) -> DataFrame:
    """Half-open run window: ``start_col >= start`` and ``end_col < end``.

    With one column both bounds apply to it. With two, a trip that spans a
    bound belongs to neither window.
    """
    end_col = end_col or start_col
    lo = wall_clock(start)
    hi = wall_clock(end)
    return df.filter((F.col(start_col) >= lo) & (F.col(end_col) < hi))


# ---------------------------------------------------------------------- joins


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``limit`` rows; reads at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def _lookup_side(dim: DataFrame, limit: int) -> DataFrame:
    return F.broadcast(dim) if is_small(dim, limit) else dim


def join_lookup_left(fact: DataFrame, dim: DataFrame, on: Column | str | list,
                     limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Adds lookup columns; fact rows without a match, NULL keys included, stay.

    A lookup proven to hold at most ``limit`` rows is broadcast, so the fact
    side is never shuffled; a larger one falls back to a shuffled join.
    """
    return fact.join(_lookup_side(dim, limit), on, "left")


def join_lookup_inner(df: DataFrame, dim: DataFrame, on: Column | str | list,
                      limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Keeps only rows that match the lookup, with the lookup's columns."""
    return df.join(_lookup_side(dim, limit), on, "inner")


def join_anti(batch: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """The batch rows whose key does not occur in the target (``WHEN NOT MATCHED``).

    Both sides are large, so no broadcast is forced; only the key columns of
    the target are read.
    """
    return batch.join(target.select(*key).distinct(), list(key), "left_anti")


# --------------------------------------------------------------- aggregation


def count_rows(df: DataFrame, where: Column | None = None, name: str = "count") -> DataFrame:
    """One row: the number of rows, optionally of those matching ``where``."""
    src = df if where is None else df.filter(where)
    return src.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def count_distinct(df: DataFrame, distinct_col: str, count_col: str | None = None,
                   names: Sequence[str] = ("distinct_count", "non_null_count")) -> DataFrame:
    """Exact count of distinct non-NULL values, optionally beside a non-NULL count, in one pass."""
    aggs = [F.count_distinct(F.col(distinct_col)).cast("bigint").alias(names[0])]
    if count_col:
        aggs.append(F.count(F.col(count_col)).cast("bigint").alias(names[1]))
    return df.agg(*aggs)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is a value of its own."""
    return df.select(*cols).distinct()


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL keys form a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def summarize_by(df: DataFrame, keys: Sequence[Column | str], count_name: str | None = "count",
                 sums: Mapping[str, str] | None = None, avgs: Mapping[str, str] | None = None) -> DataFrame:
    """Count, sums and averages per group; NULL keys form a group.

    ``sums`` and ``avgs`` map output names to input columns. Sums and averages
    ignore NULLs and are NULL for a group with no value.
    """
    aggs: list[Column] = []
    if count_name:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias(count_name))
    for out, src in (sums or {}).items():
        aggs.append(F.sum(F.col(src)).alias(out))
    for out, src in (avgs or {}).items():
        aggs.append(F.avg(F.col(src)).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def avg_rounded_by(df: DataFrame, key: str, value: Column | str, scale: int = 2,
                   name: str = "avg_value") -> DataFrame:
    """Mean of ``value`` per ``key`` on exact decimals, rounded half away from zero."""
    v = _col(value).cast("decimal(38,9)")
    return df.groupBy(key).agg(F.round(F.avg(v), scale).cast("double").alias(name))


def max_value(df: DataFrame, expr: Column, name: str = "max_value") -> DataFrame:
    """One row: the largest value of ``expr``; NULLs are ignored."""
    return df.agg(F.max(expr).alias(name))


# ---------------------------------------------------------------- first row


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] | None = None,
                 rarely_repeated: bool = False) -> DataFrame:
    """Keeps one whole row per key; NULL keys compare equal.

    The survivor is the least row under ``order_by``, by default all other
    columns in frame order, ascending, NULLs last, so the choice does not
    depend on input order or partitioning. Spark turns ``row_number() = 1``
    into a group limit that also runs before the shuffle. Where keys are
    ``rarely_repeated``, that limit would sort all rows to drop next to none, so the
    first row is found as the one that none precedes, with a single sort.
    """
    if order_by is None:
        order_by = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    else:
        order_by = [_col(c) for c in order_by]
    if not order_by:
        order_by = [F.lit(1)]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    rn = "__row_in_key"
    if rarely_repeated:
        return df.withColumn(rn, F.lag(F.lit(1)).over(w)).filter(F.col(rn).isNull()).drop(rn)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


# -------------------------------------------------------- order, limit, sets


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Full sort by ``keys``; give NULL placement on the columns themselves."""
    return df.orderBy(*[_col(k) for k in keys])


def bottom_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the smallest ``measure``, ties broken by the smaller ``key``."""
    return df.orderBy(F.col(measure).asc(), F.col(key).asc()).limit(k)


def preview_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, each at most as often as it occurs."""
    return df.limit(n)


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """``UNION ALL`` by name of frames with equal columns, each tagged with its key."""
    out = None
    for tag, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("union_tagged needs at least one frame")
    return out


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stacks frames matched by column name; a column a frame lacks is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
