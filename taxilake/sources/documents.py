"""JSON documents that hold an array of records.

Each body is parsed once on the executors; every record is kept as a
``map<string,string>`` so that an absent key (not in the map) stays
distinguishable from an explicit JSON null (in the map with a NULL value).
Numbers keep their text as written, which Spark's own JSON reader would change
(1e2 to 100.0). Bodies that are not valid JSON, also for text after their end,
yield no records.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import decimal_text_to_double

ABSENT = "N/A"
# Characters of JSON text whose records a worker holds at once.
_PARSED_AT_ONCE = 1 << 20

# Bodies are parsed in Python workers; executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number(str):
    """A number's text as written."""


def _refuse(constant: str) -> None:
    raise ValueError(f"not JSON: {constant}")


def _clean(text: str) -> str:
    """The text with each half of a broken surrogate pair, which UTF-8 cannot hold, replaced by U+FFFD."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _elements(body: str | None, field: str) -> list | None:
    """The elements of the array ``field``; None if the body is not valid JSON or has no such array."""
    try:
        doc = json.loads(body or "", parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    found = doc.get(field) if isinstance(doc, dict) else None
    return found if isinstance(found, list) else None


def _record_maps(body: str | None, field: str) -> list:
    """The elements of the array ``field`` as lists of (key, value text); None for one that is no object."""

    def text(value: object) -> str | None:
        if value is None:
            return None
        return _clean(value) if isinstance(value, str) else _clean(json.dumps(value, ensure_ascii=False))

    try:
        return [list({_clean(k): text(v) for k, v in r.items()}.items()) if isinstance(r, dict) else None for r in _elements(body, field) or []]
    except RecursionError:  # nested values become text again, which goes less deep than reading them
        return []


def record_batches(batches: Iterable[pa.RecordBatch], field: str) -> Iterator[pa.RecordBatch]:
    """One row per record of the JSON bodies in the last column, after the other columns.

    Records are handed on after every megabyte of text, so memory does not grow with the
    number of documents in a batch.
    """
    for batch in batches:
        *kept, bodies = batch.columns
        rows, positions, found, size = [], [], [], 0
        for row, value in enumerate(bodies):
            body = value.as_py()
            records = _record_maps(body, field)
            rows += [row] * len(records)
            positions += range(len(records))
            found += records
            size += len(body or "")
            if size >= _PARSED_AT_ONCE or row == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(rows, pa.int64())) for c in kept), pa.array(positions, pa.int32()),
                     pa.array(found, pa.map_(pa.string(), pa.string()))],
                    names=[*batch.schema.names[:-1], "position", "record"])
                rows, positions, found, size = [], [], [], 0


def explode_records(docs: DataFrame, field: str = "products", id_col: str = "doc_id",
                    body_col: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the array ``field`` of each JSON body.

    Columns: the document id, further document columns to ``keep``, ``position``
    (0-based) and ``record``, the element as a map from key to value text. Of a
    repeated key the last value counts. A body nested deeper than the parser
    goes (thousands of levels) counts as not valid.
    """
    kept = docs.select(F.col(id_col), *keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("position", T.IntegerType()),
                           T.StructField("record", T.MapType(T.StringType(), T.StringType()))])
    bodies = docs.select(F.col(id_col), *keep, F.col(body_col).alias("__body"))
    return bodies.mapInArrow(lambda batches: record_batches(batches, field), schema)


def record_key_types(docs: DataFrame, field: str = "products", body_col: str = "body", keep: Sequence[str] = ()) -> DataFrame:
    """Which keys the records in each JSON body have, with the JSON type of their values.

    One row per document, ``key_name`` and ``value_type`` (string, number, boolean,
    null, array or object); ``records`` counts the document's records that have the key with such
    a value. Keys inside nested values are not listed.
    """

    def name(value: object) -> str:
        for kind, label in ((type(None), "null"), (bool, "boolean"), (_Number, "number"), (str, "string"), (list, "array")):
            if isinstance(value, kind):
                return label
        return "object"

    def types(body: str | None) -> list:
        found = Counter((_clean(k), name(v)) for r in _elements(body, field) or [] if isinstance(r, dict) for k, v in r.items())
        return [(*pair, n) for pair, n in found.items()]

    parse = F.udf(types, "array<struct<key_name:string,value_type:string,records:bigint>>", useArrow=True)
    return docs.select(*keep, F.inline(parse(F.col(body_col))))


def scan_json_records(spark: SparkSession, paths: Sequence[str] | str, field: str = "products") -> DataFrame:
    """Reads whole-file JSON documents and turns the array ``field`` into one row per element."""
    docs = spark.read.json(paths, multiLine=True, primitivesAsString=True)
    return docs.selectExpr(f"inline(`{field}`)")


def record_value(key: str, record: str = "record") -> Column:
    """The text of ``key`` in a record map; NULL when absent or JSON null."""
    return F.col(record).getItem(key)


def product_columns(records: DataFrame, id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """Typed product records: id, title, brand (text as written), price and category.

    A price given as a quoted decimal reads as that number; other text gives
    NULL. Unknown keys such as ``tags`` are ignored.
    """
    return records.select(
        F.col(id_col).cast("bigint").alias(id_col),
        F.col("position").cast("int").alias("position"),
        record_value("id").try_cast("bigint").alias("id"),
        record_value("title").alias("title"),
        record_value("brand").alias("brand"),
        decimal_text_to_double(record_value("price")).alias("price"),
        record_value("category").alias("category"),
        *keep,
    )


def project_with_default(records: DataFrame, keys: Sequence[str], default: str = ABSENT,
                         keep: Sequence[str] = ("doc_id", "position")) -> DataFrame:
    """Keeps a run-time list of keys from each record.

    An absent key gives ``default``; an explicit null stays NULL; a value is
    its text as written (strings unquoted, case and blanks kept).
    """
    cols = [F.col(c) for c in keep]
    for k in keys:
        cols.append(F.when(F.map_contains_key(F.col("record"), F.lit(k)), record_value(k))
                    .otherwise(F.lit(default)).alias(k))
    return records.select(*cols)


def avg_price_by_group(projected: DataFrame, group_col: str = "brand", price_col: str = "price",
                       name: str = "avg_price", scale: int = 2) -> DataFrame:
    """Mean of the prices that read as decimals per exact group text, rounded
    half away from zero on the exact decimal values; highest first, NULL last.
    A group with a price beyond 12 decimals or 15 digits is averaged in doubles.
    """
    number = decimal_text_to_double(price_col)
    exact = F.when(number.isNotNull(), F.col(price_col).try_cast("decimal(38,12)"))
    fits = F.every(F.coalesce((exact.cast("double") == number) & (F.abs(number) < 1e15), number.isNull()))
    mean = F.when(fits, F.round(F.try_avg(exact), scale).cast("double")).otherwise(F.round(F.avg(number), scale))
    return projected.groupBy(group_col).agg(mean.alias(name)).orderBy(F.col(name).desc_nulls_last())
