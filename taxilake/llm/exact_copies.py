"""Exact copies among documents, found by a stream that remembers every text it has seen.

A first stream reads new files and notes a digest of each text without its
blanks. A second one keeps state per digest on the executors' disks, for ever:
how many documents have it, which of them stays, and in which file and row that
one lies. Nothing else of a text is kept. At the end of a run, the texts whose digests
met are read again and compared byte by byte, so that a digest shared by
different texts separates them. A later run reads only files that are new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.storage import stored

#: Characters that do not tell texts apart: space and the control characters tab to return.
BLANKS = b" \t\n\v\f\r"

SEEN = "doc_id long, n_chars long, key binary, sha256 binary, file string, row long"
# The document that stays comes first: most characters, then smallest id.
_BEST = "struct<shortness:bigint,doc_id:bigint,file:string,row:bigint>"
GROUPS = f"key binary, members long, best {_BEST}, batch long"
# State lives on the executors' disks, takes no space in advance, and saves only what changed.
_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _squeezed(column: pa.Array) -> Iterator[bytes]:
    """Every text's bytes without blanks; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1].tolist() if len(column) else [0]
    data = memoryview(data) if data is not None else memoryview(b"")
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield bytes(data[a:b]).translate(None, BLANKS)


def _digests(key_bytes: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(t).digest() for t in _squeezed(batch.column("text"))]
            columns = {name: batch.column(name) for name in ("doc_id", "n_chars", "file", "row")}
            columns |= {"key": pa.array([d[:key_bytes] for d in found], pa.binary()), "sha256": pa.array(found, pa.binary())}
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in ("doc_id", "n_chars", "key", "sha256", "file", "row")})

    return run


def _whole_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(_squeezed(batch.column("text")), pa.large_binary()).cast(pa.binary())], [*batch.schema.names[:-1], "text"])


def _located(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), "text")


def _run(stream, checkpoint: str) -> None:
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def remember_texts(spark: SparkSession, source: str, folder: str, key_bytes: int = 16, batch_bytes: int | None = None) -> None:
    """Takes the files of ``source`` that are new into the state below ``folder``.

    Copies are counted in each task before the shuffle, so a text that very many
    documents share costs one row per task. ``batch_bytes`` of digests, by
    default a megabyte per core, are merged into the state at a time.
    """
    texts = spark.readStream.schema("doc_id long, text string").parquet(source)
    seen = _located(texts).mapInArrow(_digests(key_bytes), SEEN)
    _run(seen.writeStream.format("parquet").option("path", f"{folder}/seen"), f"{folder}/seen-progress")

    batch_bytes = batch_bytes or spark.sparkContext.defaultParallelism << 20
    digests = spark.readStream.schema(SEEN).option("maxBytesPerTrigger", str(batch_bytes)).parquet(f"{folder}/seen")
    best = F.struct((-F.col("n_chars")).alias("shortness"), "doc_id", "file", "row")
    state = digests.groupBy("key").agg(F.count("*").alias("members"), F.min(best).alias("best"))

    def changed(groups: DataFrame, batch: int) -> None:
        groups.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in _STORE}
    try:
        for name, value in _STORE.items():
            spark.conf.set(name, value)
        _run(state.writeStream.outputMode("update").foreachBatch(changed), f"{folder}/groups-progress")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _met(spark: SparkSession, source: str, seen: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, n_chars, file, row, key, text) of the documents whose digest others share; texts without blanks."""
    places = seen.join(groups.where("members > 1").select("key"), "key").select("file", "row", "key")
    texts = _located(spark.read.schema("doc_id long, text string").parquet(source))
    found = texts.join(places, ["file", "row"]).select("doc_id", "n_chars", "file", "row", "key", "text")
    return found.mapInArrow(_whole_texts, "doc_id long, n_chars long, file string, row long, key binary, text binary")


def exact_copies(spark: SparkSession, source: str, folder: str, key_bytes: int = 16, batch_bytes: int | None = None) -> DataFrame:
    """Every document's group of equal texts, and which of them stays.

    ``source`` is a path pattern of Parquet files with ``doc_id`` and ``text``;
    ``folder`` keeps the state from run to run. Texts are equal if they are the same
    without spaces, tabs and line ends. The one with the most characters stays, then the
    smallest id. Returns doc_id, keep_id, group_size, kept, text_sha256 (of the text without
    blanks), and the file and row where the text that stays lies.

    NULL counts as empty, and all empty texts are equal. Rows that repeat an id
    are documents of their own. Other columns are not read. No rows give none.
    ``key_bytes`` of a digest are remembered; the comparison makes up for short ones.
    """
    remember_texts(spark, source, folder, key_bytes, batch_bytes)
    seen = spark.read.schema(SEEN).parquet(f"{folder}/seen")
    changes = spark.read.schema(GROUPS).option("basePath", f"{folder}/groups").parquet(f"{folder}/groups")
    latest = F.max_by(F.struct("members", "best"), "batch").alias("now")
    groups = stored(changes.groupBy("key").agg(latest).select("key", "now.*"), "text-groups")

    # Spark's grouping compares all bytes of the texts, first within each task.
    met = _met(spark, source, seen, groups)
    mixed = stored(met.select("key", "text").distinct().groupBy("key").count().where("count > 1").select("key"), "mixed-digests")
    every = seen.join(groups, "key")
    if not mixed.isEmpty():
        best = F.struct((-F.col("n_chars")).alias("shortness"), "doc_id", "file", "row")
        apart = met.join(mixed, "key", "left_semi")
        own = apart.groupBy("key", "text").agg(F.count("*").alias("own_members"), F.min(best).alias("own_best"))
        own = apart.join(own, ["key", "text"]).select("file", "row", "own_members", "own_best")
        every = every.join(own, ["file", "row"], "left").withColumns({"members": F.coalesce("own_members", "members"), "best": F.coalesce("own_best", "best")})
    return every.select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("members").alias("group_size"),
        ((F.col("file") == F.col("best.file")) & (F.col("row") == F.col("best.row"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"), F.col("best.file").alias("keep_file"), F.col("best.row").alias("keep_row"))
