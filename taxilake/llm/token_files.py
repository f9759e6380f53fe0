"""Token ids in compact files: range asymmetric numeral coding of interleaved blocks.

Documents are stored in order of their ids. A file row is a segment of a few
million tokens: one frequency table, shared by its blocks, and blocks that decode
on their own. In a block, neighbouring tokens go to different coders, so that all
advance together; saved states in between let a reader start at several places at
once. Every block carries a checksum of its tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.llm.tokens import Encoder, tokenizer_spec

#: Frequencies of a table add up to 2^BITS.
BITS = 20
LANES = 1024
#: Steps of all coders between saved states, and steps of a block.
SAVED, STEPS = 256, 1024
SEGMENT_TOKENS = 4 << 20

_LEAST = np.uint64(1 << 31)
_WORD, _MASK = np.uint64(32), np.uint64((1 << BITS) - 1)

BLOCKS = "array<struct<n_tokens: long, words: binary, states: binary, places: array<long>, crc32: long>>"
SEGMENT = f"shard long, segment long, doc_ids array<long>, lengths array<long>, symbols binary, frequencies binary, blocks {BLOCKS}"
_BLOCK_TYPE = pa.list_(pa.struct([("n_tokens", pa.int64()), ("words", pa.binary()), ("states", pa.binary()), ("places", pa.list_(pa.int64())), ("crc32", pa.int64())]))


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, each at least 1, adding up to 2^BITS."""
    symbols, counts = np.unique(ids, return_counts=True)
    shared = np.cumsum(counts) * ((1 << BITS) - len(symbols)) // max(1, len(ids)) + np.arange(1, len(symbols) + 1)
    return symbols, np.diff(shared, prepend=0)


def encode_block(ranks: np.ndarray, frequencies: np.ndarray) -> tuple[bytes, bytes, list[int]]:
    """(words, states, places) for up to STEPS * LANES tokens, given as ranks in the table."""
    steps = -(-len(ranks) // LANES)
    ranks = np.concatenate([ranks, np.zeros(steps * LANES - len(ranks), ranks.dtype)]).reshape(steps, LANES)
    frequency = frequencies.astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    x = np.full(LANES, _LEAST)
    words, states, counts = [], [], np.zeros(steps + 1, np.int64)
    for t in range(steps - 1, -1, -1):
        f = frequency[ranks[t]]
        full = x >= f << np.uint64(63 - BITS)
        words.append(x[full].astype(np.uint32))
        counts[t + 1] = len(words[-1])
        x = np.where(full, x >> _WORD, x)
        whole, rest = np.divmod(x, f)
        x = (whole << np.uint64(BITS)) + rest + start[ranks[t]]
        if t % SAVED == 0:
            states.append(x)
    places = np.cumsum(counts)[np.arange(0, steps, SAVED)]
    return np.concatenate(words[::-1]).astype("<u4").tobytes(), np.stack(states[::-1]).astype("<u8").tobytes(), places.tolist()


def decode_block(block: dict, symbols: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """The block's token ids; all saved states advance together. Raises ValueError if the checksum differs."""
    frequency = frequencies.astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    rank_of = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequencies)
    words = np.append(np.frombuffer(block["words"], "<u4"), np.zeros(LANES, np.uint32)).astype(np.uint64)
    x = np.frombuffer(block["states"], "<u8").reshape(-1, LANES).astype(np.uint64)
    place = np.array(block["places"], np.int64)
    steps = -(-block["n_tokens"] // LANES)
    out = np.zeros((len(x), SAVED, LANES), np.uint32)
    for t in range(min(SAVED, steps)):
        live = len(x) if (len(x) - 1) * SAVED + t < steps else len(x) - 1
        x, place = x[:live], place[:live]
        slot = x & _MASK
        rank = rank_of[slot]
        out[:live, t] = rank
        x = frequency[rank] * (x >> np.uint64(BITS)) + slot - start[rank]
        low = x < _LEAST
        taken = np.cumsum(low, 1)
        x = np.where(low, x << _WORD | words[np.minimum(place[:, None] + taken - 1, len(words) - 1)], x)
        place = place + taken[:, -1]
    ids = symbols[out.reshape(-1)[: block["n_tokens"]]]
    if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
        raise ValueError("a block of token ids does not match its checksum")
    return ids


def _segment(shard: int, number: int, docs: list, lengths: list[int], ids: np.ndarray) -> pa.RecordBatch:
    symbols, frequencies = frequency_table(ids)
    rank = np.zeros(int(symbols[-1]) + 1, np.uint32)
    rank[symbols] = np.arange(len(symbols))
    blocks = []
    for at in range(0, len(ids), STEPS * LANES):
        part = ids[at : at + STEPS * LANES]
        words, states, places = encode_block(rank[part], frequencies)
        blocks.append({"n_tokens": len(part), "words": words, "states": states, "places": places, "crc32": zlib.crc32(part.astype("<u4").tobytes())})
    columns = [[shard], [number], [docs], [lengths], [symbols.astype("<u4").tobytes()], [frequencies.astype("<u4").tobytes()]]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, t) for c, t in zip(columns, types, strict=True)), pa.array([blocks], _BLOCK_TYPE)],
        ["shard", "segment", "doc_ids", "lengths", "symbols", "frequencies", "blocks"],
    )


def _write(spec, end_id: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = Encoder(spec.value), TaskContext.get().partitionId(), 0
        docs, lengths, parts, held = [], [], [], 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, ids, ends in encoder.encode(batch.column(1)):
                docs += names[row : row + len(ends) - 1]
                lengths += (np.diff(ends) + 1).tolist()
                parts.append(np.insert(ids, ends[1:], np.uint32(end_id)))
                held += len(parts[-1])
                if held >= SEGMENT_TOKENS:
                    yield _segment(shard, number, docs, lengths, np.concatenate(parts))
                    docs, lengths, parts, held, number = [], [], [], 0, number + 1
        if docs:
            yield _segment(shard, number, docs, lengths, np.concatenate(parts))

    return write


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of all texts, each ended by ``end_id``, in ascending doc_id order (NULL first).

    A NULL text has no ids but the end. ``path`` must not exist.
    """
    spec = tokenizer_spec(docs.sparkSession, tokenizer)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_write(spec, end_id), SEGMENT).write.parquet(path)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            s = {n: batch.column(n)[row].as_py() for n in batch.schema.names}
            symbols, frequencies = np.frombuffer(s["symbols"], "<u4"), np.frombuffer(s["frequencies"], "<u4")
            ids = np.concatenate([decode_block(b, symbols, frequencies) for b in s["blocks"]]).astype("<u4")
            ends = np.cumsum([0, *s["lengths"]])
            n = len(s["doc_ids"])
            columns = [pa.array([s[k]] * n, pa.int64()) for k in ("shard", "segment")]
            columns += [pa.array(s["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(s["lengths"], pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], ["shard", "segment", "doc_id", "local", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents; ``start`` counts the ids of all documents before."""
    files = spark.read.schema(SEGMENT).parquet(path)
    sizes = files.select("shard", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    docs = files.mapInArrow(_read, "shard long, segment long, doc_id long, local long, n_tokens long, ids binary")
    joined = docs.join(F.broadcast(sizes.select("shard", "segment", before.alias("before"))), ["shard", "segment"])
    return joined.select("doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens", "ids")
