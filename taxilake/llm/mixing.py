"""Mixing sources to target weights, in blocks of words drawn without replacement.

The texts of a source, in order of their ids, form one stream of words, cut into
blocks of fixed length. Each output shard draws how many blocks it takes from
every source; a block's place in the draw is mapped to a block of the source by a
pseudorandom permutation, and blocks are joined by their index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.storage import stored
from taxilake.llm.texts import mix, text_slices, word_spans

WORD = r"[^\x20\x09-\x0D]+"


def _key() -> Column:
    """Finds a piece's document again, also if rows repeat an id or have none."""
    return F.xxhash64("doc_id", "text")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; any excess is shared again by weight."""
    targets = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free:
        left = total - sum(t for i, t in enumerate(targets) if i not in free)
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else left * weights[i] / weight
        free -= full or free
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to size - 1: a Feistel network over pairs of half words, repeated while outside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 8 + turn) & 0xFFFFFFFFFFFF)) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = out >= size
    return out.astype(np.int64)


def _draw(counts: np.ndarray, size: int, draw: np.random.Generator) -> np.ndarray:
    """How many of ``size`` slots drawn without replacement fall to each source."""
    taken, rest, left = np.zeros_like(counts), int(counts.sum()), size
    for i, n in enumerate(counts):
        others = rest - int(n)
        if rest < 10**9:
            taken[i] = draw.hypergeometric(n, others, left) if n and left else 0
        else:  # beyond the generator's range the normal approximation is exact to a slot in millions
            share = n / rest
            near = draw.normal(left * share, math.sqrt(left * share * (1 - share) * (rest - left) / rest))
            taken[i] = min(max(round(near), 0, left - others), n, left)
        rest, left = others, left - int(taken[i])
    return taken


def shard_counts(counts: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(blocks drawn by earlier shards, blocks drawn by this one), per source.

    Draws are multinomial, given that all shards together take ``counts``. They
    split the shards in halves again and again, so each shard finds its own draw
    in a few steps and all agree.
    """
    low, high, before = 0, shards, np.zeros_like(counts)
    while high - low > 1:
        middle = (low + high) // 2
        size = int(counts.sum()) * (middle - low) // (high - low)
        left = _draw(counts, size, np.random.default_rng([seed, low, high]))
        if shard < middle:
            high, counts = middle, left
        else:
            low, before, counts = middle, before + left, counts - left
    return before, counts


def _positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to rows sorted by source where each begins among its source's words in this partition."""
    part, source, end, number = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        starts = []
        for own, size in zip(batch.column("source_no").to_pylist(), batch.column("size").to_pylist(), strict=True):
            if own != source:
                source, end = own, 0
            starts.append(end)
            end += size
        rows = pa.array(np.arange(number, number + batch.num_rows) + (part << 34))
        number += batch.num_rows
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts, pa.int64()), pa.array([part] * batch.num_rows, pa.int64()), rows], [*batch.schema.names, "local", "part", "row"])


def _slots(sources: list[dict], block: int, shards: int, seed: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The blocks of each shard: which source and index, and how many words to take from its start."""
    slots = np.array([s["slots"] for s in sources], np.int64)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (int(x) for batch in batches for x in batch.column(0).to_pylist()):
            before, counts = shard_counts(slots, shards, shard, seed)
            for s, first, count in zip(sources, before, counts, strict=True):
                slot = np.arange(first, first + count)
                whole, blocks = s["size"] // block, -(-s["size"] // block)
                turn, place = slot // max(blocks, 1), slot % max(blocks, 1)
                index = place.copy()  # the last, shorter block keeps its place at the end of each turn
                for t in np.unique(turn):
                    own = (turn == t) & (place < whole)
                    index[own] = permuted(place[own], whole, seed * 4096 + s["source_no"] * 64 + int(t))
                words = np.clip(s["taken"] - turn * s["size"] - place * block, 0, block)
                columns = [np.full(count, shard), slot, np.full(count, s["source_no"]), index, words]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["shard", "slot", "source_no", "block", "words"])

    return fill


def mixture(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block: int = 1024, shard_blocks: int = 4096, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """(documents, pieces): what each document holds, and what the mix takes of it.

    documents: row, doc_id, size (words), source_size, target. pieces: shard, slot,
    row, doc_id, doc_key, first_word, words. Sources, by code point with NULL last, take
    ``weights`` in turn; ``share`` times all words are shared by weight, no source
    beyond ``most`` times its own. A source's pieces hold its target to the word,
    and no word is taken more than ``most`` times, rounded up. A NULL text has no
    words. Source names are listed on Spark's driver: there is one row per source.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), _key().alias("doc_key"))
    sized = stored(sized, "word-counts")
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    targets = target_sizes([totals[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], share * sum(totals.values()), most)
    sources = []
    for i, (name, target) in enumerate(zip(names, targets, strict=True)):
        size, taken = totals[name], round(target)
        turns, rest = divmod(taken, max(size, 1))
        sources.append({"source_no": i, "name": name, "size": size, "target": target, "taken": taken, "slots": turns * -(-size // block) + -(-rest // block)})
    listed = spark.createDataFrame([(s["source_no"], s["name"], s["size"], s["target"]) for s in sources], "source_no long, name string, source_size long, target double")

    placed = sized.join(F.broadcast(listed), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name")
    placed = placed.repartitionByRange("source_no", "doc_id", "size").sortWithinPartitions("source_no", "doc_id", "size")
    names = "doc_id long, doc_key long, size long, source_no long, source_size long, target double, local long, part long, row long"
    placed = stored(placed.select("doc_id", "doc_key", "size", "source_no", "source_size", "target").mapInArrow(_positions, names), "word-positions")
    parts = placed.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    earlier = parts.select("source_no", "part", F.coalesce(F.sum("words").over(so_far), F.lit(0)).alias("before"))
    first = F.col("before") + F.col("local")
    blocks = (
        placed.where("size > 0").join(earlier, ["source_no", "part"])
        .select("row", "doc_id", "doc_key", "source_no", "size", first.alias("first"), F.explode(F.sequence(F.floor(first / block), F.floor((first + F.col("size") - 1) / block))).alias("block"))
        .withColumn("at", F.greatest(F.lit(0), F.col("first") - F.col("block") * block))
        .withColumn("first_word", F.greatest(F.lit(0), F.col("block") * block - F.col("first")))
    )
    shards = max(1, -(-sum(s["slots"] for s in sources) // shard_blocks))
    slots = spark.range(shards).mapInArrow(_slots(sources, block, shards, seed), "shard long, slot long, source_no long, block long, words long")
    words = F.least(F.col("words") - F.col("at"), F.col("size") - F.col("first_word"), F.lit(block) - F.col("at"))
    # Spark cannot see how many slots a shard makes, and must not take them for a small table.
    pieces = slots.hint("merge").join(blocks, ["source_no", "block"]).select("shard", "slot", "row", "doc_id", "doc_key", "first_word", words.alias("words")).where("words > 0")
    return placed.select("row", "doc_id", "size", "source_size", "target"), pieces


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, size, source_size, target and ``taken``, the words that the mix takes, repeats counted."""
    documents, pieces = mixture(docs, **options)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def _cut(names: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per piece, listed in the last column: its words, with the blanks between, in place of the text."""
    other = [i for i, n in enumerate(names) if n not in ("text", "n_chars")]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.columns[-1].value_lengths().to_numpy()
            pieces = batch.columns[-1].flatten()
            first_word, words = pieces.field("first_word").to_numpy(), pieces.field("words").to_numpy()
            piece = 0
            for row, data, offsets in text_slices(batch.columns[names.index("text")]):
                starts, ends, first = word_spans(data, offsets)
                own = np.repeat(np.arange(len(offsets) - 1), counts[row : row + len(offsets) - 1])
                begin = first[own] + first_word[piece : piece + len(own)]
                end = begin + words[piece : piece + len(own)] - 1
                piece += len(own)
                texts = [data[a:b].tobytes().decode() for a, b in zip(starts[begin], ends[end], strict=True)]
                columns = {names[i]: batch.columns[i].take(pa.array(row + own)) for i in other}
                columns |= {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return cut


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents (the columns of ``docs``): one row per piece, its text cut to the words taken.

    ``docs`` has at least doc_id, text, source and n_chars.
    """
    _, pieces = mixture(docs, **options)
    # A text travels once with the list of its pieces, not once for each.
    taken = pieces.groupBy("row", "doc_key").agg(F.collect_list(F.struct("first_word", "words")).alias("pieces"))
    texts = docs.select(_key().alias("doc_key"), F.struct("*").alias("doc")).dropDuplicates(["doc_key"])
    joined = texts.join(taken, "doc_key").select("doc.*", "pieces").toDF(*map(str, range(len(docs.columns) + 1)))  # names may clash
    return joined.mapInArrow(_cut(docs.columns), docs.withColumn("n_chars", F.col("n_chars").cast("long")).schema)
