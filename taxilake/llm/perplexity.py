"""Quality filter: perplexity under a Kneser-Ney model of the word pairs in trusted text.

The model knows every word and word pair of the trusted texts, so it grows with
them and is never held in one place. What a text costs is a sum over its words and
word pairs: a word's own cost, and what is saved if the pair with the word before
is known. Words and pairs of both sides are dealt out by their hashes, counted per
text before, and each task looks up its share.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.batches import key_groups
from taxilake.llm.storage import stored, stored_meanwhile
from taxilake.llm.texts import mix, text_slices, word_hashes, word_spans

#: Texts are looked up in groups of at most 2^TEXT_BITS; a word or pair is known by the other bits of 60.
TEXT_BITS, HASH_BITS = 12, 48
GROUP_BYTES = 4 << 20
#: Words and pairs of the model that one task holds.
SHARD_ENTRIES = 4_000_000
#: Parts of the texts that are looked up one after another, so that only one part's words and pairs lie on disk.
ROUNDS = 5

_PACKED = "shard int, part long, hashes binary, numbers binary, docs binary, words binary, repeats binary"
_NAMES = [x.split()[0] for x in _PACKED.split(", ")]
_TYPES = [pa.int32(), pa.int64(), *[pa.binary()] * 5]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with a 0 before, between and after texts, and the place of the 0 before each text."""
    starts, ends, first = word_spans(data, offsets)
    places = first + np.arange(len(first))
    hashes = np.zeros(len(starts) + len(first), np.uint64)
    held = np.ones(len(hashes), bool)
    held[places] = False
    hashes[held] = word_hashes(data, starts, ends)
    return hashes, places


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(mix(a + np.uint64(1)) + b)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, n): how often the word b follows a, per group of texts."""
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            words, _ = _words(data, offsets)
            a, b = words[:-1], words[1:]
            _, at, n = np.unique(_pair(a, b), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(a[at].view(np.int64)), pa.array(b[at].view(np.int64)), pa.array(n)], ["a", "b", "n"])


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes off a count ``n``, by how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    steps = [k - (k + 1) * y * b / a if a and b else 0.5 * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    d1, d2, d3 = (min(max(d, 0.1), k - 0.1) for k, d in enumerate(steps, 1))
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def train(texts: DataFrame) -> tuple[DataFrame, float, float, int] | None:
    """(entries, cost of an unknown word, spread of costs, number of entries) from a one-column table of trusted texts.

    ``entries`` (a, b, cost) are words, with ``b`` NULL, and pairs. Added up over a
    text, with the cost of an unknown word for each word and for the text's end,
    they give its negative log probability. None if there is no word.
    """
    pairs = stored(texts.mapInArrow(_count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")), "word-pairs")
    discount = _discount(pairs)
    before = pairs.groupBy("a").agg(F.sum(discount).alias("spare"), F.sum("n").alias("total"))
    after = pairs.groupBy(F.col("b").alias("a")).agg(F.count("*").alias("n"))
    words = stored(after.join(before, "a"), "words")
    kinds, known, spare = words.agg(F.sum("n"), F.count("*"), F.sum(_discount(words))).first()
    if known < 2:
        return None
    unknown = spare / kinds / (known + 1)
    words = words.withColumn("p", (F.col("n") - _discount(words)) / kinds + unknown)
    cost = -F.log("p")
    mean, square = words.agg(*(F.sum(F.col("total") * c) / F.sum("total") for c in (cost, cost * cost))).first()
    pairs = pairs.withColumn("seen", F.col("n") - discount).drop("n").join(words.select("a", "spare"), "a").join(words.select(F.col("a").alias("b"), "p"), "b")
    saved = pairs.select("a", "b", (-F.log1p(F.col("seen") / (F.col("spare") * F.col("p")))).alias("cost"))
    single = words.select("a", F.lit(None).cast("long").alias("b"), (cost - F.log(F.col("spare") / F.col("total")) + math.log(unknown)).alias("cost"))
    return single.unionByName(saved), -math.log(unknown), math.sqrt(max(0.0, square - mean**2)), known + kinds


def _shards(hashes: np.ndarray, count: int) -> np.ndarray:
    """Where the share of each of ``count`` tasks begins in sorted hashes, and the end."""
    return np.searchsorted(hashes, np.array([(k << HASH_BITS) // count for k in range(count)] + [1 << HASH_BITS], np.uint64))


def _packed(numbers: np.ndarray) -> bytes:
    """Sorted numbers as steps, with equal places of all numbers side by side, which compresses well."""
    return np.diff(numbers, prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=np.uint64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)


def _pack_model(count: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(k).fill_null(0).to_numpy().view(np.uint64) for k in (0, 1))
            single = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            hashes = np.where(single, mix(a), _pair(a, b)) >> np.uint64(64 - HASH_BITS)
            order = np.argsort(hashes)
            hashes, costs = hashes[order], batch.column(2).to_numpy()[order].astype("<f4")
            cuts = _shards(hashes, count)
            rows = [(k, -1, _packed(hashes[i:j]), costs[i:j].tobytes(), None, None, None) for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if i < j]
            if rows:
                yield _batch(rows)

    return pack


def _pack_texts(count: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per group of texts and task: hashes with the text's place in the group, and how often the text has them."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, bits = TaskContext.get().partitionId() << 32, np.uint64(TEXT_BITS)
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for top in range(0, batch.num_rows, 1 << TEXT_BITS):
                for row, data, offsets in text_slices(batch.column(1).slice(top, 1 << TEXT_BITS), GROUP_BYTES):
                    words, places = _words(data, offsets)
                    text = np.repeat(np.arange(len(places) - 1, dtype=np.uint64), np.diff(places))
                    found = []
                    for hashes in (mix(words[:-1]), _pair(words[:-1], words[1:])):
                        found.append(np.unique(hashes >> np.uint64(64 - HASH_BITS) << bits | text, return_counts=True))
                    # A pair that comes n times in a text costs log n more each time.
                    pairs, n = found[1]
                    repeats = np.bincount((pairs & np.uint64((1 << TEXT_BITS) - 1)).astype(np.int64), n * np.log(n), len(places) - 1)
                    both, n = (np.concatenate(x) for x in zip(*found, strict=True))
                    order = np.argsort(both, kind="stable")
                    both, n = both[order], n[order].astype("<u4")
                    cuts = _shards(both >> bits, count)
                    about = (keys[top + row :][: len(places) - 1].astype("<i8").tobytes(), np.diff(places).astype("<i8").tobytes(), repeats.astype("<f8").tobytes())
                    yield _batch([(k, part, _packed(both[i:j]), n[i:j].tobytes(), *(about if k == 0 else [None] * 3)) for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if i < j or k == 0])
                    part += 1

    return pack


def _look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group of texts, what this task's share of the model adds to each text; the model's rows come first."""
    shard, held, known, costs = None, [], np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        rows = []
        for k, part, hashes, numbers, *about in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if k != shard:
                shard, held, known, costs = k, [], np.zeros(0, np.uint64), np.zeros(0)
            if part < 0:
                held.append((_unpacked(hashes), np.frombuffer(numbers, "<f4")))
                continue
            if held:
                known, costs = (np.concatenate(x) for x in zip(*held, strict=True))
                order = np.argsort(known, kind="stable")
                known, costs, held = known[order], costs[order].astype(float), []
            both = _unpacked(hashes)
            wanted, text = both >> np.uint64(TEXT_BITS), (both & np.uint64((1 << TEXT_BITS) - 1)).astype(np.int64)
            sums = np.zeros(0)
            if len(known) and len(both):
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                sums = np.bincount(text, np.where(known[at] == wanted, costs[at], 0) * np.frombuffer(numbers, "<u4"))
            rows.append((k, part, None, sums.astype("<f4").tobytes(), *about))
        if rows:
            yield _batch(rows)


def _add_up(unknown: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in key_groups(batches, "part"):
            about = next(r for r in rows.select(["docs", "words", "repeats"]).to_pylist() if r["docs"] is not None)
            words, total = np.frombuffer(about["words"], "<i8"), np.frombuffer(about["repeats"], "<f8").copy()
            total += unknown * words
            for sums in rows["numbers"].to_pylist():
                sums = np.frombuffer(sums, "<f4")
                total[: len(sums)] += sums
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(about["docs"], "<i8")), pa.array(words - 1), pa.array(np.where(words > 1, total / words, 0))], ["row_key", "n_words", "cost"])

    return add


def costs(texts: DataFrame, entries: DataFrame, unknown: float, size: int) -> DataFrame:
    """(row_key, n_words, cost) per ``row_key`` of ``texts`` (row_key, text): the mean cost of a word, 0 without words."""
    count = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_ENTRIES))
    model = stored(entries.mapInArrow(_pack_model(count), _PACKED), "model")
    found = []
    for k in range(ROUNDS):
        part = texts.where(F.pmod("row_key", F.lit(ROUNDS)) == k).mapInArrow(_pack_texts(count), _PACKED)
        sums = model.unionByName(part).repartitionById(count, F.col("shard")).sortWithinPartitions("shard", "part").mapInArrow(_look_up, _PACKED)
        added = sums.repartition("part").sortWithinPartitions("part").mapInArrow(_add_up(unknown), "row_key long, n_words long, cost double")
        found.append(stored(added.dropDuplicates(["row_key"]), "text-costs"))
    return reduce(DataFrame.unionByName, found)


def _places(docs: DataFrame) -> list[str]:
    return [f"doc_{k}" for k in range(len(docs.columns))]


def _judged(docs: DataFrame, labels: DataFrame, quantile: float, slack: float) -> DataFrame:
    """All columns of ``docs``, named by their places so that no name can clash, with perplexity, limit and accepted."""
    trusted = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    # A merge join at every size: one shuffle of the texts, and no copy of all trusted ids in every task.
    texts = docs.where(half == 0).select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left_semi").select("text")
    with stored_meanwhile(texts, "trusted-texts") as texts:
        model = train(texts)
    if model is None:
        return docs.toDF(*_places(docs)).select("*", F.lit(1.0).alias("perplexity"), F.lit(None).cast("double").alias("limit"), F.lit(True).alias("accepted"))
    entries, unknown, spread, size = model
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    found = costs(docs.select(row_key, "text"), entries, unknown, size)
    found = found.select("row_key", F.exp("cost").alias("perplexity"), F.exp(F.col("cost") - 3 * spread / F.sqrt(F.greatest("n_words", F.lit(1)))).alias("least_perplexity"))
    held = docs.where(half == 1).select("doc_id", "lang", row_key).join(trusted, "doc_id", "left_semi").join(found, "row_key")
    held = stored(held.select("lang", "least_perplexity"), "trusted-scores")
    limit = (F.percentile_approx("least_perplexity", quantile, 10_000) * slack).alias("own_limit")
    overall = held.agg(limit).first()[0]
    limits = held.where("lang is not null").groupBy(F.col("lang").alias("limit_lang")).agg(limit)
    out = docs.select("*", "lang", row_key).toDF(*_places(docs), "own_lang", "row_key")
    out = out.join(found, "row_key").join(limits, F.col("own_lang") == F.col("limit_lang"), "left")
    out = out.withColumn("limit", F.coalesce("own_limit", F.lit(overall).cast("double")))
    accepted = F.coalesce((F.col("perplexity") <= 1) | (F.col("least_perplexity") <= F.col("limit")), F.lit(True))
    return out.select(*_places(docs), "perplexity", "limit", accepted.alias("accepted"))


def quality_scores(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """All columns of ``docs`` (doc_id, text, lang, ...) with perplexity, limit and accepted.

    Trusted documents are those labelled quality 1 and toxic 0. Half of them
    train the model; the other half sets each language's limit: the ``quantile``
    of their perplexity per word times ``slack``. Word pairs that a text repeats
    raise its perplexity. A document is rejected if even the lower bound of its
    perplexity, for a text this short, lies above the limit. A language without
    trusted documents, or none, takes the limit over all languages. Texts without
    words have perplexity 1 and are accepted, as is everything if nothing is trusted.
    Columns of ``docs`` named like the three results are replaced. Repeated rows are
    judged alike, and texts of any length as a whole; an empty table stays empty.
    """
    docs = docs.drop("perplexity", "limit", "accepted")
    return _judged(docs, labels, quantile, slack).toDF(*docs.columns, "perplexity", "limit", "accepted")


def accepted_documents(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """The documents that ``quality_scores`` accepts, with exactly their own columns."""
    return _judged(docs, labels, quantile, slack).where("accepted").select(*_places(docs)).toDF(*docs.columns)
