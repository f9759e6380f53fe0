"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, grouping.

1. Every document becomes the set of its word shingles, and the set a signature.
   Documents with equal sets are one from here on, whatever their number.
2. Signatures are cut into bands; documents that share a band form a family.
3. Within a family, full sets are compared and every pair at or above the
   similarity is a link. Large families are cut into chunks whose pairs are
   compared in different tasks; a task returns at most one link per document.
4. Groups are what the links connect.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.batches import key_groups
from taxilake.llm.graph import connected_components
from taxilake.llm.storage import stored
from taxilake.llm.texts import mix, shingle_sets

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)

#: Shingles and documents that one chunk of a large family holds, about.
CHUNK_SHINGLES, CHUNK_DOCS = 400_000, 1000
#: Shingles of a text whose part in its signature is worked out at once.
SIGNED_AT_ONCE = 4096


def superminhash(elements: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes; equal slots estimate similarity.

    Each element visits the slots in a random order of its own and offers, on its
    j-th visit, a rank between j and j + 1. A slot keeps the smallest rank. Once
    every slot holds a rank below the next visit's, no later visit can matter. Large
    sets are taken in blocks, as every element at work holds its order of all slots.
    """
    slots = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(elements), SIGNED_AT_ONCE):
        _offer(elements[start : start + SIGNED_AT_ONCE], slots)
    return slots


def _offer(elements: np.ndarray, slots: np.ndarray) -> None:
    """Lower the ranks in ``slots`` to those that these elements offer."""
    size, order = len(slots), None
    rows = np.arange(len(elements))
    steps = np.arange(1, size + 1, dtype=np.uint64) * _STEP
    for j in range(size):
        draw = mix(elements + steps[j])
        pick = j + ((draw >> np.uint64(32)) % np.uint64(size - j)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            slot = order[rows, pick]
            order[rows, pick] = order[:, j]
        np.minimum.at(slots, slot, (np.uint64(j) << np.uint64(32)) | (draw & _LOW))
        if slots.max() < np.uint64(j + 1) << np.uint64(32):
            break
        if order is None:
            order = np.tile(np.arange(size), (len(elements), 1))
            order[rows, pick] = 0


def _sketch(batches: Iterable[pa.RecordBatch], words: int, bands: int, band_size: int) -> Iterator[pa.RecordBatch]:
    salt = mix(np.arange(1, bands * band_size + 1, dtype=np.uint64) * _STEP)
    for batch in batches:
        found: list[list] = [[], [], [], []]
        for s in shingle_sets(batch.column(1), words):
            slots = mix(superminhash(s, bands * band_size) ^ salt).reshape(bands, band_size)
            found[0].append(len(s))
            found[1].append(mix(s).sum().astype(np.int64))
            found[2].append(mix(s ^ _STEP).sum().astype(np.int64))
            found[3].append(mix(slots.sum(1, dtype=np.uint64)).astype(np.int64) if len(s) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in found[:3]), pa.array(found[3], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets share at least ``percent`` of their union, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows, columns = rows[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [start, start + width])
        block = np.zeros((len(sets), width), np.float32)
        block[rows[a:b], columns[a:b] - start] = 1
        common += block @ block.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _verify(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the same documents as all links of each tile do."""
    for _, rows in key_groups(batches, "tile"):
        ids = rows["doc_id"].to_numpy()
        sets = [s for chunk in rows["text"].chunks for s in shingle_sets(chunk, words)]
        linked = _links(sets, percent)
        group = np.arange(len(ids))
        for i in range(len(ids)):
            joined = np.unique(group[linked[i]])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
        out = group != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[out]), pa.array(ids[group[out]])], ["a", "b"])


def bands_for(percent: int, band_size: int, missed: float = 1e-5) -> int:
    """Bands with which a pair of this similarity shares none with probability ``missed`` at most."""
    apart = 1 - (percent / 100) ** band_size
    return max(1, math.ceil(math.log(missed) / math.log(apart))) if apart > 0 else 1


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int | None = None, band_size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their shingle sets share ``percent`` of their
    union or more. ``component_id`` is the smallest id that links lead to and
    ``kept`` marks that document. Words are runs of bytes other than white space,
    A to Z lower-cased. A text without words (NULL, empty, blank) is linked with
    nothing; one of fewer than ``words`` words is a single shingle. A row without
    an id belongs to no group and is kept. With the default bands a pair at
    ``percent`` similarity is missed once in 100,000.
    """
    bands = bands or bands_for(percent, band_size)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    sketches = stored(texts.mapInArrow(lambda b: _sketch(b, words, bands, band_size), schema), "sketches")

    same = ["n_shingles", "set_a", "set_b"]
    distinct = sketches.where("doc_id is not null and n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    banded = stored(distinct.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value")), "bands")
    shared = banded.groupBy("band", "value").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = stored(connected_components(banded.join(shared, ["band", "value"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))), "families")

    sized = families.join(banded.where("band = 0"), F.col("node") == F.col("doc_id")).select("doc_id", "component", "n_shingles")
    filled = F.greatest(F.sum("n_shingles") / CHUNK_SHINGLES, F.count("*") / CHUNK_DOCS)
    chunks = sized.groupBy("component").agg(F.ceil(filled).cast("int").alias("chunks"))
    members = sized.join(chunks, "component").select("doc_id", "component", "chunks", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int").alias("own"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    tiles = (
        texts.join(members, "doc_id")
        .select("doc_id", "text", "component", "own", other.alias("other"))
        .select("doc_id", "text", F.concat_ws(".", "component", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )
    links = tiles.repartition("tile").sortWithinPartitions("tile", "doc_id").mapInArrow(lambda b: _verify(b, words, percent), "a long, b long")
    groups = connected_components(links)

    component = F.coalesce("component", "doc_id").alias("component_id")
    classes = distinct.select("doc_id", *same).join(groups, F.col("doc_id") == F.col("node"), "left").select(*same, component)
    out = sketches.drop("bands").join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    return out.select("doc_id", "n_shingles", component).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
