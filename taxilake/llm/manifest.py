"""A Merkle tree over a dataset, with a witness that proves each document belongs to it.

Every document is a leaf. The leaves of a source, by id, are appended to a tree
in which up to 16 siblings have one parent; the roots of all sources are
appended to one more such tree. An append hangs a node into the open row of its
level, and all leaves below share what later siblings add to that row: their
witnesses grow until the root is known.

Tasks append aligned blocks of leaves, whole subtrees, on their own. The blocks'
roots are then appended like leaves, and hand down the upper part of the witness.
Full blocks never change when a source grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.batches import key_groups
from taxilake.llm.storage import stored

#: Most children of a node.
FANOUT = 16
#: Levels of a block, and the leaves it holds.
LEVELS = 3
BLOCK = FANOUT**LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    """Lower-case hex SHA-256 of the parts in a row."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(text: Column | str = "text") -> Column:
    """A document's leaf: the digest of its fields, each as its length in bytes and its text, ``-`` for NULL."""
    texts = [F.col(name).cast("string") for name in FIELDS[:-1]] + [F.col(text) if isinstance(text, str) else text]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Row:
    """Siblings in the order of their appends and, once it is closed, where their parent hangs."""

    def __init__(self) -> None:
        self.nodes: list[str] = []
        self.above: Row | None = None
        self.place = 0


class Tree:
    """Appends nodes one by one; their witnesses grow as later siblings arrive."""

    def __init__(self) -> None:
        self.open = [Row()]

    def append(self, node: str, level: int = 0) -> tuple[Row, int]:
        """Hangs in a node; returns its row and place, from which ``witness`` starts."""
        if level == len(self.open):
            self.open.append(Row())
        if len(self.open[level].nodes) == FANOUT:
            self._close(level)
        row = self.open[level]
        row.nodes.append(node)
        return row, len(row.nodes) - 1

    def _close(self, level: int) -> None:
        row = self.open[level]
        self.open[level] = Row()
        row.above, row.place = self.append(digest(*row.nodes), level + 1)

    def root(self, levels: int | None = None) -> str:
        """Closes all rows below the root: the node ``levels`` up or, if not given, the first node without siblings."""
        level = 0
        while level != levels and (levels is not None or level + 1 < len(self.open) or len(self.open[level].nodes) > 1):
            self._close(level)
            level += 1
        return self.open[level].nodes[0]


def witness(row: Row, place: int) -> str:
    """The siblings on the way from a node to the root, as far as that is known.

    Every level ends with ``/``; a ``|`` stands for the node itself.
    """
    levels = []
    while row.above is not None:
        levels += [*row.nodes[:place], "|", *row.nodes[place + 1 :], "/"]
        row, place = row.above, row.place
    return "".join(levels)


def folded(leaf: str, path: str) -> str:
    """The root that a leaf and its witness lead to."""
    for level in path.split("/")[:-1]:
        leaf = digest(level.replace("|", leaf))
    return leaf


def _grown(rows: pa.Table) -> tuple[str, list[tuple[Row, int]]]:
    """Root and spots of a block's nodes. A tree that fits into a block ends where its root is."""
    tree = Tree()
    spots = [tree.append(node) for node in rows.column("node").to_pylist()]
    return tree.root(None if rows.column("size")[0].as_py() <= BLOCK else LEVELS), spots


def _block_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's root, as a node of the same tree, numbered anew."""
    for _, rows in key_groups(batches, "block"):
        tree, place, size = (rows.column(c)[0].as_py() for c in ("tree", "place", "size"))
        yield pa.RecordBatch.from_pydict({"tree": [tree], "place": [place // BLOCK], "size": [-(-size // BLOCK)], "node": [_grown(rows)[0]]})


def _witnesses(keep: list[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each node's witness: its way through the block, then that of the block's root, a row that comes first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in key_groups(batches, "block"):
            above, subroot = (rows.column(c)[0].as_py() for c in ("witness", "subroot"))
            rows = rows.slice(1)
            _, spots = _grown(rows)
            for first in range(0, len(spots), 512):
                part = rows.slice(first, 512).select(keep)
                paths = [witness(*spot) + above for spot in spots[first : first + 512]]
                part = part.append_column("witness", pa.array(paths, pa.string())).append_column("subroot", pa.array([subroot] * len(paths), pa.string()))
                yield from part.combine_chunks().to_batches()

    return run


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Adds each node's ``place`` in its ``tree`` (from 0, by ``order``) and the tree's ``size``.

    Rows are partitioned by range, so that a large tree spreads over many tasks;
    only the counts per tree and partition are summed up.
    """
    laid = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = stored(laid.withColumn("line", F.monotonically_increasing_id()), "tree-order").withColumn("part", F.shiftright("line", 33))
    counts = laid.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return laid.join(counts, ["tree", "part"]).withColumn("place", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def climbed(nodes: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Numbered nodes with their ``witness`` and ``subroot``.

    ``top`` gets the roots of all trees as (tree, place, size, node), and adds to them the
    witness above the root, and ``subroot``. Every round is 4,096 times
    smaller than the one before.
    """
    def block(place: Column) -> Column:
        return F.concat(place.cast("string"), F.lit(" "), F.col("tree")).alias("block")

    blocks = nodes.withColumn("block", block(F.expr(f"place div {BLOCK}")))
    laid = blocks.select("block", "tree", "place", "size", "node").repartition("block").sortWithinPartitions("block", "place")
    roots = stored(laid.mapInArrow(_block_roots, "tree string, place long, size long, node string"), "tree-roots")
    above = top(roots) if roots.where("size > 1").isEmpty() else climbed(roots, top)
    above = above.select(block(F.col("place")), F.lit(-1).cast("long").alias("place"), "witness", "subroot")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
    every = above.unionByName(blocks, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "place")
    return every.mapInArrow(_witnesses(nodes.columns), f"{kinds}, witness string, subroot string")


def manifest(leaves: DataFrame) -> DataFrame:
    """Adds to every leaf (doc_id, source, leaf) its source's ``subroot``, the dataset's ``root`` and its ``witness``.

    Leaves of a source are in order of doc_id, and of the digest if ids repeat. Sources
    are in order of their UTF-8 bytes, a NULL source first. Further columns are kept.
    Without leaves there are no rows. Texts do not pass through here, only digests.
    """
    nodes = leaves.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("leaf").alias("node"), F.struct(*leaves.columns).alias("own"))
    whole: list[DataFrame] = []

    def join_sources(roots: DataFrame) -> DataFrame:
        sources = numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), "source")
        found = climbed(sources, lambda root: whole.append(root) or root.withColumns({"witness": F.lit(""), "subroot": F.col("node")}))
        return stored(found.select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "witness", F.col("node").alias("subroot")), "sources")

    found = climbed(numbered(nodes, "doc_id", "node"), join_sources)
    root = whole[0].first()
    return found.select("own.*", "subroot", F.lit(root.node if root else None).cast("string").alias("root"), "witness")


def _folds(claim: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("witness").to_pylist()
            proofs = [digest(path.replace("|", "").replace("/", "")) for path in paths]
            roots = [folded(leaf, path) for leaf, path in zip(batch.column(claim).to_pylist(), paths, strict=True)]
            kept = {name: batch.column(name) for name in ("doc_id", "leaf", "subroot", "root")}
            yield pa.RecordBatch.from_pydict(kept | {"proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string()), "verified": pc.equal(pa.array(roots, pa.string()), batch.column("root"))})

    return run


def verified(members: DataFrame, claim: str) -> DataFrame:
    """Whether the digest in column ``claim``, put in place of each leaf of a manifest, still leads to the root.

    Returns doc_id, leaf, subroot, root, proof_sha256 (the digest of the witness's siblings), folded_root and verified.
    """
    return members.mapInArrow(_folds(claim), "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
