"""A Merkle manifest of a dataset: one root checksum, and for every document a witness
that leads from its own checksum to the root.

Documents are appended to the hash tree of their language in order of their ids. A
finished subtree stays open until its right-hand sibling is finished too; until then its
documents hold witnesses that end at its root, and the sibling extends them by one step.
Tasks append aligned blocks of documents. The roots of these blocks are appended in turn,
and what they gain extends the witnesses of everything inside the block. The languages'
own roots are appended last. So no task or group grows with the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newsprism.llm.common import join_summary, settled, written

#: Levels of the tree that one task builds: blocks of 4,096 nodes.
LEVELS = 12
#: Where a step's sibling stands; a node at the end of a level may have none.
LEFT, RIGHT, ALONE = b"<>-"


def leaf_digest(*values: Column) -> Column:
    """Checksum of a row's values: each with its length in bytes, so that no two rows can
    spell the same; a null is told from an empty text."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def parent(*nodes: bytes) -> bytes:
    """The checksum over the hexadecimal text of one or two nodes."""
    return hashlib.sha256(b"".join(nodes).hex().encode()).digest()


def append_nodes(nodes: list[bytes], levels: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Append nodes to an empty tree of so many levels, one after the other.

    Returns each node's siblings and their sides by level, and the root.
    """
    siblings = np.zeros((len(nodes), levels, 32), np.uint8)
    sides = np.full((len(nodes), levels), ALONE, np.uint8)
    waiting: list[tuple[int, int, bytes]] = []

    def finish(level: int, first: int, root: bytes, end: int, last: int) -> tuple[int, int, bytes]:
        """Join a subtree with those that wait for it, up to level ``last`` if it is to be closed."""
        while level < levels:
            if waiting and waiting[-1][0] == level:
                _, start, left = waiting.pop()
                siblings[start:first, level], sides[start:first, level] = np.frombuffer(root, np.uint8), RIGHT
                siblings[first:end, level], sides[first:end, level] = np.frombuffer(left, np.uint8), LEFT
                first, root = start, parent(left, root)
            elif level < last:
                root = parent(root)
            else:
                break
            level += 1
        return level, first, root

    for at, node in enumerate(nodes):
        waiting.append(finish(0, at, node, at + 1, 0))
    # Nothing follows: what still waits gets no sibling.
    return siblings, sides, finish(*waiting.pop(), len(nodes), levels)[2]


def _grown(block: pa.Table, levels: int) -> pa.Table:
    """The nodes of a block with their witnesses inside it and its root."""
    block = block.sort_by("position")
    levels = min(levels, (block.column("total")[0].as_py() - 1).bit_length())
    siblings, sides, root = append_nodes(block.column("node").to_pylist(), levels)
    known = [s[side != ALONE].tobytes() for s, side in zip(siblings, sides, strict=True)]
    return (block.append_column("siblings", pa.array(known, pa.binary()))
            .append_column("sides", pa.array([side.tobytes().decode() for side in sides], pa.string()))
            .append_column("root", pa.array([root] * len(known), pa.binary())))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree`` and its ``total``.

    Sorted ranges are numbered apart; counts of the ranges before them give the start.
    """
    keys = ["tree", *order, "tie"]
    ranged = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = settled(ranged.drop("tie").withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    before = W.partitionBy("tree").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = settled(ranged.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        F.struct("tree", "part").alias("range"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(W.partitionBy("tree")).alias("total")))
    placed = join_summary(ranged, parts, F.struct("tree", part.alias("part")).eqNullSafe(F.col("range")))
    return placed.withColumn("position", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def with_witnesses(nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``nodes`` (tree, position, total, node) with ``siblings``, ``sides`` and ``root``."""
    block = F.shiftright("position", levels)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    grown = written(nodes.groupBy("tree", block).applyInArrow(
        lambda nodes_of_block: _grown(nodes_of_block, levels), f"{schema}, siblings binary, sides string, root binary"))
    if (grown.agg(F.max("total")).first()[0] or 0) <= 1 << levels:
        return grown
    blocks = grown.where(F.col("position") % (1 << levels) == 0).select(
        "tree", block.alias("position"), (F.shiftright(F.col("total") - 1, levels) + 1).alias("total"), F.col("root").alias("node"))
    above = with_witnesses(blocks, levels).select(F.struct("tree", "position").alias("block"), *_renamed())
    return _extended(grown, above, F.struct("tree", block.alias("position")).eqNullSafe(F.col("block")), "block")


def _renamed() -> list[Column]:
    return [F.col(c).alias(f"{c}_above") for c in ("siblings", "sides", "root")]


def _extended(nodes: DataFrame, above: DataFrame, on: Column, key: str) -> DataFrame:
    """Witnesses of ``nodes`` carried on by those of the roots that they end at."""
    longer = {c: F.concat(c, f"{c}_above") for c in ("siblings", "sides")} | {"root": F.col("root_above")}
    return join_summary(nodes, settled(above), on).withColumns(longer).drop(key, *(f"{c}_above" for c in longer))


def build_manifest(docs: DataFrame, keep: tuple[str, ...] = (), doc_id: str = "doc_id", tree: str = "lang",
                   values: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs``: one row per document, with its witness.

    Returns ``doc_id``, the columns named in ``keep`` (under names of their own), ``leaf``,
    ``subroot`` (of the document's ``tree``), ``root``, and the witness: ``siblings``,
    32 bytes each from the leaf upward, and ``sides``, one character a level (``<`` or
    ``>`` for a sibling to the left or right, ``-`` for none).

    ``leaf`` covers ``values``. Null values, a null tree and empty texts count like any
    other. A task builds ``levels`` levels of the tree at a time. Documents that share an id are ordered by their leaves, and repeated rows each
    get a row. Other columns are not read. An empty table has an empty manifest.
    """
    leaves = docs.select(F.col(doc_id).alias("doc_id"), F.col(tree).alias("tree"),
                         leaf_digest(*(F.col(v) for v in values)).alias("node"), F.struct(F.lit(0), *keep).alias("kept"))
    nodes = with_witnesses(numbered(written(leaves), "doc_id", "node"), levels).withColumn("subroot", F.col("root"))
    trees = nodes.where("position = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"))
    top = with_witnesses(numbered(trees, "name"), levels).select("name", *_renamed())
    whole = _extended(nodes, top, F.col("tree").eqNullSafe(F.col("name")), "name")
    return whole.select("doc_id", *(F.col(f"kept.{k}") for k in keep), F.col("node").alias("leaf"), "subroot", "root", "siblings", "sides")


def fold(leaf: bytes, siblings: bytes, sides: str) -> bytes:
    """The root that a leaf and its witness lead to."""
    at = 0
    for side in sides.encode():
        sibling = siblings[at:at + 32]
        at += 32 * (side != ALONE)
        leaf = parent(leaf) if side == ALONE else parent(sibling, leaf) if side == LEFT else parent(leaf, sibling)
    return leaf


def verify(rows: DataFrame, leaf: str = "leaf") -> DataFrame:
    """``rows`` of a manifest with ``folded_root``, where the leaf in column ``leaf`` leads
    to, and ``verified``, whether that is the root. To check documents that have travelled,
    join them with the manifest and give their ``leaf_digest``."""
    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = list(map(fold, *(batch.column(c).to_pylist() for c in (leaf, "siblings", "sides"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.binary())], names=[*batch.schema.names, "folded_root"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(folded, f"{schema}, folded_root binary").withColumn("verified", F.col("folded_root") == F.col("root"))
