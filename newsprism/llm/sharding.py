"""Sharding by a weighted hash tree: region, then rack, then shard.

At each level every child draws a number from a hash of the document key, divided by the
child's weight, and the smallest draw wins. A child's draw depends on its own name and
weight alone, so when a weight changes, documents only move into or out of that child.
The placement is a column expression; nothing is stored and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newsprism.llm.common import join_summary, settled

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

#: Documents numbered together by one window group.
BLOCK_ROWS = 10_000


def tree_of(shards: int, grown_from: int = 16, racks: int = 2, per_rack: int = 2) -> Tree:
    """The layout for a number of equal shards.

    The first ``grown_from`` shards fill regions of ``racks`` racks with ``per_rack``
    shards. Each later shard opens a region of its own, so it takes documents from all
    others and sends none between them.
    """
    tree: Tree = {}
    for shard in range(shards):
        if shard < grown_from:
            rack, region = shard // per_rack, shard // (per_rack * racks)
            tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
        else:
            tree[f"grown{shard}"] = {f"grown{shard}": {shard: 1.0}}
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def place(key: Column, tree: Tree) -> Column:
    """The shard of a key: descend the tree by weighted draws. A null key is a key too."""
    def draw(path: str, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
        return -F.log((bits + 0.5) / F.lit(2.0 ** 53)) / F.lit(weight)

    def descend(node, path: str) -> Column:
        if not isinstance(node, dict):
            return F.lit(int(path.rpartition("/")[2]))
        children = {f"{path}/{name}": child for name, child in node.items() if _weight(child) > 0}
        draws = [F.struct(draw(p, _weight(c)).alias("draw"), F.lit(i).alias("child"))
                 for i, (p, c) in enumerate(children.items())]
        winner = F.array_min(F.array(*draws))["child"]
        return F.coalesce(*(F.when(winner == i, descend(c, p)) for i, (p, c) in enumerate(children.items())))

    return descend(tree, "")


def shard_documents(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in a shard and number the documents of each shard from 0.

    ``size`` is the text's UTF-8 bytes plus one, ``text_crc32`` its checksum (0 for null
    and empty texts), ``grown_shard`` the place if one more shard were added. The key is
    the document id alone, so repeated ids share a shard; repeated rows each get a slot.
    Numbering works on blocks of hashed ids whose sizes are summed, so no task holds a
    shard. Columns other than the two named are not read.
    """
    key = F.col("doc_id")
    placed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        place(key, tree_of(shards)).alias("shard"),
        place(key, tree_of(shards + 1)).alias("grown_shard"))
    blocks = docs.count() // (BLOCK_ROWS * shards) + 1
    placed = settled(placed.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "doc_id"), F.lit(blocks))))

    before = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = settled(placed.groupBy("shard", "block").agg(F.count("*").alias("rows")).select(
        F.struct("shard", "block").alias("place"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    inside = W.partitionBy("shard", "block").orderBy("doc_id", "size", "text_crc32")
    numbered = placed.withColumn("row", F.row_number().over(inside) - 1)
    return join_summary(numbered, starts, F.struct("shard", "block") == F.col("place")).select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("start") + F.col("row")).alias("slot"), "grown_shard")
