"""Exact nearest vectors by inner product, pruned by segment statistics.

A vector is cut into segments, first one, then more. From the mean and deviation of each
segment follows the highest inner product that two vectors can have, which is the same
as their lowest distance. Going from coarse to fine, vectors that cannot reach the best
results so far drop out, and only the survivors are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Segments per level, coarse to fine.
LEVELS = (1, 4, 16)
#: Numbers in one block of vectors; a task holds one block of each side.
BLOCK_NUMBERS = 1 << 22
SCALE = 256


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment the mean and deviation, scaled so that the product of two rows is the
    highest inner product that the vectors can have."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, max(1, vectors.shape[1])), axis=1)
    size = [np.sqrt(max(1, p.shape[1])) for p in parts]
    means = [p.sum(axis=1) / s for p, s in zip(parts, size, strict=True)]
    rest = [np.sqrt(np.maximum((p * p).sum(axis=1) - m * m, 0)) for p, m in zip(parts, means, strict=True)]
    return np.stack([*means, *rest], axis=1)


def best_of(query: np.ndarray, own: int, vectors: np.ndarray, ids: np.ndarray,
            query_levels: list[np.ndarray], levels: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` vectors with the highest inner product, ties to lower ids."""
    alive = np.flatnonzero(ids != own)
    for mine, theirs in zip(query_levels, levels, strict=True):
        if len(alive) <= k:
            break
        highest = theirs[alive] @ mine
        first = alive[np.argpartition(-highest, k - 1)[:k]]
        reached = (vectors[first] @ query).min()
        # The slack covers rounding in the statistics.
        alive = alive[highest + 1e-9 * np.abs(highest) + 1e-3 >= reached]
    scores = vectors[alive] @ query
    order = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][order], scores[order]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    Components are scaled by 256 and rounded down, so scores are exact integers. Vectors
    that are null, hold a null or non-finite component, or have no id take no part;
    vectors of different lengths are not compared. Rows that share an id count as one
    query, and none of them is its own result. Queries and vectors are cut into blocks
    and every pair of blocks is one task, so nothing grows with the table but the number
    of tasks. Other columns are not read.
    """
    bad = F.exists("raw", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), is_query.alias("is_query"),
        F.col(embedding).cast("array<double>").alias("raw")).where(~bad).select(
        "vec_id", "is_query", F.transform("raw", lambda x: F.floor(x * SCALE)).alias("vector"))
    rows = rows.withColumn("width", F.size("vector"))
    n_rows, n_queries, width = rows.agg(F.count("*"), F.count_if("is_query"), F.max("width")).first()
    block = max(1, BLOCK_NUMBERS // max(width or 1, 1))
    query_blocks, blocks = n_queries // block + 1, n_rows // block + 1

    def block_of(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = rows.where("is_query").groupBy("vec_id", "width").agg(F.min("vector").alias("vector"))
    left = queries.withColumn("query_block", block_of(query_blocks)).withColumn("block", every(blocks))
    right = rows.drop("is_query").withColumn("block", block_of(blocks)).withColumn("query_block", every(query_blocks))

    def compared(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(table):
            wanted, stored = np.stack(asked["vector"].to_numpy()), np.stack(table["vector"].to_numpy())
            ids = table["vec_id"].to_numpy()
            levels = [segment_statistics(stored, n) for n in LEVELS]
            query_levels = [segment_statistics(wanted, n) for n in LEVELS]
            for i, query_id in enumerate(asked["vec_id"]):
                near, scores = best_of(wanted[i], query_id, stored, ids, [q[i] for q in query_levels], levels, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["query_block", "block", "width"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compared, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
