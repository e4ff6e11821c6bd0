"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

A document is the set of its five-word shingles. One hash per shingle serves all bins of
the signature (one-permutation hashing); an empty bin takes the value of the first filled
bin in a fixed random order of its own (optimal densification). Documents that agree on
a band of bins share a bucket. In a bucket every document is compared with the first one
only, so the number of pairs stays below the number of bucket entries. Documents that then
still share a bucket without being connected are dealt anew, by their rarest shingles, and
each new bucket takes more and more of its documents as centres until every pair that can
be similar has been compared or is already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newsprism.llm.common import join_summary, settled, written

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in percent.
SIMILARITY = 75
#: Bands and bins per band. Two documents at the least similarity share no bucket with a
#: chance of about 1e-9.
BANDS, BAND_BINS = 40, 3
BINS = BANDS * BAND_BINS
#: Growth of the number of centres per bucket from round to round, and its limit.
MORE_CENTRES, MOST_CENTRES = 8, 512

_STEP = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: bytes | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; A-Z count as a-z."""
    words = (text or b"").lower().split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return values
    joined = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        joined = joined * _STEP + values[k:k + len(joined)]
    return np.unique(_mixed(joined + np.uint64(n)))


@cache
def _donors() -> np.ndarray:
    """For each bin the order in which it asks the others for a value."""
    pairs = np.arange(BINS * BINS, dtype=np.uint64).reshape(BINS, BINS)
    return np.argsort(_mixed(_mixed(pairs + np.uint64(1))), axis=1)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band from sorted shingle hashes; the high bits choose the bin."""
    bins = (((values >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    signature, has = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    signature[filled], has[filled] = values[first], True
    if len(filled) < BINS:
        empty = np.flatnonzero(~has)
        donors = _donors()[empty]
        signature[empty] = signature[donors[np.arange(len(empty)), has[donors].argmax(axis=1)]]
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.reshape(BANDS, BAND_BINS).T:
        keys = _mixed(keys * _STEP + column)
    return keys.view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _WordHashes()
        sets = [shingles(t.as_py(), hashes) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
             pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
             pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "content", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _WordHashes()
        sets = [shingles(t.as_py(), hashes) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])


def components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every node of the edges (``a``, ``b``).

    Every node joins its first neighbour, and the joined nodes form a smaller graph, until
    no edge is left. First is the smallest id, which settles stars at once; every other
    step orders nodes by a hash, which also halves long chains.
    """
    found, step = None, 0
    while True:
        order = F.lit(0) if step % 2 == 0 else F.xxhash64("node", F.lit(step))
        both = edges.select(F.col("a").alias("at"), F.explode(F.array("a", "b")).alias("node")).union(
            edges.select(F.col("b").alias("at"), F.explode(F.array("a", "b")).alias("node")))
        parents = written(both.groupBy("at").agg(F.min(F.struct(order.alias("order"), "node")).alias("first")).select(
            F.col("at").alias("node"), F.col("first.node").alias("root")))
        if found is None:
            found = parents
        else:
            higher = parents.select(F.col("node").alias("root"), F.col("root").alias("top"))
            found = found.join(higher, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        ends = [parents.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab"]
        edges = written(edges.join(ends[0], "a").join(ends[1], "b").where("root_a != root_b").select(
            F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
        step += 1
        if edges.isEmpty():
            break
    if step > 1:
        found = written(found)
        lowest = found.groupBy("root").agg(F.min("node").alias("low"))
        found = found.join(lowest, "root").select("node", F.col("low").alias("root"))
    return found


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    one, two = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    n_a, n_b = F.size("set_a"), F.size("set_b")
    near_size = 100 * F.least(n_a, n_b) >= SIMILARITY * F.greatest(n_a, n_b)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(one, "a").join(two, "b").where(near_size).where(
        100 * common >= SIMILARITY * (n_a + n_b - common)).select("a", "b").distinct()


def linked_nodes(buckets: DataFrame, sets: DataFrame) -> DataFrame | None:
    """Roots of all nodes that have a link, from rows of ``band`` and ``node``.

    ``common`` is the most that a node can have in common with others of its bucket; pairs
    that cannot reach the least similarity with it are left out.
    """
    sizes = sets.select("node", F.size("shingles").alias("n"))
    rows = buckets.join(sizes, "node").select("band", "node", "n", F.col("n").alias("common"), F.col("node").alias("root"), F.lit(True).alias("centre"))
    links, roots, centres = None, None, 1
    while not rows.isEmpty():
        first = W.partitionBy("band").orderBy("node")
        heads = rows.where("centre").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= centres).groupBy(
            "band").agg(F.collect_list(F.struct("node", "root", "n", "common")).alias("heads"), F.max("node").alias("last"))
        met = rows.join(heads, "band").select("node", "root", "n", "common", F.explode("heads").alias("head"))
        enough = (100 + SIMILARITY) * F.least("common", "head.common") >= SIMILARITY * (F.col("n") + F.col("head.n"))
        pairs = met.where("root != head.root").where(enough).select(
            F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct()
        new = written(confirmed(pairs, sets))
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            roots = components(links)
        rest = rows.join(heads.select("band", "last"), "band").where("not centre or node > last").drop("root", "last")
        if centres == 1:
            left = _crowded(_rooted(rest, roots), F.col("root")).select("node").distinct()
            rest = rare_shingles(written(left), sets)
        rest = _few_centres(written(_rooted(rest, roots)))
        rows, centres = written(rest), min(centres * MORE_CENTRES, MOST_CENTRES)
    return roots


def rare_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """New, finer buckets for ``nodes``: one for each of their rarest shingles.

    Similar sets have so much in common that, with all shingles ordered by frequency, the
    rarest that they share lies among the first of both: within the first quarter of the
    larger set and the first seventh of the smaller one, at a similarity of 75%. So a
    passage that many different texts quote brings none of them together. The smaller
    set of a pair is the ``centre``; ``common`` counts its shingles from the most frequent
    one to the one of the bucket. Sets that cannot be similar even to the smallest centre
    of a bucket leave it.
    """
    items = written(sets.join(nodes, "node", "left_semi").select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("band")))
    shared = items.groupBy("band").agg(F.count("*").alias("frequency")).where("frequency > 1")
    common = F.row_number().over(W.partitionBy("node").orderBy(F.desc("frequency"), "band"))
    dealt = written(items.join(shared, "band").withColumn("common", common).where(100 * F.col("common") >= SIMILARITY * F.col("n")).select(
        "band", "node", "n", "common", ((100 + SIMILARITY) * F.col("common") >= 2 * SIMILARITY * F.col("n")).alias("centre")))
    smallest = dealt.where("centre").groupBy("band").agg(F.min("n").alias("least"))
    return dealt.join(smallest, "band").where((100 + SIMILARITY) * F.col("common") >= SIMILARITY * (F.col("n") + F.col("least"))).drop("least")


def _rooted(rows: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return rows.withColumn("root", F.col("node"))
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _crowded(rows: DataFrame, what: Column) -> DataFrame:
    """Rows of the bands in which ``what`` takes several values."""
    several = rows.groupBy("band").agg(F.min(what).alias("low"), F.max(what).alias("high")).where("low != high").select("band")
    return rows.join(several, "band")


def _few_centres(rows: DataFrame) -> DataFrame:
    """Rows of the buckets that still have centres and several roots.

    Nodes of one root need no comparison, so where one root holds most of a bucket, the
    other nodes become its centres.
    """
    by_root = rows.groupBy("band", "root").agg(F.count("*").alias("size"), F.count_if("centre").alias("centres"))
    largest = F.max(F.struct("size", "root"))
    buckets = by_root.groupBy("band").agg(largest["root"].alias("main"), (F.sum("size") - largest["size"]).alias("others"),
                                          F.sum("centres").alias("centres")).where("others > 0 and centres > 0")
    centre = F.when(F.col("others") < F.col("centres"), F.col("root") != F.col("main")).otherwise(F.col("centre"))
    return rows.join(buckets, "band").withColumn("centre", centre).drop("main", "others", "centres")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents connected by near-duplicate links.

    ``component_id`` is the smallest document id that can be reached; ``kept`` marks the
    document with that id. Equal sets are joined before any comparison. Texts that are
    null, empty or without a word are linked with nothing. Documents without an id take
    part through equal sets only. Rows that share an id count as one document in links;
    each gets a row. Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    sketches = settled(rows.mapInArrow(_sketched, f"doc_id {kind}, n_shingles long, content binary, bands array<long>"))
    contents = settled(sketches.where("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")))
    buckets = written(_crowded(contents.where("node is not null").select("node", F.explode("bands").alias("band")), F.col("node")))
    members = written(buckets.select(F.col("node").alias("member")).distinct())
    sets = settled(join_summary(rows, members, F.col("doc_id") == F.col("member"), "left_semi").mapInArrow(
        _sets, f"node {kind}, shingles array<long>"))
    roots = linked_nodes(buckets, sets)
    groups = contents.select("content", "node")
    groups = groups.withColumn("root", F.col("node")) if roots is None else groups.join(roots, "node", "left").select(
        "content", F.coalesce("root", "node").alias("root"))
    component = F.coalesce("root", "doc_id")
    return sketches.select("doc_id", "n_shingles", "content").join(groups, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_distinct(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of every near-duplicate group; columns stay as they are.

    Rows equal in id and text count as one. Rows without an id stay.
    """
    known = docs.where(F.col(doc_id).isNotNull())
    found = near_duplicates(known, doc_id, text).groupBy(F.col("doc_id").alias("gone")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n"))
    changed = settled(found.where("not kept or n > 1").select("gone", "kept"))
    rows = join_summary(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(doc_id).alias("id")),
                        changed, F.col("id") == F.col("gone")).where("kept is null or kept")
    repeated = rows.where("kept").withColumn("text", F.col(f"row.`{text}`")).dropDuplicates(["id", "text"]).select("row")
    return rows.where("kept is null").select("row").union(repeated).select("row.*")
