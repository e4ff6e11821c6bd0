"""Exact removal of repeated passages of 100 bytes or more, across all documents.

Every text is parsed into overlapping phrases. A rolling hash over its bytes triggers
them: each 100-byte string belongs to the trigger with the lowest hash inside it, and the
strings of one trigger form a phrase. The parse depends on the content alone, so equal
strings lie at the same place of phrases with the same trigger.

The dictionary of phrases then decides most of the corpus at once: a trigger that occurs
once has no repeats, and a phrase that occurred before is covered whole. Only where
different phrases share a trigger can part of a phrase repeat. Those are cut into short
blocks of neighbouring suffixes, and blocks that are equal but for their edges into single
suffixes, each compared by the hash of its first 100 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newsprism.llm.common import join_summary, settled, slices
from newsprism.operators.seen_urls import possible_matches

#: Length in bytes of the strings that may not repeat.
WIDTH = 100
#: Bytes under the rolling hash; a power of 2.
GRAM = 32
#: Neighbouring suffixes in one block.
BLOCK = 8
#: Bytes of text parsed at once; longer texts are parsed alone.
PART_BYTES = 1 << 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93
_BACK = pow(_STEP, -1, 1 << 64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


@cache
def _byte_values() -> np.ndarray:
    return _mixed(_mixed(np.arange(1, 257, dtype=np.uint64)))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, base, np.uint64)
    values[0] = 1
    return np.cumprod(values)


class Hashed:
    """A run of bytes with hashes for any of its parts."""

    def __init__(self, data: bytes):
        self.values = _byte_values()[np.frombuffer(data, np.uint8)]
        self.size = 1 << max(16, len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values * _powers(_STEP, self.size)[:len(data)], out=self.sums[1:])

    def part(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start up to each end."""
        return _mixed((self.sums[end] - self.sums[start]) * _powers(_BACK, self.size)[start])

    def triggers(self) -> np.ndarray:
        """For every string of ``WIDTH`` bytes, the place of the lowest hash inside it."""
        hashes, length = self.values, 1
        while length < GRAM:
            hashes = hashes[:-length] * np.uint64(pow(_STEP, length, 1 << 64)) + hashes[length:]
            length *= 2
        bits = np.uint64(max(24, len(self.values).bit_length()))
        lowest = (hashes * _MIX >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
        span, length = WIDTH - GRAM + 1, 1
        while 2 * length <= span:
            lowest = np.minimum(lowest[:-length], lowest[length:])
            length *= 2
        lowest = np.minimum(lowest[:len(lowest) - (span - length)], lowest[span - length:])
        return (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


Rows = tuple[np.ndarray, ...]


def phrases(text: Hashed, ends: np.ndarray) -> Rows:
    """Phrases of the texts that end at ``ends``: text number, first and last string
    start, trigger place, trigger hash, phrase hash."""
    trigger = text.triggers()
    starts = np.arange(len(trigger))
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(starts)]
    whole = starts + WIDTH <= ends[owner]
    starts, trigger, owner = starts[whole], trigger[whole], owner[whole]
    first = np.flatnonzero(np.r_[len(starts) > 0, (np.diff(trigger) != 0) | (np.diff(owner) != 0)])
    low, high = starts[first], starts[np.r_[first[1:], len(starts)] - 1] if len(starts) else starts
    at = trigger[first]
    return owner[first], low, high, at, text.part(at, at + GRAM), _whole(text, low, high, at)


def _whole(text: Hashed, low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
    shape = ((at - low) * 2 * WIDTH + high - low).astype(np.uint64)
    return _mixed(text.part(low, high + WIDTH) + shape)


def blocks(text: Hashed, low: np.ndarray, high: np.ndarray, at: np.ndarray, end: int) -> Rows:
    """The phrases of one text cut into blocks, counted back from the trigger.

    The bytes that all strings of a full block share identify it, so a block at the edge
    of a text meets full ones.
    """
    first, count = (at - high) // BLOCK, (at - low) // BLOCK - (at - high) // BLOCK + 1
    which = np.repeat(np.arange(len(low)), count)
    top = at[which] - BLOCK * (first[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count))
    low, high = np.maximum(top - BLOCK + 1, 0), np.minimum(top, end - WIDTH)
    return low, high, top, text.part(top, top - BLOCK + 1 + WIDTH), _whole(text, low, high, top)


def suffixes(text: Hashed, low: np.ndarray, high: np.ndarray, at: np.ndarray, end: int) -> Rows:
    """Every single string start of the blocks of one text."""
    count = high - low + 1
    starts = np.unique(np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    hashes = text.part(starts, starts + WIDTH)
    return starts, starts, starts, hashes, hashes


def _packed(low: np.ndarray, high: np.ndarray, at: np.ndarray) -> np.ndarray:
    return low << 16 | (high - low) << 8 | (at - low)


def _unpacked(places: np.ndarray) -> Rows:
    low = places >> 16
    return low, low + (places >> 8 & 255), low + (places & 255)


def _batch(ids: pa.Array, twins: np.ndarray, place: np.ndarray, core: np.ndarray, key: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(twins, pa.int32()), pa.array(place, pa.int64()), pa.array(core.view(np.int64)),
         pa.array(key.view(np.int64)), pa.array(again)], names=["id", "twin", "place", "core", "key", "again"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Rows]]:
    """Small groups of texts by id, where each text ends, and their phrases."""
    for batch in batches:
        for part in slices(batch, PART_BYTES):
            part = part.take(pc.sort_indices(part, [("id", "ascending"), ("twin", "ascending")], null_placement="at_start"))
            names = list(zip(part.column("id").to_pylist(), part.column("twin").to_pylist(), strict=True))
            texts = [b"" if i and names[i] == names[i - 1] else t.as_py() for i, t in enumerate(part.column("text"))]
            if sum(map(len, texts)) >= WIDTH:
                ends = np.cumsum([len(t) for t in texts])
                yield part, ends, phrases(Hashed(b"".join(texts)), ends)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigger hashes alone, to find the triggers that recur."""
    for _, _, (*_, core, _) in _parts(batches):
        yield pa.RecordBatch.from_arrays([pa.array(core.view(np.int64))], names=["core"])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of all texts; a phrase that an earlier text of the same part has is marked."""
    for part, ends, (owner, low, high, at, core, key) in _parts(batches):
        again = np.ones(len(low), bool)
        order = np.lexsort((low, key, core))
        again[order[np.flatnonzero(np.r_[len(order) > 0, (np.diff(core[order]) != 0) | (np.diff(key[order]) != 0)])]] = False
        start = np.r_[0, ends[:-1]][owner]
        yield _batch(part.column("id").take(pa.array(owner)), part.column("twin").to_numpy()[owner],
                     _packed(low - start, high - start, at - start), core, key, again)


def _cut(by: Callable[..., Rows]) -> Callable:
    """Cuts the open places of each text by ``blocks`` or ``suffixes``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                data = one.column("text")[0].as_py()
                low, high, at, core, key = by(Hashed(data), *_unpacked(one.column("open")[0].values.to_numpy()), len(data))
                yield _batch(one.column("id").take(pa.array(np.zeros(len(low), np.int64))),
                             np.repeat(one.column("twin").to_numpy(), len(low)), _packed(low, high, at), core, key, np.zeros(len(low), bool))
    return cut


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the covered places of each text into runs of (start, end)."""
    for batch in batches:
        runs = []
        for places in batch.column("covered"):
            low, high, _ = _unpacked(np.sort(places.values.to_numpy()))
            runs.append(join_runs(low, high + WIDTH).ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("twin"), pa.array(runs, pa.list_(pa.int64())), batch.column("open")],
            names=["id", "twin", "covered", "open"])


def join_runs(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Maximal runs, as rows of (start, end), of intervals that touch or overlap; sorted by start."""
    if not len(start):
        return np.zeros((0, 2), np.int64)
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    return np.stack([start[first], reach[np.r_[first[1:], len(start)] - 1]], axis=1)


def _decided(rows: DataFrame, cores: DataFrame, kind: str) -> DataFrame:
    """Per text the places that occurred before, and those that may repeat in part.

    Most cores occur once. Counting the bare cores tells which recur, and only places that
    may have one of those are shuffled with all their columns. Copies that a task has
    already marked are spread out, so what many texts share is not sorted as one group.
    """
    crowded = settled(cores.select("core").groupBy("core").count().where("count > 1").select("core"))
    spread = F.when(F.col("again"), F.pmod(F.xxhash64("id", "place"), F.lit(4096)) + 1).otherwise(0)
    alike, same = W.partitionBy("core"), W.partitionBy("core", "key", "spread")
    own = F.struct("id", "twin", F.shiftright("place", 16))
    met = possible_matches(rows, crowded, crowded.count(), ["core"]).repartition("core").withColumn("spread", spread).withColumn("own", own)
    again = F.col("again") | (F.col("own") != F.min("own").over(same))
    marked = met.withColumn("again", again).withColumn("several", F.min("key").over(alike) != F.max("key").over(alike)).select(
        "id", "twin", "place", "several", "again").where("again or several")
    return settled(marked.groupBy("id", "twin").agg(
        F.collect_list(F.when(F.col("again"), F.col("place"))).alias("covered"),
        F.collect_list(F.when(~F.col("again"), F.col("place"))).alias("open")).mapInArrow(
            _merged, f"id {kind}, twin int, covered array<long>, open array<long>"))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte inside a 100-byte string that also starts earlier.

    Earlier means a smaller document id, or the same document and an earlier start. The
    result has the bytes before and removed, the number of removed runs, and the checksum
    and bytes of what is left. Null texts count as empty. Rows that are equal in id and
    text count as one document; different texts with one id are ordered by their hash,
    and texts without an id come first. Other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text")).select(
        "id", "text", F.shiftrightunsigned(F.xxhash64("text"), 49).cast("int").alias("twin"),
        F.struct(F.xxhash64("text").alias("hash"), F.crc32("text").alias("crc"), F.length("text").alias("size")).alias("content"))
    kind = rows.schema["id"].dataType.simpleString()
    copied = settled(rows.where(F.length("text") >= WIDTH).groupBy(F.col("content").alias("copied")).agg(
        F.min(F.struct("id")).alias("first"), F.max(F.struct("id")).alias("last")).where("first != last").select("copied", "first"))
    told = join_summary(rows, copied, F.col("content") == F.col("copied"))
    copy = F.col("first").isNotNull() & (F.struct("id") != F.col("first"))
    told = told.select("id", "twin", "text", F.coalesce(copy, F.lit(False)).alias("copy"))

    schema = f"id {kind}, twin int, place long, core long, key long, again boolean"
    first = told.where(~F.col("copy")).select("id", "twin", "text")
    found = [_decided(first.mapInArrow(_parsed, schema), first.mapInArrow(_hashed, "core long"), kind)]
    for cut in (blocks, suffixes):
        open_ = found[-1].where(F.size("open") > 0).select(F.col("id").alias("open_id"), F.col("twin").alias("open_twin"), "open")
        same = F.col("id").eqNullSafe(F.col("open_id")) & (F.col("twin") == F.col("open_twin"))
        texts = join_summary(first, settled(open_), same, "inner", F.size("open"))
        rows = texts.select("id", "twin", "text", "open").mapInArrow(_cut(cut), schema)
        found.append(_decided(rows, rows, kind))
    covered = found[0].union(found[1]).union(found[2]).where(F.size("covered") > 0).groupBy(
        F.col("id").alias("covered_id"), F.col("twin").alias("covered_twin")).agg(F.flatten(F.collect_list("covered")).alias("covered"))
    same = F.col("id").eqNullSafe(F.col("covered_id")) & (F.col("twin") == F.col("covered_twin"))
    return join_summary(told, settled(covered), same, "left", F.size("covered")).select("id", "text", "copy", "covered").mapInArrow(
        _kept, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, copy, covered in zip(*(batch.column(c) for c in ("text", "copy", "covered")), strict=True):
            data = text.as_py()
            runs = covered.values.to_numpy().reshape(-1, 2) if covered.is_valid else np.zeros((0, 2), np.int64)
            runs = np.array([[0, len(data)]]) if copy.as_py() else join_runs(*runs[np.argsort(runs[:, 0])].T)
            edges = [0, *runs.ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            found.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = [pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
