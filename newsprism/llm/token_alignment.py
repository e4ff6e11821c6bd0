"""How the tokens of two vocabularies correspond, text by text and over the whole corpus.

Tokens of both kinds lie over the same bytes. Where a token of each ends at one place, the
text can be cut, and each stretch between cuts is a group of tokens that stand for each
other. The cuts are found by divide and conquer: from the middle of an interval outward,
ends of one kind are looked up among those of the other; the first shared one splits the
interval, and an interval without any is a group.

The two tokens that end at a cut are linked. How often each pair is linked is summed over
all texts, so a text also gets a measure of how usual its links are.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newsprism.llm import pieces
from newsprism.llm.bpe import byte_letters
from newsprism.llm.common import slices, written

BYTE_VOCABULARY = "byte_bpe_50k.json"
#: How the byte-level vocabulary splits text before merging; the file only names this rule.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text whose links are counted together before they leave a task.
BLOCK_BYTES = 4 << 20
#: Bytes of text that are aligned together: all their tokens are in memory at once.
STEP_BYTES = 1 << 18

_aligners: dict[str, Aligner] = {}


def shared_ends(left: np.ndarray, right: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Indexes of the ends in ``left`` that are also in ``right``, both in rising order.

    ``last`` holds the indexes of ends known to be shared, with the last of all among them.
    All intervals take each step together. ``[down, up)`` is what has been looked at of
    ``[low, high)``, so every end is looked up once.
    """
    found = [last]
    low, high = np.r_[0, last[:-1] + 1], last
    middle = down = up = (low + high) // 2
    while True:
        rest = (low < down) | (up < high)
        low, high, middle, down, up = (x[rest] for x in (low, high, middle, down, up))
        if not len(low):
            return np.sort(np.concatenate(found))
        below = (low < down) & ((up == high) | (middle - down < up - middle))
        probe = np.where(below, down - 1, up)
        down, up = np.where(below, probe, down), np.where(below, up, probe + 1)
        hit = right[np.searchsorted(right, left[probe])] == left[probe]
        found.append(probe[hit])
        # Both halves take the place of the interval, which keeps all of them in order.
        low, high, middle, down, up, split = (np.repeat(x, 1 + hit) for x in (low, high, middle, down, up, hit))
        right_half = np.flatnonzero(split)[1::2]
        high[right_half - 1], low[right_half] = down[right_half - 1], up[right_half]
        middle[split] = down[split] = up[split] = (low[split] + high[split]) // 2


class Aligner:
    """A byte-level vocabulary (tokenizers JSON) and a piece model (SentencePiece file)."""

    def __init__(self, vocabulary: str, model: bytes):
        spec, letters = json.loads(vocabulary), {v: k for k, v in byte_letters().items()}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.left = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.right = sentencepiece.SentencePieceProcessor(model_proto=model)
        outputs = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            outputs[i] = token
        self.outputs = outputs, pieces.PieceModel(model).output
        self.sizes = [np.array(list(map(len, out))) for out in self.outputs]
        # Decimal ids with each of the characters that can follow them.
        self.names = [b"%d%c" % (i, c) for i in range(max(map(len, self.outputs))) for c in b",|;"]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both kinds over a space and the text; none where they do not spell it."""
        none = np.zeros(0, np.int64)
        both: tuple[list[np.ndarray], list[np.ndarray]] = [], []
        for text, right in zip(texts, self.right.encode(texts, num_threads=1), strict=True):
            whole = (" " + text).encode()
            left = self.left.encode_ordinary(" " + text) if text else []
            same = text and all(b"".join(map(out.__getitem__, ids)) == whole
                                for out, ids in zip(self.outputs, (left, right), strict=True))
            for kind, ids in zip(both, (left, right), strict=True):
                kind.append(np.array(ids, np.int64) if same else none)
        return both

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, list[bytes]]:
        """For each text the tokens of both kinds and the groups; all links; groups as text."""
        tokens = self.tokens(texts)
        counts = [np.array(list(map(len, kind))) for kind in tokens]
        left, right = (np.concatenate(kind) for kind in tokens)
        if not len(left):
            return [*counts, counts[0]], np.zeros((0, 2), np.int64), [b""] * len(texts)
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, (left, right), strict=True)]
        starts = [np.r_[0, np.cumsum(n)] for n in counts]
        a = shared_ends(*ends, np.unique(starts[0][1:][counts[0] > 0]) - 1)
        b = np.searchsorted(ends[1], ends[0][a])
        groups = np.diff(np.searchsorted(a, starts[0]))

        # Both kinds in one row: the tokens of a group, first kind first.
        sizes = [np.diff(np.r_[-1, x]) for x in (a, b)]
        names = np.empty(len(left) + len(right), np.int64)
        names[np.arange(len(left)) + np.repeat(b + 1 - sizes[1], sizes[0])] = left * 3
        names[np.arange(len(right)) + np.repeat(a + 1, sizes[1])] = right * 3
        names[a + b + 1 - sizes[1]] += 1
        names[a + b + 1] += 2
        edges = (starts[0] + starts[1]).tolist()
        texts_of = [b"".join(map(self.names.__getitem__, names[x:y].tolist()))[:-1] for x, y in itertools.pairwise(edges)]
        return [*counts, groups], np.c_[left[a], right[b]], texts_of


def align_block(aligner: Aligner, block: pa.RecordBatch, keep_groups: bool = False) -> tuple[
        list[np.ndarray], np.ndarray, list[str], list[bytes]]:
    """For the texts of a block: the tokens of both kinds and the groups of each; every
    link as one number; the groups' checksums, and with ``keep_groups`` the groups as text.

    Texts are aligned a few at a time, so only their links stay in memory, not their tokens.
    """
    counts, links, digests, kept = [], [], [], []
    for part in slices(block, STEP_BYTES):
        found, pairs, groups = aligner.align([t.as_py() or "" for t in part.column("text")])
        counts.append(found)
        links.append(pairs[:, 0] << 32 | pairs[:, 1])
        digests += [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
        kept += groups if keep_groups else []
    return [np.concatenate(kind) for kind in zip(*counts, strict=True)], np.concatenate(links), digests, kept


def _arrays(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.r_[0, np.cumsum(list(map(len, values)))].astype("i4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), kind))


def _rated(docs: pa.Table, known: pa.Table) -> pa.Table:
    """The documents of a block with what the corpus knows about their links."""
    known = known.sort_by("at")
    links = docs.column("links").combine_chunks()
    edges = np.r_[0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
    places = links.flatten().to_numpy(zero_copy_only=False)
    docs = docs.drop_columns(["block", "links"])
    for name in ("best", "total"):
        sums = np.r_[0, np.cumsum(known.column(name).to_numpy()[places])].astype(np.int64)
        docs = docs.append_column(name, pa.array(np.diff(sums[edges])))
    return docs


def align_documents(docs: DataFrame, vocabulary: str | None = None, model: str | None = None,
                    doc_id: str = "doc_id", text: str = "text", keep_groups: bool = False) -> DataFrame:
    """Align the tokens of a byte-level vocabulary and a piece model in every document.

    Returns per row ``doc_id``; ``n_a`` and ``n_b``, its tokens of each kind; ``n_groups``
    and ``n_links``; ``n_best``, the links whose pair is the most frequent of all that its
    second token has in the corpus, ties included; ``count_sum``, the sum of its links'
    corpus-wide counts; and ``groups_sha256``, the checksum of the groups as text such as
    ``12,7|9;3|40,41``. With ``keep_groups`` that text comes along.

    The paths name the two vocabulary files, read once where the job starts; by default
    they lie in the folder that TOKENIZER_DIR names. Null and empty texts, and texts that
    the piece model changes, have no tokens: zeros and an empty checksum. Repeated rows
    each get a row and each count; columns other than the two named are not read.

    Links are first counted in blocks of text. Only the distinct pairs of each block are
    summed over the corpus, and the sums return to the block.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY), encoding="utf-8") as file:
        sources = file.read(), pieces.load(model)
    name = hashlib.sha256(sources[0].encode() + sources[1]).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(sources)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _aligners:
            _aligners[name] = Aligner(*shared.value)
        block = TaskContext.get().partitionId() << 32
        for part in itertools.chain.from_iterable(slices(batch, BLOCK_BYTES) for batch in batches):
            counts, links, digests, groups = align_block(_aligners[name], part, keep_groups)
            pairs, place, times = np.unique(links, return_inverse=True, return_counts=True)
            first = [0, *[len(pairs)] * part.num_rows]
            columns = [*map(pa.array, counts), pa.array(digests, pa.string()),
                       pa.array(np.full(part.num_rows, block)),
                       _arrays(np.split(place, np.cumsum(counts[2])[:-1]), pa.int32()),
                       *(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x)) for x in (pairs, times)),
                       *([pa.array(groups, pa.string())] if keep_groups else [])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)
            block += 1

    kind = rows.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string"
    extra = ", groups string" if keep_groups else ""
    schema = f"{result}, block long, links array<int>, pairs array<long>, times array<long>{extra}"
    names = [part.split()[0] for part in schema.split(", ")]
    texts = written(rows.mapInArrow(aligned, schema))

    pairs = texts.where(F.size("pairs") > 0).select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("at", "of")).select(
        "block", "at", F.col("of.pairs").alias("pair"), F.col("of.times").alias("times"))
    totals = pairs.groupBy("pair").agg(F.sum("times").alias("total"))
    most = F.max("total").over(W.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    totals = totals.withColumn("best", (F.col("total") == most).cast("long"))
    known = pairs.join(totals, "pair").select(F.col("block").alias("home"), "at", "best", "total")
    found = texts.drop("pairs", "times").groupBy("block").cogroup(known.groupBy("home")).applyInArrow(
        _rated, f"{result}{extra}, best long, total long")
    return found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.col("best").alias("n_best"),
                        F.col("total").alias("count_sum"), "groups_sha256", *["groups"] * keep_groups)
