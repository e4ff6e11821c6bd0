"""Byte-pair encoding of whole corpora with a given vocabulary.

Documents share most of their words, so each batch merges only the distinct words that
it has not met yet. They are laid out in one array of symbols, with an index from every
mergeable pair to all places where it begins. In ascending order of rank, each pair is
merged at its places and the lists of the pairs beside them are updated. A document's ids are then joined
from its words.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import slices

VOCABULARY = "word_bpe_49k.json"
#: Bytes of text whose new words are merged together.
PART_BYTES = 3 << 20
#: Distinct words that a worker remembers beyond those of the text at hand.
MEMORY = 100_000
#: More than any token id, and more than any rank.
WIDE, NEVER = 1 << 32, (1 << 31) - 1

_models: dict[str, WordBpe] = {}


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file: visible
    Latin-1 characters stand for themselves, the others follow from code point 256."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordBpe:
    """A vocabulary whose words end in a marker, read from its JSON text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        ids = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in ids.items()}
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64).reshape(-1, 3)
        order = np.argsort(pairs := merges[:, 0] * WIDE + merges[:, 1])
        self.pairs, self.pair_ranks, self.merged = pairs[order], order.astype(np.int32), merges[:, 2]
        # Whether a merge can only enable later ones, as in every trained vocabulary.
        made = np.full(max(ids.values()) + 1, -1)
        made[merges[:, 2]] = np.arange(len(merges))
        self.ordered = bool((made[merges[:, :2]] < np.arange(len(merges))[:, None]).all())
        letters = byte_letters()
        self.inner = np.array([ids.get(letters[b], -1) for b in range(256)], np.int32)
        self.last = np.array([ids.get(letters[b] + self.end, -1) for b in range(256)], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.known: dict[bytes, bytes] = {}

    def split(self, text: str) -> list[str | int]:
        """The pieces of a text that are merged apart, and the ids of special tokens."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        found: list[str | int] = []
        for part in self.split_special.split(text) if "<|" in text else (text,):
            if part in self.special:
                found.append(self.special[part])
            else:
                # Each capital is lowered by itself: a final sigma gets no special form.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += self.pieces.findall(lowered)
        return found

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, or ``NEVER``."""
        pairs = left.astype(np.int64) * WIDE + right
        found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pairs, self.pair_ranks[found], np.int32(NEVER))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian 32-bit integers.

        An index holds, for the rank of every active pair, all places where it begins in
        any of the words. The lowest rank goes first, at all its places; the pairs that
        arise beside them join the lists of their own ranks. Places whose pair has changed
        since they were listed are passed over.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, owner = self.inner[data], np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        symbols, owner = symbols[symbols >= 0], owner[symbols >= 0]
        n = len(symbols)
        # ``rank`` belongs to the pair that begins at a symbol; neighbours skip merged ones.
        rank, after, before = np.full(n + 1, NEVER, np.int32), np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(places: np.ndarray) -> None:
            """Rank the pairs that begin at these places, and list the active ones."""
            following = after[places]
            joined = following < n
            joined[joined] = owner[following[joined]] == owner[places[joined]]
            rank[places] = NEVER
            places, following = places[joined], following[joined]
            rank[places] = ranks = self.ranks_of(symbols[places], symbols[following])
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            edges = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]) if len(ranks) else ranks
            for value, start, end in zip(ranks[edges].tolist(), edges.tolist(), [*edges[1:].tolist(), len(ranks)], strict=False):
                if value == NEVER:
                    break
                if value not in index:
                    index[value] = []
                    heappush(queue, value)
                index[value].append(places[start:end])

        enter(np.arange(n, dtype=np.int32))
        while queue:
            lowest = heappop(queue)
            listed = index.pop(lowest)
            places = np.unique(np.concatenate(listed)) if len(listed) > 1 else np.sort(listed[0])
            places = places[rank[places] == lowest]
            if not len(places):
                continue
            if not self.ordered:
                first = np.r_[True, np.diff(owner[places]) > 0]
                if not first.all():
                    index[lowest] = [places[~first]]
                    heappush(queue, lowest)
                places = places[first]
            # In a run of one symbol every second pair is merged.
            run = np.flatnonzero(np.r_[True, after[places[:-1]] != places[1:]])
            if len(run) < len(places):
                places = places[(np.arange(len(places)) - np.repeat(run, np.diff(np.r_[run, len(places)]))) % 2 == 0]
            gone = after[places]
            symbols[places] = self.merged[lowest]
            symbols[gone], rank[gone] = -1, NEVER
            after[places] = after[gone]
            before[after[gone]] = places
            previous = before[places]
            enter(np.unique(np.r_[places, previous[previous >= 0]]))
        left = symbols >= 0
        ids, edges = symbols[left].astype("<u4").tobytes(), 4 * np.searchsorted(owner[left], np.arange(len(words) + 1))
        return [ids[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist(), strict=False)]

    def learn(self, chunks: set[bytes]) -> None:
        """Encode chunks of text between white space, and remember them."""
        if len(self.known) + len(chunks) > MEMORY:
            self.known = {c: self.known[c] for c in chunks if c in self.known}
        split = {chunk: self.split(chunk.decode("utf-8", "replace")) for chunk in chunks if chunk not in self.known}
        words = list({p for pieces in split.values() for p in pieces if isinstance(p, str)})
        ids: dict[str | int, bytes] = {i: np.array([i], "<u4").tobytes() for i in self.special.values()}
        if words:
            ids |= zip(words, self.merge([w.encode() for w in words]), strict=True)
        for chunk, pieces in split.items():
            self.known[chunk] = b"".join([ids[p] for p in pieces])

    def decode(self, ids: Iterable[int]) -> str:
        """Token texts, joined by a space as the vocabulary file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def encode(self, texts: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Token ids as little-endian 32-bit integers, and the decoded text, of each text."""
        chunks: set[bytes] = set()
        for text in texts:
            chunks.update(text.split())
        self.learn(chunks)
        for text in texts:
            found = b"".join(map(self.known.__getitem__, text.split()))
            yield found, self.decode(memoryview(found).cast("I")).encode()


def load(path: str | None = None) -> str:
    """The vocabulary file's text; by default the one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id",
                     text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode every document, decode it again, and return both results' checksums.

    ``vocabulary`` is the path of the vocabulary file, read once where the job starts
    and sent to the tasks. With ``keep_ids`` the ids themselves come along as an array.
    Null texts count as empty: no tokens. Repeated rows each get a row; columns other
    than the two named are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    source = load(vocabulary)
    name = hashlib.sha256(source.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _models:
            _models[name] = WordBpe(shared.value)
        for batch in batches:
            for part in slices(batch, PART_BYTES):
                found = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(),
                          *([np.frombuffer(ids, "<u4").astype("int32")] if keep_ids else []))
                         for ids, decoded in _models[name].encode([t.as_py() or b"" for t in part.column("text")])]
                columns = [pa.array(c, k) for c, k in zip(
                    zip(*found, strict=True), [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    names = [part.split()[0] for part in schema.split(", ")]
    return rows.mapInArrow(encoded, schema)
