"""Encoding and decoding with a SentencePiece byte-pair model, with the source of every piece.

A text is first normalised: at every place the longest entry of the model's compiled
character map is replaced, and each character written remembers the byte of the source
that it came from. Pieces are then merged inside runs of text that no piece of the
vocabulary can cross, and each piece's span is read back from that alignment. Documents
share most of their runs, so every task merges a run once.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import slices

MODEL = "piece_bpe_32k.model"
#: Stands for a space in pieces.
SPACE = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Distinct runs of text that a task remembers before it starts over.
MEMORY = 300_000
#: Characters from which a run is merged with a queue; a cost above every piece's.
LONG, NEVER = 80, float("inf")

_models: dict[str, PieceModel] = {}


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


class CharacterMap:
    """A model's compiled replacements: a double-array trie over UTF-8 bytes, then the
    replacement texts, each ended by a zero byte."""

    def __init__(self, data: bytes):
        size = int.from_bytes(data[:4], "little")
        self.units = np.frombuffer(data, "<u4", size // 4, 4).tolist() if data else []
        self.texts = data[4 + size:]

    def longest(self, source: bytes, start: int) -> tuple[int, str] | None:
        """Length and replacement of the longest entry at ``start``, if there is one."""
        found, node = None, 0
        unit = self.units[0]
        for at in range(start, len(source)):
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            node ^= source[at]
            unit = self.units[node]
            if unit & 0x800000FF != source[at]:
                break
            if unit & 256:
                value = self.units[node ^ ((unit >> 10) << ((unit & 512) >> 6))] & 0x7FFFFFFF
                found = at + 1 - start, self.texts[value:self.texts.index(0, value)].decode()
        return found


class Normaliser:
    """Normalises texts as a model's specification says, and aligns them with their source."""

    def __init__(self, spec: bytes = b""):
        fields = {3: 1, 4: 1, 5: 1} | dict(message_fields(spec))
        self.map = CharacterMap(fields.get(2, b""))
        self.prefix, self.squeeze, self.escape = (bool(fields[k]) for k in (3, 4, 5))

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normal form, and for each of its characters and its end the source byte.

        Without replacements nothing moves but the space put in front, and ``plain_origin``
        gives the alignment when it is asked for.
        """
        if not text:
            return "", np.zeros(1, np.int64)
        if not self.map.units and not self.squeeze:
            plain = " " * self.prefix + text
            return plain.replace(" ", SPACE) if self.escape else plain, None
        source, at = text.encode(), 0
        out: list[str] = []
        origin: list[int] = []
        while at < len(source):
            lead = source[at]
            width = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            width, part = (self.map.units and self.map.longest(source, at)) or (width, source[at:at + width].decode())
            for letter in part:
                if not (self.squeeze and letter == " " and (not out or out[-1] == " ")):
                    out.append(letter)
                    origin.append(at)
            at += width
        if self.squeeze and out and out[-1] == " ":
            out.pop()
            at = origin.pop()
        if out and self.prefix:
            out.insert(0, " ")
            origin.insert(0, origin[0])
        plain = "".join(out)
        return plain.replace(" ", SPACE) if self.escape else plain, np.array([*origin, at])

    def plain_origin(self, text: str) -> np.ndarray:
        """The alignment of a text that has no replacements."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        widths = 1 + (points > 0x7F) + (points > 0x7FF).astype(np.int64) + (points > 0xFFFF)
        return np.r_[[0] * (1 + self.prefix), np.cumsum(widths)]


class PieceModel:
    """A byte-pair model file of the SentencePiece library."""

    def __init__(self, data: bytes):
        pieces, trainer, spec = [], {}, b""
        for field, value in message_fields(data):
            if field == 1:
                piece = dict(message_fields(value))
                score = np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]
                pieces.append((piece[1].decode(), float(score), piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(message_fields(value))
            elif field == 3:
                spec = value
        if trainer.get(3) != 2 or {kind for *_, kind in pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only byte-pair models without user-defined or unused pieces can be read")
        self.normalise = Normaliser(spec)
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == NORMAL}
        self.cost = {p: -score for p, score, kind in pieces if kind == NORMAL}
        self.bytes = [i for i, (*_, kind) in enumerate(pieces) if kind == BYTE]
        self.unknown = next(i for i, (*_, kind) in enumerate(pieces) if kind == UNKNOWN)
        self.end = trainer.get(42, 2)
        self.decimal = [b"%d" % i for i in range(len(pieces))]
        #: The bytes that each id decodes to.
        self.output = [p.replace(SPACE, " ").encode() if kind == NORMAL else b"" for p, _, kind in pieces]
        self.output[self.unknown] = trainer.get(44, " ⁇ ".encode())
        for byte, i in enumerate(self.bytes):
            self.output[i] = bytes([byte])
        # No piece has a space after another character, so no merge crosses such a place.
        whole = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.runs = re.compile(r"(?s).+" if whole else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, tuple[bytes, bytes, bytes, bytes]] = {}

    def merge(self, run: str) -> list[str]:
        """The pieces of a run: the cheapest pair of neighbours is joined first, from the left."""
        if len(run) > LONG:
            return self.merge_long(run)
        parts, cost = list(run), self.cost.get
        costs = [cost(pair, NEVER) for pair in map(add, parts, parts[1:])]
        while costs and (least := min(costs)) < NEVER:
            at = costs.index(least)
            parts[at] += parts.pop(at + 1)
            del costs[at]
            if at:
                costs[at - 1] = cost(parts[at - 1] + parts[at], NEVER)
            if at < len(costs):
                costs[at] = cost(parts[at] + parts[at + 1], NEVER)
        return parts

    def merge_long(self, run: str) -> list[str]:
        """The same with a queue of pairs, whose time grows with n log n."""
        parts, cost = [*run, ""], self.cost
        after, before = list(range(1, len(parts))), list(range(-1, len(run) - 1))
        queue = [(cost[pair], i, pair) for i, pair in enumerate(map(add, run, run[1:])) if pair in cost]
        heapify(queue)
        while queue:
            _, left, pair = heappop(queue)
            right = after[left]
            if not parts[left] or not parts[right] or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, ""
            after[left] = following = after[right]
            if following < len(run):
                before[following] = left
                if (joined := pair + parts[following]) in cost:
                    heappush(queue, (cost[joined], left, joined))
            if (previous := before[left]) >= 0 and (joined := parts[previous] + pair) in cost:
                heappush(queue, (cost[joined], previous, joined))
        return [p for p in parts if p]

    def learn(self, run: str) -> tuple[bytes, bytes, bytes, bytes]:
        """Ids (32-bit), the same in decimal, characters of each piece (32-bit) and decoded bytes."""
        parts = self.merge(run)
        ids, widths = list(map(self.ids.get, parts)), list(map(len, parts))
        if None in ids:
            ids, widths = [], []
            for part in parts:
                found = [self.ids[part]] if part in self.ids else self.spelled(part)
                ids += found
                # The last byte of a character stands for it, the others cover nothing.
                widths += [0] * (len(found) - 1) + [len(part)]
        if len(self.known) >= MEMORY:
            self.known.clear()
        self.known[run] = result = (array("i", ids).tobytes(), b" ".join(map(self.decimal.__getitem__, ids)),
                                    array("i", widths).tobytes(), self.joined(ids))
        return result

    def spelled(self, part: str) -> list[int]:
        """The ids of text that is no piece."""
        return [self.bytes[b] for b in part.encode()] if self.bytes else [self.unknown]

    def joined(self, ids: Iterable[int]) -> bytes:
        """What ids stand for, one after the other; broken UTF-8 becomes U+FFFD."""
        output = b"".join(map(self.output.__getitem__, ids))
        return output if output.isascii() else output.decode("utf-8", "replace").encode()

    def encode(self, text: str) -> tuple[bytes, bytes, bytes, bytes]:
        """As ``learn``, for a whole text and without the end id. The decoded bytes lack
        the space that normalising put in front."""
        get, learn = self.known.get, self.learn
        found = [get(run) or learn(run) for run in self.runs.findall(self.normalise(text)[0])]
        if not found:
            return b"", b"", b"", b""
        ids, decimal, widths, decoded = zip(*found, strict=True)
        front = self.normalise.prefix or self.normalise.squeeze
        return b"".join(ids), b" ".join(decimal), b"".join(widths), b"".join(decoded)[decoded[0][:1] == b" " and front:]

    def spans(self, text: str, widths: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First and last byte (exclusive) in the source of each piece."""
        sizes = np.frombuffer(widths, "<i4")
        ends = np.cumsum(sizes)
        origin = self.normalise(text)[1]
        if origin is None:
            origin = self.normalise.plain_origin(text)
        return origin[ends - sizes], origin[ends]


def load(path: str | None = None) -> bytes:
    """The model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: str | None = None, doc_id: str = "doc_id",
                  text: str = "text", keep_spans: bool = False) -> DataFrame:
    """Encode every document with an end id, decode it again, and return checksums.

    ``ids_sha256`` is that of the decimal ids joined by a space, ``decoded_sha256`` that of
    the decoded text, ``spans_sha256`` that of each piece's first and last byte in the
    source as little-endian 64-bit numbers. With ``keep_spans`` the ids and spans come along
    as arrays; the end id covers nothing and has no span.

    ``model`` is the path of a model file, read once where the job starts and sent to the
    tasks. Null and empty texts hold only the end id. Repeated rows each get a row; columns
    other than the two named are not read.
    """
    source = load(model)
    name = hashlib.sha256(source).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(source)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    arrays = ", ids array<int>, starts array<long>, ends array<long>" if keep_spans else ""
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string{arrays}"
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    names = [part.split()[0] for part in schema.split(", ")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _models:
            _models[name] = PieceModel(shared.value)
        pieces = _models[name]
        last = np.array([pieces.end], "<i4")

        def row(whole: str) -> tuple:
            ids, decimal, widths, decoded = pieces.encode(whole)
            starts, ends = pieces.spans(whole, widths)
            digests = b" ".join([decimal, b"%d" % pieces.end] if ids else [b"%d" % pieces.end]), decoded, np.c_[starts, ends].astype("<i8").tobytes()
            arrays = (np.r_[np.frombuffer(ids, "<i4"), last], starts, ends) if keep_spans else ()
            return len(ids) // 4 + 1, *(hashlib.sha256(d).hexdigest() for d in digests), *arrays

        for batch in batches:
            for part in slices(batch):
                found = [row(t.as_py() or "") for t in part.column("text")]
                columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=False)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=names)

    return rows.mapInArrow(encoded, schema)
