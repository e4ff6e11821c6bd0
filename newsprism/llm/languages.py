"""Language identification of texts that may mix languages.

Every language is a distribution over hashed letter trigrams, learned from labelled
documents. A text is a mixture of these distributions: expectation-maximisation finds
the share of each language, and languages are added only while the gain in likelihood
exceeds a penalty for one more share to estimate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
#: Trigrams are hashed into so many cells, so a language's model has a fixed size.
CELLS = 1 << 16
ROUNDS = 12
#: A share below this is taken for chance likeness between languages.
LEAST_SHARE = 0.02
#: Weight given to a cell that a language never showed.
PRIOR = 0.5
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@cache
def _letters() -> np.ndarray:
    """For every 16-bit unit, itself if it is a letter or half of a pair, else 0."""
    return np.fromiter((c if chr(c).isalpha() or 0xD800 <= c < 0xE000 else 0 for c in range(1 << 16)), np.uint32, 1 << 16)


def trigram_cells(text: str) -> np.ndarray:
    """The cells of a text's letter trigrams; a run of other characters counts as one gap."""
    letters = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-16-le", "surrogatepass"), "<u2")]
    filled = letters != 0
    letters = letters[np.r_[True, filled[1:] | filled[:-1]]]
    joined = (letters[:-2] * _MIX[0] + letters[1:-1]) * _MIX[1] + letters[2:]
    return ((joined * _MIX[2]) >> np.uint32(16)).astype(np.uint16)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.crc32(F.encode(F.coalesce(doc_id.cast("string"), F.lit("")), "UTF-8")) % 4 == 2


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per cell, from columns ``lang`` and ``text``.

    All labelled rows count. Each task sums its rows first, so what is shuffled and
    fetched has a fixed size per language.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                cells = sums.setdefault(lang, np.zeros(CELLS, np.int64))
                cells += np.bincount(trigram_cells(text.as_py()), minlength=CELLS)
        for lang, cells in sums.items():
            seen = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(cells[seen])], names=["lang", "cell", "n"])

    sums = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text").mapInArrow(
        counted, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(sums.column("lang").to_pylist()))
    counts = np.full((len(langs), CELLS), PRIOR)
    rows = np.searchsorted(np.array(langs, object), np.array(sums.column("lang").to_pylist(), object)) if langs else []
    counts[rows, sums.column("cell").to_numpy()] += sums.column("n").to_numpy()
    return langs, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def shares_of(model: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The share of each language in a text with these trigram cells."""
    distinct, counts = np.unique(cells, return_counts=True)
    odds, total = model[:, distinct].astype(np.float64), counts.sum()

    def fit(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
        for _ in range(rounds):
            mixed = shares @ odds
            shares = shares * (odds @ (counts / mixed)) / total
        return shares, float(counts @ np.log(shares @ odds))

    everything, _ = fit(np.full(len(model), 1 / len(model)), ROUNDS)
    order = np.argsort(-everything, kind="stable")
    best, reached = None, -np.inf
    for n in range(1, 1 + max(1, int((everything >= LEAST_SHARE).sum()))):
        start = np.zeros(len(model))
        start[order[:n]] = np.maximum(everything[order[:n]], 1e-6)
        shares, likelihood = fit(start / start.sum(), ROUNDS if n > 1 else 0)
        if likelihood - n * np.log(total) <= reached:
            break
        best, reached = shares, likelihood - n * np.log(total)
    return best


def _identified(docs: DataFrame, rows: DataFrame, unlabelled: str = UNKNOWN) -> DataFrame:
    """``rows`` (``text`` and columns to carry along) with the languages learned from ``docs``.

    If ``docs`` has no labels to learn from, texts with a letter are called ``unlabelled``.
    """
    langs, model = learn(docs.where(~held_out(F.col("doc_id"))))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = rows.drop("text").schema

    def named(text: str | None) -> tuple[str, float, list[str]]:
        if not langs or not has_letter(text):
            return unlabelled if has_letter(text) else UNKNOWN, 0.0, []
        shares = shares_of(shared.value, trigram_cells(text))
        order = [i for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
        return langs[order[0]], min(1.0, float(shares[order[0]])), [langs[i] for i in order]

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [named(t.as_py()) for t in batch.column("text")]
            columns = [pa.array([f[i] for f in found], k) for i, k in enumerate((pa.string(), pa.float64(), pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, carried.names), *columns],
                                             names=[*carried.names, "lang_pred", "score", "languages"])

    schema = StructType([*carried, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("languages", ArrayType(StringType()))])
    return rows.mapInArrow(identified, schema)


def _read(docs: DataFrame, doc_id: str, text: str, lang: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))


def identify_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The main language of every document, learned from the labels outside the held-out part.

    ``score`` is the main language's share of the text; ``languages`` lists all that were
    found, largest share first. Texts that are null or without a letter are ``und`` with
    score 0, and so is everything if there are no labels. Repeated rows each get a row;
    columns other than the three named are not read.
    """
    rows = _read(docs, doc_id, text, lang)
    return _identified(rows, rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"))


def keep_identified(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in some language; all their columns stay as they are.

    Without labels no language can be named, and every text with a letter stays.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    found = _identified(_read(docs, doc_id, text, lang), docs.select(whole, F.col(text).alias("text")), unlabelled="any")
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")
