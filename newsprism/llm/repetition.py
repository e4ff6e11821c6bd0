"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Words are numbered, n-grams of each length get a rolling hash over the word numbers, and
the characters covered by n-grams that occurred before in the text are counted. A text that
repeats itself too much is not kept. The measures need nothing but the text itself, so
the job is one pass without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest share of a text's characters that repeated n-grams may cover, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of lines, and of characters in lines, that may repeat an earlier line.
LINE_LIMIT, LINE_CHAR_LIMIT = 0.30, 0.20
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"
BASE_NGRAM = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, dup_line_chars long, dup_ngram_chars array<long>")


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """True where a value occurs more than once."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(hashes), bool)
    return twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """True for the words inside an n-gram that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int32)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def repeated_ngrams(words: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each length, which words lie in an n-gram found before; for the base length,
    in one found twice or more, the first included.

    An n-gram can only repeat where its shorter prefix does, so each length looks only
    at the places that the length before left.
    """
    covered = {n: np.zeros(len(words), bool) for n in lengths}
    values = (words.astype(np.uint64) + np.uint64(1)) * _MIX
    values ^= values >> np.uint64(29)
    at, done, hashes = np.arange(len(words)), 0, np.zeros(len(words), np.uint64)
    for n in sorted(lengths):
        inside = at + n <= len(words)
        at, hashes = at[inside], hashes[inside]
        for k in range(done, n):
            hashes = hashes * _STEP + values[at + k]
        again = _repeated(hashes)
        at, hashes, done = at[again], hashes[again], n
        if not len(at):
            break
        later = np.ones(len(at), bool)
        if n != BASE_NGRAM:
            later[np.unique(hashes, return_index=True)[1]] = False
        covered[n] = _covered(at[later], n, len(words))
    return covered


def measure(text: bytes | None) -> dict:
    """The measures and verdict of one UTF-8 text; null counts as an empty text."""
    text = text or b""
    words = text.split()
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    lengths = np.fromiter((len(w.decode("utf-8", "replace")) for w in numbers), np.int64, len(numbers))
    chars = lengths[ids]
    total = int(chars.sum())
    covered = repeated_ngrams(ids, [BASE_NGRAM, *NGRAM_LIMITS])

    seen: set[bytes] = set()
    n_lines = dup_lines = dup_line_chars = 0
    for line in text.split(b"\n"):
        if line.strip():
            n_lines += 1
            if line in seen:
                dup_lines += 1
                dup_line_chars += sum(int(lengths[numbers[w]]) for w in line.split())
            seen.add(line)

    n_repeat = int(covered[BASE_NGRAM].sum())
    by_length = [int(chars[covered[n]].sum()) for n in NGRAM_LIMITS]
    failed = len(words) < MIN_WORDS or 100 * n_repeat > 50 * len(words)
    kept = (not failed and dup_lines <= LINE_LIMIT * n_lines and dup_line_chars <= LINE_CHAR_LIMIT * total
            and all(c <= limit * total for c, limit in zip(by_length, NGRAM_LIMITS.values(), strict=True)))
    return {"n_words": len(words), "word_chars": total, "n_symbols": sum(map(text.count, SYMBOLS)),
            "n_dup_lines": dup_lines, "n_repeat_words": n_repeat, "base_failed": failed, "kept": kept,
            "dup_line_chars": dup_line_chars, "dup_ngram_chars": by_length}


def repetition_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Repetition measures and verdict of every document.

    Null and empty texts have no words and fail the base rule. Repeated rows each get a
    row. Other columns of ``docs`` are not read, whatever their names.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(t.as_py()) for t in batch.column("text")]
            names = list(found[0]) if found else []
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([f[n] for f in found]) for n in names)],
                names=["doc_id", *names])

    return rows.mapInArrow(measured, f"doc_id {kind}, {COLUMNS}")
