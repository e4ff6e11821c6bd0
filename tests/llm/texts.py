"""Rows that the tests of the corpus operators share. All texts are made up here."""

from __future__ import annotations

import random

LONG = " ".join(f"word{i % 997} and" for i in range(30_000))

#: (doc_id, text): nulls, empty and blank texts, odd white space, repeated rows, one long text.
ODD = [
    (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "one"), (5, "one"), (None, "no id here"),
    (6, "Ünï cödé text \x0b\x0c Σας ΟΔΟΣ İstanbul 12³ é 漢字 🙂🙂 <|endoftext|>x"),
    (7, "a b c a b c a b c\nsame line\nsame line\n\n\n"), (8, LONG), (9, "#*$%&|<> " * 40)]


def documents(spark, rows, **extra):
    """A documents table; ``extra`` columns get one value each."""
    from pyspark.sql import functions as F
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({k: F.lit(v) for k, v in extra.items()})


def prose(seed: int, n_words: int, vocabulary: int = 4000) -> str:
    """Random words, hardly ever the same five in a row."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))
