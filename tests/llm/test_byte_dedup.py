import hashlib
import random

import pytest

from newsprism.llm import byte_dedup
from newsprism.llm.byte_dedup import remove_repeats
from newsprism.operators.seen_urls import possible_matches
from tests.llm.texts import ODD, documents, prose


def plain(rows):
    """By looking at every 100-byte string in order; ids are unique here."""
    seen, found = set(), []
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            string = data[s:s + 100]
            if string in seen:
                gone[s:s + 100] = b"\x01" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    found = [(i, t) for i, t in dict(ODD).items() if i is not None and i != 8]
    shared = [prose(k, 40) for k in range(6)]
    for i in range(100, 220):
        parts = [prose(i, rng.randrange(1, 30))]
        for _ in range(rng.randrange(3)):
            piece = rng.choice(shared)
            a = rng.randrange(60)
            parts += [piece[a:a + rng.randrange(80, 200)], prose(i * 7, rng.randrange(1, 20))]
        found.append((i, "".join(parts) if i % 5 else shared[i % 6] + "é"))
    found += [(300, "a" * 350), (301, "ab" * 200), (302, "b" + "a" * 120), (303, "🙂" * 60), (304, prose(1, 60) * 2)]
    rng.shuffle(found)
    return found


def test_removed_bytes_equal_a_plain_search(spark, rows):
    got = remove_repeats(documents(spark, rows, copy=1, open="x").repartition(5)).drop("kept").collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_repeated_rows_and_missing_ids(spark):
    text = prose(1, 50)
    got = remove_repeats(documents(spark, [(1, text), (1, text), (2, text), (None, prose(2, 50)), (3, None)])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("1", 0), ("1", 0), ("2", len(text)), ("3", 0), ("None", 0)]
    assert remove_repeats(documents(spark, [])).count() == 0


def test_phrases_that_occur_once_end_before_the_shuffle(spark, monkeypatch):
    counts = []

    def screened(rows, *args):
        kept = possible_matches(rows, *args)
        counts.append((rows.count(), kept.count()))
        return kept

    monkeypatch.setattr(byte_dedup, "possible_matches", screened)
    texts = [(i, prose(i, 80)) for i in range(300)]
    assert remove_repeats(documents(spark, [*texts, (300, texts[0][1] + " and more")])).where("n_removed > 0").count() == 1
    rows, kept = counts[0]
    assert 0 < kept < rows / 4
