import random
import re

import pytest

from newsprism.llm import near_dedup
from tests.llm.texts import ODD, documents, prose


def plain(rows):
    """Component of every id and set size of every row, by comparing all pairs."""
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(5, len(words))
        return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if n else frozenset()

    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in sets}
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((i, len(s), group[i], group[i] == i) for i, s in sets)


def edited(text, rng, share):
    return " ".join(f"e{rng.randrange(10 ** 6)}" if rng.random() < share else w for w in text.split())


@pytest.fixture(scope="module")
def rows():
    rng, found = random.Random(3), [(i, t) for i, t in ODD if i is not None and i != 8]
    for base in range(6):
        text = prose(base, rng.randrange(20, 200))
        found += [(100 * base + 50 + k, edited(text, rng, rng.choice([0, 0.01, 0.03, 0.05, 0.08]))) for k in range(12)]
    passage = prose(77, 60)
    found += [(5000 + k, f"{passage} {prose(600 + k, 25)}") for k in range(12)]
    found += [(6000 + k, " ".join(prose(78, 60 + k).split()[k:])) for k in range(0, 40, 4)]
    return found


def test_groups_equal_a_full_comparison(spark, rows):
    got = near_dedup.near_duplicates(documents(spark, rows, node=1, band="x", root=None)).collect()
    assert sorted(tuple(r) for r in got) == plain(rows)


def test_chains_become_one_component(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (200, 201)]
    random.Random(1).shuffle(edges)
    roots = {r.node: r.root for r in near_dedup.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 90, 90: 90, 95: 90, 200: 200, 201: 200}


def test_rows_without_id_or_links(spark):
    rows = [(None, "a b"), (None, None), (3, "A b"), (4, None)]
    got = near_dedup.near_duplicates(documents(spark, rows)).collect()
    assert sorted(((str(r.doc_id), r.component_id, r.kept) for r in got), key=str) == [("3", 3, True), ("4", 4, True), ("None", 3, True), ("None", None, True)]
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0
