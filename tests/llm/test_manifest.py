import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsprism.llm import manifest
from tests.llm.texts import ODD, documents


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root of a row of nodes, and for each the siblings on its way up."""
    row, paths, places = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(row) > 1:
        for path, place in zip(paths, places, strict=True):
            path += row[place ^ 1:][:1]
        row = [h(*row[i:i + 2]) for i in range(0, len(row), 2)]
        places = [p // 2 for p in places]
    return row[0], paths


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, siblings) of rows (doc_id, source, lang, n_chars, text)."""
    trees = defaultdict(list)
    for row in rows:
        leaf = h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        trees[row[2]].append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = {name: plain_tree([leaf for *_, leaf in sorted(trees[name])]) for name in names}
    root, above = plain_tree([built[name][0] for name in names])
    return [(i if known else None, leaf, built[name][0], root, "".join(path + up)) for name, up in zip(names, above, strict=True)
            for (known, i, leaf), path in zip(sorted(trees[name]), built[name][1], strict=True)]


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_leaves_roots_and_siblings_equal_a_plain_tree(spark, levels):
    rows = [(i, f"s{i % 3}", ["en", "de", None, "é", "solo"][min(i % 7, 3) if i != 50 else 4], None if i % 5 == 0 else i, f"text {i}" * (i % 4))
            for i in range(150)]
    rows += [(i, None, "en", 3, t) for i, t in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    docs = docs.withColumns({"root": F.lit("clash"), "position": F.lit(1), "mine": F.col("doc_id")})
    built = manifest.build_manifest(docs.repartition(7), keep=("mine",), levels=levels)
    got = [(r.doc_id, r.leaf.hex(), r.subroot.hex(), r.root.hex(), r.siblings.hex()) for r in built.collect()]
    assert Counter(got) == Counter(plain_manifest(rows))
    checked = manifest.verify(built).collect()
    assert all(r.verified and r.mine == r.doc_id for r in checked)


def test_a_changed_document_does_not_verify(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(40)], source="web", lang="en", n_chars=6)
    changed = F.when(F.col("doc_id") == 7, "text 8").otherwise(F.col("text"))
    docs = docs.withColumn("claimed", manifest.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), changed))
    rows = manifest.verify(manifest.build_manifest(docs, keep=("claimed",)), "claimed").collect()
    assert [r.doc_id for r in rows if not r.verified] == [7]
    assert len({r.root for r in rows}) == 1


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, None, None, None, None)], "doc_id long, source string, lang string, n_chars int, text string")
    [row] = manifest.verify(manifest.build_manifest(docs)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.siblings == b"" and row.sides == ""
    assert manifest.build_manifest(docs.where("doc_id = 2")).count() == 0
