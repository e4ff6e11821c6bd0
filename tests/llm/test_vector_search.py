import random

from pyspark.sql import functions as F

from newsprism.llm import vector_search

KIND = "vec_id long, embedding array<float>, score int, rank string"


def plain(rows):
    whole = [(i, [int(256 * x // 1) for x in v]) for i, v, *_ in rows
             if i is not None and v is not None and all(x is not None and abs(x) < float("inf") for x in v)]
    found = {}
    for i, v in whole:
        if i % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in whole if j != i and len(w) == len(v)]
            found[i] = [(j, -s) for s, j in sorted(scores)[:5]]
    return {i: f for i, f in found.items() if f}


def test_results_equal_a_full_comparison(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(i, [rng.randrange(-64, 64) / 64 for _ in range(20)], 1, "x") for i in range(400)]
    rows += [(i, [0.5] * 20, 1, "x") for i in range(400, 700)]
    rows += [(700, None, 1, "x"), (None, [1.0] * 20, 1, "x"), (710, [float("nan")] * 20, 1, "x"), (720, [None] * 20, 1, "x"),
             (730, [float("inf")] * 20, 1, "x"), (740, [1.0, 2.0], 1, "x"), (741, [1.0, 2.0], 1, "x"), (742, [], 1, "x")]
    table = spark.createDataFrame(rows, KIND)
    for numbers in (1 << 22, 20 * 150):
        monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", numbers)
        got = {}
        for r in vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert got == plain(rows)


def test_empty_table(spark):
    assert vector_search.nearest_vectors(spark.createDataFrame([], KIND), F.col("vec_id") % 10 == 0).count() == 0
