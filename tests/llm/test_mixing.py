from collections import defaultdict

from newsprism.llm import mixing
from tests.llm.texts import ODD


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while True:
        total = sum(weight[s] for s in free)
        above = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in free}
        for s in above:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
            free.remove(s)


def test_budgets_and_taken_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 20)
    rows = [(i, t, None) for i, t in ODD]
    rows += [(100 + i, "w " * (i % 40), "abcdé🙂"[i % 6 if i % 3 else 0]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.plan_mix(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    names = {i: s for i, _, s in rows}
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"]
        sizes[names[r.doc_id]] += r["size"]
        taken[names[r.doc_id]] += r.taken
        target[names[r.doc_id]] = r.target
    expected = plain_targets(sizes)
    for s, words in sizes.items():
        assert abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - target[s]) <= 1
        assert all(r.source_size == words for r in got if names[r.doc_id] == s)
    again = mixing.plan_mix(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_one_source_and_no_rows(spark):
    kind = "doc_id long, text string, source string"
    one = mixing.plan_mix(spark.createDataFrame([(1, "a b c d", "x"), (2, None, "x")], kind)).collect()
    assert sorted((r.doc_id, r.taken) for r in one) in ([(1, 6), (2, 0)],)
    assert mixing.plan_mix(spark.createDataFrame([], kind)).count() == 0
