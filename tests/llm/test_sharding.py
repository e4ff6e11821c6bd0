import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from newsprism.llm import sharding
from tests.llm.texts import ODD, documents


def test_sizes_checksums_and_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 3)
    rows = [*ODD, *((i, f"text {i}") for i in range(100, 700))]
    got = sharding.shard_documents(documents(spark, rows, shard=9, block="x"), 16).collect()
    raw = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == raw
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.law == "key" and r.grown_shard in (r.shard, 16)
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_documents_spread_by_weight_and_move_only_where_weights_change(spark):
    before = {"a": {"r": {0: 1, 1: 1}}, "b": {"r": {2: 2}, "s": {3: 2}}}
    after = {"a": {"r": {0: 1, 1: 1}}, "b": {"r": {2: 2}, "s": {3: 4}}}
    keys = spark.range(30_000)
    moved = keys.select(sharding.place(F.col("id"), before).alias("x"), sharding.place(F.col("id"), after).alias("y"))
    counts = {(r.x, r.y): r["count"] for r in moved.groupBy("x", "y").count().collect()}
    share = Counter()
    for (x, _), n in counts.items():
        share[x] += n / 30_000
    assert all(abs(share[k] - w / 6) < 0.02 for k, w in {0: 1, 1: 1, 2: 2, 3: 2}.items())
    assert all(x == y or y in (2, 3) for x, y in counts)
    assert not any(x == 3 and y != 3 for x, y in counts)


def test_each_added_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(5_000)
    places = [sharding.place(F.col("id"), sharding.tree_of(n)).alias(f"n{n}") for n in (16, 17, 18, 19)]
    for row in keys.select(*places).collect():
        for n in (17, 18, 19):
            assert row[f"n{n}"] in (row[f"n{n - 1}"], n - 1)


def test_empty_table(spark):
    assert sharding.shard_documents(documents(spark, [])).count() == 0
