from pyspark.sql import functions as F

import corpus_pipeline
from newsprism.llm.bpe import encode_documents
from tests.llm.texts import ODD, prose

KIND = "doc_id long, text string, lang string, source string, n_chars long, row int, kept string"


def corpus(spark):
    rows = [(i, t, None, None, 1, 1, "x") for i, t in ODD]
    rows += [(100 + i, f"{prose(i, 60)} token = abcdef{i}", "en", "abc"[i % 3], 5, i, None) for i in range(60)]
    rows += [(500 + i, prose(3, 60), "en", "a", 5, i, None) for i in range(20)]
    return spark.createDataFrame(rows, KIND)


def test_every_stage_does_its_work(spark):
    docs = corpus(spark)
    stages = dict(corpus_pipeline.STAGES)
    known = stages["languages"](spark, docs, "")
    assert known.columns == docs.columns
    assert {1, 2, 3, 9}.isdisjoint(r.doc_id for r in known.collect()) and known.count() == docs.count() - 4
    distinct = stages["near duplicates"](spark, known, "")
    ids = sorted(r.doc_id for r in distinct.where("doc_id is not null").collect())
    assert ids == [4, 6, 7, 8, *range(100, 160)] and distinct.columns == docs.columns
    clean = stages["secrets"](spark, distinct, "")
    assert clean.where(F.col("text").contains("abcdef")).count() == 0 and clean.count() == distinct.count()
    mixed = stages["source mix"](spark, clean, "")
    assert mixed.columns == docs.columns
    words = F.sum(F.size(F.split(F.trim("text"), r"\s+")))
    before = {r.source: r.n for r in clean.where("source is not null").groupBy("source").agg(words.alias("n")).collect()}
    after = {r.source: r.n for r in mixed.where("source is not null").groupBy("source").agg(words.alias("n")).collect()}
    assert all(n <= 2 * before[s] for s, n in after.items())
    tokens = stages["tokens"](spark, mixed, "")
    assert tokens.count() == mixed.count() and "ids" in tokens.columns


def test_taken_words_follow_the_plan(spark):
    from newsprism.llm.mixing import mix_documents, plan_mix
    docs = corpus(spark).where("doc_id < 400 and doc_id > 90")
    planned = {r.doc_id: r.taken for r in plan_mix(docs).collect() if r.taken}
    taken = mix_documents(docs).groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in taken} == planned


def test_whole_run(spark, scratch):
    corpus(spark).write.parquet(f"{scratch}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch)
    assert result.count() > 0 and result.columns == encode_documents(corpus(spark), keep_ids=True).columns
