"""Items recovered from damaged RSS documents. The feeds are made up or cut off here."""

import pytest
from pyspark.sql import functions as F

from newsprism import jobs
from newsprism.sources import salvage, tables
from newsprism.sources.feeds import feed_rejects, rss_items

ITEM = "<item><title>T{0}</title><link>l{0}</link></item>"
ONE, TWO = ITEM.format(1), ITEM.format(2)


@pytest.mark.parametrize(("body", "links"), [
    (f"<rss><channel>{ONE}{TWO}<item><title>Unfin", ["l1", "l2"]),
    (f"<rss><channel>{ONE}<b></i>{TWO}</channel></rss>", ["l1"]),
    (f"<rss><channel>{ONE}&unknown;{TWO}</channel></rss>", ["l1"]),
    (f"<rss><channel>{ONE}<item a='>'/>{TWO[:-1]}", ["l1", None]),
    (f"<rss><channel><!-- {ONE} -->{TWO}\x01", ["l2"]),
    (f"<rss><channel><title><![CDATA[</channel>]]></title>{ONE}</channel><channel>{TWO}</channel>", ["l1", "l2"]),
    (f"<rss><channel><group>{ONE}</group>{TWO}", ["l2"]),
    (f"<html><channel>{ONE}", []), (f"<rss>{ONE}", []), ("", []), ("no markup", []), (f"<rss><channel>{ONE}</channel></rss> more", ["l1"]),
])
def test_items_before_the_fault(spark, body, links):
    docs = spark.createDataFrame([(1, "feed", body), (2, "feed", None), (3, "feed", "<rss/>")], "document_id long, feed_name string, body string")
    docs = docs.withColumn("fetched_at", F.lit("2026-04-27").cast("timestamp"))
    assert [r.link for r in salvage.salvaged_items(docs).orderBy("pos").collect()] == links


def test_cut_off_feeds_give_the_items_of_the_whole_feed(spark, sf001):
    whole = tables.feed_documents(spark, sf001).join(feed_rejects(tables.feed_documents(spark, sf001)).where("pos is null"), "document_id", "left_anti")
    cut = F.expr("substr(body, 1, cast(length(body) * (0.3 + document_id % 7 / 10) as int))")
    parts = whole.withColumn("body", cut).where(~F.col("body").endswith("</rss>"))
    expected = rss_items(whole.join(parts.select("document_id", F.col("body").alias("part")), "document_id").where("body != part"))
    ended = parts.select("document_id", F.regexp_count("body", F.lit("</item>")).alias("n"))
    expected = expected.join(ended, "document_id").where("pos < n").drop("n")
    got = salvage.salvaged_items(parts)
    assert got.count() == expected.count() > 100 and got.exceptAll(expected.select(*got.columns)).isEmpty()


def test_the_job_writes_what_it_returns(spark, odd):
    rejected = feed_rejects(tables.feed_documents(spark, odd)).where("reason = 'malformed'")
    got = jobs.feed_salvage(spark, odd)
    assert got.select("document_id").distinct().join(rejected, "document_id", "left_anti").isEmpty()
