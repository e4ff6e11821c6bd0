"""The continuous ingest queries, the event union and RSS files read from a folder."""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import functions as F

from newsprism import jobs
from newsprism.session import OUTPUT_SETTING
from newsprism.sources.feeds import read_feed_files, rss_items
from newsprism.sources.tables import lexicon
from newsprism.streaming import ingest, runner
from newsprism.streaming.landing import union_events
from tests.test_streams import _split_table


def test_continuous_ingest_sends_each_url_once(spark, odd, scratch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    _split_table(odd, data, "api_responses", 3)
    _split_table(odd, data, "feed_documents", 2)

    def run():
        ingest.run_ingest(runner.table_stream(spark, data, "api_responses", 1),
                          runner.table_stream(spark, data, "feed_documents", 1), lexicon(spark, odd), out)
        return [r.asDict() for r in ingest.sent_records(spark, out).collect()]

    sent = run()
    want = {("news-api", r["dedup_url"]) for r in jobs.api_poll_ingest(spark, odd).collect()}
    want |= {("news-rss", r["link"]) for r in jobs.rss_poll_ingest(spark, odd).collect()}
    assert sorted((r["topic"], r["url"]) for r in sent) == sorted(want)
    for r in sent:
        if r["topic"] == "news-rss":
            assert json.loads(r["value"])["url"] == r["url"] and r["key"] == hashlib.md5(r["url"].encode()).hexdigest()[:8]
    rejects = spark.read.parquet(f"{out}/news-api/rejects")
    assert rejects.count() == jobs.api_rejects(spark, odd).count()
    assert len(run()) == len(sent)


def test_lasting_output_folder_sends_nothing_twice(spark, odd, scratch):
    spark.conf.set(OUTPUT_SETTING, scratch)
    try:
        assert jobs.rss_poll_ingest(spark, odd).count() > 0
        assert jobs.rss_poll_ingest(spark, odd).count() == 0
    finally:
        spark.conf.unset(OUTPUT_SETTING)


def test_union_events_aligns_channel_shapes(spark):
    api = spark.createDataFrame([("api", "t", "d", "i")], "channel string, title string, description string, image string")
    rss = spark.createDataFrame([("rss", "t2", "s")], "channel string, title string, summary string")
    rows = {r["channel"]: r for r in union_events(api, rss).collect()}
    assert rows["api"]["summary"] is None and rows["rss"]["description"] is None
    assert rows["rss"]["summary"] == "s" and len(rows["api"]) == 12


def test_feed_files_read_as_documents(spark, scratch):
    # Made-up feed files in a folder per feed.
    os.makedirs(f"{scratch}/feeds/Contoh Feed")
    with open(f"{scratch}/feeds/Contoh Feed/a.xml", "w", encoding="utf-8") as f:
        f.write('<rss version="2.0"><channel><item><title>T</title><link>https://x.example/1</link>'
                "<pubDate>Mon, 27 Apr 2026 10:30:00 +0700</pubDate></item></channel></rss>")
    with open(f"{scratch}/feeds/Contoh Feed/b.xml", "w", encoding="utf-8") as f:
        f.write("<html><body>Service unavailable</body></html>")
    docs = read_feed_files(spark, f"{scratch}/feeds")
    items = rss_items(docs).collect()
    assert [(r["feed_name"], r["link"], str(r["published_at"])) for r in items] == [
        ("Contoh Feed", "https://x.example/1", "2026-04-27 03:30:00")]
