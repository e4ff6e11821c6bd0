"""Landing from topics, live snapshots over several micro-batches, compaction reruns and
RSS ingest against a plain-Python reading."""

from __future__ import annotations

import email.utils
import os
from datetime import timezone
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from newsprism import jobs
from newsprism.operators.cards import latest_per_channel
from newsprism.plans import storage
from newsprism.sources.tables import landed_events
from newsprism.streaming import landing, runner
from tests.test_streams import _split_table


def test_topic_to_landing_lands_each_record_once_across_restarts(spark, odd, scratch):
    data = os.path.join(scratch, "data")
    paths = _split_table(odd, data, "topic_records", 2)
    args = (f"{scratch}/landing", f"{scratch}/rejects", f"{scratch}/ckpt")
    landing.topic_to_landing(spark, runner.table_stream(spark, data, "topic_records", 1), *args)
    landing.topic_to_landing(spark, runner.table_stream(spark, data, "topic_records", 1), *args)  # restart
    landed = landing.read_landing_rows(spark, args[0])
    decoded = jobs.topic_decode(spark, odd)
    assert landed.count() == decoded.count()
    assert landed.select("topic", "partition", "offset").distinct().count() == landed.count()
    rejects = spark.read.parquet(args[1])
    assert rejects.count() == jobs.topic_rejects(spark, odd).count()
    # consumer_timestamp is kept when the event carries the key and stamped otherwise.
    joined = landed.alias("l").join(decoded.alias("d"), ["topic", "partition", "offset"])
    carried = joined.filter(F.col("d.consumer_timestamp").isNotNull())
    assert carried.filter(F.col("l.consumer_timestamp") != F.col("d.consumer_timestamp")).count() == 0
    assert landed.filter(F.col("consumer_timestamp").isNull()).count() <= decoded.filter(
        F.col("consumer_timestamp").isNull()).count()
    assert len(paths) == 2


def test_live_snapshot_over_batches_equals_latest_of_all_rows(spark, odd, scratch):
    data = os.path.join(scratch, "data")
    _split_table(odd, data, "landed_events", 3)
    work = os.path.join(scratch, "snap")
    landing.live_snapshot(spark, runner.table_stream(spark, data, "landed_events", 1), work)
    got = landing.latest_snapshot_rows(spark, work)
    want = latest_per_channel(landed_events(spark, odd))
    cols = ["channel", "consumer_timestamp", "timestamp"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
    versions = [d for d in os.listdir(os.path.join(work, "versions")) if d.startswith("batch=")]
    assert len(versions) == 3


def test_compaction_rerun_replaces_partitions(spark, odd, scratch):
    events = landed_events(spark, odd)
    storage.compact_landing(events, f"{scratch}/t")
    storage.compact_landing(events, f"{scratch}/t")
    assert storage.read_compacted(spark, f"{scratch}/t").count() == events.count()


def _text(item, tag):
    el = item.find(tag)
    return None if el is None else "".join(el.itertext())


def test_rss_ingest_matches_plain_python(spark, odd):
    rows = pq.read_table(os.path.join(odd, "feed_documents.parquet")).to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["document_id"])):
        try:
            root = ET.fromstring((r["body"] or "").encode("utf-8"))
        except ET.ParseError:
            continue
        if root.tag != "rss":
            continue
        for pos, item in enumerate(root.findall("./channel/item")):
            link = _text(item, "link") or _text(item, "url")
            if link and link not in first:
                first[link] = (r["document_id"], pos, r["feed_name"], _text(item, "title") or "", _text(item, "pubDate"))
    got = {r["link"]: r for r in jobs.rss_poll_ingest(spark, odd).collect()}
    assert set(got) == set(first)
    for link, (doc, pos, feed, title, pub) in first.items():
        row = got[link]
        assert (row["document_id"], row["pos"], row["source"], row["title"]) == (doc, pos, feed, title)
        if pub:
            try:
                parsed = email.utils.parsedate_to_datetime(pub)
            except (TypeError, ValueError):
                parsed = None
            if parsed is not None:
                if parsed.tzinfo is not None:
                    parsed = parsed.astimezone(timezone.utc).replace(tzinfo=None)
                assert row["published_at"] == parsed, (pub, row["published_at"])
            else:
                assert row["published_at"] is None, pub
        else:
            assert row["published_at"] is not None  # the fetch time stands in


def test_title_topic_model_ranks_topics_by_volume(spark, sf001):
    rows = jobs.title_topic_model(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["articles"] for r in rows] == sorted((r["articles"] for r in rows), reverse=True)
    assert all(len(r["top_terms"]) > 0 for r in rows)


def test_topic_fit_uses_every_headline_and_word(spark, sf001):
    from newsprism.operators.headline_topics import fit_headline_topics
    from newsprism.sources.tables import landed_events, lexicon
    vectorizer, lda, vectors = fit_headline_topics(landed_events(spark, sf001), lexicon(spark, sf001), max_iter=1)
    vectors.unpersist()
    assert lda.getSubsamplingRate() == 1.0
    assert vectorizer.getVocabSize() == jobs.word_counts(spark, sf001).count()


def test_topic_to_landing_as_compressed_parquet(spark, odd, scratch):
    data = os.path.join(scratch, "data")
    _split_table(odd, data, "topic_records", 1)
    landing.topic_to_landing(spark, runner.table_stream(spark, data, "topic_records"),
                             f"{scratch}/landing", f"{scratch}/rejects", f"{scratch}/ckpt",
                             fmt="parquet", compression="zstd")
    files = [f for _, _, fs in os.walk(f"{scratch}/landing") for f in fs if f.endswith(".parquet")]
    assert files and all(".zstd." in f for f in files)
    assert landing.read_landing_rows(spark, f"{scratch}/landing", "parquet").count() == jobs.topic_decode(spark, odd).count()
