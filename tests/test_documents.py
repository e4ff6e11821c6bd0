"""Report and dashboard documents, and the tolerant snapshot reader."""

from __future__ import annotations

import json
import os

from newsprism import jobs
from newsprism.plans import report
from newsprism.sources.snapshots import read_snapshots


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_snapshot_reader_accepts_both_shapes_and_skips_corrupt_files(spark, scratch):
    # Made-up snapshot documents: a bare array, a wrapped array and a damaged file.
    _write(f"{scratch}/snap/channel=api/a.json", json.dumps([{"title": "A1", "timestamp": "2026-04-01T01:00:00"},
                                                           {"title": "A2", "timestamp": "2026-04-01T02:00:00"}]))
    _write(f"{scratch}/snap/channel=rss/b.json", json.dumps({"articles": [{"title": "R1", "url": "u"}]}))
    _write(f"{scratch}/snap/channel=rss/c.json", '[{"title": "broken"')
    rows = read_snapshots(spark, f"{scratch}/snap").collect()
    assert sorted((r["channel"], r["title"]) for r in rows) == [("api", "A1"), ("api", "A2"), ("rss", "R1")]
    assert read_snapshots(spark, f"{scratch}/missing").count() == 0


def test_dashboard_without_report_or_snapshots_is_empty_but_valid(spark, scratch):
    row = report.dashboard_payload(spark, f"{scratch}/no-report", f"{scratch}/no-snapshots").first()
    assert row["success"] is True and row["spark_analysis_time"] == "N/A"
    assert row["trending_words"] == [] and row["recent_news"] == [] and row["volume_by_hour"] == []


def test_report_parts_follow_the_batch_answers(spark, sf001):
    doc = jobs.trend_report(spark, sf001).first()
    top = jobs.top_words(spark, sf001).orderBy("rank").collect()
    assert [(w["word"], w["count"]) for w in doc["top_words"]] == [(r["word"], r["count"]) for r in top]
    hours = sorted((r["jam"], r["jumlah_artikel"]) for r in jobs.hourly_volume(spark, sf001).collect())
    assert [(h["jam"], h["jumlah_artikel"]) for h in doc["volume_by_hour"]] == hours
    shares = jobs.source_share(spark, sf001).orderBy("jumlah_artikel", ascending=False).collect()
    assert [s["jumlah_artikel"] for s in doc["source_distribution"]] == [r["jumlah_artikel"] for r in shares]
    counts = {r["channel"]: r["rows"] for r in jobs.channel_counts(spark, sf001).collect()}
    assert (doc["api_rows"], doc["rss_rows"]) == (counts["api"], counts["rss"])


def test_dashboard_payload_takes_fifteen_words_and_twenty_newest(spark, sf001):
    doc = jobs.dashboard_payload(spark, sf001).first()
    top = jobs.top_words(spark, sf001).orderBy("rank").limit(15).collect()
    assert [w["word"] for w in doc["trending_words"]] == [r["word"] for r in top]
    assert len(doc["recent_news"]) == 20
    assert doc["spark_analysis_time"] != "N/A"


def test_empty_landing_writes_no_report(spark, scratch, sf001):
    from newsprism.sources.tables import landed_events, lexicon
    empty = landed_events(spark, sf001).limit(0)
    assert report.run_trend_report(empty, lexicon(spark, sf001), f"{scratch}/l", f"{scratch}/h") is None
    assert not os.path.exists(f"{scratch}/l")


def test_landing_reader_accepts_a_missing_channel(spark, scratch, sf001):
    from newsprism.sources.tables import landed_events
    from newsprism.streaming.landing import read_landing
    api_only = landed_events(spark, sf001).filter("channel = 'api'")
    api_only.write.partitionBy("channel").json(f"{scratch}/landing")
    back = read_landing(spark, f"{scratch}/landing")
    assert back.count() == api_only.count() and back.columns[0] == "channel"
    assert read_landing(spark, f"{scratch}/nothing-here").count() == 0


def test_command_line_lists_and_runs_jobs(spark, sf001, scratch, capsys):
    from newsprism.__main__ import main
    assert main(["--list"]) == 0
    assert "top_words" in capsys.readouterr().out
    assert main(["top_words", sf001, "--out", f"{scratch}/top", "--format", "json"]) == 0
    assert spark.read.json(f"{scratch}/top").count() == 20
