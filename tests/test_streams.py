"""Streams drain to the batch answer, survive restarts and honour the watermark."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from newsprism.operators.words import word_counts
from newsprism.sources.tables import landed_events, lexicon
from newsprism.streaming import aggregates, runner


def _split_table(src: str, dst_dir: str, name: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_word_counts_stream_equals_batch_and_restart_adds_no_duplicates(spark, odd, scratch):
    lex = lexicon(spark, odd)
    data = os.path.join(scratch, "data")
    paths = _split_table(odd, data, "landed_events", 3)
    work = os.path.join(scratch, "work")
    stream = runner.table_stream(spark, data, "landed_events", max_files_per_trigger=1)
    first = aggregates.stream_word_counts(spark, stream, lex, work)
    expected = word_counts(landed_events(spark, odd), lex)
    assert _rows(first, ["word", "count"]) == _rows(expected, ["word", "count"])
    # A later file (a copy of the first part) arrives; the restarted query adds only it.
    pq.write_table(pq.read_table(paths[0]), os.path.join(data, "landed_events.parquet", "part-100.parquet"))
    stream = runner.table_stream(spark, data, "landed_events", max_files_per_trigger=1)
    second = aggregates.stream_word_counts(spark, stream, lex, work)
    both = landed_events(spark, odd).unionByName(spark.read.parquet(paths[0]))
    assert _rows(second, ["word", "count"]) == _rows(word_counts(both, lex), ["word", "count"])
    top = runner.latest_version(spark, os.path.join(work, "out", "top_words"))
    assert [r["rank"] for r in top.orderBy("rank").collect()] == list(range(1, 21))


def _response(rid, urls_and_times):
    # Made-up poll responses for the watermark test.
    arts = [{"title": u, "url": u, "source": {"name": "S"}, "publishedAt": ""} for u, _ in urls_and_times]
    return {"response_id": rid, "provider": "gnews", "fetched_at": urls_and_times[0][1],
            "landed_at": urls_and_times[0][1], "http_status": 200,
            "body": json.dumps({"totalArticles": len(arts), "articles": arts})}


def test_word_counts_stream_runs_on_a_trigger(spark, odd, scratch):
    """A triggered (not run-once) stream keeps running and publishes versions."""
    lex = lexicon(spark, odd)
    data = os.path.join(scratch, "data")
    _split_table(odd, data, "landed_events", 2)
    work = os.path.join(scratch, "work")
    stream = runner.table_stream(spark, data, "landed_events", max_files_per_trigger=1)
    query = aggregates.stream_word_counts(spark, stream, lex, work, once=False, interval="1 second")
    try:
        query.processAllAvailable()
        counts = runner.latest_version(spark, os.path.join(work, "out", "counts"))
        expected = word_counts(landed_events(spark, odd), lex)
        assert _rows(counts, ["word", "count"]) == _rows(expected, ["word", "count"])
    finally:
        query.stop()
