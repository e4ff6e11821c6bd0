"""Ingest runs, merges, exact and approximate statistics and story clusters."""

from __future__ import annotations

import math
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsprism import jobs
from newsprism.operators.quantiles import exact_percentiles
from newsprism.plans import ingest, storage
from newsprism.sources.tables import api_responses, feed_documents, landed_events, lexicon


def test_api_ingest_sends_each_url_once_across_runs(spark, odd, scratch):
    responses, lex = api_responses(spark, odd), lexicon(spark, odd)
    first = ingest.run_api_ingest(spark, responses, lex, scratch, run_id="1")
    n = first.count()
    assert n == first.select("dedup_url").distinct().count() > 0
    assert ingest.run_api_ingest(spark, responses, lex, scratch, run_id="2").count() == 0
    # Rerunning run 1 (after a failure, say) sends the same articles again, no more.
    assert ingest.run_api_ingest(spark, responses, lex, scratch, run_id="1").count() == n
    records = spark.read.json(os.path.join(scratch, "topic", "run=1"))
    assert records.filter(F.col("topic") != "news-api").count() == 0


def test_rss_ingest_keeps_first_item_per_link(spark, odd, scratch):
    items = ingest.run_rss_ingest(spark, feed_documents(spark, odd), scratch, run_id="a")
    assert items.count() == items.select("link").distinct().count()
    assert items.filter(F.col("key") != F.substring(F.md5("link"), 1, 8)).count() == 0


def _merged(spark, increments, table, batches):
    for names in batches:
        storage.merge_increments(increments.filter(F.col("increment").isin(names)), table)
    return sorted(map(str, storage.read_curated(spark, table).drop("title", "source").collect()))


def test_curated_merge_is_order_free_and_idempotent(spark, odd, scratch):
    increments = storage.daily_increments(landed_events(spark, odd))
    days = sorted(r[0] for r in increments.select("increment").distinct().collect())
    forward = _merged(spark, increments, os.path.join(scratch, "a"), [days[:5], days[5:]])
    random.Random(7).shuffle(days)
    half = len(days) // 2
    assert _merged(spark, increments, os.path.join(scratch, "b"), [days[:half], days[half:], days[:3]]) == forward
    assert storage.read_curated(spark, os.path.join(scratch, "b")).agg(F.sum("times_seen")).first()[0] == increments.count()


def test_late_rows_of_merged_and_folded_days_are_kept(spark, odd, scratch):
    increments = storage.daily_increments(landed_events(spark, odd))
    days = sorted(r[0] for r in increments.select("increment").distinct().collect())
    late = F.col("url").endswith("1")
    named = increments.withColumn("increment", F.when(late, F.concat("increment", F.lit("-late"))).otherwise(F.col("increment")))
    table = os.path.join(scratch, "curated")
    _merged(spark, named, table, [days])
    storage.fold_increments(spark, table)
    storage.merge_increments(named.filter(F.col("increment").endswith("late")), table)
    got = _merged(spark, named, table, [days[:5]])  # already folded: no effect
    assert got == _merged(spark, increments, os.path.join(scratch, "whole"), [days])
    storage.fold_increments(spark, table)
    storage.fold_increments(spark, table)
    assert sorted(map(str, storage.read_curated(spark, table).drop("title", "source").collect())) == got
    assert len([v for v in os.listdir(os.path.join(table, "folded")) if v.startswith("v=")]) == 2


def _nearest_rank(values, q):
    values = sorted(values)
    return values[max(1, math.ceil(q * len(values))) - 1]


@pytest.mark.parametrize("max_rank_rows", [2_000_000, 50])
def test_exact_percentiles_match_nearest_rank(spark, max_rank_rows):
    """Also with brackets forced to narrow in several rounds (50 rows at most)."""
    rng = random.Random(3)
    rows = [("hot", rng.expovariate(1.0)) for _ in range(5000)]
    rows += [("hot", 0.5)] * 300  # a run of equal values
    rows += [("cold", float(rng.randint(0, 9))) for _ in range(37)] + [("one", 4.0)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    result = exact_percentiles(df, ["g"], "v", (0.5, 0.9, 0.99), accuracy=100, max_rank_rows=max_rank_rows)
    got = {(r["g"], r["quantile"]): r["value"] for r in result.collect()}
    for g in ("hot", "cold", "one"):
        vals = [v for k, v in rows if k == g]
        for q in (0.5, 0.9, 0.99):
            assert got[(g, q)] == _nearest_rank(vals, q)


def test_ingest_latency_percentiles_are_exact(spark, odd):
    got = {r["channel"]: r for r in jobs.ingest_latency(spark, odd).collect()}
    approx = {r["channel"]: r for r in jobs.approx_latency_quantiles(spark, odd).collect()}
    from newsprism.operators.quality import with_delay
    rows = with_delay(landed_events(spark, odd)).select("channel", "delay_s").collect()
    for channel in ("api", "rss"):
        vals = [r["delay_s"] for r in rows if r["channel"] == channel]
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            exact = _nearest_rank(vals, q)
            assert got[channel][col] == exact
            assert abs(approx[channel][col] - exact) <= 0.01 * abs(exact)


def test_approx_top_words_within_bounds(spark, sf001):
    exact = {r["word"]: r["count"] for r in jobs.word_counts(spark, sf001).collect()}
    top = jobs.approx_top_words(spark, sf001).collect()
    assert len(top) == 20
    twentieth = sorted(exact.values(), reverse=True)[19]
    listed = {r["word"] for r in top}
    for r in top:
        assert abs(r["approx_count"] - exact[r["word"]]) <= 0.01 * exact[r["word"]]
        assert exact[r["word"]] >= 0.98 * twentieth
    assert all(w in listed for w, c in exact.items() if c > 1.02 * twentieth)


def test_approx_top_words_with_tiny_summaries_keeps_heavy_words(spark, sf001):
    from newsprism.operators.approx import approx_top_words
    events, lex = landed_events(spark, sf001), lexicon(spark, sf001)
    small = {r["word"] for r in approx_top_words(events, lex, k=5, capacity=50).collect()}
    exact = [r["word"] for r in jobs.top_words(spark, sf001).collect()][:3]
    assert set(exact) <= small


def test_approx_distinct_urls_within_five_percent(spark, sf001):
    events = landed_events(spark, sf001)
    from newsprism.functions.times import parse_instant
    exact = {(r[0], r[1]): r[2] for r in events.select(
        "channel", F.to_date(parse_instant("timestamp")).alias("day"), "url")
        .filter((F.col("url") != "")).groupBy("channel", "day").agg(F.countDistinct("url")).collect()}
    got = jobs.approx_distinct_urls(spark, sf001).collect()
    assert {(r["channel"], r["day"]) for r in got} == {
        (r["channel"], r["day"]) for r in jobs.daily_volume(spark, sf001).collect()}
    for r in got:
        want = exact.get((r["channel"], r["day"]), 0)
        assert abs(r["approx_urls"] - want) <= 0.05 * max(want, 1)


def test_story_clusters_match_union_find(spark, odd):
    import re
    rows = pq.read_table(os.path.join(odd, "landed_events.parquet"), columns=["url", "title"]).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = {}
    for r in rows:
        if r["url"]:
            parent.setdefault(r["url"], r["url"])
            if r["title"] is not None:
                key = re.sub(r"[\s ]+", " ", r["title"].lower()).strip(" ")
                if key:
                    by_title.setdefault(key, []).append(r["url"])
    for urls in by_title.values():
        for u in urls[1:]:
            a, b = find(urls[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    want = {u: (min(m), len(m)) for m in members.values() for u in m}
    got = {r["url"]: (r["cluster_url"], r["cluster_size"]) for r in jobs.story_clusters(spark, odd).collect()}
    assert got == want


def test_title_words_stay_in_generated_code(spark, sf001):
    """Word counting has no Python UDF and reads only the headline column."""
    plan = jobs.word_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<title:string>" in plan


def test_story_timeline_matches_clusters(spark, odd):
    clusters = {r["url"]: r["cluster_url"] for r in jobs.story_clusters(spark, odd).collect()}
    rows = pq.read_table(os.path.join(odd, "landed_events.parquet"), columns=["url", "channel", "source"]).to_pylist()
    want = {}
    for r in rows:
        if r["url"]:
            entry = want.setdefault(clusters[r["url"]], {"rows": 0, "channels": set(), "sources": set()})
            entry["rows"] += 1
            entry["channels"].add(r["channel"])
            if r["source"] is not None:
                entry["sources"].add(r["source"])
    got = {r["cluster_url"]: r for r in jobs.story_timeline(spark, odd).collect()}
    assert set(got) == set(want)
    for key, entry in want.items():
        row = got[key]
        assert (row["rows"], set(row["channels"]), row["sources"]) == (
            entry["rows"], entry["channels"], len(entry["sources"]))


def test_story_clusters_follow_a_long_chain(spark):
    """A chain of 40 URLs linked pairwise by headlines is one story."""
    from newsprism.operators.stories import story_clusters
    # Made-up rows: URL i carries headlines "h i" and "h i+1", chaining all URLs.
    rows = []
    for i in range(40):
        url = f"https://chain.example/{i:02d}"
        rows += [(url, f"h {i}"), (url, f"h {i + 1}")]
    rows.append(("https://alone.example/x", None))
    got = {r["url"]: (r["cluster_url"], r["cluster_size"])
           for r in story_clusters(spark.createDataFrame(rows, "url STRING, title STRING")).collect()}
    assert got["https://alone.example/x"] == ("https://alone.example/x", 1)
    assert {v for k, v in got.items() if "chain" in k} == {("https://chain.example/00", 40)}


def test_word_pairs_widening_search_stays_exact(spark, odd):
    """Starting from a tiny vocabulary forces several widening steps; the top 50 is unchanged."""
    from newsprism.operators.words import word_pairs
    events, lex = landed_events(spark, odd), lexicon(spark, odd)
    narrow = [tuple(r) for r in word_pairs(events, lex, first_vocabulary=4).collect()]
    wide = [tuple(r) for r in word_pairs(events, lex, first_vocabulary=100_000).collect()]
    assert narrow == wide and len(wide) == 50


def test_percentiles_when_most_values_are_equal(spark):
    rows = spark.range(5000).select(F.lit("g").alias("g"), F.when(F.col("id") % 10 > 0, 7.0).otherwise(F.col("id") / 100).alias("v"))
    got = {r["quantile"]: r["value"] for r in exact_percentiles(rows, ["g"], "v", (0.05, 0.5, 0.99), max_rank_rows=100).collect()}
    values = sorted(r["v"] for r in rows.collect())
    assert got == {q: values[math.ceil(q * 5000) - 1] for q in (0.05, 0.5, 0.99)}


def test_steady_words_give_no_alert_in_the_first_week(spark, odd):
    from newsprism.operators.trends import word_burst_alerts
    days = [f"2026-03-{d:02d}T10:00:00" for d in range(1, 9)]
    rows = [(d, "steady") for d in days for _ in range(12)] + [(days[4], "sudden")] * 12
    events = spark.createDataFrame(rows, "timestamp string, title string")
    found = [(r["word"], str(r["day"])) for r in word_burst_alerts(events, lexicon(spark, odd)).collect()]
    assert found == [("sudden", "2026-03-05")]


def test_an_unfinished_version_is_not_read(spark, scratch):
    from newsprism.streaming.runner import latest_version, publish_versions
    publish = publish_versions(scratch, {"all": lambda batch: batch})
    for batch in range(6):
        publish(spark.range(batch + 1), batch)
    kept = sorted(n for n in os.listdir(os.path.join(scratch, "all")) if n.startswith("batch="))
    assert len(kept) == 3
    os.remove(os.path.join(scratch, "all", kept[-1], "_SUCCESS"))
    assert latest_version(spark, os.path.join(scratch, "all")).count() == 5


def test_only_whole_json_values_are_accepted(spark):
    from newsprism.functions.json_text import parse_strict
    good = ['{"a":1}', ' {"a":1} ', "[1]", '"x"', '{"a":1,"a":2}']
    bad = ['{"a":1} junk', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},"#end#"', '{"a":1', "", "<html>", '{"a":1},2', None]
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(parse_strict(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)
