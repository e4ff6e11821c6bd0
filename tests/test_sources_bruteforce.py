"""The raw-input jobs against plain-Python readings of the same rows.

``json`` and ``xml.etree`` parse every landed response, document and record one at a
time; the Spark jobs must produce the same rows.
"""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from newsprism import jobs

KNOWN = ("gnews", "newsapi")
MISSING = object()


def _table(base_dir, name):
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet")).to_pylist()


def _load(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return MISSING


def _text(article, key, absent):
    if key not in article:
        return absent
    value = article[key]
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def expected_api(rows):
    articles, rejects = [], []
    for r in rows:
        if r["provider"] not in KNOWN:
            rejects.append((r["response_id"], None, "unknown_provider"))
            continue
        if r["http_status"] != 200:
            continue
        body = _load(r["body"])
        if not isinstance(body, dict):
            rejects.append((r["response_id"], None, "bad_body"))
            continue
        items = body.get("articles")
        if not isinstance(items, list):
            continue
        for pos, art in enumerate(items):
            if not isinstance(art, dict):
                rejects.append((r["response_id"], pos, "bad_article"))
                continue
            if "source" in art and not isinstance(art["source"], dict):
                rejects.append((r["response_id"], pos, "bad_source"))
                continue
            src = art.get("source", {})
            source = src["name"] if "name" in src else "Unknown"
            image_key = "urlToImage" if r["provider"] == "newsapi" else "image"
            articles.append((r["response_id"], pos, _text(art, "title", ""), _text(art, "description", ""),
                             _text(art, "url", ""), _text(art, "link", None), _text(art, image_key, ""),
                             source, _text(art, "publishedAt", "")))
    return articles, rejects


def test_api_articles_and_rejects(spark, odd):
    want_articles, want_rejects = expected_api(_table(odd, "api_responses"))
    got = jobs.api_articles(spark, odd).select(
        "response_id", "pos", "title", "description", "url", "link", "image", "source", "published_raw").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want_articles, key=repr)
    got_rejects = [tuple(r) for r in jobs.api_rejects(spark, odd).collect()]
    assert sorted(got_rejects, key=repr) == sorted(want_rejects, key=repr)


def _element_text(item, tag):
    el = item.find(tag)
    if el is None:
        return None
    return "".join(el.itertext())


def expected_rss(rows):
    items, rejects = [], []
    for r in rows:
        if r["body"] is None:
            rejects.append((r["document_id"], None, "null_body"))
            continue
        try:
            root = ET.fromstring(r["body"].encode("utf-8"))
        except ET.ParseError:
            rejects.append((r["document_id"], None, "malformed"))
            continue
        if root.tag != "rss":
            rejects.append((r["document_id"], None, "not_rss"))
            continue
        for pos, item in enumerate(root.findall("./channel/item")):
            row = (r["document_id"], pos, _element_text(item, "title"), _element_text(item, "link"),
                   _element_text(item, "url"), _element_text(item, "description"),
                   _element_text(item, "pubDate"))
            items.append(row)
            if not (row[3] or row[4]):
                rejects.append((r["document_id"], pos, "no_link"))
    return items, rejects


def test_rss_items_and_rejects(spark, odd):
    want_items, want_rejects = expected_rss(_table(odd, "feed_documents"))
    got = jobs.rss_items(spark, odd).select(
        "document_id", "pos", "title", "link", "url", "summary", "published_raw").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want_items, key=repr)
    got_rejects = [tuple(r) for r in jobs.feed_rejects(spark, odd).collect()]
    assert sorted(got_rejects, key=repr) == sorted(want_rejects, key=repr)


WIRE = ("title", "description", "summary", "url", "image", "source", "published_at", "timestamp",
        "api_source", "rss_source", "consumer_timestamp")


def expected_topics(rows):
    decoded, rejects = [], []
    for r in rows:
        if r["topic"] not in ("news-api", "news-rss"):
            continue
        ident = (r["topic"], r["partition"], r["offset"])
        if r["value"] is None:
            rejects.append(ident + ("null_value",))
            continue
        try:
            event = json.loads(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            rejects.append(ident + ("not_json",))
            continue
        if not isinstance(event, dict):
            rejects.append(ident + ("not_object",))
            continue
        key = None if r["key"] is None else r["key"].decode("utf-8", "replace")
        decoded.append(ident + (key,) + tuple(_text(event, f, None) for f in WIRE))
    return decoded, rejects


def test_topic_decode_and_rejects(spark, odd):
    want, want_rejects = expected_topics(_table(odd, "topic_records"))
    got = jobs.topic_decode(spark, odd).select("topic", "partition", "offset", "key_text", *WIRE).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    got_rejects = [tuple(r) for r in jobs.topic_rejects(spark, odd).collect()]
    assert sorted(got_rejects, key=repr) == sorted(want_rejects, key=repr)


def test_topic_encode_round_trip(spark, odd):
    """Decoding an encoded value gives back the row's fields (non-ASCII unescaped)."""
    from newsprism.schemas import API_EVENT_FIELDS, RSS_EVENT_FIELDS
    events = _table(odd, "landed_events")
    encoded = jobs.topic_encode(spark, odd).collect()
    assert len(encoded) == len(events)
    want = sorted((json.dumps({f: e[f] for f in (API_EVENT_FIELDS if e["channel"] == "api" else RSS_EVENT_FIELDS)},
                              sort_keys=True) for e in events))
    got = sorted(json.dumps(json.loads(r["value"]), sort_keys=True) for r in encoded)
    assert got == want
    assert any("\\u" not in r["value"] and any(ord(c) > 127 for c in r["value"]) for r in encoded)


@pytest.mark.parametrize("text, expected", [
    ("Mon, 27 Apr 2026 10:30:00 +0700", "2026-04-27 03:30:00"),
    ("7 Apr 2026 10:30:00 GMT", "2026-04-07 10:30:00"),
    ("Mon, 27 Apr 2026 10:30 -0500", "2026-04-27 15:30:00"),
    ("Mon, 27 Apr 2026 10:30:00 EST", "2026-04-27 15:30:00"),
    ("Mon, 27 Apr 2026 10:30:00 WIB", "2026-04-27 10:30:00"),
    ("kemarin", None),
    ("Mon, 31 Feb 2026 10:30:00 +0700", None),
    ("Tue, 30 Feb 2026 25:61:00 +0700", None),
    ("", None),
])
def test_rfc2822_dates(spark, text, expected):
    from pyspark.sql import functions as F
    from newsprism.functions.times import parse_rfc2822
    row = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(parse_rfc2822("t"), "yyyy-MM-dd HH:mm:ss").alias("v")).first()
    assert row["v"] == expected


def test_feed_poll_yield_matches_plain_python(spark, odd):
    rows = _table(odd, "feed_documents")
    _, rejects = expected_rss(rows)
    bad_docs = {d for d, pos, _ in rejects if pos is None}
    items, _ = expected_rss(rows)
    first = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["document_id"])):
        for doc, pos, title, link, url, summary, pub in [i for i in items if i[0] == r["document_id"]]:
            key = link or url
            if key and key not in first:
                first[key] = r["feed_name"]
    want = {}
    for r in rows:
        entry = want.setdefault(r["feed_name"], [0, 0, 0, 0, 0])
        entry[0] += 1
        entry[1] += r["document_id"] not in bad_docs
        doc_items = [i for i in items if i[0] == r["document_id"]]
        entry[2] += len(doc_items)
        entry[3] += sum(1 for i in doc_items if not (i[3] or i[4]))
    for feed in first.values():
        want[feed][4] += 1
    got = {r["feed_name"]: [r["documents"], r["valid_documents"], r["items"], r["no_link_items"], r["new_items"]]
           for r in jobs.feed_poll_yield(spark, odd).collect()}
    assert got == want


def test_stream_dedup_jobs_keep_one_row_per_key(spark, odd):
    api = jobs.stream_api_dedup(spark, odd)
    assert api.count() == api.select("dedup_url").distinct().count()
    assert {r[0] for r in api.select("dedup_url").collect()} == {
        r[0] for r in jobs.api_poll_ingest(spark, odd).select("dedup_url").collect()}
    rss = jobs.stream_rss_dedup(spark, odd)
    assert rss.count() == rss.select("link").distinct().count()
    assert {r[0] for r in rss.select("link").collect()} == {
        r[0] for r in jobs.rss_poll_ingest(spark, odd).select("link").collect()}


def test_dataset_inventory_counts_files_and_bytes(spark, scratch):
    from newsprism.plans.storage import dataset_inventory
    root = scratch
    for name, n in (("alpha", 2), ("beta", 3)):
        os.makedirs(os.path.join(root, name, "sub"))
        for i in range(n):
            with open(os.path.join(root, name, "sub", f"f{i}.json"), "w") as f:
                f.write("x" * (10 * (i + 1)))
    with open(os.path.join(root, "alpha", "_SUCCESS"), "w") as f:
        f.write("")
    got = {r["dataset"]: (r["files"], r["bytes"]) for r in dataset_inventory(spark, root).collect()}
    assert got == {"alpha": (2, 30), "beta": (3, 60)}


def test_feed_item_churn_matches_plain_python(spark, odd):
    rows = _table(odd, "feed_documents")
    items, rejects = expected_rss(rows)
    bad = {d for d, pos, _ in rejects if pos is None}
    links = {}
    counts = {}
    for doc, pos, title, link, url, summary, pub in items:
        counts.setdefault(doc, [0, 0])
        counts[doc][0] += 1
        key = link or url
        if key:
            counts[doc][1] += 1
            links.setdefault(doc, set()).add(key)
    want = {}
    by_feed = {}
    for r in sorted((r for r in rows if r["document_id"] not in bad), key=lambda r: (r["fetched_at"], r["document_id"])):
        prev = by_feed.get(r["feed_name"])
        mine = links.get(r["document_id"], set())
        new = len(mine - links.get(prev, set())) if prev is not None else len(mine)
        want[r["document_id"]] = (prev, *counts.get(r["document_id"], [0, 0]), new)
        by_feed[r["feed_name"]] = r["document_id"]
    got = {r["document_id"]: (r["previous_document"], r["items"], r["linked_items"], r["new_items"])
           for r in jobs.feed_item_churn(spark, odd).collect()}
    assert got == want
