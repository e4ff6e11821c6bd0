"""Properties on generated input: tokenising, time parsing, rounding, partition independence."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, timezone
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsprism.functions.aggregates import first_per_key
from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import parse_instant
from newsprism.operators.shares import percent
from newsprism.operators.words import word_counts

STOP = ("yang", "dari", "untuk", "the", "were")
LEX = Lexicon(stopwords=STOP)
PIECES = st.sampled_from(["presiden", "rupiah", "kampus", "ai", "yang", "naik,", "covid-19", "café",
                          "2026", "DPR", "Sepak", "bola\n", "  ", "", "untuk", "were", "İstanbul", "ﬁlm",
                          "abc\t", "x" * 5, "Berita"])
TITLES = st.lists(st.one_of(st.none(), st.lists(PIECES, max_size=8).map(" ".join)), min_size=1, max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


def python_words(title):
    if title is None:
        return []
    return [w for w in title.lower().split(" ")
            if len(w) > 3 and re.fullmatch(r"[a-z0-9]+", w) and w not in STOP]


@SETTINGS
@given(titles=TITLES)
def test_word_counts_match_python_tokeniser(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "title STRING")
    got = {r["word"]: r["count"] for r in word_counts(df, LEX).collect()}
    want = Counter(w for t in titles for w in python_words(t))
    assert got == dict(want)


def python_instant(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?", text):
        return None
    body = text[:-1] + "+00:00" if text.endswith("Z") else text
    match = re.match(r"(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)", body)
    fraction = (match.group(2) or "")[:7].ljust(7, "0") if match.group(2) else ""
    try:
        value = datetime.fromisoformat(match.group(1) + fraction + match.group(3))
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


STAMPS = st.builds(
    lambda y, mo, d, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
    st.integers(1990, 2030), st.integers(1, 13), st.integers(1, 31), st.integers(0, 24),
    st.integers(0, 59), st.integers(0, 59), st.sampled_from(["", ".5", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+07:00", "-05:30", "+00:00"]))
TEXTS = st.lists(st.one_of(STAMPS, st.sampled_from(["", "kemarin", "2026/04/27", "2026-04-27",
                                                    "2026-04-27 10:00:00", "2026-04-27T10:00:00Z\n"])),
                 min_size=1, max_size=15)


@SETTINGS
@given(texts=TEXTS)
def test_instants_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r["v"] for r in df.select(parse_instant("t").alias("v")).collect()]
    assert got == [python_instant(t) for t in texts]


@SETTINGS
@given(parts=st.lists(st.integers(1, 900), min_size=1, max_size=20))
def test_shares_round_half_even(spark, parts):
    total = sum(parts)
    df = spark.createDataFrame([(p,) for p in parts], "n BIGINT")
    got = [r["s"] for r in df.select(percent("n", F.lit(total)).alias("s")).collect()]
    want = [float((Decimal(100.0 * p / total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)) for p in parts]
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 5), st.integers(0, 99)), min_size=1, max_size=40),
       parts=st.integers(1, 6))
def test_first_per_key_does_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k STRING, t INT, p INT")
    one = first_per_key(df.coalesce(1), "k", ["t", "p"], [])
    many = first_per_key(df.repartition(parts), "k", ["t", "p"], [])
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    want = {}
    for k, t, p in sorted(rows):
        want.setdefault(k, (k, t, p))
    assert sorted(map(tuple, one.collect())) == sorted(want.values())


ZONES = ["+0700", "-0500", "+0000", "GMT", "UT", "UTC", "EST", "EDT", "CST", "CDT", "MST", "MDT",
         "PST", "PDT", "WIB", ""]
DATES = st.builds(
    lambda wd, d, mo, y, h, mi, sec, zone: (f"{wd}{d} {mo} {y} {h:02d}:{mi:02d}{sec} {zone}").strip(),
    st.sampled_from(["", "Mon, ", "Tue, ", "Sun,"]), st.integers(1, 31),
    st.sampled_from(["Jan", "Feb", "Apr", "jun", "SEP", "Dec", "Foo"]), st.integers(1995, 2030),
    st.integers(0, 25), st.integers(0, 61), st.sampled_from(["", ":00", ":59", ":61"]), st.sampled_from(ZONES))


def python_rfc2822(text):
    import email.utils
    try:
        value = email.utils.parsedate_to_datetime(text)
    except (TypeError, ValueError, IndexError):
        return None
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


@SETTINGS
@given(texts=st.lists(DATES, min_size=1, max_size=15))
def test_rfc2822_matches_python_email_dates(spark, texts):
    from newsprism.functions.times import parse_rfc2822
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r["v"] for r in df.select(parse_rfc2822("t").alias("v")).collect()]
    assert got == [python_rfc2822(t) for t in texts]


VALUES = st.one_of(st.none(), st.text(max_size=6), st.integers(-5, 5), st.booleans(),
                   st.lists(st.integers(0, 3), max_size=2), st.just({"k": 1}))
SOURCES = st.one_of(st.none(), st.just("Plain text"), st.just({}), st.just({"name": None}),
                    st.builds(lambda n: {"name": n}, st.text(max_size=5)), st.integers(0, 3))
FIELDS = ("title", "description", "url", "link", "image", "urlToImage", "publishedAt")


@st.composite
def articles(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.one_of(st.integers(), st.text(max_size=3), st.none()))  # not an object
    article = {f: draw(VALUES) for f in FIELDS if draw(st.booleans())}
    if draw(st.booleans()):
        article["source"] = draw(SOURCES)
    return article


@st.composite
def responses(draw):
    # Made-up poll responses: providers, statuses and bodies, some deliberately broken.
    rows = []
    for i in range(draw(st.integers(1, 4))):
        provider = draw(st.sampled_from(["gnews", "newsapi", "other"]))
        status = draw(st.sampled_from([200, 200, 200, 429]))
        kind = draw(st.sampled_from(["ok", "ok", "ok", "no_articles", "array", "broken", "null"]))
        arts = draw(st.lists(articles(), max_size=4))
        body = {"ok": json.dumps({"articles": arts}), "no_articles": json.dumps({"status": "error"}),
                "array": json.dumps(arts), "broken": json.dumps({"articles": arts})[:-3], "null": None}[kind]
        rows.append({"response_id": i, "provider": provider, "fetched_at": datetime(2026, 4, 1, 8, i),
                     "landed_at": datetime(2026, 4, 1, 8, i), "http_status": status, "body": body})
    return rows


@SETTINGS
@given(rows=responses())
def test_api_normalisation_matches_python(spark, rows):
    from newsprism.schemas import API_RESPONSE
    from newsprism.sources.api import api_articles, api_rejects
    from tests.test_sources_bruteforce import expected_api
    df = spark.createDataFrame([tuple(r[f.name] for f in API_RESPONSE.fields) for r in rows], API_RESPONSE)
    want_articles, want_rejects = expected_api(rows)
    got = api_articles(df).select("response_id", "pos", "title", "description", "url", "link", "image",
                                  "source", "published_raw").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want_articles, key=repr)
    assert sorted(map(tuple, api_rejects(df).collect()), key=repr) == sorted(want_rejects, key=repr)


@st.composite
def topic_rows(draw):
    # Made-up topic records: JSON objects, other JSON, truncated text, invalid UTF-8, nulls.
    rows = []
    for offset in range(draw(st.integers(1, 6))):
        topic = draw(st.sampled_from(["news-api", "news-rss", "test-topic"]))
        event = {f: draw(VALUES) for f in ("title", "url", "source", "consumer_timestamp") if draw(st.booleans())}
        kind = draw(st.sampled_from(["object", "object", "array", "string", "truncated", "bad_utf8", "null"]))
        value = {"object": json.dumps(event, ensure_ascii=False).encode(), "array": b"[1, 2]",
                 "string": b'"text"', "truncated": json.dumps(event).encode()[:-1] or b"{",
                 "bad_utf8": b'{"title": "\\xff\\xfe"}'.replace(b"\\xff\\xfe", b"\xff\xfe"), "null": None}[kind]
        key = draw(st.one_of(st.none(), st.just(b"general"), st.just(b"0a1b2c3d")))
        rows.append((topic, 0, offset, datetime(2026, 4, 1), key, value))
    return rows


@SETTINGS
@given(rows=topic_rows())
def test_topic_decode_matches_python(spark, rows):
    from newsprism.schemas import TOPIC_RECORD
    from newsprism.sources.topics import topic_decode, topic_rejects
    from tests.test_sources_bruteforce import WIRE, expected_topics
    df = spark.createDataFrame(rows, TOPIC_RECORD)
    names = [f.name for f in TOPIC_RECORD.fields]
    want, want_rejects = expected_topics([dict(zip(names, r)) for r in rows])
    got = topic_decode(df).select("topic", "partition", "offset", "key_text", *WIRE).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, topic_rejects(df).collect()), key=repr) == sorted(want_rejects, key=repr)
