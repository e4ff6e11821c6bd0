"""Article edits and the articles of trending words against plain readings."""

from __future__ import annotations

from newsprism import jobs
from tests.test_sources_bruteforce import _table, expected_api


def test_article_edits_match_plain_python(spark, sf001):
    seen = {}
    for poll, name in enumerate(("api_responses", "api_followups")):
        rows = _table(sf001, name)
        fetched = {r["response_id"]: r["fetched_at"].replace(tzinfo=None) for r in rows}
        for response, pos, title, description, url, link, *_ in expected_api(rows)[0]:
            for field, text in (("title", title), ("description", description)):
                if (url or link) and text:
                    seen.setdefault((url or link, field), {}).setdefault(text, []).append((fetched[response], poll, response, pos))
    want = set()
    for key, versions in seen.items():
        if len(versions) > 1:
            for number, (text, at) in enumerate(sorted(versions.items(), key=lambda v: min(v[1])), 1):
                want.add((*key, number, text, min(at)[0], max(at)[0], len(at)))
    got = [tuple(r) for r in jobs.api_article_edits(spark, sf001).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_trending_word_articles_cover_the_panel(spark, odd):
    panel = {(r["rank"], r["word"]) for r in jobs.trending_panel(spark, odd).collect()}
    urls = {}
    for r in _table(odd, "landed_events"):
        for word in set((r["title"] or "").lower().split(" ")) & {w for _, w in panel}:
            if r["url"]:
                n, sources = urls.setdefault((word, r["url"]), [0, set()])
                urls[word, r["url"]] = [n + 1, sources | ({r["source"]} - {None})]
    got = jobs.trending_word_articles(spark, odd).collect()
    assert {(r["rank"], r["word"]) for r in got} <= panel
    assert {(r["word"], r["url"]): [r["rows"], set(r["sources"])] for r in got} == urls
