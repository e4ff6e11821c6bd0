"""Keyword lists far beyond what can be compiled into expressions."""

import random

import pytest

from newsprism.functions import lexicon as lex
from newsprism.operators import articles
from newsprism.sources import tables


def plain_category(text, categories):
    lowered = (text or "").lower()
    return next((name for name, words in categories if text is not None and any(w in lowered for w in words)), lex.GENERAL)


def test_a_hundred_thousand_keywords_classify_as_a_plain_search(spark):
    rng = random.Random(3)
    words = list({"".join(rng.choices("abcdefghij é", k=rng.randrange(4, 9))) for _ in range(130_000)})[:100_000]
    rows = [("title_category", 1 + i % 7, f"c{i % 7}", w) for i, w in enumerate(words)] + [("stopword", None, None, "dengan")]
    table = spark.createDataFrame(rows, "word_list string, priority int, category string, keyword string")
    lexicon = lex.Lexicon.from_dataframe(table)
    texts = ["".join(rng.choices("ABCdefghijklmnop é", k=rng.randrange(0, 40))) for _ in range(300)] + [None, "", words[5].upper()]
    frame = spark.createDataFrame([(t,) for t in texts], "title string")
    got = frame.select("title", lex.title_category("title", lexicon).alias("c")).collect()
    expected = [plain_category(t, lexicon.title_categories) for t in texts]
    assert [r.c for r in got] == expected and len(set(expected)) > 5


@pytest.mark.parametrize("extra", [(), ("",)])
def test_both_ways_agree_on_the_landed_news(spark, odd, monkeypatch, extra):
    events, lexicon = tables.landed_events(spark, odd), tables.lexicon(spark, odd)
    categories = (*lexicon.title_categories, *(("all", extra) for _ in extra))
    lexicon = lex.Lexicon(lexicon.stopwords, categories, lexicon.url_categories)
    compiled = sorted(articles.title_categories(events, lexicon).collect(), key=str)
    monkeypatch.setattr(lex, "MAX_COMPILED", 0)
    assert sorted(articles.title_categories(events, lexicon).collect(), key=str) == compiled
    assert articles.category_crosstab(events, lexicon).count() > 0
