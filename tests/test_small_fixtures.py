"""Small hand-built inputs with known answers: classification, words, URL keys, shares."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsprism.functions.lexicon import title_category, url_category
from newsprism.functions.text import url_hash_key
from newsprism.operators.shares import source_share
from newsprism.operators.words import top_words, word_counts
from newsprism.sources.tables import lexicon

# Made-up headlines for the test (several follow the examples in the product's
# documentation), each with the category the keyword list gives it.
TITLES = [
    ("Rupiah melemah terhadap dolar AS", "economy"),
    ("Pemerintah luncurkan program kesehatan gratis", "politics"),
    ("Presiden menghadiri rapat kabinet", "politics"),
    ("Ekonomi digital tumbuh 25% tahun ini", "economy"),
    ("Olahraga sepak bola Indonesia raih prestasi", "sports"),
    ("Presiden luncurkan program ekonomi", "politics"),
    ("DPR: Harga naik, naik  lagi untuk 2026", "politics"),
    ("Wisata pantai ramai", "technology"),
    ("Partisipasi warga", "entertainment"),
    ("Vaksin COVID-19 café", "health"),
    ("Kampus kampus baru", "education"),
    ("Cuaca cerah", "general"),
    ("", "general"),
    (None, "general"),
]


@pytest.fixture(scope="module")
def lex(spark, sf001):
    return lexicon(spark, sf001)


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame([(t,) for t, _ in TITLES], "title STRING")


def test_title_categories(spark, lex, titles):
    got = [r[0] for r in titles.select(title_category("title", lex)).collect()]
    assert got == [c for _, c in TITLES]


def test_word_statistics(lex, titles):
    counts = {r["word"]: r["count"] for r in word_counts(titles, lex).collect()}
    assert sum(counts.values()) == 42 and len(counts) == 37
    assert sorted(w for w, c in counts.items() if c == 2) == ["ekonomi", "kampus", "luncurkan", "presiden", "program"]
    assert all(c == 1 for w, c in counts.items() if w not in ("ekonomi", "kampus", "luncurkan", "presiden", "program"))
    ranked = {r["rank"]: r["word"] for r in top_words(titles, lex).collect()}
    assert ranked[6] == "2026" and ranked[20] == "menghadiri"


def test_url_categories_and_hash_key(spark, lex):
    urls = spark.createDataFrame([("https://example.com/internasional/1",), ("https://example.com/MONEY/digital",),
                                  ("https://example.com/health/2",), ("https://example.com/pendidikan/3",)], "url STRING")
    assert [r[0] for r in urls.select(url_category("url", lex)).collect()] == ["politics", "economy", "health", "general"]
    key = spark.range(1).select(url_hash_key(F.lit("https://example.com/article-0"))).first()[0]
    assert key == "012a57b2"


@pytest.mark.parametrize("counts, shares", [((45, 38), (54.22, 45.78)), ((1, 31), (3.12, 96.88))])
def test_source_share_examples(spark, counts, shares):
    rows = [("a",)] * counts[0] + [("b",)] * counts[1]
    got = {r["source"]: r["persentase"] for r in source_share(spark.createDataFrame(rows, "source STRING")).collect()}
    assert (got["a"], got["b"]) == shares


def test_snippet_counts_code_points(spark):
    """A character outside the basic plane counts once, and is never split."""
    from newsprism.functions.text import snippet
    text = "a" * 199 + "\U0001F525" + "tail"
    got = spark.createDataFrame([(text,)], "s STRING").select(snippet("s")).first()[0]
    assert got == "a" * 199 + "\U0001F525" + "..."


def test_hourly_volume_in_a_local_zone(spark):
    from newsprism.operators.volume import hourly_volume
    rows = [("2026-04-27T20:15:00Z",), ("2026-04-27T20:45:00+00:00",), ("2026-04-28T01:00:00+07:00",), ("junk",)]
    df = spark.createDataFrame(rows, "timestamp STRING")
    utc = {r["jam"]: r["jumlah_artikel"] for r in hourly_volume(df).collect()}
    local = {r["jam"]: r["jumlah_artikel"] for r in hourly_volume(df, tz="Asia/Jakarta").collect()}
    assert utc == {20: 2, 18: 1} and local == {3: 2, 1: 1}
