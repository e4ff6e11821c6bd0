"""The bitmap screen in front of the exact URL join."""

import pytest

from newsprism.operators import seen_urls


@pytest.mark.parametrize("max_bits, most", [(1 << 29, 2_500), (1 << 15, 20_000)])
def test_screen_keeps_every_match_and_few_others(spark, monkeypatch, max_bits, most):
    monkeypatch.setattr(seen_urls, "MAX_BITS", max_bits)
    channel = "if(id % 2 = 0, 'api', 'rss') AS channel"
    history = spark.range(20_000).selectExpr(channel, "concat('u', id) AS url")
    urls = spark.range(19_000, 29_000).selectExpr(channel, "concat('u', id) AS url")
    kept = seen_urls.possible_matches(history, urls, 10_000)
    assert kept.count() <= most
    assert urls.intersect(kept).count() == 1_000


def test_rows_of_increment_and_history(spark):
    rows = [("api", "a", "2026-04-01T00:00:00Z"), ("api", "a", "2026-05-01T00:00:00Z"), ("rss", "a", "2026-05-01T00:00:00Z"),
            ("rss", "a", "2026-05-02T00:00:00Z"), ("api", None, "2026-05-01T00:00:00Z"), ("rss", None, "2026-05-01T00:00:00Z"),
            ("api", "b", None), ("api", "c", "soon")]
    table = spark.createDataFrame(rows, "channel string, url string, timestamp string")
    found = {(r.channel, r.url, r.times_seen) for r in seen_urls.unseen_urls(table).collect()}
    assert found == {("rss", "a", 2), ("api", "", 1)}
    assert seen_urls.unseen_urls(table.limit(0)).count() == 0
    assert seen_urls.unseen_urls(table, "2027-01-01T00:00:00Z").count() == 0
