"""The whole way from raw inputs to the dashboard document."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsprism.plans import dashboard_run
from newsprism.plans.runs import RunLedger
from newsprism.sources import tables
from newsprism.sources.api import api_poll_articles, api_rejects
from newsprism.sources.feeds import feed_rejects, rss_poll_items


@pytest.fixture(params=["odd", "sf001"])
def inputs(spark, request):
    base = request.getfixturevalue(request.param)
    return tables.api_responses(spark, base), tables.feed_documents(spark, base), tables.lexicon(spark, base)


def plain_document(responses, documents, lexicon):
    """The document by plain Python over the articles and items that single ingest runs keep."""
    api = [("api", r.title, r.dedup_url, r.source, r.fetched_at, r.response_id, r.pos) for r in api_poll_articles(responses, lexicon).collect()]
    rss = [("rss", r.title, r.link, r.source, r.fetched_at, r.document_id, r.pos) for r in rss_poll_items(documents).collect()]
    events = api + rss
    words = Counter(w for e in events for w in (e[1] or "").lower().split(" ")
                    if len(w) > 3 and w.isascii() and w.isalnum() and w not in lexicon.stopwords)
    sources, hours = Counter(e[3] for e in events if e[3] is not None), Counter(e[4].hour for e in events)
    recent = sorted(events, key=lambda e: (-e[4].timestamp(), e[0], e[5], e[6]))[:20]
    return (sorted(words.items(), key=lambda x: (-x[1], x[0]))[:15], sorted(sources.items(), key=lambda x: (-x[1], x[0].encode())),
            sorted(hours.items()), [e[:5] for e in recent], len(api), len(rss))


def shown(row):
    return ([tuple(w) for w in row.trending_words], [tuple(s)[:2] for s in row.source_distribution],
            [tuple(h) for h in row.volume_by_hour], [tuple(n) for n in row.recent_news], row.api_events, row.rss_events)


def test_one_run_and_a_second_over_the_same_inputs(spark, inputs, scratch):
    responses, documents, lexicon = inputs
    first = dashboard_run.run_to_dashboard(spark, responses, documents, lexicon, scratch).collect()
    assert shown(first[0]) == plain_document(responses, documents, lexicon)
    total = sum(s.jumlah_artikel for s in first[0].source_distribution)
    assert all(abs(s.persentase - 100 * s.jumlah_artikel / total) <= 0.005001 for s in first[0].source_distribution)
    assert dashboard_run.run_to_dashboard(spark, responses, documents, lexicon, scratch).collect() == first
    ledger = RunLedger(spark, scratch)
    landed, rejects = (ledger.finished(step) for step in ("landing", "rejects"))
    assert spark.read.schema(dashboard_run.EVENTS).parquet(landed[1]).count() == first[0].api_events + first[0].rss_events
    assert spark.read.schema(dashboard_run.EVENTS).parquet(landed[2]).count() == 0
    assert spark.read.parquet(rejects[1]).count() == api_rejects(responses).count() + feed_rejects(documents).count()
    assert spark.read.parquet(rejects[2]).count() == 0


def test_inputs_in_two_deliveries_and_a_run_that_breaks_off(spark, odd, scratch, monkeypatch):
    responses, documents, lexicon = tables.api_responses(spark, odd), tables.feed_documents(spark, odd), tables.lexicon(spark, odd)
    middle = responses.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    early = responses.where(F.col("fetched_at") < middle), documents.where(F.col("fetched_at") < middle)
    dashboard_run.run_to_dashboard(spark, *early, lexicon, scratch)

    step = RunLedger.step

    def breaks(self, name, *args, **options):
        if name == "counts":
            raise RuntimeError("stopped")
        return step(self, name, *args, **options)

    monkeypatch.setattr(RunLedger, "step", breaks)
    with pytest.raises(RuntimeError, match="stopped"):
        dashboard_run.run_to_dashboard(spark, responses, documents, lexicon, scratch)
    monkeypatch.setattr(RunLedger, "step", step)
    ledger = RunLedger(spark, scratch)
    assert list(ledger.finished("landing")) == [1, 2] and list(ledger.finished("dashboard")) == [1]
    before = ledger.finished("landing")
    [row] = dashboard_run.run_to_dashboard(spark, responses, documents, lexicon, scratch).collect()
    assert ledger.finished("landing") == before
    assert shown(row) == plain_document(responses, documents, lexicon)


def test_without_inputs_the_document_is_empty(spark, odd, scratch):
    nothing = tables.api_responses(spark, odd).limit(0), tables.feed_documents(spark, odd).limit(0)
    [row] = dashboard_run.run_to_dashboard(spark, *nothing, tables.lexicon(spark, odd), scratch).collect()
    assert shown(row) == ([], [], [], [], 0, 0)
