"""Finished stories, channel lead times and the drill-down against plain Python."""

import datetime as dt
import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from newsprism import jobs
from newsprism.functions.text import normalise_headline
from newsprism.functions.times import parse_instant
from newsprism.operators.articles import landing_scan
from newsprism.sources import tables

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["odd", "sf001"])
def base(request):
    return request.getfixturevalue(request.param)


def rows_of(spark, base):
    return tables.landed_events(spark, base).select("channel", "url", "source", parse_instant("timestamp").alias("at"),
                                                    normalise_headline("title").alias("headline")).collect()


def plain_stories(rows):
    latest = max(r.at for r in rows if r.at)
    by_headline = defaultdict(list)
    for r in rows:
        if r.at and r.headline:
            by_headline[r.headline].append(r)
    for headline, found in by_headline.items():
        found.sort(key=lambda r: r.at)
        cuts = [0, *(i for i in range(1, len(found)) if found[i].at - found[i - 1].at >= DAY), len(found)]
        for part in (found[a:b] for a, b in itertools.pairwise(cuts)):
            if part[-1].at <= latest - 3 * DAY:
                yield (headline, part[0].at, part[-1].at, len(part), len({r.url for r in part if r.url}), len({r.source for r in part if r.source}))


def test_finished_stories(spark, base):
    got = {tuple(r) for r in jobs.finished_stories(spark, base).collect()}
    assert got == set(plain_stories(rows_of(spark, base)))


def test_lead_times(spark, base):
    rows = rows_of(spark, base)
    latest, first = max(r.at for r in rows if r.at), defaultdict(dict)
    for r in rows:
        if r.at and r.url:
            first[r.url][r.channel] = min(r.at, first[r.url].get(r.channel, r.at))
    expected = set()
    for url, times in first.items():
        early, late = min(times.values()), max(times.values())
        channel = "both" if len(times) == 2 and early == late else min(times, key=times.get)
        if len(times) == 2 and late - early <= 7 * DAY:
            expected.add((url, channel, early, late, (late - early).total_seconds()))
        elif early + 7 * DAY < latest:
            expected.add((url, channel, early, None, None))
    assert {tuple(r) for r in jobs.channel_lead_times(spark, base).collect()} == expected


def test_drilldown(spark, base):
    articles = landing_scan(tables.landed_events(spark, base), tables.lexicon(spark, base))
    cells = defaultdict(list)
    names = ("source", "category", "jam")
    for r in articles.select("source", "category", F.hour("fetched_at").alias("jam"), "url").collect():
        for used in itertools.product((True, False), repeat=3):
            level = ",".join(n for n, u in zip(names, used, strict=True) if u) or "all"
            cells[level, *(r[n] if u else None for n, u in zip(names, used, strict=True))].append(r.url)
    got = jobs.coverage_drilldown(spark, base).collect()
    assert {tuple(r) for r in got} == {(*key, len(urls), len({u for u in urls if u})) for key, urls in cells.items()} and len(got) == len(cells)


def test_drilldown_does_not_copy_urls_for_every_level(spark, base):
    plan = jobs.coverage_drilldown(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand" in line]
    assert copied and not any("url" in line for line in copied)
