"""Expiring landed days: what goes, what stays, and what a broken run leaves."""

import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsprism import jobs
from newsprism.functions.times import parse_instant
from newsprism.plans.retention import LandingArea
from newsprism.sources import tables

TODAY, FIRST_KEPT = dt.date(2026, 5, 1), dt.date(2026, 4, 24)


@pytest.fixture
def events(spark, odd):
    return tables.landed_events(spark, odd).cache()


def by_day(events):
    day = F.to_date(parse_instant("consumer_timestamp"))
    return {(r.channel, r.day): r["count"] for r in events.groupBy("channel", day.alias("day")).count().collect()}


def is_old(key):
    return key[1] is not None and key[1] < FIRST_KEPT


def test_old_days_go_and_all_others_stay_as_they_were(spark, odd, events):
    rows = jobs.landing_retention(spark, odd).collect()
    assert {(r.channel, r.landing_day): (r.rows, r.expired) for r in rows} == {k: (n, is_old(k)) for k, n in by_day(events).items()}


def test_deliveries_add_up_and_a_second_run_deletes_nothing(spark, events, scratch):
    area = LandingArea(spark, scratch)
    area.land(events)
    area.land(events)
    area.expire(TODAY)
    day = F.to_date(parse_instant("consumer_timestamp"))
    kept = events.where(F.coalesce(day >= F.lit(FIRST_KEPT), F.lit(True)))
    assert Counter(area.read().collect()) == Counter(kept.union(kept).collect())
    files = sorted(glob.glob(f"{scratch}/**/*.parquet", recursive=True))
    assert not any(is_old(("", dt.date.fromisoformat(f.split("landing_day=")[1][:10]))) for f in files if "landing_day=2" in f)
    assert not any(r.expired for r in area.expire(TODAY).collect())
    assert sorted(glob.glob(f"{scratch}/**/*.parquet", recursive=True)) == files and area.unlisted().isEmpty()


def test_a_later_run_hides_what_others_landed_and_names_it(spark, events, scratch, monkeypatch):
    LandingArea(spark, scratch).land(events)
    files = glob.glob(f"{scratch}/data/**/*.parquet", recursive=True)
    later = LandingArea(spark, scratch)
    later.expire(TODAY)
    assert by_day(later.read()) == {k: n for k, n in by_day(events).items() if not is_old(k)}
    assert {(r.channel, r.landing_day) for r in later.unlisted().collect()} == set(filter(is_old, by_day(events)))
    assert glob.glob(f"{scratch}/data/**/*.parquet", recursive=True) == files

    # A delivery that breaks off before it is listed is never seen.
    def breaks(_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(later, "_publish", breaks)
    with pytest.raises(RuntimeError, match="stopped"):
        later.land(events)
    assert by_day(LandingArea(spark, scratch).read()) == {k: n for k, n in by_day(events).items() if not is_old(k)}
