"""Reports from stored counts equal a full recount after every increment."""

import datetime as dt

from pyspark.sql import functions as F

from newsprism.functions.times import parse_instant
from newsprism.plans.report import trend_report
from newsprism.plans.trend_history import report_history, store_counts
from newsprism.sources import tables

LISTS = ("top_words", "source_distribution", "volume_by_hour")


def test_every_row_equals_a_recount(spark, odd, scratch):
    events, lexicon = tables.landed_events(spark, odd), tables.lexicon(spark, odd)
    day = F.to_date(parse_instant("consumer_timestamp"))
    events = events.withColumn("day", day).cache()
    days = sorted((r.day for r in events.select("day").distinct().collect()), key=lambda d: (d is not None, d or dt.date.min))
    # The later increments arrive first, and some of them twice.
    middle = days[len(days) // 2]
    for part in (F.col("day") > middle, ~F.coalesce(F.col("day") > middle, F.lit(False)), F.col("day") == middle):
        store_counts(events.where(part).drop("day"), lexicon, scratch + "/counts")
    got = {r.landing_day: r for r in report_history(spark, scratch + "/counts").collect()}
    assert set(got) == set(days)
    assert sum(r.new_rows for r in got.values()) == events.count() == got[days[-1]].total_rows
    for chosen in {days[0], days[1], middle, days[-1]}:
        until = events.where(F.col("day").isNull() | (F.lit(chosen).isNotNull() & F.coalesce(F.col("day") <= F.lit(chosen), F.lit(False))))
        expected = trend_report(until, lexicon).first()
        for name in LISTS:
            assert got[chosen][name] == (expected[name] or []), (chosen, name)


def test_an_increment_without_words_or_sources_has_empty_lists(spark, odd, scratch):
    events = tables.landed_events(spark, odd).limit(0)
    row = {f.name: None for f in events.schema} | {"channel": "api"}
    events = spark.createDataFrame([row], events.schema)
    store_counts(events, tables.lexicon(spark, odd), scratch + "/counts")
    [row] = report_history(spark, scratch + "/counts").collect()
    assert (row.landing_day, row.new_rows, row.total_rows) == (None, 1, 1)
    assert all(row[name] == [] for name in LISTS)
