"""Counts that can be added up: what a report needs of one increment of landed news.

An increment is reduced to one row per kind (``rows``, ``channel``, ``word``, ``source``,
``hour``) and name. Counts of several increments add up to those of all their rows, so a
report over the whole history reads stored counts and only the newest rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.text import title_words
from newsprism.operators.shares import percent
from newsprism.operators.words import TOP_WORDS

WORDS = "array<struct<word:string,count:bigint>>"
SOURCES = "array<struct<source:string,jumlah_artikel:bigint,persentase:double>>"
HOURS = "array<struct<jam:int,jumlah_artikel:bigint>>"


def partial_counts(events: DataFrame, lexicon: Lexicon, fetched_at: Column, *groups: str) -> DataFrame:
    """``kind, name, n`` per value of the ``groups`` columns, from one scan of the events.

    Null sources and rows without a fetch time only count as rows and by channel.
    """
    def entry(kind: str, name: Column | str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (name if isinstance(name, Column) else F.col(name)).cast("string").alias("name"))

    single = F.array(entry("rows", F.lit("")), entry("channel", "channel"), entry("source", "source"), entry("hour", F.hour(fetched_at)))
    words = F.transform(F.coalesce(title_words("title", lexicon.stopwords), F.array().cast("array<string>")), lambda w: entry("word", w))
    entries = F.filter(F.concat(single, words), lambda e: e["name"].isNotNull())
    return events.select(*groups, F.explode(entries).alias("e")).groupBy(*groups, "e.kind", "e.name").agg(F.count("*").alias("n"))


def _list_of(kind: str, order: list[Column], value: Column, schema: str) -> Column:
    """The group's entries of one kind as an array in the given order; others are null,
    and nulls are not collected."""
    entry = F.when(F.col("kind") == kind, F.struct(F.struct(*order).alias("order"), value.alias("value")))
    return F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["value"]).cast(schema)


def report_lists(totals: DataFrame, group: str) -> DataFrame:
    """``top_words``, ``source_distribution`` and ``volume_by_hour`` per ``group``, from
    its total counts (``kind, name, n``). Lists without entries are empty."""
    words = totals.where("kind = 'word'").withColumn(
        "rank", F.row_number().over(Window.partitionBy(group).orderBy(F.desc("n"), "name"))).where(F.col("rank") <= TOP_WORDS)
    share = percent(F.col("n"), F.sum("n").over(Window.partitionBy(group, "kind")))
    others = totals.where("kind in ('source', 'hour')").withColumn("share", F.when(F.col("kind") == "source", share))
    rows = words.select(group, "kind", "name", "n", F.lit(None).cast("double").alias("share")).unionByName(others.select(group, "kind", "name", "n", "share"))

    hour = F.when(F.col("kind") == "hour", F.col("name")).cast("int")
    return rows.groupBy(group).agg(
        _list_of("word", [-F.col("n"), F.col("name")], F.struct("name", "n"), WORDS).alias("top_words"),
        _list_of("source", [-F.col("n"), F.col("name")], F.struct("name", "n", "share"), SOURCES).alias("source_distribution"),
        _list_of("hour", [hour], F.struct(hour, "n"), HOURS).alias("volume_by_hour"))


def running_totals(partials: DataFrame) -> DataFrame:
    """What the counts had added up to after every increment: ``at, kind, name, n``.

    ``partials`` hold ``at``, the increment's number from 1. A total stands until the name
    occurs again. A word among the most frequent after some increment was among the most
    frequent words of the increment in which it last occurred, since other totals only
    grow; so of each increment only that many words are carried forward.
    """
    history = Window.partitionBy("kind", "name").orderBy("at")
    totals = partials.select("at", "kind", "name", F.sum("n").over(history).alias("n"), F.lead("at").over(history).alias("until"))
    rank = F.row_number().over(Window.partitionBy("at", "kind").orderBy(F.desc("n"), "name"))
    standing = totals.withColumn("rank", rank).where((F.col("kind") != "word") | (F.col("rank") <= TOP_WORDS))
    last = partials.agg(F.max("at")).scalar()
    days = F.sequence("at", F.coalesce(F.col("until") - 1, last))
    return standing.select(F.explode(days).alias("at"), "kind", "name", "n")
