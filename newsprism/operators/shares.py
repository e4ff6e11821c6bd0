"""Coverage shares: articles per source, channel, day, category and topic partition.

Shares divide a group's count by its parent total. The counts are a hash aggregate with
partial aggregation (a dominant outlet is combined map-side); the totals are computed
over the aggregated rows only - one row per group - as a window partitioned by the parent
key (or over all aggregated rows for a grand total), never over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import parse_instant
from newsprism.operators.articles import article_category


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half to even to two decimals (1 of 32 is 3.12)."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.bround(F.lit(100.0) * part / whole, 2)


def share_within(counts: DataFrame, count_col: str, parents: list[str], share_col: str) -> DataFrame:
    """Add ``share_col``: each row's count as a percentage of its parent group's total."""
    total = F.sum(count_col).over(Window.partitionBy(*parents))
    return counts.withColumn(share_col, percent(count_col, total))


def source_share(events: DataFrame) -> DataFrame:
    """Articles per exact source text and percentage of all rows with a source.

    ``source, jumlah_artikel, persentase``; ``''`` and ``Unknown`` are ordinary sources.
    """
    sourced = events.filter(F.col("source").isNotNull())
    counts = sourced.groupBy("source").agg(F.count(F.lit(1)).alias("jumlah_artikel"))
    # The total is a window over the aggregated rows (one per source), so the table is
    # scanned once; only those few rows meet in one partition.
    return share_within(counts, "jumlah_artikel", [], "persentase")


def source_share_by_channel(events: DataFrame) -> DataFrame:
    """Articles per channel and exact source, with the share within the channel."""
    counts = (events.filter(F.col("source").isNotNull())
              .groupBy("channel", "source").agg(F.count(F.lit(1)).alias("articles")))
    return share_within(counts, "articles", ["channel"], "share")


def source_share_daily(events: DataFrame) -> DataFrame:
    """Articles per UTC fetch day and exact source, with the share within the day."""
    counts = (events.select("source", F.to_date(parse_instant("timestamp")).alias("day"))
              .filter(F.col("source").isNotNull() & F.col("day").isNotNull())
              .groupBy("day", "source").agg(F.count(F.lit(1)).alias("articles")))
    return share_within(counts, "articles", ["day"], "share")


def category_mix(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Share of each article category within each channel."""
    counts = (events.select("channel", article_category(lexicon).alias("category"))
              .groupBy("channel", "category").agg(F.count(F.lit(1)).alias("articles")))
    return share_within(counts, "articles", ["channel"], "share")


def topic_partition_skew(records: DataFrame) -> DataFrame:
    """Records per topic, partition and decoded key, with the share within the topic."""
    counts = (records.select("topic", "partition",
                             F.expr("CAST(key AS STRING)").alias("key_text"))
              .groupBy("topic", "partition", "key_text").agg(F.count(F.lit(1)).alias("records")))
    # A topic can have nearly as many keys as records, so its total is an aggregate joined
    # back, not a window that would gather the topic in one task.
    totals = counts.groupBy(F.col("topic").alias("whole")).agg(F.sum("records").alias("total"))
    return counts.join(totals, F.col("topic").eqNullSafe(F.col("whole"))).select(
        "topic", "partition", "key_text", "records", F.bround(F.lit(100.0) * F.col("records") / F.col("total"), 2).alias("share"))
