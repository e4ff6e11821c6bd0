"""URL identity over the landing history: first arrival, increments, overlap, hash keys.

Deduplication keeps one row per ``(channel, url)``. It is written as a hash aggregate
with ``min_by``-style struct minima rather than a ``row_number`` window: the aggregate
combines rows map-side, so a live-blog URL re-sent thousands of times costs one
partial row per task instead of one sorted partition holding all its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.aggregates import earliest_payload
from newsprism.functions.text import url_hash_key
from newsprism.functions.times import parse_instant

#: First fetch of the increment in the ``dedup_incremental`` example.
DEFAULT_CUTOFF = "2026-04-15T00:00:00Z"


def dedup_key(events: DataFrame) -> DataFrame:
    """Events with ``url`` null read as ``''``; RSS rows without a URL dropped.

    API articles without a URL share the key ``''`` (the producers accept them); an RSS
    item without a link is never sent.
    """
    keyed = events.withColumn("url", F.coalesce(F.col("url"), F.lit("")))
    return keyed.filter((F.col("channel") != "rss") | (F.col("url") != ""))


def dedup_first_seen(events: DataFrame) -> DataFrame:
    """The first arrival (by consume time) of every URL per channel.

    ``channel, url, first_ingested_at, times_seen, title, source``.
    """
    keyed = dedup_key(events).withColumn("ingested_at", parse_instant("consumer_timestamp"))
    first = (keyed.groupBy("channel", "url")
             .agg(F.min("ingested_at").alias("first_ingested_at"),
                  F.count(F.lit(1)).alias("times_seen"),
                  earliest_payload(F.col("ingested_at"), "title", "source").alias("f")))
    return first.select("channel", "url", "first_ingested_at", "times_seen", "f.title", "f.source")


def dedup_incremental(events: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """URLs of the increment (fetched at or after ``cutoff``) that the history has not seen.

    The history side is reduced to distinct ``(channel, url)`` keys before the anti join,
    so the join shuffles keys, not rows.
    """
    keyed = dedup_key(events).withColumn("fetched_at", parse_instant("timestamp"))
    cut = parse_instant(F.lit(cutoff))
    history = keyed.filter(F.col("fetched_at") < cut).select("channel", "url").distinct()
    increment = (keyed.filter(F.col("fetched_at") >= cut)
                 .groupBy("channel", "url")
                 .agg(F.min("fetched_at").alias("first_fetched_at"),
                      F.count(F.lit(1)).alias("times_seen")))
    return increment.join(history, ["channel", "url"], "left_anti")


def cross_channel_overlap(events: DataFrame) -> DataFrame:
    """URLs landed on both channels, with rows and first fetch per channel."""
    fetched = parse_instant("timestamp")
    api, rss = F.col("channel") == "api", F.col("channel") == "rss"
    return (events.filter(F.col("url").isNotNull() & (F.col("url") != ""))
            .groupBy("url")
            .agg(F.count(F.when(api, 1)).alias("api_rows"),
                 F.count(F.when(rss, 1)).alias("rss_rows"),
                 F.min(F.when(api, fetched)).alias("first_api_fetch"),
                 F.min(F.when(rss, fetched)).alias("first_rss_fetch"))
            .filter((F.col("api_rows") > 0) & (F.col("rss_rows") > 0)))


def url_hash_collisions(events: DataFrame) -> DataFrame:
    """32-bit URL hash keys shared by two or more distinct URLs, with those URLs.

    URLs are made distinct first, so each key's list holds only the distinct URLs that
    share the key - one in almost every case, since 32-bit collisions are rare.
    """
    urls = (events.filter(F.col("url").isNotNull() & (F.col("url") != ""))
            .select("url").distinct()
            .withColumn("hash_key", url_hash_key("url")))
    return (urls.groupBy("hash_key")
            .agg(F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("url")).alias("urls"))
            .filter(F.col("n_urls") >= 2))
