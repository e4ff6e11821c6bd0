"""Display cards for the live feed and the latest-N snapshots behind it.

Cards apply the dashboard's fallbacks (``No title``, ``Unknown``, ``No summary``, ``#``),
a 200-code-point snippet and a local ``HH.mm.ss`` label. Latest-N per channel is a
ranked window with a filter on the rank, which Spark plans as a per-partition group
limit before the shuffle, so only N rows per channel and task cross the network even
though a channel holds half the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.text import first_non_empty, or_default, snippet
from newsprism.functions.times import JAKARTA, local_clock_label, parse_instant
from newsprism.schemas import WIRE_FIELDS

RECENT_FEED_SIZE = 20
SNAPSHOT_SIZE = 50


def card_columns(tz: str = JAKARTA) -> list:
    """Card fields computed from one landed row."""
    shown = F.coalesce(first_non_empty("published_at", "timestamp"), F.lit(""))
    label = (F.when(shown == "", F.lit("N/A"))
             .otherwise(local_clock_label(parse_instant(shown), tz)))
    return [
        "channel",
        or_default("title", "No title").alias("title"),
        or_default("source", "Unknown").alias("source"),
        snippet(F.coalesce(first_non_empty("summary", "description"), F.lit("No summary"))).alias("snippet"),
        or_default("url", "#").alias("url"),
        shown.alias("shown_time"),
        label.alias("time_label"),
    ]


def feed_cards(events: DataFrame, tz: str = JAKARTA) -> DataFrame:
    """One display card per landed row."""
    return events.select(*card_columns(tz))


def recent_feed(events: DataFrame, n: int = RECENT_FEED_SIZE, tz: str = JAKARTA) -> DataFrame:
    """Cards of the ``n`` most recently fetched rows, ranked 1..n.

    Order: fetch time newest first (unparseable last), then channel, consume time and URL
    ascending. A distributed top-n, then a rank over n rows.
    """
    order = [parse_instant("timestamp").desc_nulls_last(), F.col("channel").asc(),
             parse_instant("consumer_timestamp").asc(), F.col("url").asc()]
    top = events.orderBy(*order).limit(n)
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    return ranked.select("rank", *card_columns(tz))


def latest_per_channel(events: DataFrame, n: int = SNAPSHOT_SIZE) -> DataFrame:
    """The ``n`` rows of each channel newest by arrival (consume time), ranked 1..n.

    Rows without a parseable arrival never qualify. Ties: fetch time newest first, then
    URL and title ascending with nulls last. Values stay as landed.
    """
    arrived = events.withColumn("_arrival", parse_instant("consumer_timestamp")).filter(
        F.col("_arrival").isNotNull())
    w = Window.partitionBy("channel").orderBy(
        F.col("_arrival").desc(), parse_instant("timestamp").desc_nulls_last(),
        F.col("url").asc_nulls_last(), F.col("title").asc_nulls_last())
    return (arrived.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("channel", "rank", *WIRE_FIELDS))
