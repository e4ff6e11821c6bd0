"""Article volume over time: hour of day, weekday, day, five-minute windows.

Each is one projection (parse the time text, derive the bucket) fused with a hash
aggregate; buckets are few, so partial aggregation reduces every task's output to at
most one row per bucket before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import JAKARTA, hour_label, parse_instant
from newsprism.operators.articles import article_category

#: Window of the ingest throughput log.
THROUGHPUT_WINDOW = "5 minutes"


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


def hourly_volume(events: DataFrame, time_col: str = "timestamp", tz: str | None = None) -> DataFrame:
    """Rows per hour of day, pooled over days: ``jam, jumlah_artikel, label``.

    By default the hour is the UTC hour of the fetch time (``timestamp``); ``time_col``
    picks another time field (``published_at``, ``consumer_timestamp``) and ``tz`` a
    local zone.
    """
    instant = parse_instant(time_col)
    if tz:
        instant = F.from_utc_timestamp(instant, tz)
    hours = events.select(F.hour(instant).alias("jam")).filter(F.col("jam").isNotNull())
    return (hours.groupBy("jam").agg(_count("jumlah_artikel"))
            .withColumn("label", hour_label("jam")))


def hourly_volume_local_publish(events: DataFrame, tz: str = JAKARTA) -> DataFrame:
    """Rows per local hour of the publication time (Western Indonesia by default)."""
    hours = (events.select(F.hour(F.from_utc_timestamp(parse_instant("published_at"), tz)).alias("hour"))
             .filter(F.col("hour").isNotNull()))
    return hours.groupBy("hour").agg(_count("articles"))


def weekday_hour_volume(events: DataFrame, tz: str = JAKARTA) -> DataFrame:
    """Rows per local weekday (1 Monday .. 7 Sunday) and local hour of the fetch time."""
    local = F.from_utc_timestamp(parse_instant("timestamp"), tz)
    cells = (events.select((F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"))
             .filter(F.col("hour").isNotNull()))
    return cells.groupBy("weekday", "hour").agg(_count("articles"))


def source_hour_matrix(events: DataFrame) -> DataFrame:
    """Rows per exact source and UTC fetch hour."""
    cells = (events.select("source", F.hour(parse_instant("timestamp")).alias("hour"))
             .filter(F.col("source").isNotNull() & F.col("hour").isNotNull()))
    return cells.groupBy("source", "hour").agg(_count("articles"))


def category_hourly_volume(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Rows per article category and UTC fetch hour."""
    cells = (events.select(article_category(lexicon).alias("category"),
                           F.hour(parse_instant("timestamp")).alias("hour"))
             .filter(F.col("hour").isNotNull()))
    return cells.groupBy("category", "hour").agg(_count("articles"))


def batch_throughput(events: DataFrame, window: str = THROUGHPUT_WINDOW) -> DataFrame:
    """Landed rows per channel per tumbling consume-time window (UTC aligned)."""
    arrived = (events.select("channel", parse_instant("consumer_timestamp").alias("ingested_at"))
               .filter(F.col("ingested_at").isNotNull()))
    return (arrived.groupBy(F.window("ingested_at", window).alias("w"), "channel")
            .agg(_count("rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "channel", "rows"))


def daily_volume(events: DataFrame) -> DataFrame:
    """Rows, distinct URLs and first-seen URLs per channel and UTC fetch day.

    ``new_urls`` counts URLs whose earliest fetch in the channel falls on the day. Both
    URL measures come from one ``(channel, url, day)`` aggregate - a URL repeated on many
    rows is combined map-side - and the first day is a window over that aggregate, which
    holds at most one row per URL and day.
    """
    dated = (events.select("channel", "url", F.to_date(parse_instant("timestamp")).alias("day"))
             .filter(F.col("day").isNotNull()))
    rows = dated.groupBy("channel", "day").agg(_count("rows"))
    url_days = (dated.filter(F.col("url").isNotNull() & (F.col("url") != ""))
                .select("channel", "url", "day").distinct())
    first_day = F.min("day").over(Window.partitionBy("channel", "url"))
    per_day = (url_days.withColumn("first_day", first_day)
               .groupBy("channel", "day")
               .agg(F.count(F.lit(1)).alias("distinct_urls"),
                    F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_urls")))
    return (rows.join(per_day, ["channel", "day"], "left")
            .select("channel", "day", "rows",
                    F.coalesce("distinct_urls", F.lit(0)).alias("distinct_urls"),
                    F.coalesce("new_urls", F.lit(0)).alias("new_urls")))
