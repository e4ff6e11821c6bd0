"""Trend signals built on the basic aggregates: word bursts, outlet lag, story timelines,
outlet topic profiles and ingest gaps.

* Word bursts compare each word's daily count with its mean over the previous days,
  as a window over the daily aggregate (one row per word and day), so a word's window
  holds at most one row per day of history.
* Publication lag per source uses the distributed exact percentiles.
* Story timelines pre-aggregate landed rows per URL, channel and source before joining
  them to the story clusters, so a URL landed a huge number of times joins as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import delay_seconds, parse_instant
from newsprism.operators.articles import article_category
from newsprism.operators.quantiles import exact_percentiles
from newsprism.operators.shares import share_within
from newsprism.operators.stories import story_clusters
from newsprism.operators.words import exploded_words

#: Days of history a burst is measured against.
BURST_LOOKBACK_DAYS = 7
#: A burst is a day with at least this multiple of the trailing daily mean ...
BURST_RATIO = 3.0
#: ... and at least this many occurrences.
BURST_MIN_COUNT = 10

LAG_QUANTILES = (0.5, 0.9, 0.99)


def word_burst_alerts(events: DataFrame, lexicon: Lexicon, lookback_days: int = BURST_LOOKBACK_DAYS,
                      ratio: float = BURST_RATIO, min_count: int = BURST_MIN_COUNT) -> DataFrame:
    """Words whose daily count jumps above ``ratio`` times their trailing daily mean.

    The trailing mean is the sum over the previous ``lookback_days`` calendar days divided
    by their number; days without the word count as zero, days before the first day of
    the data do not count, and the first day has no alerts. Days are UTC fetch days.
    """
    dated = events.withColumn("day", F.to_date(parse_instant("timestamp"))).filter(F.col("day").isNotNull())
    daily = (exploded_words(dated, lexicon, "day").groupBy("word", "day")
             .agg(F.count(F.lit(1)).alias("count")))
    day_number = F.unix_date("day")
    trailing = Window.partitionBy("word").orderBy(day_number).rangeBetween(-lookback_days, -1)
    first_day = dated.select(F.min("day")).scalar()
    scored = (daily.withColumn("trailing_total", F.coalesce(F.sum("count").over(trailing), F.lit(0)))
              .withColumn("history", F.least(F.lit(lookback_days), F.datediff("day", first_day)))
              .filter(F.col("history") > 0)
              .withColumn("trailing_mean", F.col("trailing_total") / F.col("history").cast("double")))
    return (scored.filter((F.col("count") >= min_count)
                          & (F.col("count") >= F.lit(ratio) * F.col("trailing_mean")))
            .select("word", "day", "count", "trailing_mean",
                    F.when(F.col("trailing_mean") > 0, F.col("count") / F.col("trailing_mean"))
                    .alias("burst_ratio")))


def source_publish_lag(events: DataFrame) -> DataFrame:
    """Per source: rows with both times, exact median / 90th / 99th percentile of the
    fetch time minus the publication time in seconds, and rows published after fetch."""
    lag = (events.select("source", delay_seconds(parse_instant("published_at"), parse_instant("timestamp"))
                         .alias("lag_s"))
           .filter(F.col("source").isNotNull() & F.col("lag_s").isNotNull()))
    summary = lag.groupBy("source").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count(F.when(F.col("lag_s") < 0, 1)).alias("future_rows"))
    quantiles = exact_percentiles(lag, ["source"], "lag_s", LAG_QUANTILES)
    pivoted = quantiles.groupBy("source").agg(
        *[F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(name)
          for q, name in zip(LAG_QUANTILES, ("p50_s", "p90_s", "p99_s"))])
    return (summary.join(pivoted, "source", "left")
            .select("source", "rows", "p50_s", "p90_s", "p99_s", "future_rows"))


def story_timeline(events: DataFrame) -> DataFrame:
    """Per story (see :mod:`newsprism.operators.stories`): URLs, landed rows, first and
    last fetch, channels and distinct sources carrying it."""
    clusters = story_clusters(events)
    per_url = (events.filter(F.col("url").isNotNull() & (F.col("url") != ""))
               .select("url", "channel", "source", parse_instant("timestamp").alias("fetched_at"))
               .groupBy("url", "channel", "source")
               .agg(F.count(F.lit(1)).alias("rows"), F.min("fetched_at").alias("first_fetch"),
                    F.max("fetched_at").alias("last_fetch")))
    joined = per_url.join(clusters, "url")
    return (joined.groupBy("cluster_url")
            .agg(F.max("cluster_size").alias("urls"), F.sum("rows").alias("rows"),
                 F.min("first_fetch").alias("first_fetch"), F.max("last_fetch").alias("last_fetch"),
                 F.array_sort(F.collect_set("channel")).alias("channels"),
                 F.count_distinct("source").alias("sources")))


#: Longest gaps reported per channel.
TOP_GAPS = 10


def source_category_profile(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per source (non-null, exact text): articles per category and the category's share
    of the source's articles, to see which outlets drive which topics."""
    counts = (events.filter(F.col("source").isNotNull())
              .select("source", article_category(lexicon).alias("category"))
              .groupBy("source", "category").agg(F.count(F.lit(1)).alias("articles")))
    return share_within(counts, "articles", ["source"], "share")


def ingest_gaps(events: DataFrame, top: int = TOP_GAPS) -> DataFrame:
    """The longest stretches without any fetched article, per channel, to the minute.

    Fetch times are first reduced to distinct active minutes per channel (an aggregate
    with at most one row per minute of history), and only those rows are ordered to
    find the gap to the previous active minute, so no channel's rows are ever sorted in
    one task. ``gap_minutes`` counts the whole minutes with no article between two
    active minutes.
    """
    minutes = (events.select("channel", F.date_trunc("minute", parse_instant("timestamp")).alias("minute"))
               .filter(F.col("minute").isNotNull()).distinct())
    ordered = Window.partitionBy("channel").orderBy("minute")
    gaps = (minutes.withColumn("previous", F.lag("minute").over(ordered))
            .filter(F.col("previous").isNotNull())
            .select("channel", F.col("previous").alias("last_before"), F.col("minute").alias("first_after"),
                    ((F.unix_seconds("minute") - F.unix_seconds("previous")) / 60 - 1).cast("bigint")
                    .alias("gap_minutes"))
            .filter(F.col("gap_minutes") > 0))
    ranked = Window.partitionBy("channel").orderBy(F.col("gap_minutes").desc(), F.col("last_before"))
    return (gaps.withColumn("rank", F.row_number().over(ranked).cast("int"))
            .filter(F.col("rank") <= top)
            .select("channel", "rank", "last_before", "first_after", "gap_minutes"))


def word_source_spread(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per headline word and UTC fetch day: occurrences and the distinct sources using it.

    A word carried by many outlets is a broad story; one repeated by a single outlet is
    not. The distinct count is exact and runs as a second aggregation level on
    ``(word, day, source)``, so a word used on every row never gathers its rows.
    """
    dated = (events.withColumn("day", F.to_date(parse_instant("timestamp")))
             .filter(F.col("day").isNotNull()))
    words = exploded_words(dated, lexicon, "day", "source")
    return (words.groupBy("word", "day")
            .agg(F.count(F.lit(1)).alias("count"), F.count_distinct("source").alias("sources")))
