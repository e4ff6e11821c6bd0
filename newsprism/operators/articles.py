"""The canonical article table every analysis starts from.

Landed events keep every field as text. ``landing_scan`` types them once: it parses the
three time fields, merges the channel-specific teaser and provider fields and assigns a
category (API rows by headline, RSS rows by URL). It is a single narrow projection, so
it fuses with the scan and with whatever aggregate follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon, title_category, url_category
from newsprism.functions.times import parse_instant

ARTICLE_COLUMNS = ("channel", "provider", "title", "summary", "url", "image", "source",
                   "published_raw", "published_at", "fetched_at", "ingested_at", "category")


def article_category(lexicon: Lexicon):
    """API rows by headline keyword, RSS rows by URL keyword."""
    return (F.when(F.col("channel") == "api", title_category("title", lexicon))
            .otherwise(url_category("url", lexicon)))


def landing_scan(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Landed events as typed, categorised articles, one row per landed row."""
    return events.select(
        "channel",
        F.coalesce("api_source", "rss_source").alias("provider"),
        "title",
        F.coalesce("summary", "description").alias("summary"),
        "url", "image", "source",
        F.col("published_at").alias("published_raw"),
        parse_instant("published_at").alias("published_at"),
        parse_instant("timestamp").alias("fetched_at"),
        parse_instant("consumer_timestamp").alias("ingested_at"),
        article_category(lexicon).alias("category"),
    )


def title_categories(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Every distinct headline (null is one value) with its category and landed rows."""
    return (events.groupBy("title").agg(F.count(F.lit(1)).alias("rows"))
            .select("title", title_category("title", lexicon).alias("category"), "rows"))


def url_categories(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Every distinct URL (null is one value) with its URL category and landed rows."""
    return (events.groupBy("url").agg(F.count(F.lit(1)).alias("rows"))
            .select("url", url_category("url", lexicon).alias("category"), "rows"))


def category_crosstab(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Rows per pair of headline category and URL category, and whether they agree.

    Rows need a headline and a non-empty URL.
    """
    both = events.filter(F.col("title").isNotNull() & F.col("url").isNotNull() & (F.col("url") != ""))
    return (both.select(title_category("title", lexicon).alias("title_category"),
                        url_category("url", lexicon).alias("url_category"))
            .groupBy("title_category", "url_category").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("agree", F.col("title_category") == F.col("url_category")))
