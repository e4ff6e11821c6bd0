"""Poll ingest: landed responses and feed documents to keyed topic events.

One run reads the responses (or documents) landed since the last run, rejects what
cannot be normalised, keeps the first sighting per URL, drops URLs already sent by
earlier runs, classifies and keys the rest, and writes three outputs: the topic records,
the rejects and the sent-URL state. The state is a table of keys partitioned by run, so
the "seen" test is an anti join on the key (the state side is a distinct key set), and a
rerun of the same run id replaces its own partitions instead of adding rows.

A run on a fixed interval is the streaming form in :mod:`newsprism.streaming.dedup`; this
module is the batch form for backfills and scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import iso_text
from newsprism.sources.api import (KNOWN_PROVIDERS, accepted, api_poll_articles, article_checks, classified_articles,
                                  first_articles, parsed_responses)
from newsprism.sources.feeds import classified_documents, classified_items, first_items, item_link, rss_poll_items
from newsprism.sources.topics import API_TOPIC, RSS_TOPIC, write_to_kafka

API_EVENT_COLUMNS = ("title", "description", "url", "image", "source", "published_at")


#: Runs whose candidate keys take at most this many bytes ship them to the state scan
#: instead of shuffling the state.
MAX_BROADCAST_BYTES = 64 << 20


def _unsent(spark: SparkSession, kept: DataFrame, state_dir: str, key: str, run_id: str) -> DataFrame:
    """``kept`` minus the keys that earlier runs sent (a rerun of ``run_id`` ignores its
    own earlier attempt).

    The sent-key state grows with every run, while one run's candidates are few. When
    their size proves small, they are broadcast and the state is only scanned and
    filtered (no shuffle of the state); otherwise both sides are shuffled on the key.
    """
    try:
        # The run is text whatever it looks like; the type of a folder name is not guessed.
        state = spark.read.schema(f"{key} string, run string").parquet(state_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return kept
    earlier = state.filter(F.col("run") != run_id).select(key)
    candidates = kept.select(key)
    size = candidates.agg(F.sum(F.octet_length(key) + 64)).first()[0] or 0
    if size <= MAX_BROADCAST_BYTES:
        earlier = earlier.join(F.broadcast(candidates), key, "left_semi")
    return kept.join(earlier.distinct(), key, "left_anti")


def api_topic_records(articles: DataFrame) -> DataFrame:
    """news-api records: key = category, value = the API event plus fetch time and provider."""
    value = F.to_json(F.struct(*[F.col(c) for c in API_EVENT_COLUMNS],
                               iso_text("fetched_at").alias("timestamp"),
                               F.col("provider").alias("api_source")),
                      {"ignoreNullFields": "false"})
    return articles.select(F.lit(API_TOPIC).alias("topic"), F.col("category").alias("key"),
                           value.alias("value"))


def rss_topic_records(items: DataFrame) -> DataFrame:
    """news-rss records: key = URL hash, value = the feed event with ``rss_source`` 'rss'."""
    value = F.to_json(F.struct(
        "title", F.col("link").alias("url"), "summary", "source",
        iso_text("published_at").alias("published_at"), iso_text("fetched_at").alias("timestamp"),
        F.lit("rss").alias("rss_source")), {"ignoreNullFields": "false"})
    return items.select(F.lit(RSS_TOPIC).alias("topic"), "key", value.alias("value"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Id, position and reason of what was not accepted."""
    return parsed.filter(F.col("reason").isNotNull()).select(parsed.columns[0], "pos", "reason")


def _write_outputs(records: DataFrame, rejects: DataFrame, sent: DataFrame, out: str, run_id: str,
                   kafka_servers: str | None) -> None:
    if kafka_servers:
        write_to_kafka(records, kafka_servers)
    else:
        records.write.mode("overwrite").json(f"{out}/topic/run={run_id}")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects/run={run_id}")
    # The state is written last: a run that fails before this point is sent again whole.
    sent.write.mode("overwrite").parquet(f"{out}/sent/run={run_id}")


def run_api_ingest(spark: SparkSession, responses: DataFrame, lexicon: Lexicon, out: str,
                   run_id: str, kafka_servers: str | None = None) -> DataFrame:
    """One API ingest run; returns the articles it sent (read back from its output)."""
    parsed = classified_articles(responses).checkpoint()
    kept = first_articles(accepted(parsed), lexicon).persist()
    new = _unsent(spark, kept, f"{out}/sent", "dedup_url", run_id).persist()
    try:
        _write_outputs(api_topic_records(new), rejected(parsed), new.select("dedup_url"),
                       out, run_id, kafka_servers)
        new.write.mode("overwrite").parquet(f"{out}/articles/run={run_id}")
    finally:
        new.unpersist()
        kept.unpersist()
    return spark.read.parquet(f"{out}/articles/run={run_id}")


def run_rss_ingest(spark: SparkSession, documents: DataFrame, out: str, run_id: str,
                   kafka_servers: str | None = None) -> DataFrame:
    """One RSS ingest run; returns the items it sent (read back from its output)."""
    parsed = classified_items(documents).checkpoint()
    kept = first_items(accepted(parsed)).persist()
    new = _unsent(spark, kept, f"{out}/sent", "link", run_id).persist()
    try:
        _write_outputs(rss_topic_records(new), rejected(parsed), new.select("link"),
                       out, run_id, kafka_servers)
        new.write.mode("overwrite").parquet(f"{out}/items/run={run_id}")
    finally:
        new.unpersist()
        kept.unpersist()
    return spark.read.parquet(f"{out}/items/run={run_id}")


def api_poll_yield(responses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per provider and UTC fetch day: responses, usable responses, articles, rejected
    articles and articles new to the whole history of both providers.

    Bodies are parsed once for the per-response and per-article counts: an outer explode
    keeps one row per response without articles, so a single aggregate counts both.
    Only the "new" count needs its own pass, a dedup over both providers.
    """
    known = responses.filter(F.col("provider").isin(*KNOWN_PROVIDERS))
    parsed = parsed_responses(known)
    usable = ((F.col("http_status") == 200)
              & F.coalesce(F.schema_of_variant("body_v").startswith("OBJECT"), F.lit(False)))
    articles = F.when(usable, F.try_variant_get("body_v", "$.articles", "array<variant>"))
    rows = parsed.select("provider", F.to_date("fetched_at").alias("day"),
                         (usable & articles.isNotNull()).alias("ok"),
                         F.posexplode_outer(articles).alias("pos", "art"))
    rows = article_checks(rows.withColumn("art", F.coalesce("art", F.parse_json(F.lit("{}")))))
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    has_article = F.col("pos").isNotNull()
    base = rows.groupBy("provider", "day").agg(
        F.count(F.when(first_row, 1)).alias("responses"),
        F.count(F.when(first_row & F.col("ok"), 1)).alias("ok_responses"),
        F.count(F.when(has_article & F.col("reason").isNull(), 1)).alias("articles"),
        F.count(F.when(has_article & F.col("reason").isNotNull(), 1)).alias("rejected"))
    new = (api_poll_articles(known, lexicon).groupBy("provider", F.to_date("fetched_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("new_articles")))
    return (base.join(new, ["provider", "day"], "left")
            .select("provider", "day", "responses", "ok_responses", "articles", "rejected",
                    F.coalesce("new_articles", F.lit(0)).alias("new_articles")))


def feed_poll_yield(documents: DataFrame) -> DataFrame:
    """Per feed: documents, usable documents, items, items without a link and items new
    to the whole feed set.

    Documents are parsed once for the per-document and per-item counts (an outer
    explode keeps one row per document without items); the "new" count is a dedup over
    all feeds.
    """
    docs = classified_documents(documents)
    rows = docs.select("feed_name", F.col("reason").isNull().alias("valid"),
                       F.posexplode_outer("items").alias("pos", "item"))
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    has_item = F.col("pos").isNotNull()
    no_link = item_link(F.col("item.link"), F.col("item.url")).isNull()
    base = rows.groupBy("feed_name").agg(
        F.count(F.when(first_row, 1)).alias("documents"),
        F.count(F.when(first_row & F.col("valid"), 1)).alias("valid_documents"),
        F.count(F.when(has_item, 1)).alias("items"),
        F.count(F.when(has_item & no_link, 1)).alias("no_link_items"))
    new = (rss_poll_items(documents).groupBy(F.col("source").alias("feed_name"))
           .agg(F.count(F.lit(1)).alias("new_items")))
    return (base.join(new, "feed_name", "left")
            .select("feed_name", "documents", "valid_documents", "items", "no_link_items",
                    F.coalesce("new_items", F.lit(0)).alias("new_items")))


def feed_item_churn(documents: DataFrame) -> DataFrame:
    """Per usable feed document: items read, items with a link, and linked items absent
    from the previous usable document of the same feed (by fetch time, then document id).

    Documents are parsed once, into a checkpoint with the links of each. The previous
    document comes from a window over the documents of a feed (ids and times only), and its
    links from a join on its id. The first document of a feed has no predecessor and all
    its linked items count as new.
    """
    links = F.filter(F.transform("items", lambda i: item_link(i["link"], i["url"])), lambda link: link.isNotNull())
    docs = classified_documents(documents).filter(F.col("reason").isNull()).select(
        "feed_name", "document_id", "fetched_at", F.coalesce(F.size("items"), F.lit(0)).alias("items"),
        F.coalesce(links, F.array().cast("array<string>")).alias("links")).checkpoint()
    order = Window.partitionBy("feed_name").orderBy("fetched_at", "document_id")
    previous = docs.select("document_id", F.lag("document_id").over(order).alias("previous_document"))
    before = docs.select(F.col("document_id").alias("previous_document"), F.col("links").alias("seen"))
    new = F.array_except("links", F.coalesce("seen", F.array().cast("array<string>")))
    return docs.join(previous, "document_id").join(before, "previous_document", "left").select(
        "feed_name", "document_id", "fetched_at", "previous_document", F.col("items").cast("bigint").alias("items"),
        F.size("links").cast("bigint").alias("linked_items"), F.size(new).cast("bigint").alias("new_items"))
