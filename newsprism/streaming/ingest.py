"""Continuous ingest: landed poll responses and feed documents to the ingest topics.

One streaming query per topic reads what lands, drops the URLs that were sent before
(kept for good in checkpointed state), classifies and keys the rest, and sends them to the
topic sink on its poll interval. A second query per source writes what cannot be normalised
to a rejects table. The topic sink is Kafka when bootstrap servers are given, otherwise
Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsprism.functions.lexicon import Lexicon, title_category
from newsprism.functions.text import url_hash_key
from newsprism.functions.times import iso_text
from newsprism.sources.api import api_articles, api_rejects, dedup_url
from newsprism.sources.feeds import feed_rejects, item_link, rss_items
from newsprism.sources.topics import API_TOPIC, RSS_TOPIC
from newsprism.streaming.runner import drain, start

API_INTERVAL = "10 minutes"
RSS_INTERVAL = "5 minutes"

RECORD_SCHEMA = "topic string, url string, input_id bigint, pos int, key string, value string"


def api_ingest_records(responses: DataFrame, lexicon: Lexicon) -> DataFrame:
    """news-api records from a stream of responses: key = category, value = event JSON."""
    articles = api_articles(responses).withColumn("dedup_url", dedup_url()).dropDuplicates(["dedup_url"])
    value = F.to_json(F.struct(
        "title", "description", "url", "image", "source",
        F.col("published_raw").alias("published_at"), iso_text("fetched_at").alias("timestamp"),
        F.col("provider").alias("api_source")), {"ignoreNullFields": "false"})
    return articles.select(F.lit(API_TOPIC).alias("topic"), F.col("dedup_url").alias("url"), F.col("response_id").alias("input_id"),
                           "pos", title_category("title", lexicon).alias("key"), value.alias("value"))


def rss_ingest_records(documents: DataFrame) -> DataFrame:
    """news-rss records from a stream of feed documents: key = link hash."""
    items = (rss_items(documents).withColumn("link", item_link()).filter(F.col("link").isNotNull())
             .dropDuplicates(["link"]))
    no_date = F.col("published_raw").isNull() | (F.col("published_raw") == "")
    published = F.when(no_date, F.col("fetched_at")).otherwise(F.col("published_at"))
    value = F.to_json(F.struct(
        F.coalesce("title", F.lit("")).alias("title"), F.col("link").alias("url"),
        F.coalesce("summary", F.lit("")).alias("summary"), F.col("feed_name").alias("source"),
        iso_text(published).alias("published_at"), iso_text("fetched_at").alias("timestamp"),
        F.lit("rss").alias("rss_source")), {"ignoreNullFields": "false"})
    return items.select(F.lit(RSS_TOPIC).alias("topic"), F.col("link").alias("url"), F.col("document_id").alias("input_id"),
                        "pos", url_hash_key("link").alias("key"), value.alias("value"))


def _send(records: DataFrame, folder: str, kafka_servers: str | None, once: bool, interval: str) -> StreamingQuery:
    if not kafka_servers:
        return start(records, f"{folder}/checkpoint", path=f"{folder}/records", once=once, interval=interval)
    sent = records.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    return start(sent, f"{folder}/checkpoint", sink="kafka", once=once, interval=interval,
                 options={"kafka.bootstrap.servers": kafka_servers})


def run_ingest(responses: DataFrame, documents: DataFrame, lexicon: Lexicon, folder: str, *,
               kafka_servers: str | None = None, once: bool = True) -> list[StreamingQuery]:
    """Run both producers over streams of responses and feed documents.

    With ``once`` they send what has landed and stop; otherwise they run until stopped,
    each on its poll interval. ``folder`` keeps output, rejects and the URLs sent, so a later
    run on it sends none of them again. The sources run apart: when one fails, the other
    still finishes, and the error is raised after that.
    """
    queries = []
    for name, records, rejects, interval in (
            (API_TOPIC, api_ingest_records(responses, lexicon), api_rejects(responses), API_INTERVAL),
            (RSS_TOPIC, rss_ingest_records(documents), feed_rejects(documents), RSS_INTERVAL)):
        queries.append(_send(records, f"{folder}/{name}", kafka_servers, once, interval))
        queries.append(start(rejects, f"{folder}/{name}/rejects_checkpoint", path=f"{folder}/{name}/rejects", once=once, interval=interval))
    errors = []
    for query in queries if once else []:
        try:
            drain(query)
        except Exception as error:
            errors.append(error)
    if errors:
        raise errors[0]
    return queries


def sent_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of both topics that runs on ``folder`` have written."""
    api, rss = (spark.read.schema(RECORD_SCHEMA).parquet(f"{folder}/{name}/records") for name in (API_TOPIC, RSS_TOPIC))
    return api.unionByName(rss)
