"""From raw API responses and RSS documents to one dashboard document, in one job.

A run takes the inputs that no earlier run took and goes through these steps: parse each
input once, set rejects aside, append events not landed before to the landing area of
their channel, add their counts to those stored by the run before, and publish the
document. Readers take the newest finished document, so publishing is one step that is
either done or not. A run that was stopped goes on behind its last finished step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.operators.partials import HOURS, SOURCES, WORDS, partial_counts, report_lists
from newsprism.plans.ingest import rejected
from newsprism.plans.report import RECENT_NEWS, TRENDING_WORDS
from newsprism.plans.runs import RunLedger
from newsprism.sources.api import accepted, classified_articles, first_articles
from newsprism.sources.feeds import classified_items, first_items

NEWS = "array<struct<channel:string,title:string,url:string,source:string,fetched_at:timestamp>>"
DOCUMENT = (f"trending_words {WORDS}, source_distribution {SOURCES}, volume_by_hour {HOURS}, recent_news {NEWS}, "
            "api_events bigint, rss_events bigint")
COUNTS = "kind string, name string, n long"
#: Instants keep their microseconds in the document.
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_EVENT = ("channel", "url", "record_id", "pos", "fetched_at", "title", "summary", "source", "image", "published", "provider", "category")
EVENTS = ("channel string, url string, record_id long, pos int, fetched_at timestamp, title string, summary string, "
          "source string, image string, published string, provider string, category string")


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _not_taken(spark: SparkSession, rows: DataFrame, key: str, folders: list[str]) -> DataFrame:
    """Inputs that no earlier run parsed."""
    return rows.join(_read(spark, folders, f"{key} long").distinct(), key, "left_anti") if folders else rows


def api_events(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The first article per URL as landing events."""
    return first_articles(articles, lexicon).withColumns({
        "channel": F.lit("api"), "url": F.col("dedup_url"), "record_id": F.col("response_id"), "summary": F.col("description"),
        "published": F.col("published_at")}).select(*_EVENT)


def rss_events(items: DataFrame) -> DataFrame:
    """The first item per link as landing events."""
    nothing = F.lit(None).cast("string")
    return first_items(items).withColumns({
        "channel": F.lit("rss"), "url": F.col("link"), "record_id": F.col("document_id"), "published": F.col("published_raw"),
        "image": nothing, "provider": F.lit("rss"), "category": nothing}).select(*_EVENT)


def dashboard_document(counts: DataFrame, recent: DataFrame) -> DataFrame:
    """The one-row document from total counts and the newest events."""
    lists = report_lists(counts.withColumn("all", F.lit(0)), "all")
    row = lists.select(F.struct(F.slice("top_words", 1, TRENDING_WORDS).alias("w"), "source_distribution", "volume_by_hour").alias("v")).scalar()
    order = F.struct(-F.unix_micros("fetched_at"), "channel", "record_id", "pos")
    news = F.struct("channel", "title", "url", "source", "fetched_at")
    newest = recent.agg(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), news.alias("e")))), lambda x: x["e"])).scalar()

    def events_of(channel: str) -> Column:
        return F.coalesce(counts.where((F.col("kind") == "channel") & (F.col("name") == channel)).select("n").scalar(), F.lit(0))

    values = [row["w"], row["source_distribution"], row["volume_by_hour"], newest, events_of("api"), events_of("rss")]
    fields = [part.split(" ") for part in DOCUMENT.split(", ")]
    filled = [F.coalesce(v, F.array()) if kind.startswith("array") else v for v, (_, kind) in zip(values, fields, strict=True)]
    return counts.sparkSession.range(1).select(*(v.cast(kind).alias(name) for v, (name, kind) in zip(filled, fields, strict=True)))


def run_to_dashboard(spark: SparkSession, responses: DataFrame, documents: DataFrame, lexicon: Lexicon, root: str) -> DataFrame:
    """Do the next run, or what is left of one that was stopped, and return the document.

    Inputs taken by earlier runs are left out by their ids, and events by channel and URL,
    so running again over the same inputs lands nothing and gives the same document.
    """
    ledger = RunLedger(spark, root)
    run = max(ledger.finished("dashboard"), default=0) + 1

    def earlier(step: str) -> list[str]:
        return [folder for number, folder in ledger.finished(step).items() if number < run]

    articles = spark.read.parquet(ledger.step("api", run, lambda: classified_articles(
        _not_taken(spark, responses, "response_id", earlier("api")))))
    items = spark.read.parquet(ledger.step("rss", run, lambda: classified_items(
        _not_taken(spark, documents, "document_id", earlier("rss")))))
    ledger.step("rejects", run, lambda: rejected(articles).withColumnRenamed("response_id", "record_id").withColumn(
        "channel", F.lit("api")).union(rejected(items).withColumnRenamed("document_id", "record_id").withColumn("channel", F.lit("rss"))))

    def new_events() -> DataFrame:
        landed = _read(spark, earlier("landing"), "url string, channel string")
        return api_events(accepted(articles), lexicon).union(rss_events(accepted(items))).join(landed, ["channel", "url"], "left_anti")

    events = _read(spark, [ledger.step("landing", run, new_events, partitionBy="channel")], EVENTS)
    counts = _read(spark, [ledger.step("counts", run, lambda: partial_counts(events, lexicon, F.col("fetched_at")).union(
        _read(spark, earlier("counts")[-1:], COUNTS)).groupBy("kind", "name").agg(F.sum("n").alias("n")))], COUNTS)
    newest = [F.desc("fetched_at"), "channel", "record_id", "pos"]
    recent = _read(spark, [ledger.step("recent", run, lambda: events.select(*_EVENT).union(
        _read(spark, earlier("recent")[-1:], EVENTS).select(*_EVENT)).orderBy(*newest).limit(RECENT_NEWS))], EVENTS)
    ledger.step("dashboard", run, lambda: dashboard_document(counts, recent).coalesce(1), format="json", ignoreNullFields="false", **JSON_TIME)
    return published_document(spark, root)


def published_document(spark: SparkSession, root: str) -> DataFrame:
    """The document of the newest finished run."""
    folders = list(RunLedger(spark, root).finished("dashboard").values())
    return spark.read.schema(DOCUMENT).options(**JSON_TIME).json(folders[-1:]) if folders else spark.createDataFrame([], DOCUMENT)
