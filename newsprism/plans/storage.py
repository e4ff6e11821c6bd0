"""Storage jobs: columnar compaction, the curated URL table, quarantine and inventory.

Compaction rewrites the landed JSON lines as Parquet partitioned by channel and fetch
date with dynamic partition overwrite, so a rerun replaces exactly the partitions it
writes. The curated table is an upsert keyed on ``(channel, url)``, stored as one summary per
increment: merging an increment overwrites its partition, and reading combines them with
commutative aggregates (min, max, sum, earliest-row payload). Merging an increment twice
changes nothing, they may arrive in any order, and no merge rewrites the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.aggregates import earliest_payload
from newsprism.functions.times import parse_instant
from newsprism.operators.articles import ARTICLE_COLUMNS
from newsprism.operators.dedup import dedup_key

COMPACT_COLUMNS = tuple(c for c in ARTICLE_COLUMNS if c != "category") + ("fetch_date",)


def compacted_rows(events: DataFrame) -> DataFrame:
    """Landed rows typed for the columnar table, with ``fetch_date`` (UTC)."""
    fetched = parse_instant("timestamp")
    return events.select(
        "channel", F.coalesce("api_source", "rss_source").alias("provider"), "title",
        F.coalesce("summary", "description").alias("summary"), "url", "image", "source",
        F.col("published_at").alias("published_raw"), parse_instant("published_at").alias("published_at"),
        fetched.alias("fetched_at"), parse_instant("consumer_timestamp").alias("ingested_at"),
        F.to_date(fetched).alias("fetch_date"))


def compact_landing(events: DataFrame, table_dir: str) -> None:
    """Write landed rows as Parquet partitioned by channel and fetch date.

    Rows are clustered by the partition columns with a ``rebalance`` hint, so each task
    writes few files, and adaptive execution splits a day holding far more rows than
    others into several tasks instead of one (and merges small ones). Dynamic partition
    overwrite replaces only the partitions present in this run.
    """
    (compacted_rows(events).hint("rebalance", "channel", "fetch_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("channel", "fetch_date").parquet(table_dir))


def read_compacted(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*COMPACT_COLUMNS)


CURATED_COLUMNS = ("channel", "url", "first_fetched_at", "last_fetched_at", "times_seen", "title", "source")


def daily_increments(events: DataFrame) -> DataFrame:
    """Landed rows keyed for the curated table, with ``increment``: the UTC fetch date."""
    keyed = dedup_key(events).withColumn("fetched_at", parse_instant("timestamp"))
    return (keyed.filter(F.col("fetched_at").isNotNull())
            .select("channel", "url", "fetched_at", "title", "source", F.to_date("fetched_at").cast("string").alias("increment")))


def _combine(rows: DataFrame, keys: list[str], first: str, last: str, count) -> DataFrame:
    """First and last fetch, rows and the earliest row's title and source per ``keys``."""
    agg = rows.groupBy(*keys).agg(
        F.min(first).alias("first_fetched_at"), F.max(last).alias("last_fetched_at"),
        count.alias("times_seen"),
        earliest_payload(F.col(first), "title", "source").alias("e"))
    return agg.select(*keys, "first_fetched_at", "last_fetched_at", "times_seen",
                      F.col("e.title").alias("title"), F.col("e.source").alias("source"))


_SUMMARY = "channel string, url string, first_fetched_at timestamp, last_fetched_at timestamp, times_seen long, title string, source string"


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows under ``folder``, none if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _folded(spark: SparkSession, table_dir: str) -> tuple[int, DataFrame, DataFrame]:
    """The newest fold: its version (0 before the first), its rows and its increments.

    The increments are written last, so a version that has them is complete.
    """
    increments = _stored(spark, f"{table_dir}/folded_increments", "increment string, v int")
    newest = increments.agg(F.max("v")).first()[0] or 0
    return (newest, _stored(spark, f"{table_dir}/folded/v={newest}", _SUMMARY),
            increments.filter(F.col("v") == newest).select("increment"))


def merge_increments(increments: DataFrame, table_dir: str) -> None:
    """Upsert rows into the curated table at ``table_dir``.

    Column ``increment`` names the delivery that a row came with. The table keeps one
    summary per increment, so merging an increment again replaces it with the same rows,
    increments may arrive in any order, and late rows of a day are kept when they come
    under a name of their own. No merge rewrites the rest of the table.
    """
    summary = _combine(increments, ["channel", "url", "increment"], "fetched_at", "fetched_at", F.count(F.lit(1)))
    (summary.hint("rebalance", "increment").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("increment").parquet(f"{table_dir}/increments"))


def _unfolded(spark: SparkSession, table_dir: str, folded: DataFrame) -> DataFrame:
    return _stored(spark, f"{table_dir}/increments", f"{_SUMMARY}, increment string").join(folded, "increment", "left_anti")


def read_curated(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated table: one row per channel and URL over every merged increment.

    The newest fold and the summaries not in it combine with the same commutative
    aggregates as raw rows (min, max, sum, earliest payload), so the result equals
    summarising all merged rows at once.
    """
    _, folded, done = _folded(spark, table_dir)
    merged = folded.unionByName(_unfolded(spark, table_dir, done).drop("increment"))
    return _combine(merged, ["channel", "url"], "first_fetched_at", "last_fetched_at",
                    F.sum("times_seen")).select(*CURATED_COLUMNS)


def fold_increments(spark: SparkSession, table_dir: str) -> None:
    """Fold all merged increments into one summary, so reads combine one fold plus recent
    increments instead of the whole history.

    Each fold is a new version with the list of its increments. What is folded stays where
    it is and is no longer read; merging a folded increment again changes nothing.
    """
    version, folded, done = _folded(spark, table_dir)
    rest = _unfolded(spark, table_dir, done)
    names = rest.select("increment").distinct()
    if names.isEmpty():
        return
    summary = _combine(folded.unionByName(rest.drop("increment")), ["channel", "url"],
                       "first_fetched_at", "last_fetched_at", F.sum("times_seen"))
    summary.write.mode("overwrite").parquet(f"{table_dir}/folded/v={version + 1}")
    done.union(names).coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/folded_increments/v={version + 1}")


def write_quarantine(rows: DataFrame, table_dir: str) -> DataFrame:
    """Write rows to a quarantine table and return the table as written."""
    rows.write.mode("overwrite").parquet(table_dir)
    return rows.sparkSession.read.parquet(table_dir)


def dataset_inventory(spark: SparkSession, root: str, expected: Sequence[str] = ()) -> DataFrame:
    """Files and bytes per dataset (the first folder or file level under ``root``).

    An ``expected`` dataset without files has a row with zeros, so data that stopped
    arriving shows. Uses the binary-file source's metadata columns only, so file contents
    are never read. Hidden files (``_SUCCESS``, ``.crc``, metadata logs) are left out.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    tail = re.escape(root.rstrip("/").split("//")[-1].lstrip("/"))
    rel = F.regexp_replace("path", r"^.*?" + tail + "/", "")
    named = files.select(F.split(rel, "/").alias("parts"), "length", "modificationTime")
    visible = named.filter(~F.exists("parts", lambda p: p.startswith("_") | p.startswith(".")))
    absent = spark.createDataFrame([(name,) for name in expected], "dataset string").select(
        "dataset", F.lit(None).cast("bigint").alias("length"), F.lit(None).cast("timestamp").alias("modificationTime"))
    return (visible.select(F.element_at("parts", 1).alias("dataset"), "length", "modificationTime").union(absent).groupBy("dataset")
            .agg(F.count("length").alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
                 F.max("modificationTime").alias("last_modified")))
