"""The batch trend report and the dashboard payload.

Both are one-row documents whose parts are small, bounded answers: the top words, one
row per source, one row per hour, and at most 20 recent events. Each part is computed
as its own aggregate and folded into an array with a scalar subquery, so the raw rows
are never gathered anywhere; nothing is joined to build the single row. Each part's
scan reads only its own columns (headline, source, fetch time, channel), so together
they read each needed column of the columnar table about once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import parse_instant
from newsprism.operators.shares import source_share
from newsprism.operators.volume import hourly_volume
from newsprism.operators.words import top_words
from newsprism.sources.snapshots import REPORT, read_report, read_snapshots

REPORT_TITLE = "Headline trends"
TRENDING_WORDS = 15
RECENT_NEWS = 20


def _array_of(df: DataFrame, order_cols: list[Column | str], fields: list[str]) -> Column:
    """All rows of a small aggregate as an array of structs, in ``order_cols`` order."""
    keyed = df.select(F.struct(*order_cols).alias("k"), F.struct(*fields).alias("v"))
    arr = keyed.select(F.transform(F.array_sort(F.collect_list(F.struct("k", "v"))),
                                   lambda e: e.getField("v")).alias("a"))
    return arr.scalar()


def _now_iso() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


def trend_report(events: DataFrame, lexicon: Lexicon, title: str = REPORT_TITLE,
                 report_time: str | None = None) -> DataFrame:
    """One row: top words, source distribution, hourly volume and channel row counts."""
    spark = events.sparkSession
    words = top_words(events, lexicon)
    shares = source_share(events).select(
        F.struct(-F.col("jumlah_artikel"), F.col("source")).alias("o"), "source", "jumlah_artikel",
        "persentase")
    hours = hourly_volume(events)
    # Both channel counts come from one scan, as one struct-valued scalar subquery.
    counts = events.select(F.struct(F.count(F.when(F.col("channel") == "api", 1)).alias("a"),
                                    F.count(F.when(F.col("channel") == "rss", 1)).alias("r"))).scalar()
    return spark.range(1).select(
        F.lit(report_time or _now_iso()).alias("report_time"),
        F.lit(title).alias("title"),
        _array_of(words, ["rank"], ["word", "count"]).alias("top_words"),
        _array_of(shares, ["o"], ["source", "jumlah_artikel", "persentase"]).alias("source_distribution"),
        _array_of(hours, ["jam"], ["jam", "jumlah_artikel"]).alias("volume_by_hour"),
        counts.getField("a").alias("api_rows"),
        counts.getField("r").alias("rss_rows"))


def save_report(report: DataFrame, latest_dir: str, history_dir: str) -> None:
    """Overwrite the latest report (one JSON document) and append a stamped copy.

    The history copy goes to ``run=<report_time>`` so a rerun of the same run replaces
    its own copy instead of adding a second one.
    """
    report = report.persist()
    try:
        report.coalesce(1).write.mode("overwrite").json(latest_dir)
        stamp = report.select("report_time").first()[0].replace(":", "-")
        report.coalesce(1).write.mode("overwrite").json(f"{history_dir}/run={stamp}")
    finally:
        report.unpersist()


def run_trend_report(events: DataFrame, lexicon: Lexicon, latest_dir: str, history_dir: str,
                     title: str = REPORT_TITLE) -> DataFrame | None:
    """Build and save the report; with no landed rows, write nothing and return None."""
    if events.isEmpty():
        return None
    report = trend_report(events, lexicon, title)
    save_report(report, latest_dir, history_dir)
    return report


def recent_news(snapshot_rows: DataFrame, n: int = RECENT_NEWS) -> Column:
    """The ``n`` snapshot events with the latest fetch time, as an array.

    Unparseable times sort last; ties: API before RSS, then earlier arrival first.
    """
    fetched = parse_instant("timestamp")
    keyed = snapshot_rows.select(
        fetched.isNull().alias("no_time"), (-F.unix_micros(fetched)).alias("newest"),
        F.when(F.col("channel") == "api", 0).otherwise(1).alias("channel_order"),
        parse_instant("consumer_timestamp").isNull().alias("no_arrival"),
        parse_instant("consumer_timestamp").alias("arrived"), F.col("pos"),
        "channel", "title", "summary", "description", "url", "source", "published_at", "timestamp")
    order = ["no_time", "newest", "channel_order", "no_arrival", "arrived", "pos"]
    top = keyed.orderBy(*order).limit(n)
    return _array_of(top, order,
                     ["channel", "title", "summary", "description", "url", "source", "published_at",
                      "timestamp"])


def dashboard_payload(spark: SparkSession, report_dir: str, snapshot_dir: str) -> DataFrame:
    """Assemble the dashboard document from the saved report and the live snapshots.

    A missing or corrupt report or snapshot reads as empty: the word, share and hour
    lists are then empty and ``spark_analysis_time`` is ``N/A``.
    """
    report = read_report(spark, report_dir).orderBy(F.col("report_time").desc()).limit(1)
    snapshots = read_snapshots(spark, snapshot_dir)
    have_report = not report.isEmpty()

    def part(name: str, size: int | None = None) -> Column:
        kind = REPORT[name].dataType.simpleString()
        empty = F.array().cast(kind)
        if not have_report:
            return empty
        value = report.select(name).scalar()
        if size is not None:
            value = F.slice(value, 1, size)
        return F.coalesce(value, empty)

    news_kind = ("array<struct<channel:string,title:string,summary:string,description:string,"
                 "url:string,source:string,published_at:string,timestamp:string>>")
    return spark.range(1).select(
        F.lit(True).alias("success"),
        F.lit(_now_iso()).alias("payload_time"),
        (report.select("report_time").scalar() if have_report else F.lit("N/A")).alias("spark_analysis_time"),
        part("top_words", TRENDING_WORDS).alias("trending_words"),
        part("source_distribution").alias("source_distribution"),
        part("volume_by_hour").alias("volume_by_hour"),
        F.coalesce(recent_news(snapshots), F.array().cast(news_kind)).alias("recent_news"))
