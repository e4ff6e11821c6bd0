"""Live aggregates over the landing stream: word counts, source shares, hourly volume,
five-minute throughput.

Each is the batch operator's aggregate expressed on a streaming DataFrame, kept in
checkpointed state (a restart neither loses nor double-counts rows), and published
after every micro-batch as a versioned table, with derived views (ranks, shares)
computed on the small aggregated batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import hour_label, parse_instant
from newsprism.operators.shares import percent
from newsprism.operators.words import exploded_words, ranked_top
from newsprism.streaming.runner import drain, latest_version, publish_versions, start


def word_count_state(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Streaming word counts: ``word, count``."""
    return exploded_words(events, lexicon).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def source_count_state(events: DataFrame) -> DataFrame:
    return (events.filter(F.col("source").isNotNull()).groupBy("source")
            .agg(F.count(F.lit(1)).alias("jumlah_artikel")))


def hourly_count_state(events: DataFrame) -> DataFrame:
    hours = events.select(F.hour(parse_instant("timestamp")).alias("jam")).filter(F.col("jam").isNotNull())
    return hours.groupBy("jam").agg(F.count(F.lit(1)).alias("jumlah_artikel"))


def throughput_state(events: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Rows per channel and consume-time window; no watermark, so late rows still count."""
    arrived = (events.select("channel", parse_instant("consumer_timestamp").alias("ingested_at"))
               .filter(F.col("ingested_at").isNotNull()))
    return (arrived.groupBy(F.window("ingested_at", window).alias("w"), "channel")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "channel", "rows"))


def with_shares(counts: DataFrame) -> DataFrame:
    """Source counts of one published version with their share of all sourced rows."""
    total = counts.select(F.sum("jumlah_artikel")).scalar()
    return counts.withColumn("persentase", percent("jumlah_artikel", total))


def run_live_aggregate(spark: SparkSession, stream: DataFrame, views: dict, work: str,
                       once: bool = True, result: str | None = None, interval: str = "5 minutes"):
    """Run a complete-mode aggregate publishing ``views`` after each micro-batch.

    With ``once`` the stream is drained and the newest version of view ``result`` is
    returned; otherwise the running query is returned and readers use
    :func:`newsprism.streaming.runner.latest_version` on ``{work}/out/<view>``.
    """
    query = start(stream, f"{work}/checkpoint", output_mode="complete",
                  foreach_batch=publish_versions(f"{work}/out", views), once=once, interval=interval)
    if not once:
        return query
    drain(query)
    return latest_version(spark, f"{work}/out/{result or next(iter(views))}")


def stream_word_counts(spark: SparkSession, events: DataFrame, lexicon: Lexicon, work: str,
                       once: bool = True, interval: str = "5 minutes"):
    """Live word counts; also publishes the ranked top 20 after each micro-batch."""
    return run_live_aggregate(spark, word_count_state(events, lexicon), {
        "counts": lambda b: b,
        "top_words": lambda b: ranked_top(b, 20).select("rank", "word", "count"),
    }, work, once, interval=interval)


def stream_source_share(spark: SparkSession, events: DataFrame, work: str, once: bool = True,
                        interval: str = "5 minutes"):
    """Live article counts and shares per source."""
    return run_live_aggregate(spark, source_count_state(events), {"shares": with_shares}, work, once,
                              interval=interval)


def stream_hourly_volume(spark: SparkSession, events: DataFrame, work: str, once: bool = True,
                         interval: str = "5 minutes"):
    """Live rows per UTC fetch hour (``hours``; ``labelled`` adds the hour label)."""
    return run_live_aggregate(spark, hourly_count_state(events), {
        "hours": lambda b: b, "labelled": lambda b: b.withColumn("label", hour_label("jam"))}, work, once,
        interval=interval)


def stream_throughput(spark: SparkSession, events: DataFrame, work: str, once: bool = True,
                      interval: str = "5 minutes"):
    """Live rows per channel and five-minute consume window, late rows included."""
    return run_live_aggregate(spark, throughput_state(events), {"windows": lambda b: b}, work, once,
                              interval=interval)
