"""Health of the landing zone: guard counts, field profile, date quality, leakage, latency.

All are aggregates over the landed rows. The per-field profile unpivots the eleven text
columns with ``stack`` inside one projection, so the table is scanned once and every
channel/column pair is a group of the same hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.times import delay_seconds, parse_instant
from newsprism.operators.quantiles import exact_percentiles
from newsprism.schemas import WIRE_FIELDS

#: A row consumed more than this many seconds after its fetch is late.
LATE_AFTER_SECONDS = 3600

LATENCY_QUANTILES = (0.5, 0.9, 0.99)


def channel_counts(events: DataFrame) -> DataFrame:
    """Rows per channel plus a total row (channel null); ``timed_rows`` carry any time text."""
    timed = F.col("timestamp").isNotNull() | F.col("published_at").isNotNull()
    return events.rollup("channel").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count(F.when(timed, 1)).alias("timed_rows"))


def publish_date_quality(events: DataFrame) -> DataFrame:
    """Per channel and source: rows lacking, garbling or post-dating their publication time."""
    published = parse_instant("published_at")
    fetched = parse_instant("timestamp")
    missing = F.col("published_at").isNull() | (F.col("published_at") == "")
    return (events.groupBy("channel", "source")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(missing, 1)).alias("missing"),
                 F.count(F.when(~missing & published.isNull(), 1)).alias("unparseable"),
                 F.count(F.when(published > fetched, 1)).alias("after_fetch")))


def field_profile(events: DataFrame, fields: tuple[str, ...] = WIRE_FIELDS) -> DataFrame:
    """Null, empty, blank and distinct counts of every text field per channel.

    ``distinct_values`` is an exact distinct count. Spark plans it as a second
    aggregation level on ``(channel, column_name, value)``, so no single group ever has
    to hold a set of values in memory.
    """
    pairs = ", ".join(f"'{name}', `{name}`" for name in fields)
    long = events.selectExpr("channel", f"stack({len(fields)}, {pairs}) AS (column_name, value)")
    return (long.groupBy("channel", "column_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
                 F.count(F.when(F.col("value") == "", 1)).alias("empties"),
                 F.count(F.when((F.col("value") != "") & F.col("value").rlike(r"^\s+\z"), 1))
                 .alias("blanks"),
                 F.count_distinct("value").alias("distinct_values")))


def duplicate_rate_by_source(events: DataFrame) -> DataFrame:
    """Per channel and source: rows, rows with a URL, distinct URLs and repeated rows."""
    has_url = F.col("url").isNotNull() & (F.col("url") != "")
    return (events.groupBy("channel", "source")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(has_url, 1)).alias("url_rows"),
                 F.count_distinct(F.when(has_url, F.col("url"))).alias("distinct_urls"))
            .withColumn("repeated_rows", F.col("url_rows") - F.col("distinct_urls")))


def source_name_variants(events: DataFrame) -> DataFrame:
    """Source names that differ only in case or surrounding white space.

    Distinct exact names are found first (one row per name), so the per-outlet array
    holds at most the outlet's spellings, never its rows.
    """
    names = (events.filter(F.col("source").isNotNull())
             .groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("normalised", F.lower(F.regexp_replace("source", r"^\s+|\s+\z", ""))))
    return (names.groupBy("normalised")
            .agg(F.array_sort(F.collect_list("source")).alias("variants"),
                 F.sum("rows").alias("rows"))
            .filter(F.size("variants") >= 2))


def with_delay(events: DataFrame) -> DataFrame:
    """Rows where fetch and consume times both parse, with ``delay_s`` between them."""
    return (events.withColumn("fetched_at", parse_instant("timestamp"))
            .withColumn("ingested_at", parse_instant("consumer_timestamp"))
            .filter(F.col("fetched_at").isNotNull() & F.col("ingested_at").isNotNull())
            .withColumn("delay_s", delay_seconds("fetched_at", "ingested_at")))


def ingest_latency(events: DataFrame) -> DataFrame:
    """Fetch-to-consume delay per channel: count, extremes, exact percentiles, late rows.

    Percentiles are nearest-rank (the smallest delay with at least q of the rows at or
    below it), computed by :func:`exact_percentiles` without gathering a channel's
    delays into one task.
    """
    delayed = with_delay(events).select("channel", "delay_s")
    summary = (delayed.groupBy("channel")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.min("delay_s").alias("min_s"), F.max("delay_s").alias("max_s"),
                    F.count(F.when(F.col("delay_s") > LATE_AFTER_SECONDS, 1)).alias("late_rows"),
                    F.count(F.when(F.col("delay_s") < 0, 1)).alias("negative_rows")))
    quantiles = exact_percentiles(delayed, ["channel"], "delay_s", LATENCY_QUANTILES)
    pivoted = quantiles.groupBy("channel").agg(
        *[F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(name)
          for q, name in zip(LATENCY_QUANTILES, ("p50_s", "p90_s", "p99_s"))])
    return (summary.join(pivoted, "channel", "left")
            .select("channel", "rows", "min_s", "p50_s", "p90_s", "p99_s", "max_s",
                    "late_rows", "negative_rows"))


def late_arrivals(events: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows consumed more than ``late_after`` seconds after their fetch, for quarantine."""
    return (with_delay(events).filter(F.col("delay_s") > late_after)
            .select("channel", "url", "title", "fetched_at", "ingested_at", "delay_s"))
