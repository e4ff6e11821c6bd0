"""Approximate answers with bounded memory: distinct URLs, top words, delay quantiles.

* Distinct URLs per channel and day: HyperLogLog++ (``approx_count_distinct``) at 1%
  relative standard deviation; each task keeps a fixed-size register array per group.
* Top words: Spark's frequent-items sketch (``approx_top_k``) over all headline words, with
  at most ``capacity`` counters per task. Counts are exact while the different words fit.
* Delay quantiles: the Greenwald-Khanna sketch of ``percentile_approx`` per channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import parse_instant
from newsprism.operators.quality import LATENCY_QUANTILES, with_delay
from newsprism.operators.words import exploded_words, ranked_top

#: Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

#: Counters of the top-words sketch; a count is off by at most 3.5 / capacity of all words.
SKETCH_CAPACITY = 100_000

#: Accuracy of the quantile sketch (rank error at most n / accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_urls(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-empty URLs per channel and UTC fetch day.

    Rows without a parseable fetch time have no day and are left out.
    """
    dated = (events.select("channel", F.to_date(parse_instant("timestamp")).alias("day"),
                           F.when(F.col("url") != "", F.col("url")).alias("url"))
             .filter(F.col("day").isNotNull()))
    return (dated.groupBy("channel", "day")
            .agg(F.approx_count_distinct("url", rsd).cast("double").alias("approx_urls")))


def approx_top_words(events: DataFrame, lexicon: Lexicon, k: int = 20,
                     capacity: int = SKETCH_CAPACITY) -> DataFrame:
    """The k most frequent headline words from a bounded-memory sketch."""
    # All items of the sketch are taken, so that ties at the end are settled by the word.
    heavy = exploded_words(events, lexicon).agg(F.expr(f"approx_top_k(word, {capacity:d}, {capacity:d})").alias("top"))
    counted = heavy.select(F.inline("top")).select(
        F.col("item").alias("word"), F.col("count").cast("double").alias("approx_count"))
    return ranked_top(counted, k, count_col="approx_count").select("rank", "word", "approx_count")


def approx_latency_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fetch-to-consume delay per channel."""
    sketch = F.percentile_approx("delay_s", list(LATENCY_QUANTILES), accuracy)
    return (with_delay(events).groupBy("channel").agg(sketch.alias("q"))
            .select("channel", *[F.col("q")[i].alias(name)
                                 for i, name in enumerate(("p50_s", "p90_s", "p99_s"))]))
