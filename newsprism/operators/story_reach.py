"""How stories spread over outlets: the hottest of each day, and who breaks them.

Stories come from :func:`newsprism.operators.stories.story_clusters`. Rows are counted up
per URL before they meet their story, so an article that is landed again and again costs
one row per outlet and hour in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.times import delay_seconds, parse_instant
from newsprism.operators.quantiles import exact_percentiles
from newsprism.operators.stories import story_clusters

HOT_STORIES = 15

#: Source texts that name no outlet.
NAMELESS = ("", "Unknown")


def _outlet() -> Column:
    return F.when(~F.col("source").isin(*NAMELESS), F.col("source"))


def _fetched(events: DataFrame) -> DataFrame:
    return events.select("url", _outlet().alias("source"), "title", parse_instant("timestamp").alias("at")).filter(
        (F.col("url") != "") & F.col("at").isNotNull())


def daily_hot_stories(events: DataFrame, k: int = HOT_STORIES) -> DataFrame:
    """The ``k`` stories that most outlets carried on each UTC fetch day.

    Ties go to the story with more rows, then to the smaller one. ``peak_jam`` is the
    UTC hour with most of the story's rows, the earliest if several. Rows without a URL
    or fetch time are left out; a null, empty or ``Unknown`` source is no outlet.
    """
    cells = _fetched(events).groupBy("url", "source", F.to_date("at").alias("day"), F.hour("at").alias("jam")).agg(
        F.count(F.lit(1)).alias("n"), F.min("title").alias("title"))
    by_hour = F.array(*(F.sum(F.when(F.col("jam") == hour, F.col("n")).otherwise(0)) for hour in range(24)))
    found = (cells.join(story_clusters(events).select("url", F.col("cluster_url").alias("story")), "url")
             .groupBy("day", "story").agg(F.countDistinct("source").alias("sources"), F.sum("n").alias("rows"),
                                          by_hour.alias("by_hour"), F.min("title").alias("title")))
    hottest = Window.partitionBy("day").orderBy(F.desc("sources"), F.desc("rows"), "story")
    return found.withColumn("rank", F.row_number().over(hottest)).filter(F.col("rank") <= k).select(
        "day", "rank", "story", "title", "sources", "rows",
        (F.array_position("by_hour", F.array_max("by_hour")) - 1).cast("int").alias("peak_jam"))


def source_scoops(events: DataFrame) -> DataFrame:
    """Per outlet, the shared stories it covers, those it had first, and its median lag.

    Only stories of two or more outlets count. Outlets that share a story's earliest
    fetch are all first. The lag is in seconds behind that fetch, 0 for the first.
    """
    first_of_url = _fetched(events).filter(F.col("source").isNotNull()).groupBy("url", "source").agg(F.min("at").alias("at"))
    covered = (first_of_url.join(story_clusters(events).select("url", F.col("cluster_url").alias("story")), "url")
               .groupBy("story", "source").agg(F.min("at").alias("at")))
    of_story = Window.partitionBy("story")
    lags = (covered.withColumn("outlets", F.count(F.lit(1)).over(of_story)).withColumn("first", F.min("at").over(of_story))
            .filter("outlets > 1").select("source", delay_seconds("first", "at").alias("lag")).checkpoint())
    counts = lags.groupBy("source").agg(F.count(F.lit(1)).alias("stories"), F.count_if(F.col("lag") == 0).alias("firsts"))
    # The lower middle value of the negated lags is the upper middle value of the lags.
    signed = lags.select("source", F.explode(F.array(F.lit(1), F.lit(-1))).alias("sign"), "lag")
    middle = exact_percentiles(signed.withColumn("lag", F.col("lag") * F.col("sign")), ["source", "sign"], "lag", (0.5,))
    median = middle.groupBy("source").agg(F.avg(F.col("value") * F.col("sign")).alias("median_lag_s"))
    return counts.join(median, "source").select("source", "stories", "firsts", "median_lag_s")
