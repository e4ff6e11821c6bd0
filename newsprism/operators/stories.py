"""Stories: article URLs connected through identical normalised headlines.

The URLs and headlines form a bipartite graph (a URL is linked to every normalised
headline it was landed with). A story is a connected component, found by label
propagation on DataFrames: every URL starts with itself as label, each round gives every
headline the smallest label of its URLs and every URL the smallest label of its
headlines and then the label of that label (pointer jumping), until no label changes.
The component's label is then its smallest URL.

Each round is two hash aggregates and three joins over the distinct ``(url, headline)``
edges of headlines shared by two or more URLs - never the raw rows, and never the many
headlines that link nothing. Labels are checkpointed to the shared checkpoint folder
each round, which keeps the plan short and lets a lost executor recompute only one
round. A headline shared by a huge number of URLs is combined map-side by the
aggregates; adaptive execution splits its skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.text import normalise_headline


def url_headline_edges(events: DataFrame) -> DataFrame:
    """Distinct ``(url, headline)`` links; URLs must be non-empty, headlines non-empty."""
    return (events.select("url", normalise_headline("title").alias("headline"))
            .filter(F.col("url").isNotNull() & (F.col("url") != "") & F.col("headline").isNotNull())
            .distinct())


def story_clusters(events: DataFrame) -> DataFrame:
    """One row per distinct non-empty URL: ``url, cluster_url, cluster_size``.

    Labels only ever fall, so the rounds end by themselves, however long a story's chain
    of headlines is.
    """
    urls = (events.filter(F.col("url").isNotNull() & (F.col("url") != ""))
            .select("url").distinct())
    # Only headlines carried by two or more URLs link anything; the rest (most of them)
    # are left out of the propagation, and their URLs are single-URL stories.
    all_edges = url_headline_edges(events)
    shared = all_edges.groupBy("headline").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    edges = all_edges.join(shared.select("headline"), "headline", "left_semi").checkpoint()
    labels = edges.select("url").distinct().withColumn("label", F.col("url")).checkpoint()
    while True:
        headline_label = (edges.join(labels, "url").groupBy("headline")
                          .agg(F.min("label").alias("hlabel")))
        proposed = (edges.join(headline_label, "headline").groupBy("url")
                    .agg(F.min("hlabel").alias("new_label")))
        stepped = labels.join(proposed, "url", "left").select(
            "url", "label", F.least("label", F.coalesce("new_label", "label")).alias("next"))
        # Pointer jumping: a URL also takes its label's label (it is in the same story),
        # so long headline chains settle in a logarithmic number of rounds.
        hop = stepped.select(F.col("url").alias("next"), F.col("next").alias("hop"))
        updated = (stepped.join(hop, "next", "left")
                   .select("url", F.least("next", F.coalesce("hop", "next")).alias("new"), "label")
                   .select("url", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed"))
                   .checkpoint())
        labels = updated.select("url", "label")
        if updated.filter("changed").isEmpty():
            break
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    linked = labels.join(sized, "label").select("url", F.col("label").alias("cluster_url"), "cluster_size")
    alone = urls.join(labels, "url", "left_anti").select(
        "url", F.col("url").alias("cluster_url"), F.lit(1).cast("bigint").alias("cluster_size"))
    return linked.unionByName(alone)
