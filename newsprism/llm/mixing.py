"""Mixing sources to target weights, by words.

Each source gets a word budget from its weight. Its documents are put in a random order
by hashed keys, split into key ranges, and the running total of words over the ranges
and inside them says where the budget ends. A budget above the source's size takes the
whole source again. All work on the rows is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from newsprism.llm.common import WORD, count_words, join_summary, settled

#: Weights of the sources in code-point order, null last, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words; most that a source may be repeated.
TOTAL_SHARE, MOST_EPOCHS = 1.5, 2.0
#: Documents in one key range.
RANGE_ROWS = 10_000


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE,
            most: float = MOST_EPOCHS) -> DataFrame:
    """Word budget per source, from a table of ``source`` and ``source_size``.

    Budgets follow the weights until a source would exceed ``most`` times its size; what
    is above goes to the other sources by weight. Going through the sources in the order
    in which they fill up gives the same result in one pass: a source is full when its
    size per weight is below the level that the rest would reach.
    """
    order = W.orderBy(F.col("source").isNull(), "source")
    kinds = F.array(*map(F.lit, weights))
    weighed = sizes.withColumn("weight", F.element_at(kinds, (F.row_number().over(order) - 1) % len(weights) + 1))
    filling = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = filling.rowsBetween(W.unboundedPreceding, -1)
    later = filling.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    levels = weighed.select(
        "*", ((share * F.sum("source_size").over(everything)
               - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
              / F.sum("weight").over(later)).alias("level"))
    full = F.col("level") * F.col("weight") > most * F.col("source_size")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.when(full, most * F.col("source_size")).otherwise(
        level * F.col("weight")).cast("double").alias("target"))


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Every document is taken whole as often as the budget covers its source; of one more
    round the documents before the cut are taken too, and the one at the cut in part, so
    a source's taken words equal its budget rounded down. Null and empty texts have no
    words and are never taken. The order depends on the rows alone, so reruns agree;
    repeated rows each get a row.
    """
    return _planned(docs, doc_id, text, source).select("doc_id", "size", "source_size", "target", "taken")


def _draw(doc_id: Column, content: Column) -> Column:
    return F.xxhash64(F.lit("mix"), doc_id, content)


def _planned(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    ranges = docs.count() // RANGE_ROWS + 1
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"),
        F.xxhash64(text).alias("content")).withColumn("draw", _draw(F.col("doc_id"), F.col("content")))
    share = F.shiftrightunsigned("draw", 33) / F.lit(2.0 ** 31)
    keyed = settled(keyed.withColumn("part", F.floor(share * ranges).cast("int")))

    before = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = keyed.groupBy("source", "part").agg(F.sum("size").alias("part_size")).select(
        "source", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    budgets = targets(keyed.groupBy("source").agg(F.sum("size").alias("source_size")))
    places = settled(parts.join(budgets, parts["source"].eqNullSafe(budgets["source"])).select(
        F.struct(parts["source"].alias("source"), "part").alias("place"), "part_start", "source_size", "target"))

    inside = W.partitionBy("source", "part").orderBy("draw", "doc_id", "content").rowsBetween(W.unboundedPreceding, -1)
    ordered = keyed.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = join_summary(ordered, places, F.struct("source", "part").eqNullSafe(F.col("place")))
    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - rounds * F.col("source_size") - F.col("part_start") - F.col("before")
    return joined.withColumn("rounds", rounds).withColumn("last", F.greatest(F.lit(0), F.least("size", left))).withColumn(
        "taken", (F.col("rounds") * F.col("size") + F.col("last")).cast("long"))


def first_words(text: Column, count: Column) -> Column:
    """A text up to the end of its ``count``-th word."""
    pairs = F.arrays_zip(F.split(text, WORD, -1).alias("gap"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("word"))
    return F.array_join(F.transform(F.slice(pairs, F.lit(1), count.cast("int")), lambda p: F.concat(p["gap"], p["word"])), "")


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs`` as often as the plan takes them, the one at a
    source's cut with its first words only; other columns stay as they are.

    The plan is reduced to one cut per source, so no text is shuffled. Documents without
    a word are not in the mix.
    """
    order = F.struct("draw", "doc_id", "content")
    cuts = settled(_planned(docs, doc_id, text, source).groupBy(F.col("source").alias("cut_source")).agg(
        F.max("rounds").cast("int").alias("rounds"),
        F.min(F.when(F.col("last") < F.col("size"), F.struct(order.alias("order"), "last"))).alias("cut")))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text).alias("text"),
                       F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.xxhash64(text).alias("content"))
    rows = rows.where(F.col("text").rlike(WORD)).withColumn("draw", _draw(F.col("doc_id"), F.col("content")))
    met = join_summary(rows, cuts, F.col("source").eqNullSafe(F.col("cut_source")))
    place, at = order, F.col("cut.order")
    whole = F.col("rounds") + F.when(F.col("cut").isNull() | (place < at), 1).otherwise(0)
    part = F.when((place == at) & (F.col("cut.last") > 0), F.array(first_words(F.col("text"), F.col("cut.last")))).otherwise(
        F.array().cast("array<string>"))
    taken = met.select("row", F.explode(F.concat(F.array_repeat("text", whole), part)).alias("taken"))
    return taken.select(*(F.col("taken").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
