"""Exact nearest-rank percentiles per group, without gathering a group into one task.

The nearest-rank q-percentile of n values is the k-th smallest, k = ceil(q * n) (at least
1). An exact ``percentile`` aggregate keeps every distinct value of a group in one
buffer, which cannot work when one group holds a third of a very large table. Instead:

1. A ``percentile_approx`` sketch per group gives values ``lo`` and ``hi`` whose ranks
   bracket k (the sketch's rank error is at most n / accuracy).
2. One pass counts, per group and quantile, the rows below ``lo`` and inside
   ``[lo, hi]``; the counts prove that the k-th value lies inside the bracket. A side
   that fails the check falls back to the last proven bound and the pass repeats.
3. While a bracket still holds more than ``max_rank_rows`` rows, a sketch of just the
   rows inside it, on a fine grid of fractions, narrows it around the target rank
   (each round shrinks it about a hundredfold), and step 2 proves the new bracket.
4. The distinct values inside the final brackets are counted, and the running count says
   which of them holds rank ``k - below``. However many rows share a value, they are one
   row here.

Every step is an aggregate or a filter over the table; the bracket table has one row per
group and quantile and is broadcast only when that count is small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Accuracy of the bracketing sketches (rank error at most n / accuracy).
SKETCH_ACCURACY = 10_000

#: Brackets holding at most this many rows are ranked directly.
MAX_RANK_ROWS = 2_000_000

#: Fractions on the refinement grid, and grid steps kept on each side of the target.
REFINE_GRID = 1_000
REFINE_MARGIN = 3

#: Bracket tables up to this many rows are broadcast to the scan.
MAX_BROADCAST_BRACKETS = 100_000

_KEYS = ["quantile"]


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      quantiles: tuple[float, ...], accuracy: int = SKETCH_ACCURACY,
                      max_rank_rows: int = MAX_RANK_ROWS) -> DataFrame:
    """Exact nearest-rank percentiles: one row per group and quantile, ``value`` double.

    Null values are ignored. Groups with no values give no rows.
    """
    if not group_cols:
        whole = exact_percentiles(df.withColumn("_whole", F.lit(0)), ["_whole"], value_col,
                                  quantiles, accuracy, max_rank_rows)
        return whole.drop("_whole")
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    brackets = _initial_brackets(values, group_cols, quantiles, accuracy)
    held = [brackets]
    try:
        proven = _prove(values, brackets, group_cols, held)
        while True:
            widest = proven.agg(F.max("within")).first()[0]
            if widest is None or widest <= max_rank_rows:
                break
            narrower = _refine(values, proven, group_cols, max_rank_rows, accuracy)
            held.append(narrower)
            refined = _prove(values, narrower, group_cols, held, fallback=proven)
            if refined.agg(F.max("within")).first()[0] >= widest:
                break  # equal values fill the bracket; it cannot get narrower
            proven = refined
        target = proven.select(*group_cols, *_KEYS, "lo", "hi",
                               (F.col("k") - F.col("below")).alias("rank_in_bracket"))
        candidates = _join_brackets(values, target, group_cols).filter(
            (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        counted = candidates.groupBy(*group_cols, *_KEYS, "rank_in_bracket", "v").agg(F.count(F.lit(1)).alias("rows"))
        w = Window.partitionBy(*group_cols, *_KEYS).orderBy("v")
        result = (counted.withColumn("r", F.sum("rows").over(w))
                  .filter(F.col("rank_in_bracket").between(F.col("r") - F.col("rows") + 1, F.col("r")))
                  .select(*group_cols, *_KEYS, F.col("v").alias("value")))
        # Write the answer to the shared checkpoint folder so the cached bracket tables
        # can be released and a lost executor cannot lose it.
        return result.checkpoint(eager=True)
    finally:
        for table in held:
            table.unpersist()


def _bounded_broadcast(small: DataFrame) -> DataFrame:
    return F.broadcast(small) if small.count() <= MAX_BROADCAST_BRACKETS else small


def _initial_brackets(values: DataFrame, group_cols: list[str], quantiles, accuracy: int) -> DataFrame:
    margin = 2.0 / accuracy
    lo_q = [max(0.0, q - margin) for q in quantiles]
    hi_q = [min(1.0, q + margin) for q in quantiles]
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    stats = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", lo_q, accuracy).alias("lo_values"),
        F.percentile_approx("v", hi_q, accuracy).alias("hi_values"))
    exploded = stats.select(*group_cols, "n",
                            F.posexplode(F.arrays_zip("lo_values", "hi_values")).alias("i", "b"))
    quantile = F.element_at(qs, F.col("i") + 1)
    return exploded.select(
        *group_cols, quantile.alias("quantile"),
        F.greatest(F.lit(1), F.ceil(quantile * F.col("n"))).cast("bigint").alias("k"),
        F.col("b.lo_values").alias("lo"), F.col("b.hi_values").alias("hi")).persist()


def _join_brackets(values: DataFrame, brackets: DataFrame, group_cols: list[str]) -> DataFrame:
    return values.join(_bounded_broadcast(brackets), group_cols)


def _count(values: DataFrame, brackets: DataFrame, group_cols: list[str]) -> DataFrame:
    joined = _join_brackets(values, brackets, group_cols)
    counts = joined.groupBy(*group_cols, *_KEYS).agg(
        F.count(F.when(F.col("v") < F.col("lo"), 1)).alias("below"),
        F.count(F.when((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")), 1)).alias("within"))
    return brackets.join(counts, [*group_cols, *_KEYS], "left").select(
        *group_cols, *_KEYS, "k", "lo", "hi",
        F.coalesce("below", F.lit(0)).alias("below"), F.coalesce("within", F.lit(0)).alias("within"))


def _prove(values: DataFrame, brackets: DataFrame, group_cols: list[str], held: list,
           fallback: DataFrame | None = None) -> DataFrame:
    """Count each bracket and return only proven ones; a side that fails falls back to
    ``fallback``'s bound (or to infinity) and is counted again."""
    for _ in range(2):
        checked = _count(values, brackets, group_cols).persist()
        held.append(checked)
        bad_low = F.col("below") >= F.col("k")
        bad_high = F.col("below") + F.col("within") < F.col("k")
        if checked.filter(bad_low | bad_high).isEmpty():
            return checked
        if fallback is not None:
            prior = fallback.select(*group_cols, *_KEYS, F.col("lo").alias("p_lo"), F.col("hi").alias("p_hi"))
            checked = checked.join(prior, [*group_cols, *_KEYS])
            low_bound, high_bound = F.col("p_lo"), F.col("p_hi")
        else:
            low_bound, high_bound = F.lit(-math.inf), F.lit(math.inf)
        brackets = checked.select(
            *group_cols, *_KEYS, "k",
            F.when(bad_low, low_bound).otherwise(F.col("lo")).alias("lo"),
            F.when(bad_high, high_bound).otherwise(F.col("hi")).alias("hi")).persist()
        held.append(brackets)
    final = _count(values, brackets, group_cols).persist()
    held.append(final)
    return final


def _refine(values: DataFrame, proven: DataFrame, group_cols: list[str], max_rank_rows: int,
            accuracy: int) -> DataFrame:
    """Narrower brackets around each target rank from a grid sketch of the rows inside."""
    wide = proven.filter(F.col("within") > max_rank_rows)
    inside = _join_brackets(values, wide, group_cols).filter(
        (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
    grid = [i / REFINE_GRID for i in range(REFINE_GRID + 1)]
    sketch = inside.groupBy(*group_cols, *_KEYS).agg(
        F.percentile_approx("v", grid, accuracy).alias("_grid"))
    step = F.floor((F.col("k") - F.col("below")) / F.col("within") * REFINE_GRID).cast("int")
    refined = wide.join(sketch, [*group_cols, *_KEYS]).select(
        *group_cols, *_KEYS, "k",
        F.element_at("_grid", F.greatest(F.lit(1), step - REFINE_MARGIN + 1)).alias("lo"),
        F.element_at("_grid", F.least(F.lit(REFINE_GRID + 1), step + REFINE_MARGIN + 1)).alias("hi"))
    narrow = proven.filter(F.col("within") <= max_rank_rows).select(*group_cols, *_KEYS, "k", "lo", "hi")
    return narrow.unionByName(refined).persist()
