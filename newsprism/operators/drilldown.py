"""Coverage by outlet, news category and hour in every combination, from one scan."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.lexicon import Lexicon
from newsprism.functions.times import parse_instant
from newsprism.operators.articles import article_category

DIMENSIONS = ("source", "category", "jam")


def _level(dimensions: tuple[str, ...]) -> str:
    return ",".join(d for d in DIMENSIONS if d in dimensions) or "all"


def _with_first_cells(cells: DataFrame) -> DataFrame:
    """A column ``first <level>`` per level: 1 for the first cell of a URL with the level's values, else 0.

    Sorted by all dimensions, a URL's cells change their leading values exactly where a new
    combination begins; three orders lead with every combination. Cells without a URL have
    nothing to count and are spread by their own values.
    """
    apart = F.when(F.col("url").isNull(), F.xxhash64(*DIMENSIONS))
    cells = cells.withColumn("apart", apart)
    for i in range(len(DIMENSIONS)):
        order = DIMENSIONS[i:] + DIMENSIONS[:i]
        before = F.lag(F.struct(*order)).over(Window.partitionBy("url", "apart").orderBy(*order))
        cells = cells.withColumn("before", before)
        for used in (order[:n] for n in range(len(order) + 1)):
            new = F.col("before").isNull()
            for d in used:
                new = new | ~F.col(d).eqNullSafe(F.col("before")[d])
            cells = cells.withColumn(f"first {_level(used)}", (new & F.col("url").isNotNull()).cast("long"))
    return cells


def coverage_drilldown(events: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Rows and distinct URLs per level of detail and combination of values.

    ``level`` names the dimensions in use (``all`` for none); the others are null. A null
    source or hour is a value like any other. Repeated rows of a URL are counted together
    first. Each URL is then marked where it counts at a level, so the eight levels only add
    up numbers and no task holds the URLs of all of them.
    """
    cells = (events.select("source", article_category(lexicon).alias("category"), F.hour(parse_instant("timestamp")).alias("jam"),
                           F.nullif("url", F.lit("")).alias("url"))
             .groupBy(*DIMENSIONS, "url").agg(F.count("*").alias("n")))
    levels = [_level(some) for n in range(len(DIMENSIONS) + 1) for some in combinations(DIMENSIONS, n)]
    used = F.array_join(F.array(*(F.when(F.grouping(d) == 0, d) for d in DIMENSIONS)), ",")
    counted = _with_first_cells(cells).cube(*DIMENSIONS).agg(
        F.coalesce(F.nullif(used, F.lit("")), F.lit("all")).alias("level"), F.sum("n").alias("jumlah_artikel"),
        F.create_map(*(part for name in levels for part in (F.lit(name), F.sum(f"first {name}")))).alias("urls"))
    return counted.select("level", *DIMENSIONS, "jumlah_artikel", F.col("urls")[F.col("level")].alias("urls"))
