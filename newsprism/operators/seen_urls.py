"""New URLs of an increment against a history far larger than it.

An exact join has to shuffle every URL of the history. Here the increment's URLs are
first marked in bitmaps, which go to every task that reads the history. A history URL
whose bit is not set is in no increment and ends in the task that read it, so only
possible matches are shuffled to the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.times import parse_instant
from newsprism.operators.dedup import DEFAULT_CUTOFF, dedup_key

#: Bits per URL of the increment: about one other URL in 16 passes by chance.
BITS_PER_URL = 16

#: Bits of all bitmaps together, a power of 2: 64 MB, however large the increment. A fuller
#: bitmap lets more URLs pass to the exact join and loses none.
MAX_BITS = 1 << 29

#: Bits in one bitmap of ``bitmap_construct_agg``, as a power of 2.
_BITMAP = 15

_KEY = ["channel", "url"]


def possible_matches(history: DataFrame, urls: DataFrame, n_urls: int, key: Sequence[str] = _KEY) -> DataFrame:
    """The rows of ``history`` whose ``key`` may be among the ``n_urls`` of ``urls``: all that
    are, and few others."""
    bits = min(MAX_BITS, max(1 << _BITMAP, 1 << (n_urls * BITS_PER_URL).bit_length()))

    def placed(rows: DataFrame) -> DataFrame:
        cell = F.pmod(F.xxhash64(*key), F.lit(bits))
        return rows.select(*rows.columns, F.shiftright(cell, _BITMAP).alias("bitmap"),
                           cell.bitwiseAND(F.lit((1 << _BITMAP) - 1)).alias("bit"))

    # Dealt by bitmap first, so no task builds more bitmaps than its own.
    marked = placed(urls).select("bitmap", "bit").repartition("bitmap").groupBy("bitmap").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.substring("bits", F.shiftright("bit", 3).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.col("bit").bitwiseAND(F.lit(7)).cast("int")) == 1
    return placed(history).join(F.broadcast(marked), "bitmap").filter(is_set).select(*history.columns)


def unseen_urls(events: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """URLs fetched at or after ``cutoff`` that no earlier fetch of the channel has.

    ``channel, url, first_fetched_at, times_seen``, the same rows as
    :func:`newsprism.operators.dedup.dedup_incremental`. Rows without fetch time belong to
    neither side.
    """
    keyed = dedup_key(events).withColumn("fetched_at", parse_instant("timestamp"))
    cut = parse_instant(F.lit(cutoff))
    increment = keyed.filter(F.col("fetched_at") >= cut).groupBy(*_KEY).agg(
        F.min("fetched_at").alias("first_fetched_at"), F.count(F.lit(1)).alias("times_seen")).checkpoint()
    seen = possible_matches(keyed.filter(F.col("fetched_at") < cut).select(*_KEY), increment, increment.count())
    return increment.join(seen.distinct(), _KEY, "left_anti")
