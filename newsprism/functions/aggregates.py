"""Aggregate helpers shared by ingest and dedup jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Keep the first row per ``key`` by ``order`` (ascending), as one hash aggregate.

    ``min(struct(order..., payload...))`` is computed map-side and merged, so a key that
    recurs in every poll (a live blog) costs one partial row per task instead of a
    sorted partition holding all its copies. ``order`` must identify a row within a key
    for the choice to be deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in order + payload])).alias("_first"))
    return best.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + payload])


def earliest_payload(order: Column, *payload: str) -> Column:
    """The payload of the row with the smallest ``order``, as a struct aggregate.

    Rows without ``order`` come last. Ties are broken by the payload values themselves,
    non-null before null, so the choice never depends on how rows were partitioned.
    The aggregate is ``min`` over a struct, so it combines map-side.
    """
    parts = [order.isNull().alias("_missing"), order.alias("_order")]
    for name in payload:
        parts += [F.col(name).isNull().alias(f"_{name}_missing"), F.col(name)]
    return F.min(F.struct(*parts))
