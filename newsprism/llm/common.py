"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.session import ensure_checkpoint_dir, scratch_dir

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows, and values in their arrays, that a broadcast side may have; above it the join is
#: a shuffle join.
BROADCAST_ROWS, BROADCAST_VALUES = 200_000, 3_000_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def settled(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """``rows`` written to a folder of their own in the shared work folder, and read again.

    For steps of a loop: the planner then knows their real size, where the estimate for a
    checkpoint grows with every join before it.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    folder = scratch_dir(spark, "steps")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def join_summary(rows: DataFrame, summary: DataFrame, on: Column, how: str = "left",
                 values: Column | None = None) -> DataFrame:
    """Join a settled summary: broadcast when it is small, else by a shuffle.

    ``values`` counts the array values in a row of the summary, if it has arrays.
    """
    n_rows, n_values = summary.agg(F.count("*"), F.sum(F.lit(0) if values is None else values)).first()
    small = n_rows <= BROADCAST_ROWS and (n_values or 0) <= BROADCAST_VALUES
    return rows.join(F.broadcast(summary) if small else summary, on, how)


def count_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(batch: pa.RecordBatch, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``size`` bytes of text, at least one row each."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)
