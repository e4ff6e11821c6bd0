"""Reading live snapshots and reports back, tolerating what a live feed can leave behind.

A snapshot document is a JSON array of events, or an object with an ``articles`` array.
A report is one JSON object. A missing or corrupt file reads as empty, so the dashboard
keeps working while a writer is behind or a file is damaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.schemas import WIRE_FIELDS

EVENT = T.StructType([T.StructField(f, T.StringType()) for f in WIRE_FIELDS])


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Whole files under ``path`` as ``(path, value)``; empty when the path is missing."""
    try:
        return (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
                .text(path).select(F.col("value"), F.col("_metadata.file_path").alias("path")))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "value STRING, path STRING")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Events of every snapshot document under ``path``, with ``channel`` from a
    ``channel=<c>`` folder and ``pos`` (position in the document)."""
    docs = _read_documents(spark, path)
    bare = F.from_json("value", T.ArrayType(EVENT))
    wrapped = F.from_json("value", T.StructType([T.StructField("articles", T.ArrayType(EVENT))]))
    events = F.coalesce(F.when(F.trim("value").startswith("["), bare), wrapped.getField("articles"))
    return (docs.select(F.regexp_extract("path", r"channel=([^/]+)", 1).alias("channel"),
                        F.posexplode_outer(events).alias("pos", "e"))
            .filter(F.col("e").isNotNull())
            .select(F.nullif("channel", F.lit("")).alias("channel"), "pos", "e.*"))


REPORT = T.StructType([
    T.StructField("report_time", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("top_words", T.ArrayType(T.StructType([
        T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]))),
    T.StructField("source_distribution", T.ArrayType(T.StructType([
        T.StructField("source", T.StringType()), T.StructField("jumlah_artikel", T.LongType()),
        T.StructField("persentase", T.DoubleType())]))),
    T.StructField("volume_by_hour", T.ArrayType(T.StructType([
        T.StructField("jam", T.IntegerType()), T.StructField("jumlah_artikel", T.LongType())]))),
    T.StructField("api_rows", T.LongType()),
    T.StructField("rss_rows", T.LongType()),
])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report documents under ``path``; corrupt documents are skipped."""
    docs = _read_documents(spark, path)
    return (docs.select(F.from_json("value", REPORT).alias("r"))
            .filter(F.col("r.report_time").isNotNull()).select("r.*"))
