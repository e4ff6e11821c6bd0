"""Readers for the Parquet tables the jobs take as input.

A table named ``name`` lives at ``{base_dir}/{name}.parquet`` (a file or a folder of part
files). Reads use the declared schema from :mod:`newsprism.schemas`, so column pruning
and filter pushdown reach the Parquet scan and nothing is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsprism import schemas
from newsprism.functions.lexicon import Lexicon


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema when known."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def landed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_events")


def api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def api_followups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_followups")


def feed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_documents")


def topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_records")


def lexicon(spark: SparkSession, base_dir: str) -> Lexicon:
    """The word lists, compiled for use in column expressions.

    A local lexicon file is compiled once per version (path, size, modification time)
    and reused by later jobs in the same process.
    """
    path = table_path(base_dir, "lexicon")
    try:
        stat = os.stat(path)
    except OSError:
        return Lexicon.from_dataframe(read_table(spark, base_dir, "lexicon"))
    version = (path, stat.st_size, stat.st_mtime_ns)
    if version not in _COMPILED:
        _COMPILED[version] = Lexicon.from_dataframe(read_table(spark, base_dir, "lexicon"))
    return _COMPILED[version]


#: Compiled lexicons by file version.
_COMPILED: dict[tuple, Lexicon] = {}
